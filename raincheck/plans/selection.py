"""Filter criteria for the businesses included in a warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from raincheck.functions.text import contains_pattern, normalize


@dataclass(frozen=True)
class Selection:
    """State, city and category filters for businesses. A null value never matches a filter.

    The category filter is skipped if ``category_pattern`` is None.

    ``line_limit`` restricts a trial run to the first lines of each export; for reviews it is
    rounded up to a multiple of ``chunk_size``.
    """

    state: str = "NV"
    city: str = "Reno"
    category_pattern: str | None = "Restaurant|Food"
    line_limit: int | None = None
    chunk_size: int = 50_000

    def __post_init__(self) -> None:
        if self.chunk_size < 1:
            raise ValueError("chunk_size must be at least 1")

    def in_state(self) -> Column:
        """Check whether ``state`` matches the target exactly."""
        return col("state") == self.state

    def in_city(self) -> Column:
        """Check whether ``city`` matches the target, ignoring case and surrounding whitespace."""
        return normalize("city") == normalize(lit(self.city))

    def in_category(self, categories_col: str = "categories") -> Column:
        """Check whether the pattern occurs anywhere in the column, so Seafood also matches Food."""
        if self.category_pattern is None:
            return lit(True)
        return contains_pattern(categories_col, self.category_pattern)

    def matches(self) -> Column:
        """Check whether a business passes the state, city and category filters."""
        return self.in_state() & self.in_city() & self.in_category()

    @property
    def review_line_limit(self) -> int | None:
        """The line limit rounded up to a multiple of ``chunk_size``, with a minimum of one chunk."""
        if self.line_limit is None:
            return None
        return max(1, -(-self.line_limit // self.chunk_size)) * self.chunk_size


DEFAULT_SELECTION = Selection()
