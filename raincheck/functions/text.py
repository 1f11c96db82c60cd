"""String trimming, matching and splitting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    from_json,
    lit,
    lower,
    size,
    split,
    transform,
    when,
)

from raincheck.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = rf'{_JSON_SPACE}"(?:[^"\\]++|\\.)*+"{_JSON_SPACE}'
_JSON_STRING_ARRAY = rf"\A{_JSON_SPACE}\[(?:{_JSON_STRING}(?:,{_JSON_STRING})*+|{_JSON_SPACE})\]{_JSON_SPACE}\z"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def matches_stripped(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the text fully matches a regex, ignoring surrounding whitespace."""
    return as_column(text).rlike(
        rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"
    )


def normalize(text: ColumnOrName) -> Column:
    """Trim and lowercase the text so that user-entered names can be compared."""
    return lower(strip(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return matches_stripped(text, "")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def contains_pattern(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the text, ignoring case."""
    return as_column(text).rlike(f"(?iu){pattern}")


def is_string_array(text: ColumnOrName) -> Column:
    """Check whether the text is formatted as a single JSON array of strings."""
    return as_column(text).rlike(_JSON_STRING_ARRAY)


def flatten_list(text: ColumnOrName) -> Column:
    """Convert ``["a", "b"]`` to ``a, b`` and ``[]`` to null; leave any other text unchanged."""
    items = when(is_string_array(text), from_json(text, "array<string>"))
    return when(items.isNull(), as_column(text)).when(
        size(items) > 0, array_join(items, ", ")
    )


def split_distinct_items(text: ColumnOrName) -> Column:
    """Split comma-separated text into an array of distinct, trimmed, non-empty items."""
    return array_distinct(array_remove(transform(split(text, ","), strip), ""))
