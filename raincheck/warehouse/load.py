"""Resumable full load that builds, validates and writes the four star schema tables."""

import logging
from collections.abc import Iterator
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from raincheck.errors import EmptyLoad, LoadRejected
from raincheck.operators.checkpoints import materialize
from raincheck.operators.dedupe import exclude_lines
from raincheck.operators.frames import compute_digests, digest_row_count, short_hash
from raincheck.operators.joins import Measured
from raincheck.plans.businesses import deduplicate_businesses
from raincheck.plans.reviews import REVIEW_COLUMNS, is_complete
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    DIMENSIONS,
    FACT_REVIEWS,
    TABLES,
    TableSpec,
)
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import (
    StagedInputs,
    Star,
    build_dimension,
    fact_reviews,
    stage_inputs,
)
from raincheck.plans.weather import find_duplicate_lines
from raincheck.quality.constraints import (
    find_constraint_violations,
    count_candidate_violations,
)
from raincheck.quality.funnel import stage_counts
from raincheck.session import run_concurrently, map_concurrently
from raincheck.sources.inputs import Inputs, ParsedInputs
from raincheck.sources.jsonl import BUSINESS_FIELDS
from raincheck.sources.stored import StoredTable, validate_tag
from raincheck.warehouse.store import Warehouse

log = logging.getLogger(__name__)

_QUARANTINES = ("weather", "businesses", "reviews")


class StrictLoadError(LoadRejected):
    """Raised when a strict load fails validation. ``report`` has candidate and violation counts per table."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class WarehouseLoader:
    """Run a full load into a warehouse that is empty, missing, or partially written by the same load.

    All validation runs before the first write, and a load that cannot proceed raises
    :class:`LoadRejected`. Rows with a missing required value or a duplicate key are quarantined.

    Every write is tagged with ``load_id``, which defaults to a digest of the inputs and the selection. A
    restarted load therefore skips completed tables, rerunning a finished load is a no-op, and tables built
    from different inputs are never mixed. Passing an explicit ID avoids scanning the inputs for the digest.

    Validated facts are staged when the dimensions are written, so a load interrupted after that need not rebuild them.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        inputs: Inputs,
        selection: Selection = DEFAULT_SELECTION,
        load_id: str | None = None,
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.inputs = inputs._replace(reviews=inputs.reviews.select(*REVIEW_COLUMNS))
        self.selection = selection
        self.load_id = load_id and validate_tag(load_id)
        self._review_digest = (
            inputs.review_digest if isinstance(inputs, ParsedInputs) else None
        )

    @cached_property
    def tag(self) -> str:
        """The idempotency tag for this load's writes."""
        return (
            f"load-{self.load_id or short_hash(repr(self.selection), *self._digests)}"
        )

    @cached_property
    def _digests(self) -> list[str]:
        """Digests of the data read from each input, reviews last. Table and file sources give the same digests."""
        *weather, businesses, reviews = self.inputs
        other_inputs = [
            *(df.replace("", None) for df in weather),
            businesses.select("line_no", *BUSINESS_FIELDS),
        ]
        return (
            [*compute_digests(*other_inputs), self._review_digest]
            if self._review_digest
            else compute_digests(*other_inputs, reviews)
        )

    def _reviews_read(self) -> int | None:
        """Return the raw review count from the digest, or None if this load does not compute digests."""
        if self.load_id:
            return None
        count = digest_row_count(self._digests[-1])
        return min(count, self.selection.review_line_limit or count)

    @cached_property
    def staged(self) -> StagedInputs:
        """The cleaned and filtered inputs, computed once. Existing restaurants keep their surrogate keys."""
        has_restaurants = self.warehouse[DIM_RESTAURANT].highest() > 0
        return stage_inputs(
            self.inputs,
            self.selection,
            reuse=True,
            number_restaurants=not has_restaurants,
        )

    def run(self) -> None:
        """Run all remaining load steps."""
        for step in self.steps():
            log.info("stored the %s in %s", step, self.warehouse.location)

    def run_strict(self) -> DataFrame:
        """Load only if no rows would be quarantined. Return candidate and violation counts per table."""
        report = materialize(count_candidate_violations(self.staged))
        errors = [
            f"{table} has {row_count} rows, {null_count} with a missing value and {duplicate_count} repeated keys"
            for table, row_count, null_count, duplicate_count in report.collect()
            if not row_count or null_count or duplicate_count
        ]
        if errors:
            raise StrictLoadError("; ".join(errors), report)
        self.run()
        return report

    def steps(self) -> Iterator[str]:
        """Run the load step by step, yielding ``dimensions`` and then ``facts`` after each is written."""
        pending = [spec for spec in TABLES if self._is_pending(spec)]
        staging_table = self.warehouse.pending_facts()
        if not pending:
            staging_table.drop()
            return
        facts = (
            staging_table.read()
            if self._only_facts_are_left(pending)
            else self._prepare(pending)
        )
        yield "dimensions"
        self._store({self.warehouse[FACT_REVIEWS]: facts})
        staging_table.drop()
        yield "facts"

    def _only_facts_are_left(self, pending: list[TableSpec]) -> bool:
        quarantines = map(self.warehouse.quarantine, _QUARANTINES)
        side_tables = [
            self.warehouse.pending_facts(),
            self.warehouse.side_table("stage_counts"),
            *quarantines,
        ]
        return pending == [FACT_REVIEWS] and all(
            table.holds(self.tag) for table in side_tables
        )

    def _prepare(self, pending: list[TableSpec]) -> DataFrame:
        """Build and validate the star schema, write everything except the fact table, and return the fact rows."""
        star, review_count = run_concurrently(
            self.spark, lambda: self._model(pending), self._reviews_read
        )
        counts, side_tables = run_concurrently(
            self.spark,
            lambda: self._validate(star, review_count),
            lambda: self._quarantines(star),
        )
        facts = FACT_REVIEWS.shape(star.fact_reviews)
        side_tables[self.warehouse.side_table("stage_counts")] = counts
        side_tables[self.warehouse.pending_facts()] = facts
        if len(pending) == len(TABLES):
            # An interrupted reset may have left stale side tables behind.
            self.warehouse.drop_side_tables()

        dimensions = {
            self.warehouse[spec]: spec.shape(df) for spec, df in zip(DIMENSIONS, star)
        }
        self._store(dimensions | side_tables)
        return facts

    def _is_pending(self, spec: TableSpec) -> bool:
        table = self.warehouse[spec]
        if not table.exists():
            return True
        if table.holds(self.tag):
            return False
        if not table.read().isEmpty():
            raise LoadRejected(
                f"{spec.name} already holds rows of another load; reset the warehouse first"
            )
        return True

    def _model(self, pending: list[TableSpec]) -> Star:
        staged = self.staged

        def build_or_read_dim(spec: TableSpec) -> DataFrame | Measured:
            return (
                build_dimension(staged, spec)
                if spec in pending
                else self.warehouse[spec].read()
            )

        def build_dims_and_facts() -> list[DataFrame | Measured]:
            dimensions = map_concurrently(
                self.spark, (DIM_RESTAURANT, DIM_USER), build_or_read_dim
            )
            return [*dimensions, fact_reviews(staged, *dimensions)]

        dates, other_tables = run_concurrently(
            self.spark, lambda: build_or_read_dim(DIM_DATE), build_dims_and_facts
        )
        return Star(
            *(
                result.table if isinstance(result, Measured) else result
                for result in (dates, *other_tables)
            )
        )

    def _validate(self, star: Star, review_count: int | None) -> DataFrame:
        """Return the row count per stage, raising if a stage is empty or a constraint is violated."""
        counts, violations = run_concurrently(
            self.spark,
            lambda: stage_counts(self.staged, star, review_count)
            .toArrow()
            .sort_by("position"),
            lambda: find_constraint_violations(star),
        )
        for stage, row_count in zip(
            counts["stage"].to_pylist(), counts["row_count"].to_pylist()
        ):
            log.info("%s: %d rows", stage, row_count)
            if not row_count:
                hint = (
                    "; no selected review lies in the weather's range"
                    if stage == "reviews_in_range"
                    else ""
                )
                raise EmptyLoad(f"stage {stage} is empty{hint}")
        if violations:
            raise LoadRejected("; ".join(violations))
        return self.spark.createDataFrame(counts)

    def _quarantines(self, star: Star) -> dict[StoredTable, DataFrame]:
        quarantine = self.warehouse.quarantine
        return {
            quarantine("weather"): find_duplicate_lines(
                self.inputs.temperature, self.inputs.precipitation
            ),
            quarantine("businesses"): get_rejected_businesses(self.staged.businesses),
            quarantine("reviews"): get_rejected_reviews(self.staged, star.fact_reviews),
        }

    def _store(self, writes: dict[StoredTable, DataFrame]) -> None:
        map_concurrently(
            self.spark, writes, lambda table: table.replace(writes[table], self.tag)
        )


def get_rejected_businesses(businesses: DataFrame) -> DataFrame:
    """Return the selected business lines excluded from the restaurant dimension, with a rejection ``reason``."""
    reason = when(col("business_id").isNull(), "missing_value").otherwise("repeated_id")
    return exclude_lines(businesses, deduplicate_businesses(businesses)).withColumn(
        "reason", reason
    )


def get_rejected_reviews(staged: StagedInputs, facts: DataFrame) -> DataFrame:
    """Return the selected review lines excluded from ``facts``, with a rejection ``reason``."""
    reason = when(~staged.in_range(), "outside_range").when(
        ~is_complete(), "missing_value"
    )
    rejected = exclude_lines(staged.reviews.select(*REVIEW_COLUMNS), facts)
    return rejected.withColumn("reason", reason.otherwise("repeated_id"))
