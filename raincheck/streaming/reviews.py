"""Deduplication and incremental aggregation of review streams, where duplicates may arrive at any time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    month,
    struct,
    year,
)

from raincheck.functions.dates import week_start
from raincheck.operators.checkpoints import materialize, observing
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join, filter_by_keys
from raincheck.plans.reviews import filter_valid_reviews
from raincheck.session import run_concurrently
from raincheck.sources.stored import StoredTable
from raincheck.streaming.runner import StreamSettings


def select_stream_fact_candidates(
    reviews_df: DataFrame,
    restaurants_df: DataFrame,
    in_range: Column,
    settings: StreamSettings,
) -> DataFrame:
    """Return the stream's valid reviews within the date range, joined to static restaurants on ``business_id``."""
    valid_df = filter_valid_reviews(reviews_df).filter(in_range)
    return lookup_join(
        valid_df, restaurants_df, ["business_id"], sample_from=settings.typical_rows
    )


def with_period(reviews_df: DataFrame) -> DataFrame:
    """Add ``period``, the :class:`RunningSummary` partition column: the month (yyyyMM) in which a review's week starts."""
    monday = week_start("date")
    return reviews_df.withColumn("period", year(monday) * 100 + month(monday))


def deduplicate_review_stream(reviews_df: DataFrame) -> DataFrame:
    """Deduplicate by ``review_id``, emitting the records in each batch with the lowest ``line_no`` seen so far.

    ``replaces`` flags records that supersede one from an earlier batch, which only happens with out-of-order
    arrival. If the input has ``period``, the output adds ``periods``, one of which contains the superseded record.

    The retained records live in Spark's state store, so a batch only looks up its own IDs and never scans
    history. In a stream, ``current_timestamp`` is constant within a batch and stable across replays.
    """
    value_cols = [
        name for name in reviews_df.columns if name not in ("review_id", "line_no")
    ]
    period_aggs = {"periods": collect_set("period")} if "period" in value_cols else {}
    state_df = (
        reviews_df.withColumn("batch", current_timestamp())
        .groupBy("review_id")
        .agg(
            F.min(struct("line_no", "batch", *value_cols)),
            F.min("batch"),
            F.max("batch"),
            *period_aggs.values(),
        )
        .toDF("review_id", "winner", "earliest", "latest", *period_aggs)
    )
    return state_df.filter(col("winner.batch") == current_timestamp()).select(
        "review_id",
        *(col("winner")[name].alias(name) for name in ["line_no", *value_cols]),
        (col("earliest") != col("latest")).alias("replaces"),
        *period_aggs,
    )


def materialize_upserts(batch_df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a batch from :func:`deduplicate_review_stream`, returning it and whether it contains updates.

    A sink must call this even when it has nothing left to write, because it commits the streaming state.
    """
    upserts_df, metrics = observing(
        materialize, batch_df, replacing=count_if("replaces")
    )
    return upserts_df, metrics["replacing"] > 0


class RunningSummary:
    """Incrementally maintained aggregates per period and group over a deduplicated stream.

    A batch normally just merges in its own aggregates: ``min_*`` and ``max_*`` columns take the minimum or
    maximum, and the rest are summed. A record cannot be retracted from a min, max or floating-point sum, so a
    ledger stores the aggregated records, and groups with superseded records are recomputed from it. Both
    tables are partitioned by period, and a batch reads only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        group_cols: Sequence[str],
        aggs: Sequence[Column],
    ):
        self.table = StoredTable(
            spark, path, key=["period", *group_cols], partition_by=["period"]
        )
        self.ledger = StoredTable(
            spark,
            f"{path}_ledger",
            key=["period", "review_id"],
            partition_by=["period"],
        )
        self._totals = aggs

    def add(self, upserts_df: DataFrame, has_updates: bool, tag: str) -> None:
        """Apply a batch from :func:`materialize_upserts`. A group left with no records has null aggregates."""
        reviews_df = upserts_df.drop("replaces", "periods")
        if not has_updates:
            run_concurrently(
                upserts_df.sparkSession,
                lambda: self._fold(reviews_df, tag),
                lambda: self.ledger.append(_rebalance_by_period(reviews_df), tag),
            )
            return
        # Write the ledger last so that a replay can still find the superseded records in it.
        lookup_keys_df = find_superseded_periods(upserts_df)
        superseded_df = materialize(
            filter_by_keys(
                filter_by_periods(self.ledger, lookup_keys_df), lookup_keys_df
            )
        )
        self._fold(reviews_df, tag, superseded_df)
        tombstones_df = superseded_df.select(*self.ledger.key).join(
            reviews_df, self.ledger.key, "left_anti"
        )
        self.ledger.upsert(
            _rebalance_by_period(union_all([reviews_df, tombstones_df])), tag
        )

    def _fold(
        self, reviews_df: DataFrame, tag: str, superseded_df: DataFrame | None = None
    ) -> None:
        if self.table.holds(tag):
            return
        key_cols, totals_df = self.table.key, self._counted(reviews_df)
        if self.table.exists():
            totals_df = materialize(totals_df)
            existing_df = filter_by_keys(
                filter_by_periods(self.table, totals_df), totals_df.select(*key_cols)
            )
            if superseded_df is not None:
                existing_df = existing_df.join(
                    superseded_df, key_cols, "left_anti"
                ).unionByName(self._recounted(superseded_df))
            measure_cols = [name for name in totals_df.columns if name not in key_cols]
            merge_aggs = (
                {"min_": F.min, "max_": F.max}.get(name[:4], F.sum)(name).alias(name)
                for name in measure_cols
            )
            totals_df = (
                totals_df.unionByName(existing_df).groupBy(*key_cols).agg(*merge_aggs)
            )
        self.table.upsert(_rebalance_by_period(totals_df), tag)

    def _counted(self, reviews_df: DataFrame) -> DataFrame:
        return reviews_df.groupBy(*self.table.key).agg(*self._totals)

    def _recounted(self, superseded_df: DataFrame) -> DataFrame:
        """Recompute the affected groups' aggregates from the ledger, excluding the superseded records."""
        key_cols = self.table.key
        ledger_df = filter_by_periods(self.ledger, superseded_df)
        affected_keys_df = materialize(
            superseded_df.select(*key_cols).dropna().distinct()
        )
        records_df = lookup_join(
            ledger_df, affected_keys_df, key_cols, "left_semi", sample_from=ledger_df
        )
        return affected_keys_df.join(
            self._counted(records_df.join(superseded_df, "review_id", "left_anti")),
            key_cols,
            "left",
        )


def find_superseded_periods(upserts_df: DataFrame) -> DataFrame:
    """Return each updated ``review_id`` with every ``period`` that may contain its superseded record."""
    return upserts_df.filter("replaces").select(
        explode("periods").alias("period"), "review_id"
    )


def filter_by_periods(
    table: StoredTable, periods_df: DataFrame, period_col: str = "period"
) -> DataFrame:
    """Filter a table to the periods in ``periods_df``. Periods are calendar units, so the collected list is bounded."""
    periods = [row.period for row in periods_df.select("period").distinct().collect()]
    return table.read().filter(col(period_col).isin(periods))


def _rebalance_by_period(df: DataFrame) -> DataFrame:
    return df.hint("rebalance", "period")
