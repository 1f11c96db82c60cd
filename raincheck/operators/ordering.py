"""Row numbering, ordered limits and top-N selection without shuffling all rows to a single partition."""

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from raincheck.functions import ColumnOrName
from raincheck.operators.checkpoints import materialize, observing
from raincheck.session import get_shuffle_partitions

_HISTOGRAM_BINS = 4096
_RANKING_BUCKETS = 64
_MIN_RANGE_ROWS = 250_000


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], name: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must have no ties.

    Rows are range-partitioned and numbered within each partition; only per-partition counts are collected
    to compute offsets. Range boundaries come from a sample, so the sorted rows are checkpointed to keep
    the numbers stable across repeated reads and executor loss.
    """
    return number_range_partitions(
        rows.repartitionByRange(*order_by), order_by, name, after
    )[0]


def number_range_partitions(
    partitioned: DataFrame,
    order_by: Sequence[ColumnOrName],
    name: str,
    after: int = 0,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Number already range-partitioned rows like :func:`number_rows`, computing aggregates in the same pass."""
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    ordered = partitioned.sortWithinPartitions(*order_by).withColumns(position_cols)
    checkpointed, metrics = observing(
        materialize, ordered, last_range=F.max("_range"), **aggregates
    )

    offsets = [after + 1] * ((metrics["last_range"] or 0) + 1)
    if len(offsets) > 1:
        partition_stats = (
            checkpointed.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
        )
        for partition_id, first_row_id, row_count in sorted(partition_stats):
            offsets[partition_id] = after + 1 - first_row_id
            after += row_count
    return (
        checkpointed.withColumn(
            name, col("_place") + get(_array_literal(offsets), col("_range"))
        ).drop(*position_cols),
        metrics,
    )


def repartition_by_line_range(
    rows: DataFrame,
    source: DataFrame,
    source_row_count: int,
    limits: Sequence[int] | None = None,
) -> DataFrame:
    """Range-partition rows by ``line_no``, using boundaries from the stored source they were derived from.

    ``repartitionByRange`` would recompute the rows just to sample them. Pass the result of
    :func:`compute_line_boundaries` as ``limits``, if already available, to save a pass over the source.
    """
    limits = (
        compute_line_boundaries(source, source_row_count) if limits is None else limits
    )
    if not limits:
        return rows.repartition(1)
    return rows.repartitionById(len(limits) + 1, count_below(limits, col("line_no")))


def compute_line_boundaries(source: DataFrame, source_row_count: int) -> list[int]:
    """Return ``line_no`` boundaries that split the source into roughly equal ranges; empty if one range is enough."""
    num_partitions = min(
        get_shuffle_partitions(source.sparkSession),
        math.ceil(source_row_count / _MIN_RANGE_ROWS),
    )
    if num_partitions <= 1:
        return []
    boundaries = source.approxQuantile(
        "line_no",
        [i / num_partitions for i in range(1, num_partitions)],
        0.1 / num_partitions,
    )
    return [min(int(boundary), 2**63 - 1) for boundary in boundaries]


def count_below(ascending: Sequence[int], value: Column) -> Column:
    """Count the constants in ``ascending`` that are less than ``value``, using binary search."""
    steps = array(
        *(lit(1 << power) for power in range(len(ascending).bit_length(), -1, -1))
    )

    def advance(count: Column, step: Column) -> Column:
        return when(
            get(_array_literal(ascending), count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)


def _array_literal(numbers: Sequence[int]) -> Column:
    """Build a constant array from a single literal, regardless of its length."""
    return from_json(lit(str(list(numbers))), "array<bigint>")


def take_first_lines(rows: DataFrame, count: int | None) -> DataFrame:
    """Return the ``count`` rows with the lowest ``line_no``, or all rows if there are fewer or ``count`` is None.

    ``orderBy().limit()`` would move the rows to a single task. Instead, histograms over successively
    narrower ranges find the cutoff line, giving a filter that can be pushed down to the scan.
    """
    if count is None:
        return rows
    if count <= 0:
        return rows.limit(0)
    line_no = col("line_no")
    low, high, total = rows.agg(F.min(line_no), F.max(line_no), F.count("*")).first()
    if total <= count:
        return rows
    while total > count and high - low + 1 > total:
        shift_bits = ((high - low) // _HISTOGRAM_BINS).bit_length()
        bins = rows.filter(line_no.between(low, high)).groupBy(
            shiftright(line_no, shift_bits)
        )
        for _, low, high, total in sorted(
            bins.agg(F.min(line_no), F.max(line_no), F.count("*")).collect()
        ):
            if total >= count:
                break
            count -= total
    # The remaining range is either included in full or has contiguous line numbers.
    return rows.filter(line_no <= (high if total == count else low + count - 1))


def top_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
) -> DataFrame:
    """Return the top ``count`` rows per group with a 1-based ``position``. ``order_by`` must have no ties.

    Spark's window group limit keeps only each task's top rows per group before the shuffle, so no task
    receives a whole group. It does not apply to large counts, so those are first ranked within hash buckets.
    """

    def take_top_n(df: DataFrame, partition_by: Sequence[ColumnOrName]) -> DataFrame:
        position = row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return df.withColumn("position", position).filter(col("position") <= count)

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = take_top_n(
            rows, [*group_cols, pmod(xxhash64(*rows.columns), _RANKING_BUCKETS)]
        )
    return take_top_n(rows, group_cols)
