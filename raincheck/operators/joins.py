"""Skew-resistant joins between a large DataFrame and a lookup table with few rows per key.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle
and nothing downstream reuses the partitioning. These joins do not rely on that optimization.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from raincheck.operators.checkpoints import materialize, observing
from raincheck.operators.frames import create_local_dataframe
from raincheck.session import get_broadcast_threshold, get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5


class Measured(NamedTuple):
    """A checkpointed table and a flag for whether it fits within the broadcast threshold."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, size_bytes: int | None) -> "Measured":
        """Wrap a stored table whose size is already known from :func:`estimate_total_bytes`."""
        return cls(
            table, (size_bytes or 0) <= get_broadcast_threshold(table.sparkSession)
        )

    def renamed(self, *names: str) -> "Measured":
        """Return the same table with renamed columns, so it can be joined a second time."""
        return Measured(self.table.toDF(*names), self.is_small)


def lookup_join(
    rows: DataFrame,
    table: DataFrame | Measured,
    on: Sequence[str],
    how: str = "inner",
    *,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (inner, left, semi or anti).

    The table is checkpointed and its size estimated, unless it is already :class:`Measured`. It is broadcast
    if it fits within :func:`~raincheck.session.get_broadcast_threshold`; otherwise a :class:`SaltedJoin` is used.

    Salting requires sampling the join keys. ``sample_from`` is a cheap-to-read DataFrame, such as a plain
    scan, with roughly the same keys as ``rows``. If it is omitted, ``rows`` is checkpointed to avoid
    computing it twice. A stream cannot be sampled up front, so it is salted only if ``sample_from`` is given.
    """
    table, is_small = table if isinstance(table, Measured) else measure(table)
    if is_small:
        return rows.join(broadcast(table), list(on), how)
    if sample_from is None and rows.isStreaming:
        return rows.join(table.hint("merge"), list(on), how)
    if sample_from is None:
        rows = materialize(rows)
    return SaltedJoin(rows, on, sample_from).join(table, how)


def filter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``keys_df``. Keys must be unique on both sides.

    The keys are broadcast if they fit within the threshold, so a small batch does not shuffle a large
    stored table. Otherwise this is a regular shuffle join, which cannot skew because the keys are unique.
    """
    keys_df, is_small = measure(keys_df)
    return table.join(
        keys_df.hint("broadcast" if is_small else "merge"), keys_df.columns, "left_semi"
    )


def measure(table: DataFrame) -> Measured:
    """Checkpoint a table and estimate its size in the same pass."""
    table, metrics = observing(
        materialize, table, size=estimate_total_bytes(table.schema)
    )
    return Measured.of(table, metrics["size"])


def estimate_total_bytes(fields: Iterable[StructField]) -> Column:
    """Return an aggregate that estimates the in-memory size of the given fields across all rows."""
    return F.sum(
        F.expr(
            " + ".join(
                [
                    "8L",
                    *(
                        _size_estimate_sql(f"`{field.name}`", field.dataType)
                        for field in fields
                    ),
                ]
            )
        )
    )


class SaltedJoin:
    """A shuffle join that salts the hot keys of ``rows`` to spread them across tasks.

    Lookup rows for a hot key are replicated to each salt bucket. Hot keys are detected by sampling, which
    affects only load balance, never the result. The salt depends only on a row's content, so a retried
    task sends the row to the same partition. One instance can be joined to multiple tables.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], sample_from: DataFrame | None = None
    ):
        self._on = list(on)
        # Cast first: equal keys have the same hash only if their types match.
        self._key_hash = xxhash64(
            *(col(name).try_cast(dict(rows.dtypes)[name]) for name in on)
        )
        self._hot_keys = _hot_keys(
            rows if sample_from is None else sample_from, self._key_hash
        )
        id_cols = ["line_no"] if "line_no" in rows.columns else rows.columns
        salt = pmod(xxhash64(*id_cols), "_pieces").cast("int")
        self._rows = self._with_pieces(rows).withColumn("_piece", salt).drop("_pieces")

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted rows to a lookup table."""
        all_salts = explode(sequence(lit(0), col("_pieces") - 1))
        replicated = (
            self._with_pieces(table).withColumn("_piece", all_salts).drop("_pieces")
        )
        return self._rows.join(
            replicated.hint("merge"), [*self._on, "_piece"], how
        ).drop("_piece")

    @contextmanager
    def pinned(self) -> Iterator["SaltedJoin"]:
        """Cache the rows, partitioned and sorted, within a ``with`` block so joins shuffle only the lookup side.

        This is a cache, not a checkpoint: partitions on a lost executor are recomputed.
        """
        original = self._rows
        join_keys = [*self._on, "_piece"]
        partitioned = original.repartition(
            get_shuffle_partitions(original.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
        self._rows = partitioned.persist()
        try:
            yield self
        finally:
            self._rows = original
            partitioned.unpersist()

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", self._key_hash)
            .join(broadcast(self._hot_keys), "_key", "left")
            .fillna({"_pieces": 1})
            .drop("_key")
        )


def _hot_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Return the hashes of keys too large for one salt bucket, with the number of buckets each needs.

    A bucket is a quarter of an average partition, so the number of hot keys stays below four times
    the partition count regardless of data size.
    """
    num_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
    sample = rows.sample(_SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    top_key_counts = dict(
        sample.rollup("key").count().orderBy(desc("count")).take(num_buckets + 1)
    )
    sample_size = top_key_counts.pop(None, 0)
    hot_keys = [
        (key, math.ceil(count * num_buckets / sample_size))
        for key, count in top_key_counts.items()
        if count >= _MIN_SAMPLED_ROWS and count * num_buckets > sample_size
    ]
    return create_local_dataframe(
        rows.sparkSession, hot_keys, "_key bigint, _pieces int"
    )


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: 8 bytes plus any variable-length or nested content."""
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8L",
                *(
                    _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 8L, (size, item) -> size + {_size_estimate_sql('item', data_type.elementType)}), 8L)"
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({expr}), 0)"
    return "8L"
