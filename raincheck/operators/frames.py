"""Helpers for building, combining and hashing DataFrames."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    concat_ws,
    count,
    explode_outer,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator expression that emits one row per variant, a mapping of names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in variant.items()))
        for variant in variants
    )
    return inline(array(*structs))


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(name, explode_outer(array(expr)))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Null flags are included because ``xxhash64`` skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def digest(columns: Sequence[str]) -> Column:
    """Aggregate distinct rows into a ``<count>-<hash>`` digest, independent of row order and partitioning."""
    return concat_ws("-", count("*"), F.hex(bit_xor(row_hash(columns))))


def compute_digests(*dfs: DataFrame) -> list[str]:
    """Compute the :func:`digest` of each DataFrame in a single query."""
    digest_dfs = (
        df.agg(lit(index).alias("place"), digest(df.columns))
        for index, df in enumerate(dfs)
    )
    return [
        digest_value
        for _, digest_value in sorted(
            reduce(lambda left, right: left.union(right), digest_dfs).collect()
        )
    ]


def digest_row_count(digest_value: str) -> int:
    """Extract the row count from a :func:`digest`."""
    return int(digest_value.partition("-")[0])


def fingerprint(*dfs: DataFrame, salt: str = "") -> str:
    """Return a short content hash of the DataFrames, each of which must have distinct rows."""
    return short_hash(salt, *compute_digests(*dfs))


def short_hash(*parts: str) -> str:
    """Return a SHA-256 hash of the strings, truncated to 24 hex digits."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:24]
