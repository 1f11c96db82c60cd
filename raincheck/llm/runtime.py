"""Helpers for running Arrow functions in Spark tasks and materializing intermediate tables in shared storage."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import raincheck
from raincheck.operators.checkpoints import scratch_folder, new_session_temp_path
from raincheck.session import overridden
from raincheck.sources.filesystem import Location, require_existing_path

# Equal-length NumPy arrays, Arrow arrays or lists, in schema order.
Columns = Sequence

# A single row can be a megabyte, so limit batches and row groups by bytes rather than row count.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = "8m"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_bytes(col_name: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return (
        coalesce(col(col_name).cast("string"), lit("")).cast("binary").alias(col_name)
    )


def select_id_and_bytes(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as bytes."""
    return docs_df.select(col("doc_id").cast("long"), text_bytes())


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or 0 if there are no rows."""
    return df.agg(F.sum(column)).first()[0] or 0


def partition_count(total_size: int, partition_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep each within ``partition_size``."""
    return max(1, math.ceil(total_size / partition_size))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining a narrow per-document table to the texts, with no broadcast or sort.

    Otherwise Spark would broadcast the table based on its file size, which is a twentieth of its in-memory size.
    """
    return df.hint("shuffle_hash")


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a fixed-size vocabulary or table file so that executors do not need access to its path."""
    return spark.sparkContext.broadcast(
        Location(spark, require_existing_path(spark, path)).read_bytes()
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through a function that yields columns."""
    build_batch = _prepare(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply a function to each group. The caller must choose keys that bound the group size."""
    build_batch = _prepare(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply a function to each cogroup of two DataFrames. The caller must choose a key that bounds the group size."""
    build_batch = _prepare(left_df.sparkSession, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_batches([build_batch(func(left, right))]),
        schema,
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in session-scoped storage so that a job's result can keep reading it."""
    return materialize(df, new_session_temp_path(df.sparkSession, "result"))


class ScratchSpace(ExitStack):
    """Manages a job's intermediate tables, which survive executor loss and are deleted on context exit."""

    def __init__(self):
        super().__init__()
        self._owners: dict[int, ExitStack] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to scratch storage and return it read back from there."""
        cleanup_stack = self.enter_context(ExitStack())
        stored_df = materialize(
            df, cleanup_stack.enter_context(scratch_folder(df.sparkSession, "scratch"))
        )
        self._owners[id(stored_df)] = cleanup_stack
        return stored_df

    def discard(self, *dfs: DataFrame) -> None:
        """Delete stored tables early. They must not be read again."""
        for df in dfs:
            self._owners.pop(id(df)).close()


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, clean up its upstream shuffle files, and read it back."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _prepare(spark: SparkSession, schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """Configure the session for Python tasks and return a function that builds record batches with ``schema``."""
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it runs from an archive already shipped at submit time."""
    package_dir = Path(raincheck.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    location = (
        Location(spark, new_session_temp_path(spark, "code"))
        / f"raincheck-{uuid.uuid4().hex}.zip"
    )
    location.publish_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(location.path)
