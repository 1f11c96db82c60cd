"""Helpers for starting streaming queries and backfilling them from stored tables."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import zip_longest
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from raincheck.errors import LoadRejected
from raincheck.session import map_concurrently, overridden
from raincheck.sources.filesystem import Location, require_existing_path
from raincheck.sources.lines import with_file_metadata
from raincheck.sources.tables import INPUT_SCHEMAS

# State has one entry per review or station-day and never expires, so it must be stored on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming query.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped; otherwise it processes
    the available data and terminates. ``state_partitions`` is fixed on the first run and defaults to the
    session's shuffle partitions. ``typical_rows`` is representative historical data, used to decide how
    to split skewed keys in joins that are too large to broadcast.
    """

    interval: str | None = None
    state_partitions: int | None = None
    typical_rows: DataFrame | None = None


AVAILABLE_NOW = StreamSettings()


def read_table_stream(
    spark: SparkSession, input_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an input table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).options(
        recursiveFileLookup=True, **options
    )
    return reader.parquet(require_existing_path(spark, input_dir))


def read_text_stream(spark: SparkSession, input_dir: str, **options: str) -> DataFrame:
    """Stream lines from text files as they arrive in a directory."""
    return with_file_metadata(
        spark.readStream.options(**options).text(
            require_existing_path(spark, input_dir)
        )
    )


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    root: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch's new and updated rows and its batch ID.

    The checkpoint is stored under the same root as the output tables, since neither is valid without
    the other. Each stream needs its own root.
    """

    def write_batch_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution for the stream, but the sink's batch jobs need it.
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .trigger(**trigger)
        .foreachBatch(write_batch_with_aqe)
    )
    partition_conf = (
        {"spark.sql.shuffle.partitions": str(settings.state_partitions)}
        if settings.state_partitions
        else {}
    )
    with overridden(
        stream_df.sparkSession, {**_ROCKSDB_STATE_STORE_CONF, **partition_conf}
    ):
        return writer.option(
            "checkpointLocation", get_checkpoint_location(root)
        ).start()


def get_checkpoint_location(root: str) -> str:
    """Return the checkpoint directory of the stream that writes to ``root``."""
    return f"{root}/stream_checkpoint"


def batch_tag(batch_id: int) -> str:
    """Return the idempotency tag for a micro-batch's writes."""
    return f"batch-{batch_id}"


def backfill_stream(
    tables: Mapping[str, DataFrame],
    start_query: Callable[[], StreamingQuery],
    num_batches: int,
) -> None:
    """Backfill a stream by writing each table to its input directory in batches, running the query after each.

    ``tables`` maps input directories to DataFrames, which are split by ``line_no``. ``start_query`` starts a query
    that terminates once caught up. Each batch is published atomically to a directory named after its highest
    ``line_no``, so a backfill that was interrupted, or whose tables have grown, resumes after the last published batch.
    """
    spark = next(iter(tables.values())).sparkSession
    pending_batches = map_concurrently(
        spark,
        tables,
        lambda input_dir: _get_pending_batches(
            tables[input_dir], Location(spark, input_dir), num_batches
        ),
    )
    for batches in list(zip_longest(*pending_batches)) or [()]:
        map_concurrently(
            spark,
            filter(None, batches),
            lambda batch: batch.folder.publish_folder(batch.rows.write.parquet),
        )
        start_query().awaitTermination()


class _DeliveryBatch(NamedTuple):
    folder: Location
    rows: DataFrame


def _get_pending_batches(
    df: DataFrame, input_dir: Location, num_batches: int
) -> list[_DeliveryBatch]:
    names = [name for name in input_dir.names() if not name.startswith(("_", "."))]
    if not all(re.fullmatch(r"empty|through_-?\d+", name) for name in names):
        raise LoadRejected(
            f"{input_dir.path} holds files of another sender; a backfill needs a new inbox"
        )
    line_no = col("line_no")
    if published_bounds := [
        int(name.removeprefix("through_")) for name in names if name != "empty"
    ]:
        df = df.filter(line_no > max(published_bounds))
    num_pending = max(num_batches - len(published_bounds), 1)
    probabilities = [i / num_pending for i in range(1, num_pending + 1)]
    quantiles, max_line_no = df.agg(
        percentile_approx(line_no, probabilities, 100), F.max(line_no)
    ).first()
    if max_line_no is None:
        # An empty stream still needs one batch to create its tables.
        return [] if names else [_DeliveryBatch(input_dir / "empty", df)]
    batches = []
    for upper_bound in sorted(
        {
            max_line_no,
            *(quantile for quantile in quantiles[:-1] if quantile < max_line_no),
        }
    ):
        batches.append(
            _DeliveryBatch(
                input_dir / f"through_{upper_bound}", df.filter(line_no <= upper_bound)
            )
        )
        df = df.filter(line_no > upper_bound)
    return batches
