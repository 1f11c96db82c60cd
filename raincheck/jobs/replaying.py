"""Jobs that backfill a stream from the input tables.

The rows are written to a source directory under ``output`` in several batches. The stream is started for each
batch and stops when it has caught up, so every batch after the first resumes from the checkpoint. An
interrupted job resumes where it left off when rerun with the same ``output``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from raincheck.jobs import common
from raincheck.plans.schema import FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.sources.tables import read_table
from raincheck.streaming.facts import prepare_warehouse, start_fact_load
from raincheck.streaming.ingest import ReviewLandingSink, start_station_weather
from raincheck.streaming.runner import (
    StreamSettings,
    read_table_stream,
    backfill_stream,
)
from raincheck.streaming.summaries import LiveWeatherReport, WeeklyRatings
from raincheck.warehouse.merges import station_weather_table
from raincheck.warehouse.store import Warehouse

_DELIVERIES = 3
_ROWS_PER_STATE_PARTITION = 10_000_000


def stream_fact_reviews(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Stream the reviews into the fact table and user dimension, loading each review exactly once."""
    warehouse = Warehouse(spark, common.resolve_output_folder(spark, output))
    prepare_warehouse(warehouse, common.staged(spark, data, selection))
    _backfill(
        spark,
        data,
        warehouse.location,
        ["reviews"],
        lambda df, settings: start_fact_load(df, warehouse, settings),
    )
    return (
        warehouse.star()
        .joined(user=["user_id"])
        .select(*FACT_REVIEWS.columns, "user_id")
    )


def stream_weather_report(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Incrementally aggregate ratings by weekend, rain and temperature band from the review stream."""
    live_report = LiveWeatherReport(spark, common.resolve_output_folder(spark, output))
    staged = common.staged(spark, data, selection)
    _backfill(
        spark,
        data,
        live_report.root,
        ["reviews"],
        lambda df, settings: live_report.start(df, staged, settings),
    )
    return live_report.report()


def stream_weekly_ratings(
    spark: SparkSession, data: str, output: str | None = None, grace_days: int = 7
) -> DataFrame:
    """Aggregate streamed reviews by business and week, separating out late-arriving records."""
    weekly_ratings = WeeklyRatings(
        spark, common.resolve_output_folder(spark, output), grace_days
    )
    _backfill(spark, data, weekly_ratings.root, ["reviews"], weekly_ratings.start)
    return weekly_ratings.summary()


def stream_review_files(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Stream the incoming review lines, routing each to the landing table or to quarantine."""
    sink = ReviewLandingSink(spark, common.resolve_output_folder(spark, output))
    _backfill(spark, data, sink.root, ["review_lines"], sink.start)
    return sink.outcomes()


def stream_station_weather(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Combine the temperature and precipitation streams into one table keyed by station and date."""
    root = common.resolve_output_folder(spark, output)

    def start_query(
        temperature: DataFrame, precipitation: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        return start_station_weather(temperature, precipitation, root, settings)

    _backfill(
        spark, data, root, ["station_temperature", "station_precipitation"], start_query
    )
    return station_weather_table(spark, root).read()


def _backfill(
    spark: SparkSession,
    data: str,
    root: str,
    names: Sequence[str],
    start: Callable[..., StreamingQuery],
) -> None:
    """Replay the named tables through ``start``, which takes one stream per table followed by the settings."""
    source_dirs = {name: f"{root}/inbox/{name}" for name in names}
    tables = {path: read_table(spark, data, name) for name, path in source_dirs.items()}
    min_partitions = (
        sum(df.count() for df in tables.values()) // _ROWS_PER_STATE_PARTITION
    )
    partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    settings = StreamSettings(
        state_partitions=partitions, typical_rows=tables[source_dirs[names[0]]]
    )

    def start_query() -> StreamingQuery:
        return start(
            *(
                read_table_stream(spark, path, name)
                for name, path in source_dirs.items()
            ),
            settings,
        )

    backfill_stream(tables, start_query, _DELIVERIES)
