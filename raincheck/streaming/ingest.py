"""Streaming ingestion of review files and station readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from raincheck.errors import LoadRejected
from raincheck.operators.checkpoints import store_and_count, materialize
from raincheck.operators.frames import union_all
from raincheck.plans.reviews import line_rejection_reason, filter_valid_reviews
from raincheck.plans.weather import clean_weather
from raincheck.session import run_concurrently
from raincheck.sources.jsonl import REVIEW_FIELDS, parse_lines
from raincheck.sources.lines import number_lines, with_scan_position
from raincheck.sources.stored import StoredTable, quarantine_table
from raincheck.streaming.runner import AVAILABLE_NOW, StreamSettings, batch_tag, start
from raincheck.warehouse.merges import station_weather_table

# Each batch of text files gets its own range of line numbers, which is stable across replays.
_LINES_PER_BATCH = 10**11


class ReviewLandingSink:
    """Routes each line of incoming review files to a landing table or to quarantine, exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.landed = StoredTable(spark, f"{root}/landed_reviews")
        self.quarantine = quarantine_table(spark, root, "review_lines")

    def start(
        self, lines_df: DataFrame, settings: StreamSettings = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start ingesting a stream of numbered lines, or a text stream from ``read_text_stream``."""
        return start(lines_df, self._store, self.root, settings)

    def outcomes(self) -> DataFrame:
        """Return the union of both tables, with ``outcome`` set to ``stored`` or the rejection reason."""
        landed_df = self.landed.read().withColumn("outcome", lit("stored"))
        rejected_df = self.quarantine.read().withColumnRenamed("reason", "outcome")
        return union_all([landed_df, rejected_df]).select(
            "line_no",
            "file_name",
            "outcome",
            "review_id",
            "user_id",
            "business_id",
            "rating",
            "date",
        )

    def _store(self, lines_df: DataFrame, batch_id: int) -> None:
        if "line_no" not in lines_df.columns:
            positioned_df, line_count = store_and_count(
                materialize, with_scan_position(lines_df)
            )
            if line_count > _LINES_PER_BATCH:
                raise LoadRejected(
                    f"a batch of {line_count} lines cannot be numbered; set maxBytesPerTrigger on its source"
                )
            lines_df = number_lines(positioned_df, after=batch_id * _LINES_PER_BATCH)
        parsed_df = materialize(
            parse_lines(lines_df, REVIEW_FIELDS).withColumn(
                "reason", line_rejection_reason()
            )
        )
        rejected_df = parsed_df.filter(col("reason").isNotNull()).select(
            "line_no", "file_name", "line", "reason"
        )
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.landed.append(
                filter_valid_reviews(parsed_df, "file_name"), batch_tag(batch_id)
            ),
            lambda: self.quarantine.append(rejected_df, batch_tag(batch_id)),
        )


def start_station_weather(
    temperature_df: DataFrame,
    precipitation_df: DataFrame,
    root: str,
    settings: StreamSettings = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts two streams of raw readings into the station weather table under ``root``.

    This runs the batch cleaning logic as a streaming aggregation. A stream-stream outer join would require
    a watermark, and would drop a day's temperature or precipitation reading if it arrived late.
    """
    table = station_weather_table(temperature_df.sparkSession, root)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits the streaming state, so it is required even if the write is skipped.
        table.upsert(materialize(batch_df), batch_tag(batch_id))

    return start(
        clean_weather(temperature_df, precipitation_df), write_batch, root, settings
    )
