"""Reports updated incrementally from a stream of reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from raincheck.functions.dates import is_weekend, week_start
from raincheck.functions.weather import temp_range
from raincheck.operators.checkpoints import snapshot
from raincheck.plans.reviews import filter_valid_reviews
from raincheck.plans.star import StagedInputs, join_daily_weather
from raincheck.reports import (
    rollup_min_max_aggs,
    rating_min_max_aggs,
    rating_total_aggs,
    rollup_summary_aggs,
)
from raincheck.session import run_concurrently
from raincheck.sources.stored import StoredTable
from raincheck.streaming.reviews import (
    RunningSummary,
    select_stream_fact_candidates,
    deduplicate_review_stream,
    materialize_upserts,
    with_period,
)
from raincheck.streaming.runner import AVAILABLE_NOW, StreamSettings, batch_tag, start


class LiveWeatherReport:
    """Ratings aggregated by weekend, precipitation and temperature band. The standard reports are rollups of this."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self._group = ["is_weekend", "had_precipitation", "temp_range"]
        aggs = [*rating_total_aggs(), *rating_min_max_aggs()]
        self._summary = RunningSummary(
            spark, f"{root}/weather_report", self._group, aggs
        )

    def start(
        self,
        reviews_df: DataFrame,
        staged: StagedInputs,
        settings: StreamSettings = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start aggregating a stream of raw reviews, joined to the businesses and weather in ``staged``."""
        candidates_df = select_stream_fact_candidates(
            reviews_df,
            staged.businesses.select("business_id").distinct(),
            staged.in_range(),
            settings,
        )
        dated_df = with_period(candidates_df).withColumns(
            {"full_date": col("date"), "is_weekend": is_weekend("date")}
        )
        enriched_df = join_daily_weather(dated_df, snapshot(staged.weather)).select(
            "*", temp_range()
        )
        deduplicated_df = deduplicate_review_stream(
            enriched_df.select("review_id", "line_no", "rating", "period", *self._group)
        )
        return start(deduplicated_df, self._store, self.root, settings)

    def report(self) -> DataFrame:
        """Return one row per combination of weekend, precipitation and temperature band that has reviews."""
        totals_df = self._summary.table.read().filter(col("num_reviews") > 0)
        return totals_df.groupBy(*self._group).agg(
            *rollup_summary_aggs(), *rollup_min_max_aggs()
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._summary.add(*materialize_upserts(batch_df), batch_tag(batch_id))


class WeeklyRatings:
    """Ratings per business and week, with late-arriving reviews counted separately.

    Lateness is computed per row, as the days between its date and its ``received_at``. A watermark would
    make it depend on the contents of earlier batches.
    """

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 7):
        self.root = root
        self.grace_days = grace_days
        self._group = ["business_id", "week_start"]
        on_time_rating = when(~col("late"), col("rating"))
        aggs = [
            count(on_time_rating).alias("num_reviews"),
            F.sum(on_time_rating).alias("rating_sum"),
            count_if("late").alias("late_reviews"),
        ]
        self._summary = RunningSummary(
            spark, f"{root}/weekly_ratings", self._group, aggs
        )
        self._late = StoredTable(spark, f"{root}/late_reviews", key=["review_id"])

    def start(
        self, reviews_df: DataFrame, settings: StreamSettings = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start aggregating a stream of raw reviews."""
        is_late = (
            datediff(col("received_at").cast("date"), "date") > self.grace_days
        ).eqNullSafe(True)
        valid_df = (
            filter_valid_reviews(reviews_df, "received_at")
            .withColumn("late", is_late)
            .drop("user_id")
        )
        deduplicated_df = deduplicate_review_stream(with_period(valid_df)).withColumn(
            "week_start", week_start("date")
        )
        return start(deduplicated_df, self._store, self.root, settings)

    def summary(self) -> DataFrame:
        """Return one row per business and week that has reviews. The average excludes late reviews."""
        totals_df = self._summary.table.read().filter(
            col("num_reviews") + col("late_reviews") > 0
        )
        average_rating = try_divide("rating_sum", "num_reviews").alias("average_rating")
        return totals_df.select(
            *self._group, "num_reviews", average_rating, "late_reviews"
        )

    def late_reviews(self) -> DataFrame:
        """Return the reviews that arrived after the grace period."""
        return self._late.read().filter("late").drop("late")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        (upserts_df, has_updates), tag = materialize_upserts(batch_df), batch_tag(
            batch_id
        )
        # Write updates even when they are on time, since the superseded record may have been late.
        late_upserts_df = upserts_df.filter(col("late") | col("replaces")).drop(
            "replaces", "period", "periods"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._summary.add(upserts_df, has_updates, tag),
            lambda: self._late.upsert(late_upserts_df, tag),
        )
