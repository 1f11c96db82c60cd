"""Data quality and profiling jobs for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from raincheck.jobs import common
from raincheck.operators.frames import union_all
from raincheck.plans.schema import FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import build_ad_hoc_star
from raincheck.plans.weather import clean_weather
from raincheck.quality import constraints, deliveries, funnel, profiles, weather
from raincheck.session import map_concurrently
from raincheck.sources.inputs import read_inputs
from raincheck.sources.jsonl import BUSINESS_FIELDS, REVIEW_FIELDS, validate_lines
from raincheck.sources.stored import quarantine_table
from raincheck.sources.tables import read_table


def stage_counts(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count the rows left after each filter and build step, and flag empty stages."""
    staged_inputs = common.staged(spark, data, selection, reuse=True)
    return funnel.stage_counts(staged_inputs, build_ad_hoc_star(staged_inputs))


def quarantine_reviews(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Quarantine every review record excluded from the fact table, partitioned by rejection reason."""
    table = quarantine_table(
        spark, common.resolve_output_folder(spark, output), "rejected_reviews"
    )
    return table.replace(
        funnel.find_rejected_reviews(common.staged(spark, data, selection))
    ).read()


def check_not_null(spark: SparkSession, data: str) -> DataFrame:
    """Count the missing values in every source column that feeds a required warehouse column."""
    return constraints.count_missing_values(read_inputs(spark, data))


def check_unique_keys(spark: SparkSession, data: str) -> DataFrame:
    """List duplicate natural keys in each source, with the number of distinct versions per key."""
    return constraints.repeated_keys(read_inputs(spark, data))


def check_foreign_keys(spark: SparkSession, data: str) -> DataFrame:
    """List the businesses, users and dates referenced by reviews but missing from their source tables."""
    return constraints.find_dangling_references(
        read_inputs(spark, data), read_table(spark, data, "reviewers")
    )


def check_json_files(spark: SparkSession, data: str) -> DataFrame:
    """Validate each incoming JSON Lines file, accepting or rejecting it as a whole."""
    fields_by_source = {
        "review_lines": REVIEW_FIELDS,
        "business_lines": BUSINESS_FIELDS,
    }

    def validate_source(source: str) -> DataFrame:
        validated_df = validate_lines(
            read_table(spark, data, source), fields_by_source[source]
        )
        return deliveries.validate_jsonl_files(validated_df).select(
            lit(source).alias("source"), "*"
        )

    return union_all(map_concurrently(spark, fields_by_source, validate_source))


def check_business_columns(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Check each incoming business file for the state, city and categories fields required for selection."""
    validated_df = validate_lines(
        read_table(spark, data, "business_lines"), BUSINESS_FIELDS
    )
    return deliveries.profile_business_files(validated_df, selection)


def check_batch_conflicts(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Before an append, list incoming review ids that are duplicated or already in the fact table."""
    star = build_ad_hoc_star(
        common.staged(spark, data, selection), numbered=[FACT_REVIEWS]
    )
    return deliveries.find_batch_conflicts(
        common.delivered_reviews(spark, data), star.fact_reviews
    )


def audit_weather_values(spark: SparkSession, data: str) -> DataFrame:
    """List the unparseable weather values that cleaning silently converts to null."""
    return weather.find_unparseable_values(*common.read_station_series(spark, data))


def find_weather_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Find ranges of consecutive days without a reading for each station."""
    return weather.find_reading_gaps(*common.read_station_series(spark, data))


def check_weather_plausibility(
    spark: SparkSession, data: str, spike_c: float = 8.0
) -> DataFrame:
    """List the station readings that are numeric but implausible."""
    return weather.find_implausible_readings(
        common.station_weather(spark, data), spike_c
    )


def weather_series_mismatch(spark: SparkSession, data: str) -> DataFrame:
    """Measure how much the warehouse's single weather series deviates from each station's readings."""
    series_df = clean_weather(*common.read_daily_series(spark, data))
    return weather.compare_series_to_stations(
        series_df, common.station_weather(spark, data)
    )


def reconcile_business_totals(spark: SparkSession, data: str) -> DataFrame:
    """Reconcile each business's reported stars and review count with the reviews received."""
    return profiles.reconcile_business_totals(
        read_table(spark, data, "businesses"), common.read_cleaned_reviews(spark, data)
    )


def city_coverage(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count restaurants and reviews per city, to help choose a target city with enough data."""
    businesses_df = read_table(spark, data, "businesses")
    raw_reviews_df = read_table(spark, data, "reviews")
    return profiles.city_coverage(
        businesses_df,
        common.read_cleaned_reviews(spark, data),
        raw_reviews_df,
        selection,
    )


def category_counts(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """List the categories in use and whether each matches the category pattern."""
    return profiles.category_counts(read_table(spark, data, "businesses"), selection)


def review_arrival_delays(spark: SparkSession, data: str) -> DataFrame:
    """Count the reviews that would be late under each candidate grace period, to help choose one."""
    return profiles.late_arrival_stats(common.read_cleaned_reviews(spark, data))


def approx_dominant_ids(
    spark: SparkSession, data: str, share: float = 0.005
) -> DataFrame:
    """Find hot keys: businesses and users with enough reviews to skew per-review averages."""
    return profiles.find_hot_keys(read_table(spark, data, "reviews"), share)
