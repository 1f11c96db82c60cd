"""Ingestion jobs that parse incoming files and clean raw tables."""

from pyspark.sql import DataFrame, SparkSession

from raincheck.jobs import common
from raincheck.operators.checkpoints import materialize
from raincheck.plans import businesses, local_weather, reviews, weather
from raincheck.session import run_concurrently
from raincheck.sources.jsonl import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    select_malformed_lines,
    read_delivery,
)
from raincheck.sources.stored import StoredTable, quarantine_table
from raincheck.sources.tables import read_table
from raincheck.sources.weather_csv import parse_station_lines, read_station_files
from raincheck.warehouse.merges import review_table, station_weather_table


def read_review_jsonl(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Parse the incoming review lines, or the JSON Lines ``files``, and quarantine malformed records."""
    parsed = (
        read_delivery(spark, files, REVIEW_FIELDS)
        if files
        else common.delivered_reviews(spark, data)
    )
    return _quarantine_malformed(parsed, "review_lines", output)


def read_business_jsonl(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Parse the incoming business lines, or the JSON Lines ``files``, and quarantine malformed records."""
    parsed = (
        read_delivery(spark, files, BUSINESS_FIELDS)
        if files
        else common.delivered_businesses(spark, data)
    )
    return _quarantine_malformed(parsed, "business_lines", output)


def _quarantine_malformed(
    parsed: DataFrame, name: str, output: str | None
) -> DataFrame:
    spark = parsed.sparkSession
    parsed = materialize(parsed)
    quarantine_table(
        spark, common.resolve_output_folder(spark, output), f"malformed_{name}"
    ).replace(select_malformed_lines(parsed))
    return parsed.drop("line")


def read_weather_csv(
    spark: SparkSession, data: str, output: str | None = None, files: str | None = None
) -> DataFrame:
    """Parse incoming weather lines, or CSV ``files``, by header; quarantine invalid files and overlong lines."""
    root = common.resolve_output_folder(spark, output)
    if files:
        parsed = read_station_files(spark, files)
    else:
        parsed = parse_station_lines(read_table(spark, data, "weather_lines"))
    run_concurrently(
        spark,
        lambda: quarantine_table(spark, root, "weather_files").replace(
            parsed.unusable_files
        ),
        lambda: quarantine_table(spark, root, "weather_lines").replace(
            parsed.overlong_lines
        ),
    )
    return parsed.readings


def union_review_batches(spark: SparkSession, data: str) -> DataFrame:
    """Union the initial review export with all incremental batches, keeping duplicates."""
    return reviews.union_review_batches(
        read_table(spark, data, "reviews"), common.delivered_reviews(spark, data)
    )


def clean_weather(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Combine raw temperature and precipitation into a daily table in metric units, and quarantine duplicate dates."""
    series = common.read_daily_series(spark, data)
    quarantine = quarantine_table(
        spark, common.resolve_output_folder(spark, output), "weather"
    )
    quarantine.replace(weather.find_duplicate_lines(*series))
    return weather.clean_weather(*series)


def clean_station_weather(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned daily weather for every station, and quarantine duplicate station-days."""
    root = common.resolve_output_folder(spark, output)
    series = common.read_station_series(spark, data)
    table, _ = run_concurrently(
        spark,
        lambda: station_weather_table(spark, root).replace(
            weather.clean_weather(*series)
        ),
        lambda: quarantine_table(spark, root, "station_weather").replace(
            weather.find_duplicate_lines(*series)
        ),
    )
    return table.read()


def clean_reviews(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write cleaned, deduplicated reviews for all cities, and quarantine rejected rows with a reason."""
    root = common.resolve_output_folder(spark, output)
    raw = read_table(spark, data, "reviews")
    cleaned = review_table(spark, root).replace(reviews.clean_reviews(raw)).read()
    quarantine_table(spark, root, "uncleaned_reviews").replace(
        reviews.find_discarded_reviews(raw, cleaned)
    )
    return cleaned


def fill_temperature_gaps(spark: SparkSession, data: str) -> DataFrame:
    """Forward-fill the gaps in each station's temperature series."""
    return weather.fill_temperature_gaps(common.station_weather(spark, data))


def group_duplicate_listings(
    spark: SparkSession, data: str, radius_km: float = 0.1
) -> DataFrame:
    """Group business ids that match on name and location, so that duplicate listings are counted once."""
    return businesses.group_duplicate_listings(
        read_table(spark, data, "businesses"), radius_km
    )


def nearest_station(
    spark: SparkSession, data: str, radius_km: float = local_weather.MAX_STATION_KM
) -> DataFrame:
    """Match every business to its nearest weather station within the radius."""
    listings = businesses.deduplicate_businesses(read_table(spark, data, "businesses"))
    matched = local_weather.with_nearest_station(
        listings, read_table(spark, data, "stations"), radius_km
    )
    return matched.select("business_id", "station_id", "distance_km")


def build_local_weather_facts(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Write the restaurant reviews for all cities, enriched with weather from the nearest station."""
    facts = common.build_local_facts(spark, data)
    return (
        StoredTable(
            spark, f"{common.resolve_output_folder(spark, output)}/local_weather_facts"
        )
        .replace(facts)
        .read()
    )
