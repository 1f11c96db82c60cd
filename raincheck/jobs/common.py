"""Input readers and setup helpers shared across jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from raincheck.errors import EmptyLoad
from raincheck.operators.checkpoints import new_checkpoint_path
from raincheck.plans.local_weather import build_local_weather_facts
from raincheck.plans.reviews import clean_reviews, parse_review_dates
from raincheck.plans.schema import FACT_REVIEWS
from raincheck.plans.selection import Selection
from raincheck.plans.star import StagedInputs, Star, build_ad_hoc_star, stage_inputs
from raincheck.plans.weather import clean_weather
from raincheck.sources.inputs import read_inputs
from raincheck.sources.jsonl import BUSINESS_FIELDS, REVIEW_FIELDS, parse_lines
from raincheck.sources.tables import read_table
from raincheck.warehouse.load import WarehouseLoader
from raincheck.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the given output folder, or a new path if none is given."""
    if output is None:
        output = new_checkpoint_path(spark, "output")
        log.info("storing tables under %s", output)
    return str(output)


def read_daily_series(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw temperature and precipitation tables for the warehouse's single weather series."""
    return read_table(spark, data, "daily_temperature"), read_table(
        spark, data, "daily_precipitation"
    )


def later_weather(spark: SparkSession, data: str) -> DataFrame:
    """Read and clean the incremental batch for the warehouse's single weather series."""
    return clean_weather(
        read_table(spark, data, "later_temperature"),
        read_table(spark, data, "later_precipitation"),
    )


def read_station_series(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw temperature and precipitation tables for all stations."""
    return read_table(spark, data, "station_temperature"), read_table(
        spark, data, "station_precipitation"
    )


def station_weather(spark: SparkSession, data: str) -> DataFrame:
    """Read and clean the weather data for all stations."""
    return clean_weather(*read_station_series(spark, data))


def read_cleaned_reviews(spark: SparkSession, data: str) -> DataFrame:
    """Read and clean the reviews for all cities."""
    return clean_reviews(read_table(spark, data, "reviews"))


def delivered_reviews(spark: SparkSession, data: str) -> DataFrame:
    """Read and parse the incremental review batches."""
    return parse_lines(read_table(spark, data, "review_lines"), REVIEW_FIELDS)


def delivered_businesses(spark: SparkSession, data: str) -> DataFrame:
    """Read and parse the incremental business batches."""
    return parse_lines(read_table(spark, data, "business_lines"), BUSINESS_FIELDS)


def build_local_facts(
    spark: SparkSession, data: str, weather_df: DataFrame | None = None
) -> DataFrame:
    """Join restaurant reviews from all cities to local weather, using the pre-cleaned ``weather_df`` if given."""
    businesses_df = read_table(spark, data, "businesses")
    stations_df = read_table(spark, data, "stations")
    weather_df = station_weather(spark, data) if weather_df is None else weather_df
    reviews_df = read_table(spark, data, "reviews")
    return build_local_weather_facts(
        clean_reviews(reviews_df),
        businesses_df,
        stations_df,
        weather_df,
        sample_from=parse_review_dates(reviews_df),
    )


def staged(
    spark: SparkSession, data: str, selection: Selection, reuse: bool = False
) -> StagedInputs:
    """Stage the cleaned weather and the selected businesses and reviews."""
    return stage_inputs(read_inputs(spark, data), selection, reuse)


def build_draft_star(spark: SparkSession, data: str, selection: Selection) -> Star:
    """Build an ad hoc star schema for jobs that use only dates with facts and do not expose surrogate keys."""
    return build_ad_hoc_star(staged(spark, data, selection), calendar=False)


def get_or_load_warehouse(
    spark: SparkSession, data: str, output: str | None, selection: Selection
) -> Warehouse:
    """Return the warehouse for these inputs, loading it if needed. It is empty if there is nothing to load."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output))
    try:
        WarehouseLoader(warehouse, read_inputs(spark, data), selection).run()
    except EmptyLoad as error:
        log.error("nothing was loaded: %s", error)
        warehouse.create()
    return warehouse


def denormalize_facts(star: Star, *restaurant_cols: str) -> DataFrame:
    """Join each fact to its natural keys, daily weather and any additional restaurant columns."""
    date_cols = (
        "full_date",
        "is_weekend",
        "max_temp_c",
        "min_temp_c",
        "precipitation_mm",
        "had_precipitation",
    )
    joined_df = star.joined(
        restaurant=["business_id", *restaurant_cols], user=["user_id"]
    )
    return joined_df.select(
        *FACT_REVIEWS.columns, "business_id", "user_id", *date_cols, *restaurant_cols
    )
