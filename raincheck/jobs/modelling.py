"""Jobs that each run a single step of the star schema load."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from raincheck.jobs import common
from raincheck.operators.ordering import take_first_lines
from raincheck.plans import businesses, reviews, star
from raincheck.plans.schema import DIM_RESTAURANT, DIM_USER, FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.session import run_concurrently, map_concurrently
from raincheck.sources.stored import quarantine_table
from raincheck.sources.tables import read_table
from raincheck.warehouse.load import get_rejected_businesses, get_rejected_reviews


def select_businesses(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Select the restaurants and food businesses of the target city."""
    return businesses.select_businesses(
        read_table(spark, data, "businesses"), selection
    )


def select_reviews(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Filter to reviews of the selected businesses that have a valid date, truncated to the day."""
    raw_reviews = take_first_lines(
        read_table(spark, data, "reviews"), selection.review_line_limit
    )
    return reviews.select_reviews(
        raw_reviews, select_businesses(spark, data, selection)
    )


def limit_business_lines(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    lines: int = 500,
) -> DataFrame:
    """Select businesses from only the first ``lines`` rows of the export, for a trial run."""
    return select_businesses(spark, data, replace(selection, line_limit=lines))


def limit_review_chunks(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    lines: int = 60_000,
) -> DataFrame:
    """Select reviews from only the first ``lines`` rows of the export, rounded to whole chunks, for a trial run."""
    raw_reviews = take_first_lines(
        read_table(spark, data, "reviews"),
        replace(selection, line_limit=lines).review_line_limit,
    )
    return reviews.select_reviews(
        raw_reviews, select_businesses(spark, data, selection)
    )


def date_overlap(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute the date range covered by both the selected reviews and the weather data."""
    return star.compute_date_overlap(common.staged(spark, data, selection))


def build_dim_date(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the contiguous date dimension, with calendar attributes and daily weather."""
    staged = common.staged(spark, data, selection)
    return star.dim_date(star.compute_date_overlap(staged), staged.weather)


def build_dim_restaurant(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Build the restaurant dimension in source order, and quarantine null and duplicate ids."""
    selected = select_businesses(spark, data, selection)
    quarantine = quarantine_table(
        spark, common.resolve_output_folder(spark, output), "businesses"
    )
    restaurants, _ = run_concurrently(
        spark,
        lambda: star.assign_surrogate_keys(
            star.build_restaurant_rows(selected), DIM_RESTAURANT
        ),
        lambda: quarantine.replace(get_rejected_businesses(selected)),
    )
    return DIM_RESTAURANT.shape(restaurants)


def build_dim_user(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the user dimension from the distinct reviewers, with surrogate keys in order of first appearance."""
    return DIM_USER.shape(
        star.assign_surrogate_keys(
            star.build_user_rows(select_reviews(spark, data, selection)), DIM_USER
        )
    )


def build_fact_reviews(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Build the fact table with its three dimension keys, and quarantine the selected rows that were rejected."""
    staged = common.staged(spark, data, selection, reuse=True)
    dimensions = map_concurrently(
        spark,
        (DIM_RESTAURANT, DIM_USER),
        lambda table: star.build_dimension(staged, table),
    )
    facts = star.fact_reviews(staged, *dimensions)
    quarantine_table(
        spark, common.resolve_output_folder(spark, output), "reviews"
    ).replace(get_rejected_reviews(staged, facts))
    return FACT_REVIEWS.shape(facts)
