"""Detailed rating breakdowns for a single city."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    median,
    transform,
    when,
)

from raincheck.functions.numbers import parse_number
from raincheck.functions.text import split_distinct_items, normalize
from raincheck.functions.weather import day_type_label, rain_label, temp_range
from raincheck.operators.dedupe import first_per_key
from raincheck.plans.star import Star
from raincheck.plans.weather import parse_series_dates
from raincheck.reports import rating_total_aggs, rollup_summary_aggs
from raincheck.session import get_shuffle_partitions


def days_with_totals(star: Star) -> DataFrame:
    """Return every day in the date dimension with its ``num_reviews`` (0 if none) and ``rating_sum``."""
    totals = star.fact_reviews.groupBy("date_key").agg(*rating_total_aggs())
    return star.dim_date.join(totals, "date_key", "left").fillna({"num_reviews": 0})


def restaurant_categories() -> Column:
    """Return an array of a restaurant's distinct, lowercased categories."""
    return array_distinct(transform(split_distinct_items("categories"), lower))


def rating_cube(star: Star) -> DataFrame:
    """Aggregate ratings for every combination of year, day type, rain and band; ``all`` marks a subtotal.

    Spark's ``cube`` would shuffle every user 16 times for an exact distinct count. Instead, the facts are
    pre-aggregated to a few rows per user and repartitioned by user before being exploded into grouping sets.
    """
    dimensions = {
        "year": col("year").cast("string"),
        "day_type": day_type_label(),
        "rain": rain_label(),
    }
    dimensions["temp_range"] = temp_range()
    cells = (
        star.facts_with_days()
        .withColumns(dimensions)
        .groupBy(*dimensions, "user_key")
        .agg(*rating_total_aggs())
    )
    cells = cells.repartition(get_shuffle_partitions(cells.sparkSession), "user_key")
    for dimension in dimensions:
        cells = cells.withColumn(dimension, explode(array(dimension, lit("all"))))
    num_reviews, average_rating = rollup_summary_aggs()
    return (
        cells.groupBy(*dimensions, "user_key")
        .agg(
            F.sum("num_reviews").alias("num_reviews"),
            F.sum("rating_sum").alias("rating_sum"),
        )
        .groupBy(*dimensions)
        .agg(num_reviews, count("*").alias("reviewers"), average_rating)
    )


def rating_by_precipitation_status(star: Star, precipitation: DataFrame) -> DataFrame:
    """Aggregate ratings by raw precipitation status: wet, dry, trace, unreadable or no_row.

    The standard report treats the last four as dry.
    """
    readings = first_per_key(
        parse_series_dates(precipitation), ["date"]
    ).withColumnRenamed("date", "full_date")
    status = (
        when(col("line_no").isNull(), "no_row")
        .when(parse_number("precipitation").isNotNull(), rain_label())
        .when(normalize("precipitation").isin("t", "trace"), "trace")
        .otherwise("unreadable")
    )
    days = days_with_totals(star).join(readings, "full_date", "left")
    return days.groupBy(status.alias("status")).agg(
        count("*").alias("days"), *rollup_summary_aggs()
    )


def review_volume_by_weather(star: Star) -> DataFrame:
    """Summarize daily review volume by band and rain, including days with no reviews."""
    return (
        days_with_totals(star)
        .groupBy(temp_range(), "had_precipitation")
        .agg(
            count("*").alias("days"),
            F.sum("num_reviews").alias("num_reviews"),
            avg("num_reviews").alias("reviews_per_day"),
            median("num_reviews").alias("median_per_day"),
        )
    )


def category_weather_ratings(star: Star) -> DataFrame:
    """Aggregate ratings by category, band and rain. A review counts under each of its restaurant's categories.

    Facts are pre-aggregated to at most twelve rows per restaurant before the categories are joined and exploded.
    """
    totals = (
        star.facts_with_days()
        .groupBy("restaurant_key", temp_range(), "had_precipitation")
        .agg(*rating_total_aggs())
    )
    num_reviews, average_rating = rollup_summary_aggs()
    return (
        totals.join(
            star.dim_restaurant.select("restaurant_key", "categories"), "restaurant_key"
        )
        .withColumn("category", explode(restaurant_categories()))
        .groupBy("category", "temp_range", "had_precipitation")
        .agg(num_reviews, count("*").alias("restaurants"), average_rating)
    )


def monthly_rating_trend(star: Star) -> DataFrame:
    """Aggregate rain and ratings by month, with the year-over-year change in average rating."""
    prior_year_window = Window.partitionBy("month").orderBy("year").rangeBetween(-1, -1)
    return (
        days_with_totals(star)
        .groupBy("year", "month")
        .agg(
            count("*").alias("days"),
            count_if("had_precipitation").alias("wet_days"),
            F.sum("precipitation_mm").alias("precipitation_mm"),
            *rollup_summary_aggs(),
        )
        .withColumn(
            "year_change",
            col("average_rating") - F.max("average_rating").over(prior_year_window),
        )
    )
