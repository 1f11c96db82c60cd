"""Reports on ratings and weather. Averages are per review and unrounded."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, try_divide


def rating_summary_aggs() -> list[Column]:
    """Return the review count and average rating aggregates used by most reports."""
    return [F.count("*").alias("num_reviews"), avg("rating").alias("average_rating")]


def rating_total_aggs() -> list[Column]:
    """Return additive count and sum aggregates that can be rolled up with :func:`rollup_summary_aggs`."""
    return [F.count("*").alias("num_reviews"), F.sum("rating").alias("rating_sum")]


def rollup_summary_aggs() -> list[Column]:
    """Return the equivalent of :func:`rating_summary_aggs` for rows pre-aggregated with :func:`rating_total_aggs`."""
    count = coalesce(F.sum("num_reviews"), lit(0))
    return [
        count.alias("num_reviews"),
        try_divide(F.sum("rating_sum"), count).alias("average_rating"),
    ]


def rating_min_max_aggs() -> list[Column]:
    """Return the minimum and maximum rating aggregates."""
    return [F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating")]


def rollup_min_max_aggs() -> list[Column]:
    """Return aggregates that roll up rows pre-aggregated with :func:`rating_min_max_aggs`."""
    return [
        F.min("min_rating").alias("min_rating"),
        F.max("max_rating").alias("max_rating"),
    ]
