"""Custom temperature bands with equal-frequency or user-supplied boundaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, get, lit, sequence, size

from raincheck.errors import RaincheckError
from raincheck.functions.weather import Bands
from raincheck.plans.star import Star
from raincheck.reports import rollup_summary_aggs
from raincheck.reports.ratings import daily_ratings


def equal_frequency_boundaries(star: Star, num_bands: int) -> list[float]:
    """Return the distinct boundaries that split reviews into ``num_bands`` bands of roughly equal size.

    The cumulative sum runs over one row per distinct temperature, so the number of days bounds the window size.
    """
    if num_bands < 1:
        raise RaincheckError("there must be at least one band")
    count = col("count")
    global_window = Window.partitionBy(lit(0))
    temperature_counts = (
        _days_with_temperature(star)
        .groupBy("max_temp_c")
        .agg(F.sum("num_reviews").alias("count"))
    )
    cumulative_counts = temperature_counts.withColumns(
        {
            "through": F.sum(count).over(global_window.orderBy("max_temp_c")),
            "total": F.sum(count).over(global_window),
        }
    )
    # A temperature is a boundary if its reviews include the one at rank floor(k * total / num_bands) + 1.
    low = (col("through") - count) * num_bands
    high = col("through") * num_bands - 1
    is_boundary = exists(
        sequence(lit(1), lit(num_bands)),
        lambda k: (k * col("total")).between(low, high),
    )
    return sorted(
        row.max_temp_c for row in cumulative_counts.filter(is_boundary).collect()
    )


def rating_by_band_boundaries(star: Star, boundaries: Sequence[float]) -> DataFrame:
    """Aggregate days and ratings per band, numbered from 1. Lower bounds are inclusive; unbounded ends are null."""
    bounds = lit(list(Bands.between(boundaries).limits)).cast("array<double>")
    band = size(F.filter(bounds, lambda bound: bound <= col("max_temp_c"))) + 1
    lower, upper = (get(bounds, col("band") - offset) for offset in (2, 1))
    return (
        _days_with_temperature(star)
        .withColumn("band", band)
        .groupBy("band")
        .agg(
            lower.alias("lower_c"),
            upper.alias("upper_c"),
            F.count("*").alias("num_days"),
            *rollup_summary_aggs()
        )
        .orderBy("band")
    )


def _days_with_temperature(star: Star) -> DataFrame:
    return daily_ratings(star).filter(col("max_temp_c").isNotNull())
