"""Statistical comparisons of ratings across weather conditions, accounting for sampling error and confounders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    xxhash64,
)

from raincheck.functions.dates import date_key
from raincheck.functions.numbers import sample_variance, varies
from raincheck.functions.weather import TEMPERATURE_BANDS, Bands
from raincheck.operators.checkpoints import materialize
from raincheck.operators.frames import create_local_dataframe
from raincheck.operators.joins import lookup_join
from raincheck.operators.ordering import top_per_group
from raincheck.plans.star import Star
from raincheck.plans.weather import MEASURES
from raincheck.reports import rating_total_aggs
from raincheck.reports.ratings import banded_facts

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.96


def _moment_aggs() -> list[Column]:
    """Return partial aggregates of ``rating`` that can be merged across groups to get the mean and variance."""
    return [
        F.count("*").alias("n"),
        avg("rating").alias("mean"),
        (var_pop("rating") * F.count("*")).alias("squares"),
        F.min("rating").alias("lowest"),
        F.max("rating").alias("highest"),
    ]


def _centred(col_name: str, group_cols: list[str]) -> Column:
    """Subtract a column's group mean, weighted by the review counts from :func:`_moment_aggs`."""
    window = Window.partitionBy(*group_cols)
    return col(col_name) - F.sum(col("n") * col(col_name)).over(window) / F.sum(
        "n"
    ).over(window)


def _pooled_sum_of_squares() -> Column:
    """Sum squared deviations across :func:`_moment_aggs` rows. Requires the centred mean in ``shift``."""
    sum_of_squares = F.sum(col("squares") + col("n") * col("shift") ** 2)
    return when(F.min("lowest") < F.max("highest"), sum_of_squares).otherwise(0.0)


def rating_confidence_by_band(
    star: Star, bands: Bands = TEMPERATURE_BANDS
) -> DataFrame:
    """Compute each band's mean rating, 95% confidence interval and Welch's t against all other bands pooled."""
    band_moments = (
        banded_facts(star, bands)
        .groupBy(col("temp_range").alias("band"))
        .agg(*_moment_aggs())
    )
    count = F.sum("n")
    pooled_stats = struct(
        count.alias("n"),
        (F.sum(col("n") * col("mean")) / count).alias("mean"),
        try_divide(_pooled_sum_of_squares(), count - 1).alias("variance"),
    )
    one_vs_rest = (
        band_moments.withColumn("temp_range", explode(lit(list(bands.labels))))
        .withColumn("is_own", col("band") == col("temp_range"))
        .withColumn("shift", _centred("mean", ["temp_range", "is_own"]))
        .groupBy("temp_range", "is_own")
        .agg(pooled_stats.alias("side"))
        .groupBy("temp_range")
        .agg(
            F.max(when(col("is_own"), col("side"))).alias("own"),
            F.max(when(~col("is_own"), col("side"))).alias("rest"),
        )
    )
    band, rest = col("own"), col("rest")
    band_se_squared = band["variance"] / band["n"]
    rest_se_squared = rest["variance"] / rest["n"]
    return one_vs_rest.filter(band.isNotNull()).select(
        "temp_range",
        band["n"].alias("num_reviews"),
        band["mean"].alias("average_rating"),
        sqrt(band["variance"]).alias("std_dev"),
        (band["mean"] - _Z_95 * sqrt(band_se_squared)).alias("ci_low"),
        (band["mean"] + _Z_95 * sqrt(band_se_squared)).alias("ci_high"),
        try_divide(
            band["mean"] - rest["mean"], sqrt(band_se_squared + rest_se_squared)
        ).alias("t_statistic"),
    )


def _compare_wet_and_dry(star: Star, *group_cols: str) -> DataFrame:
    wet_rating, dry_rating = (
        when(col("had_precipitation") == flag, col("rating")) for flag in (True, False)
    )
    return (
        star.facts_with_days()
        .groupBy(*group_cols)
        .agg(
            F.count(wet_rating).alias("wet_reviews"),
            F.count(dry_rating).alias("dry_reviews"),
            avg(wet_rating).alias("wet_average"),
            avg(dry_rating).alias("dry_average"),
            (avg(wet_rating) - avg(dry_rating)).alias("difference"),
        )
    )


def restaurant_rain_effect(star: Star) -> DataFrame:
    """Return each restaurant's average wet-day and dry-day ratings and their difference."""
    restaurants = star.dim_restaurant.select("restaurant_key", "business_id", "name")
    joined = restaurants.join(
        _compare_wet_and_dry(star, "restaurant_key"), "restaurant_key", "left"
    )
    return joined.fillna(0, ["wet_reviews", "dry_reviews"]).drop("restaurant_key")


def within_user_rain_effect(star: Star) -> DataFrame:
    """Return a one-row summary of wet-minus-dry ratings for users with both, weighting users equally."""
    difference = col("difference")
    return _compare_wet_and_dry(star, "user_key").agg(
        F.count(difference).alias("reviewers"),
        count_if(difference > 0).alias("higher_when_wet"),
        count_if(difference < 0).alias("lower_when_wet"),
        avg(difference).alias("mean_difference"),
        sqrt(try_divide(sample_variance(difference), F.count(difference))).alias(
            "std_error"
        ),
    )


def matched_rain_effect(star: Star) -> DataFrame:
    """Compute the yearly wet-minus-dry rating difference, stratified by restaurant, month and day type.

    Stratifying controls for rainfall seasonality and for changes in restaurant quality over time.
    Each stratum is weighted by the precision of its difference, as in a fixed-effects model.
    """
    wet_count = col("wet_reviews")
    dry_count = col("dry_reviews")
    precision = wet_count / (wet_count + dry_count) * dry_count
    return (
        _compare_wet_and_dry(star, "restaurant_key", "year", "month", "is_weekend")
        .filter(col("difference").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("strata"),
            F.sum(wet_count).alias("wet_reviews"),
            F.sum(dry_count).alias("dry_reviews"),
            (F.sum(precision * col("difference")) / F.sum(precision)).alias(
                "difference"
            ),
        )
    )


def lagged_weather_correlation(
    star: Star, weather: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Compute the Pearson correlation between ratings and each cleaned weather measure at each lag.

    Reviews on the same day share the same weather, so they are pre-aggregated to one row per day
    before the join fans them out across lags.
    """
    group_cols = ["measure", "lag_days"]
    lags = list(range(max_lag_days + 1))
    lagged_weather = (
        weather.unpivot("date", list(MEASURES), "measure", "value")
        .filter(col("value").isNotNull())
        .withColumn("lag_days", explode(lit(lags)))
        .withColumn("date_key", date_key(date_add("date", "lag_days")))
    )
    n = col("n")
    rating_dev = col("shift")
    value_dev = col("offset")
    corr = try_divide(
        F.sum(n * rating_dev * value_dev),
        sqrt(_pooled_sum_of_squares() * F.sum(n * value_dev**2)),
    )
    correlations = (
        star.fact_reviews.groupBy("date_key")
        .agg(*_moment_aggs())
        .join(lagged_weather, "date_key")
        .withColumns(
            {
                "shift": _centred("mean", group_cols),
                "offset": _centred("value", group_cols),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("num_reviews"),
            when(varies("value"), corr).alias("correlation"),
        )
    )
    grid = [(measure, lag) for measure in MEASURES for lag in lags]
    grid_df = create_local_dataframe(
        weather.sparkSession, grid, "measure string, lag_days int"
    )
    return grid_df.join(correlations, group_cols, "left").fillna({"num_reviews": 0})


def rating_against_recent_baseline(star: Star, lookback_days: int = 90) -> DataFrame:
    """Compare each rating with its restaurant's trailing average, excluding the day of the review.

    The window runs over one row per restaurant and day, so its size is bounded by the number of days
    even when reviews are heavily skewed towards one restaurant.
    """
    output_cols = [
        "review_id",
        "restaurant_key",
        "date_key",
        "rating",
        "max_temp_c",
        "had_precipitation",
    ]
    facts = materialize(
        star.facts_with_days().select(
            *output_cols, unix_date("full_date").alias("day_number")
        )
    )
    join_keys = ["restaurant_key", "day_number"]
    trailing_window = (
        Window.partitionBy("restaurant_key")
        .orderBy("day_number")
        .rangeBetween(-lookback_days, -1)
    )
    count = F.sum("num_reviews").over(trailing_window)
    baselines = (
        facts.groupBy(*join_keys)
        .agg(*rating_total_aggs())
        .select(
            *join_keys,
            coalesce(count, lit(0)).alias("baseline_reviews"),
            (F.sum("rating_sum").over(trailing_window) / count).alias(
                "baseline_rating"
            ),
        )
    )
    deviation = (col("rating") - col("baseline_rating")).alias("deviation")
    joined = lookup_join(facts, baselines, join_keys, sample_from=facts)
    return joined.select(*output_cols, "baseline_reviews", "baseline_rating", deviation)


def sample_by_band(star: Star, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` facts per band without replacement. ``weight`` is the inverse sampling fraction.

    Rows are selected by a seeded hash of the review id, so the sample does not depend on partitioning or retries.
    """
    facts = banded_facts(star).select(
        "review_id", "review_fact_key", "temp_range", "date_key", "rating"
    )
    sampled = top_per_group(
        facts, ["temp_range"], [xxhash64(lit(seed), "review_id"), "review_id"], size
    )
    weight = F.count("*") / least(F.count("*"), lit(max(size, 1)))
    band_weights = facts.groupBy("temp_range").agg(weight.alias("weight"))
    return sampled.join(broadcast(band_weights), "temp_range").select(
        *facts.columns, "weight"
    )
