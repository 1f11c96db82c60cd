"""Impute missing daily high temperatures for weather stations."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hypot,
    last,
    lit,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from raincheck.functions import geo
from raincheck.functions.numbers import is_finite, round_tenths
from raincheck.functions.weather import is_wet
from raincheck.operators.checkpoints import materialize, observing
from raincheck.operators.joins import lookup_join
from raincheck.plans.weather import STATION_DAY_KEY
from raincheck.session import map_concurrently

_REGION_SIZE_KM = 150
_SEASON_DAYS = 10
# Cauchy scales: a feature or error equal to its scale halves a day's weight, which downweights faulty readings.
_FEATURE_SCALE_C = 25.0
_ERROR_SCALE_C = 5.0
_IRLS_ITERATIONS = 3
# The penalty does not scale with the sample size, so corrections shrink towards 0 when training data is scarce.
_RIDGE_PENALTY = 50.0
_FEATURE_COLUMNS = [
    "season_gap",
    "range_gap",
    "low_surprise",
    "wet_surprise",
    "nearby_low_surprise",
]
_NEARBY_HIGH_FEATURE = "nearby_high_surprise"


def estimate_missing_highs(
    station_weather: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return ``(station_id, date, estimate_c)`` for each cleaned station-day with no high, rounded to tenths.

    The baseline interpolates between the station's surrounding highs. A linear model trained on days
    with a known high corrects it using the anomalies (``*_surprise``) in the day's low, its rain and
    nearby stations, i.e. their deviations from their own interpolated values. A fallback model covers
    days when no nearby station has a high either. Both use robust ridge regression at any data size.
    """
    high = col("max_temp_c")
    days, global_means = observing(
        materialize,
        _build_station_features(station_weather),
        high=avg(high),
        range=avg(high - col("min_temp_c")),
    )
    days = materialize(
        _with_regional_features(days, stations).fillna(0.0, _FEATURE_COLUMNS)
    )
    feature_sets = [[*_FEATURE_COLUMNS, _NEARBY_HIGH_FEATURE], _FEATURE_COLUMNS]
    corrections = map_concurrently(
        days.sparkSession,
        feature_sets,
        lambda feature_cols: _fit_correction(days, feature_cols),
    )

    estimate = coalesce(
        col("first_guess") + coalesce(*corrections, lit(0.0)),
        col("min_temp_c") + lit(global_means["range"]),
        lit(global_means["high"]),
    )
    return days.filter(high.isNull()).select(
        *STATION_DAY_KEY, round_tenths(estimate).alias("estimate_c")
    )


def backtest(
    station_weather: DataFrame, stations: DataFrame, is_holdout: Column
) -> DataFrame:
    """Estimate both missing highs and those masked by ``is_holdout``, whose true values are in ``actual_c``."""
    weather = materialize(station_weather)
    masked_df = weather.withColumn("max_temp_c", when(~is_holdout, col("max_temp_c")))
    holdout_df = weather.filter(is_holdout).select(
        *STATION_DAY_KEY, col("max_temp_c").alias("actual_c")
    )
    estimates = estimate_missing_highs(masked_df, stations)
    return estimates.join(holdout_df, list(STATION_DAY_KEY), "left").select(
        *STATION_DAY_KEY, "actual_c", "estimate_c"
    )


def backtest_error(results: DataFrame) -> DataFrame:
    """Return one row with the number of held-out days in a :func:`backtest` and their mean absolute error."""
    error = F.abs(col("estimate_c") - col("actual_c"))
    return results.agg(
        count(error).alias("hidden_days"), avg(error).alias("mean_abs_error_c")
    )


def _build_station_features(station_weather: DataFrame) -> DataFrame:
    """Build features for each high from the station's other readings. Window partitions have one row per day."""
    day = col("day_number")
    station_window = Window.partitionBy("station_id")

    def interpolate(value: Column) -> Column:
        def find_nearest_reading(order: Column) -> tuple[Column, Column]:
            preceding_window = station_window.orderBy(order).rowsBetween(
                Window.unboundedPreceding, -1
            )
            reading_day = last(when(value.isNotNull(), day), True).over(
                preceding_window
            )
            return last(value, True).over(preceding_window), F.abs(day - reading_day)

        (prev_value, prev_gap), (next_value, next_gap) = find_nearest_reading(
            day.asc()
        ), find_nearest_reading(day.desc())
        return coalesce(
            (prev_value * next_gap + next_value * prev_gap) / (prev_gap + next_gap),
            prev_value,
            next_value,
        )

    def seasonal_mean(value: Column) -> Column:
        season_window = station_window.orderBy(day).rangeBetween(
            -_SEASON_DAYS, _SEASON_DAYS
        )
        row_weight = value.isNotNull().cast("int")
        return _leave_one_out_mean(
            value,
            row_weight,
            F.sum(value).over(season_window),
            count(value).over(season_window),
        )

    low = col("min_temp_c")
    high = col("max_temp_c")
    wet = is_wet().cast("double")
    baseline = col("first_guess")
    expected_values = {
        "first_guess": interpolate(high),
        "expected_low": interpolate(low),
        "expected_wet": interpolate(wet),
        "usual_high": seasonal_mean(high),
        "usual_range": seasonal_mean(high - low),
    }
    features = {
        "high_surprise": high - baseline,
        "low_surprise": low - col("expected_low"),
        "wet_surprise": wet - col("expected_wet"),
        "season_gap": col("usual_high") - baseline,
        "range_gap": low + col("usual_range") - baseline,
    }
    days = station_weather.withColumn("day_number", unix_date("date")).withColumns(
        expected_values
    )
    finite_features = (
        when(is_finite(value), value).alias(name) for name, value in features.items()
    )
    return days.select(*STATION_DAY_KEY, low, high, baseline, *finite_features)


def _with_regional_features(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the robust mean anomalies of the region's other stations, using one aggregate per region and day.

    A zero-anomaly prior with weight 0.1 dampens a faulty neighbour even when it is the only one.
    """
    station_points = stations.filter(geo.has_valid_coordinates()).withColumn(
        "point", geo.to_point()
    )
    regions = station_points.select(
        "station_id", xxhash64(geo.grid_cell("point", _REGION_SIZE_KM)).alias("region")
    )
    days = lookup_join(days, regions, ["station_id"], "left", sample_from=days)
    weights = {
        name: _sqrt_cauchy_weight(col(name) / _FEATURE_SCALE_C) ** 2
        for name in ("high_surprise", "low_surprise")
    }
    totals = days.groupBy("region", "date").agg(
        *(
            F.sum(weight * col(name)).alias(f"{name}_sum")
            for name, weight in weights.items()
        ),
        *(
            (F.sum(weight) + 0.1).alias(f"{name}_weight")
            for name, weight in weights.items()
        ),
    )
    nearby_means = (
        _leave_one_out_mean(
            col(name), weight, col(f"{name}_sum"), col(f"{name}_weight")
        ).alias(f"nearby_{name}")
        for name, weight in weights.items()
    )
    return lookup_join(
        days, totals, ["region", "date"], "left", sample_from=days
    ).select(*days.columns, *nearby_means)


def _leave_one_out_mean(
    value: Column, weight: Column, weighted_sum: Column, total_weight: Column
) -> Column:
    return try_divide(
        weighted_sum - zeroifnull(value * weight), total_weight - zeroifnull(weight)
    )


def _sqrt_cauchy_weight(*scaled_values: Column) -> Column:
    """Return the square root of the Cauchy weight of pre-scaled values, using ``hypot`` to avoid overflow."""
    return 1 / reduce(hypot, scaled_values, lit(1.0))


def _fit_correction(days: DataFrame, feature_cols: list[str]) -> Column:
    """Regress the high's anomaly on ``feature_cols``. The returned prediction is null if any feature is null.

    Each IRLS iteration runs one aggregation and collects only the normal equations to the driver.
    """
    train_df = days.dropna(subset=["high_surprise", *feature_cols])
    target = col("high_surprise")
    terms = [lit(1.0), *map(col, feature_cols)]
    prediction = lit(0.0)
    upper_indices = np.triu_indices(len(terms) + 1)
    for _ in range(_IRLS_ITERATIONS):
        sqrt_weight = _sqrt_cauchy_weight(
            (target - prediction) / _ERROR_SCALE_C,
            *(term / _FEATURE_SCALE_C for term in terms[1:]),
        )
        columns = (
            (col("root") * value).alias(f"x{index}")
            for index, value in enumerate([*terms, target])
        )
        weighted_df = train_df.withColumn("root", sqrt_weight).select(*columns)
        moments = np.zeros((len(terms) + 1,) * 2)
        sums = weighted_df.selectExpr(
            *(
                f"zeroifnull(sum(x{row} * x{column}))"
                for row, column in zip(*upper_indices)
            )
        ).first()
        moments[upper_indices] = moments.T[upper_indices] = list(sums)
        # The last digits depend on task completion order; round so that the same input gives the same model.
        coefficients = np.linalg.solve(
            moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), moments[:-1, -1]
        ).round(6)
        prediction = sum(
            term * float(coefficient) for term, coefficient in zip(terms, coefficients)
        )
    return prediction
