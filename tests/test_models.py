"""Tests for the models, using dense linear algebra references or accuracy on held-out rows."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, dayofmonth, lit, when

from raincheck.jobs import common, learning
from raincheck.models.low_ratings import LowRatingModel, area_under_roc
from raincheck.models.regression import fit_rating_regression
from raincheck.models.temperatures import backtest, estimate_missing_highs
from raincheck.models.weather_types import cluster_weather_types
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.weather import MEASURES
from raincheck.sources.stored import StoredTable
from raincheck.sources.tables import read_table
from tests.support import (
    STATION_WEATHER_SCHEMA,
    assert_same_rows,
    make_input_df,
    collect_rows,
    run_reference_query,
    make_star_schema,
)


@pytest.mark.parametrize(
    "rain, days, terms",
    [((0, 1, 3), 12, 5), ((0, 0.3), 12, 0), ((0,), 12, 0), ((0, 1, 3), 5, 0)],
)
def test_regression_requires_enough_reviews_and_independent_terms(
    spark, rain, days, terms
):
    precipitation = [rain[day % len(rain)] for day in range(days)]
    dim_date = [
        dict(
            date_key=day,
            max_temp_c=day**2,
            precipitation_mm=mm,
            had_precipitation=mm > 0,
            is_weekend=day % 7 < 2,
        )
        for day, mm in enumerate(precipitation)
    ]
    facts = [{"date_key": day, "rating": day % 5} for day in range(days)]
    assert (
        fit_rating_regression(
            make_star_schema(spark, dim_date=dim_date, fact_reviews=facts)
        ).count()
        == terms
    )


def assert_exact_effects(spark, data):
    facts = run_reference_query(data, "facts_with_days").df()
    factors = {"user": facts.user_id, "restaurant": facts.business_id}
    factors["weather"] = facts.had_precipitation.map({True: "wet", False: "dry"})
    one_hot = pd.concat(
        {name: pd.get_dummies(values) for name, values in factors.items()}, axis=1
    )
    design = one_hot.to_numpy(float)
    ratings = facts.rating.to_numpy(float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (ratings - ratings.mean()),
    )
    expected = [
        (*level, int(n), ratings.mean() + x)
        for level, n, x in zip(one_hot, design.sum(axis=0), effects)
    ]
    assert_same_rows(
        collect_rows(learning.fit_rating_effects(spark, data)), expected, tolerance=1e-8
    )


def test_weather_clusters_are_compact_ordered_and_deterministic(
    spark, medium_data, tmp_path
):
    clustered_df = learning.cluster_weather_types(spark, medium_data, output=tmp_path)
    days = clustered_df.toPandas()
    assert len(days) == len(
        run_reference_query(medium_data, "clean_station_weather").df().dropna()
    )
    features = days[list(MEASURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(days.weather_type).mean()
    assert (
        centroids.index.tolist() == [1, 2, 3, 4, 5]
        and centroids.max_temp_c.is_monotonic_increasing
    )
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(days)), days.weather_type - 1]
    assert (
        assigned_sq_distances == sq_distances.min(axis=1)
    ).mean() >= 0.98 and assigned_sq_distances.sum() <= 0.3 * scaled.size

    stored_centroids = collect_rows(
        StoredTable(spark, tmp_path / "weather_types").read().drop("days")
    )
    assert_same_rows(
        stored_centroids, features.groupby(days.weather_type).mean().itertuples()
    )
    rerun = cluster_weather_types(
        common.station_weather(spark, medium_data).repartition(5)
    )
    assert collect_rows(rerun.days) == collect_rows(clustered_df)


@pytest.mark.parametrize(
    "highs", [[], [3.0], [1.0, 2.0], [0.0, 0.1, 0.2, 30.0, 5000.0]]
)
def test_few_distinct_observations_each_form_a_cluster(spark, highs):
    rows = [("s", date(2020, 1, 1), 0.0, high, 0.0) for high in [*highs * 3, None]]
    clustered_df = cluster_weather_types(
        create_local_dataframe(spark, rows, STATION_WEATHER_SCHEMA)
    ).days
    assert collect_rows(
        clustered_df.select("weather_type", "max_temp_c").distinct()
    ) == list(enumerate(highs, 1))


@pytest.mark.parametrize("ratings", [[], [5.0], [1.0, 5.0, 2.0]])
def test_cold_start_scoring_with_minimal_training_data(spark, ratings):
    def make_facts_df(entity_id, values):
        day = {
            "date_key": 1,
            "precipitation_mm": 0.0,
            "had_precipitation": False,
            "is_weekend": False,
        }
        key_columns = {
            "user_id": lit(entity_id),
            "business_id": lit(entity_id),
            "full_date": lit(date(2020, 1, 1)),
        }
        rows = [
            {"date_key": 1, "review_id": str(i), "rating": value}
            for i, value in enumerate(values)
        ]
        return (
            make_star_schema(spark, dim_date=[day], fact_reviews=rows)
            .facts_with_days()
            .withColumns(key_columns)
        )

    scored_df = LowRatingModel.train(make_facts_df("known", ratings)).score(
        make_facts_df("stranger", [3.0])
    )
    assert [0 <= row.low_probability <= 1 for row in scored_df.collect()] == (
        [True] if ratings else []
    )
    assert area_under_roc(scored_df) is None


def test_estimated_highs_outperform_forward_fill(spark, medium_data, tmp_path):
    results = learning.estimate_missing_temperatures(
        spark, medium_data, output=tmp_path
    ).toPandas()
    weather = (
        run_reference_query(medium_data, "clean_station_weather")
        .df()
        .sort_values("date")
    )
    for pdf in (results, weather):
        pdf["date"] = pd.to_datetime(pdf.date)
    training_highs = weather.max_temp_c.where(weather.date.dt.day != 15)
    baseline = weather.assign(
        repeated=training_highs.groupby(weather.station_id).ffill()
    )[training_highs.isna()]
    joined = results.merge(baseline, on=["station_id", "date"], validate="1:1")
    assert (
        len(joined) == len(results) == len(baseline)
        and np.isfinite(results.estimate_c).all()
    )

    holdout = joined.dropna(subset=["max_temp_c", "repeated"])
    assert len(holdout) >= 300 and (holdout.actual_c == holdout.max_temp_c).all()
    assert (holdout.estimate_c - holdout.actual_c).abs().mean() <= 0.85 * (
        holdout.repeated - holdout.actual_c
    ).abs().mean()
    metrics = StoredTable(spark, tmp_path / "temperature_accuracy").read().first()
    assert metrics.mean_abs_error_c == pytest.approx(
        (results.estimate_c - results.actual_c).abs().mean()
    )


def test_held_out_highs_do_not_leak_into_estimates(spark, awkward_data):
    weather_df = common.station_weather(spark, awkward_data)
    stations_df = read_table(spark, awkward_data, "stations")
    is_holdout = dayofmonth("date") == 15
    perturbed_df = weather_df.withColumn(
        "max_temp_c", col("max_temp_c") + when(is_holdout, 40).otherwise(0)
    )
    assert_same_rows(
        *(
            collect_rows(backtest(df, stations_df, is_holdout).drop("actual_c"))
            for df in (weather_df, perturbed_df)
        )
    )


def test_estimates_highs_for_stations_with_sparse_data(spark):
    observed = [
        ("a", date(2020, 1, 1), 2.0, 10.0, 0.0),
        ("a", date(2020, 1, 5), 10.0, 18.0, 0.0),
    ]
    missing = [
        (station_id, date(2020, 1, 2), low, None, 0.0)
        for station_id, low in (("a", None), ("b", 1.0), ("c", None))
    ]
    stations_df = make_input_df(spark, "stations", [])

    def collect_estimates(rows):
        return [
            row[-1]
            for row in collect_rows(
                estimate_missing_highs(
                    create_local_dataframe(spark, rows, STATION_WEATHER_SCHEMA),
                    stations_df,
                )
            )
        ]

    assert collect_estimates(observed + missing) == [12.0, 9.0, 14.0]
    assert collect_estimates(missing) == [None, None, None]


def test_corrections_grow_smoothly_with_sample_size_and_are_robust_to_outlier(spark):
    def estimate_high(num_days, with_outlier=False):
        """Estimate a missing high whose true value is 19, in a series where high = low + 10."""
        lows = [
            0.0,
            9.0,
            0.0,
            *np.random.default_rng(0).integers(0, 10, num_days).astype(float),
        ][:num_days]
        highs = [
            None if day == 1 else -9999.0 if with_outlier and day == 60 else low + 10
            for day, low in enumerate(lows)
        ]
        rows = [
            ("s", date(2020, 1, 1) + timedelta(day), lows[day], highs[day], 0.0)
            for day in range(num_days)
        ]
        weather_df = create_local_dataframe(spark, rows, STATION_WEATHER_SCHEMA)
        return (
            estimate_missing_highs(weather_df, make_input_df(spark, "stations", []))
            .first()
            .estimate_c
        )

    estimate_10_samples, estimate_99_samples, estimate_101_samples = map(
        estimate_high, (11, 100, 102)
    )
    assert 12 < estimate_10_samples < estimate_99_samples == pytest.approx(19, abs=0.6)
    assert estimate_101_samples == pytest.approx(estimate_99_samples, abs=0.11)
    assert estimate_high(102, with_outlier=True) == pytest.approx(
        estimate_101_samples, abs=1.0
    )
