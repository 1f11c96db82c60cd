"""Test that sketches, samples and bootstrap estimates match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from raincheck.jobs import checking, reporting
from raincheck.operators.bootstrap import bootstrap_means
from raincheck.operators.frames import create_local_dataframe
from raincheck.quality.profiles import find_hot_keys
from tests.support import collect_rows, run_reference_query


@pytest.fixture(params=["awkward_data", "medium_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_approx_dominant_ids_match_exact_counts(spark, data):
    reviews_pdf = pd.read_parquet(f"{data}/reviews.parquet")
    expected = []
    for entity in ("business", "user"):
        counts = reviews_pdf[f"{entity}_id"].value_counts()
        expected += [
            (entity, key, counts.sum(), count)
            for key, count in counts.items()
            if 200 * count >= counts.sum()
        ]
    assert collect_rows(checking.approx_dominant_ids(spark, data)) == sorted(expected)


def test_finds_hot_key_at_exact_threshold_among_unique_keys(spark):
    reviews_df = spark.range(100_000).selectExpr(
        "if(id % 200 = 0, 'hot', id || '') business_id", "string(null) user_id"
    )
    assert collect_rows(find_hot_keys(reviews_df)) == [
        ("business", "hot", 100_000, 500)
    ]


def test_approx_weather_quantiles_are_within_rank_error(spark, data):
    weather_pdf = run_reference_query(data, "clean_station_weather").df()
    weather_pdf["precipitation_mm"] = weather_pdf.precipitation_mm.where(
        weather_pdf.precipitation_mm > 0
    )
    weather_pdf["month"] = pd.to_datetime(weather_pdf.date).dt.month
    unpivoted_pdf = weather_pdf.melt("month", ["max_temp_c", "precipitation_mm"])
    groups = unpivoted_pdf.dropna().groupby(["variable", "month"]).value
    actual = collect_rows(reporting.approx_weather_quantiles(spark, data))
    assert len(actual) == 5 * groups.ngroups
    for measure, month, percentile, num_readings, estimate in actual:
        group = groups.get_group((measure, month))
        assert num_readings == len(group) and (group == estimate).any()
        assert (
            100 * (group < estimate).mean() <= percentile + 1
            and 100 * (group <= estimate).mean() >= percentile - 1
        )


def test_bootstrap_draws_across_blocks_sum_to_stratum_size(spark):
    # Unit totals are powers of 12, so each base-12 digit of a resample's total is one unit's draw count.
    size, resamples = 11, 3000
    rows = [(0, unit, 12.0**unit, 1) for unit in range(size)]
    units_df = create_local_dataframe(
        spark, rows, "s int, u int, total double, weight int"
    )
    means = collect_rows(
        bootstrap_means(units_df, ["s"], ["u"], resamples, seed=1, block_size=3)
    )
    draw_counts = np.array(
        [
            [round(mean * size) // 12**unit % 12 for unit in range(size)]
            for *_, mean in means
        ]
    )
    assert draw_counts.sum(axis=1).tolist() == [size] * resamples
    assert draw_counts.mean(axis=0) == pytest.approx(np.ones(size), abs=0.08)
    assert np.cov(draw_counts.T) == pytest.approx(np.eye(size) - 1 / size, abs=0.12)
    assert (
        collect_rows(
            bootstrap_means(
                units_df.repartition(3), ["s"], ["u"], resamples, seed=1, block_size=3
            )
        )
        == means
    )
