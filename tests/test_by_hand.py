"""Test data quality checks and reports on small synthetic tables with hand-computed expected values."""

from datetime import date, datetime
from math import nan, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from raincheck.jobs.catalog import JOBS
from raincheck.operators.frames import create_local_dataframe
from raincheck.reports import local
from tests.support import assert_same_rows, collect_rows
from tests.tiny_city import make_business_line, make_review_line

COLD = "Cold (5-15 C)"
MILD = "Mild (15-25 C)"
UNKNOWN = "Unknown Temp"

# Reviews r1 to r6 produce six fact rows. The single daily weather series has precipitation on 2 and 4 January 2020
# (the 4th is a Saturday). Station s has precipitation on 1, 2 and 4 January, with highs of 5, 10 and 15 C,
# and no readings on the 3rd. 31 March is 90 days after 1 January.
TABLES = {
    "daily_temperature": [
        (1, "20200101", "32", "50"),
        (2, "20200102", "41", "50"),
        (3, "20200104", "50", "68"),
        (4, "20210101", "M", "M"),
        (5, " 20200101", "32", "50"),
        (6, None, "1", "2"),
    ],
    "daily_precipitation": [
        (1, "20200101", "0"),
        (2, "20200102", "1"),
        (3, "20200104", "0.5"),
        (4, "20200331", " trace "),
        (5, "20200401", "M"),
    ],
    "businesses": [
        (
            1,
            "a",
            "Ash",
            None,
            "Reno",
            "NV",
            "08950",
            39.5,
            -119.8,
            4.0,
            10,
            "Food, Pizza,pizza , Food",
        ),
        (
            2,
            "b",
            "Bay",
            None,
            " RENO",
            "NV",
            None,
            39.5,
            -119.8,
            nan,
            None,
            '["Restaurants"]',
        ),
        (3, "c", "Cog", None, "Sparks", "NV", "1", None, None, 3.0, 2, "Pizza"),
        (4, "a", "Ash again", None, "Elko", "NV", "2", None, None, 1.0, 1, "Food"),
        (5, None, "Nameless", None, "Reno", "NV", "3", None, None, 1.0, 1, "Food"),
    ],
    "reviews": [
        (1, "r1", "ann", "a", 5.0, "2020-01-01", "t", datetime(2020, 1, 1)),
        (2, "r2", "ann", "a", 3.0, "2020-01-02", "t", datetime(2020, 1, 9, 23)),
        (3, "r3", "bob", "b", 4.0, "2020-01-04", "t", datetime(2020, 1, 12)),
        (4, "r4", "bob", "a", 1.0, "2020-03-31", "t", None),
        (5, "r5", "cy", "a", 2.0, "2020-04-01", "t", None),
        (6, "r6", "cy", "b", 3.0, "2021-01-01", "t", None),
        (7, "r1", "ann", "a", 5.0, "2020-01-01", "edited", None),
        (8, "r8", None, "nowhere", nan, "2020-02-02", "t", None),
    ],
    "reviewers": [
        ("ann", None, None, None),
        ("bob", None, None, None),
        (None, None, None, None),
    ],
    "stations": [("s", None, 39.5, -119.8, None)],
    "station_temperature": [
        (1, "s", "20200101", "30", "41"),
        (2, "s", "20200102", " M", "50"),
        (3, "s", "20200104", "30", "59"),
        (4, None, "never", "M", None),
    ],
    "station_precipitation": [
        (1, "s", "20200101", "1"),
        (2, "s", "20200102", "1"),
        (3, "s", "20200104", "1"),
    ],
    "review_lines": [
        (1, "x", make_review_line("r1", "ann", "a", 4, "soon")),
        (2, "y", make_review_line("n", "dee", "a", 2, None)),
        (3, "y", " "),
        (5, "y", "{cut off"),
        (6, "y", make_review_line("n", "dee", "a", None, None)),
    ],
    "business_lines": [
        (1, "ok", make_business_line("d")),
        (2, "ok", make_business_line("e", "Tyres")),
        (3, "plain", make_business_line("f", None)),
        (4, "blank", ""),
    ],
}


@pytest.fixture(scope="module")
def data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in TABLES.items():
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_cube_counts_distinct_reviewers_per_subtotal(spark, data):
    cube_df = (
        JOBS["rating_cube"](spark, data)
        .filter("year = 'all' AND temp_range = 'all'")
        .drop("year", "temp_range")
    )
    assert collect_rows(cube_df) == [
        ("all", "all", 6, 3, 3.0),
        ("all", "dry", 4, 3, 2.75),
        ("all", "wet", 2, 2, 3.5),
        ("weekday", "all", 5, 3, 2.8),
        ("weekday", "dry", 4, 3, 2.75),
        ("weekday", "wet", 1, 1, 3.0),
        ("weekend", "all", 1, 1, 4.0),
        ("weekend", "wet", 1, 1, 4.0),
    ]


def test_lagged_correlation_requires_two_pairs_with_nonzero_variance(spark, data):
    lagged_df = (
        JOBS["lagged_weather_correlation"](spark, data)
        .filter("measure = 'min_temp_c'")
        .drop("measure")
    )
    expected = [
        (0, 3, -0.5),
        *((lag, 1, None) for lag in (1, 2, 3)),
        *((lag, 0, None) for lag in range(4, 8)),
    ]
    assert_same_rows(collect_rows(lagged_df), expected)


def test_temperature_deviation_just_beyond_margin_is_an_anomaly(spark, data):
    anomalies_df = JOBS["rating_by_temperature_anomaly"](spark, data, margin_c=4.9)
    assert collect_rows(anomalies_df) == [
        (1, "colder", 1, 5.0),
        (1, "usual", 1, 3.0),
        (1, "warmer", 1, 4.0),
    ]


def test_ranking_breaks_ties_by_review_count_then_id_and_requires_five_reviews(spark):
    ratings = {
        "few": [5.0] * 4,
        "b": [4.0] * 5,
        "B": [4.0] * 5,
        "many": [4.0] * 6,
        "best": [4.5] * 5,
    }
    rows = [
        ("NV", "reno", COLD, 10.0, business_id, rating)
        for business_id, values in ratings.items()
        for rating in values
    ]
    schema = "state string, city string, temp_range string, max_temp_c double, business_id string, rating double"
    ranking_df = local.top_restaurants_by_weather(
        create_local_dataframe(spark, rows, schema), 10, 5
    )
    assert collect_rows(ranking_df, "position", "business_id") == [
        (1, "best"),
        (2, "many"),
        (3, "B"),
        (4, "b"),
    ]
