"""Tests for gap filling and plausibility checks, using synthetic daily station readings."""

from datetime import date

from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.weather import fill_temperature_gaps
from raincheck.quality.weather import find_implausible_readings
from tests.support import STATION_WEATHER_SCHEMA, collect_rows


def make_january_weather(spark, **readings_by_station):
    """Build a cleaned weather DataFrame from each station's ``(day of the month, low, high, precipitation)`` tuples."""
    rows = [
        (station_id, date(2020, 1, day), *values)
        for station_id, readings in readings_by_station.items()
        for day, *values in readings
    ]
    return create_local_dataframe(spark, rows, STATION_WEATHER_SCHEMA)


def test_forward_fills_gaps_and_backfills_leading_nulls(spark):
    weather_df = make_january_weather(
        spark,
        a=[(1, None, 5, 0), (3, 2, None, 0), (4, 1, 7, 0)],
        b=[(2, None, None, 0)],
    )
    filled_rows = [
        (row[0], row[1].day, *row[2:4])
        for row in collect_rows(fill_temperature_gaps(weather_df))
    ]
    assert filled_rows == [
        ("a", 1, 2, 5),
        ("a", 2, 2, 5),
        ("a", 3, 2, 5),
        ("a", 4, 1, 7),
        ("b", 2, None, None),
    ]


def test_detects_each_type_of_implausible_reading(spark):
    weather_df = make_january_weather(
        spark,
        inverted=[(1, 9, 3, 0)],
        sentinel=[(1, None, None, -9999)],
        spiking=[
            (1, 0, 10.1, 0),
            (2, 0, 18.2, 0),
            (3, 0, 10.1, 0),
            (4, 0, 18.1, 0),
            (5, 0, 10.1, 0),
        ],
        stuck=[(day, 1, 2, 0) for day in (1, 2, 3, 5, 6)],
        unobserved=[(1, 0, 10, 0), (3, 0, 30, 0), (4, 0, 10, 0)],
    )
    actual = [
        (station_id, reading_date.day, issue)
        for station_id, reading_date, issue, *_ in collect_rows(
            find_implausible_readings(weather_df)
        )
    ]
    assert actual == [
        ("inverted", 1, "low_above_high"),
        ("sentinel", 1, "out_of_range"),
        ("spiking", 2, "spike"),
        ("stuck", 3, "stuck"),
    ]
