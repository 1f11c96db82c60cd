"""Test column expressions against plain Python equivalents."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from raincheck.functions import dates, numbers, text, weather
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.selection import Selection


def apply_to_values(spark, column_func, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in df.select(column_func("value")).collect()]


def assert_cases(spark, column_func, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_to_values(spark, column_func, cases, data_type))) == cases
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "a!~é\x00\x1f\N{ZERO WIDTH SPACE}", max_size=5),
        min_size=50,
    )
)
def test_strip_and_is_blank_match_python(spark, values):
    stripped = [value.strip(text.WHITE_SPACE) for value in values]
    assert apply_to_values(spark, text.strip, values) == stripped
    assert apply_to_values(spark, text.is_blank, values) == [
        not value for value in stripped
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "41": 41.0,
        "-3.5": -3.5,
        ".5": 0.5,
        "5.": 5.0,
        "+1E2": 100.0,
        "\xa07\t": 7.0,
    }
    invalid = [
        "T",
        "Trace",
        "M",
        "NaN",
        "inf",
        "72F",
        "0.10d",
        "1e999",
        "0x1p3",
        "1 2",
        ".",
        "",
        None,
    ]
    assert_cases(spark, numbers.parse_number, {**valid, **dict.fromkeys(invalid)})


def test_unit_conversions_match_numpy_rounding(spark):
    inches = np.arange(1001) / 100
    fahrenheit = np.arange(-4000, 12000, 5) / 100
    assert (
        apply_to_values(spark, weather.millimetres, map(str, inches))
        == np.round(inches * 25.4, 1).tolist()
    )
    assert (
        apply_to_values(spark, weather.celsius, map(str, fahrenheit))
        == np.round((fahrenheit - 32) * 5 / 9, 1).tolist()
    )


def test_rounding_does_not_produce_negative_zero(spark):
    assert math.copysign(1, apply_to_values(spark, weather.celsius, ["31.99"])[0]) == 1


def test_parses_compact_dates(spark):
    invalid = [
        "20210229",
        "2020229",
        "202002290",
        "2020-02-29",
        "00000101",
        "2020 229",
        "",
        None,
    ]
    valid = {" 20200229\n": date(2020, 2, 29), "15821010": date(1582, 10, 10)}
    assert_cases(spark, dates.parse_compact_date, {**valid, **dict.fromkeys(invalid)})


def test_parses_review_dates(spark):
    valid = ["2020-03-08", "2020-03-08 02:30:00", "2020-03-08T23:59:59"]
    invalid = [
        "2020-03-08 25:00:00",
        "2020-02-30",
        "2020-03-08 10:00",
        "2020-03-08\n",
        "2020",
        "03/08/2020",
        None,
    ]
    assert_cases(
        spark,
        dates.timestamp_to_day,
        {**dict.fromkeys(valid, date(2020, 3, 8)), **dict.fromkeys(invalid)},
    )


def test_calendar_attributes(spark):
    days = [date(2019, 12, 25) + timedelta(offset) for offset in range(400)]
    actual = apply_to_values(
        spark,
        lambda day: struct(*dates.calendar_attributes(day).values()),
        days,
        "date",
    )
    for day, attributes in zip(days, actual):
        parts = (int(f"{day:%Y%m%d}"), day.year, day.month, day.day, day.weekday())
        assert tuple(attributes) == (
            *parts,
            f"{day:%A}",
            f"{day:%B}",
            (day.month + 2) // 3,
            day.weekday() > 4,
        )


def test_date_sequence_is_null_for_reversed_range(spark):
    end = date(2020, 3, 1)
    cases = {
        date(2020, 2, 29): [date(2020, 2, 29), end],
        end: [end],
        date(2020, 3, 2): None,
        None: None,
    }
    assert_cases(
        spark, lambda start: dates.date_sequence(start, lit(end)), cases, "date"
    )


def test_band_lower_bounds_are_inclusive(spark):
    very_cold, cold, mild, warm, hot = weather.TEMPERATURE_BANDS.labels
    cases = {
        4.9: very_cold,
        5.0: cold,
        15.0: mild,
        25.0: warm,
        34.9: warm,
        35.0: hot,
        None: "Unknown Temp",
    }
    assert_cases(spark, weather.TEMPERATURE_BANDS.label, cases, "double")


def test_bands_require_ascending_bounds():
    with pytest.raises(ValueError):
        weather.Bands((2, 1), ("a", "b", "c"), "?")


def test_only_json_arrays_of_strings_are_flattened(spark):
    unchanged = [
        "a, b",
        "",
        '["a", 1]',
        '["a", null]',
        '["a",]',
        '["a"] b',
        "['a']",
        '["\\q"]',
        None,
    ]
    flattened = {'["a", "b,c"]': "a, b,c", ' [ "\\"" ] ': '"', '[""]': "", "[]": None}
    assert_cases(
        spark, text.flatten_list, {**flattened, **{value: value for value in unchanged}}
    )


def test_flattens_large_json_array(spark):
    assert apply_to_values(
        spark, text.flatten_list, ["[" + ",".join(['"a\\n"'] * 50_000) + "]"]
    ) == [", ".join(["a\n"] * 50_000)]


@pytest.mark.parametrize("limit, lines", [(None, None), (0, 2), (1, 2), (3, 4), (4, 4)])
def test_review_limit_is_rounded_up_to_whole_chunks(limit, lines):
    assert Selection(line_limit=limit, chunk_size=2).review_line_limit == lines
