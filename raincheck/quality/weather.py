"""Data quality checks for missing and invalid weather readings."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    when,
)

from raincheck.functions.numbers import correlation, parse_number, round_tenths
from raincheck.functions.text import null_to_empty, strip
from raincheck.functions.weather import is_wet
from raincheck.operators.frames import explode_variants, union_all
from raincheck.plans.weather import (
    MEASURES,
    STATION_DAY_KEY,
    merge_weather_series,
    station_date_window,
)

# The raw source field for each cleaned measure, in the same order as MEASURES.
_FIELDS = ("min", "max", "precipitation")
# The plausible range of each measure, based on world records rounded outwards.
_PLAUSIBLE_RANGES = {
    "min_temp_c": (-90, 57),
    "max_temp_c": (-90, 57),
    "precipitation_mm": (0, 1825),
}


def find_unparseable_values(
    temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Report the raw station values that cannot be parsed as numbers, which cleaning treats as missing."""
    readings = union_all(
        series.unpivot(
            ["line_no", "station_id"],
            [name for name in _FIELDS if name in series.columns],
            "field",
            "text",
        )
        for series in (temperature, precipitation)
    )
    return (
        readings.filter(parse_number("text").isNull())
        .groupBy("field", null_to_empty(strip("text")).alias("token"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("station_id").alias("stations"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def find_reading_gaps(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return each run of missing days between two numeric readings, per station and field."""
    preceding_window = station_date_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_reading_dates = {}
    for field, measure in zip(_FIELDS, MEASURES):
        has_reading = col(measure).isNotNull()
        previous_reading_dates[field] = when(
            has_reading, F.max(when(has_reading, col("date"))).over(preceding_window)
        )
    daily_weather = merge_weather_series(temperature, precipitation).withColumns(
        previous_reading_dates
    )
    gaps = explode_variants(
        {"field": field, "gap_start": date_add(field, 1)} for field in _FIELDS
    )
    return (
        daily_weather.select("station_id", gaps, date_sub("date", 1).alias("gap_end"))
        .withColumn("days", datediff("gap_end", "gap_start") + 1)
        .filter(col("days") > 0)
    )


def compare_series_to_stations(
    weather: DataFrame, station_weather: DataFrame
) -> DataFrame:
    """Compare a cleaned series with each station. Poor agreement with nearby stations indicates the wrong location."""
    series = weather.select(
        "date", col("max_temp_c").alias("series_max_c"), is_wet().alias("series_wet")
    )
    abs_difference = F.abs(col("max_temp_c") - col("series_max_c"))
    return (
        station_weather.join(series, "date")
        .groupBy("station_id")
        .agg(
            count("*").alias("shared_days"),
            avg((is_wet() == col("series_wet")).cast("double")).alias("wet_agreement"),
            count(abs_difference).alias("temperature_days"),
            avg(abs_difference).alias("mean_abs_difference_c"),
            correlation("max_temp_c", "series_max_c").alias("correlation"),
        )
    )


def find_implausible_readings(
    station_weather: DataFrame, spike_threshold_c: float = 8.0
) -> DataFrame:
    """Return one row per cleaned station-day and detected ``issue``. Cleaning itself does not check ranges.

    A ``spike`` is a daily high more than ``spike_threshold_c`` above, or below, both adjacent days.
    A sensor is ``stuck`` if it reports the same low and high for the third consecutive day.
    """
    min_temp = col("min_temp_c")
    max_temp = col("max_temp_c")

    def get_value_at_offset(value: Column, offset_days: int) -> Column:
        is_expected_date = lead("date", offset_days).over(
            station_date_window()
        ) == date_add("date", offset_days)
        return when(
            is_expected_date, lead(value, offset_days).over(station_date_window())
        )

    deltas = [
        round_tenths(max_temp - get_value_at_offset(max_temp, offset_days))
        for offset_days in (-1, 1)
    ]
    unchanged_conditions = [
        value == get_value_at_offset(value, offset_days)
        for value in (min_temp, max_temp)
        for offset_days in (-1, -2)
    ]
    issues = {
        "out_of_range": reduce(
            or_,
            (~col(name).between(*bounds) for name, bounds in _PLAUSIBLE_RANGES.items()),
        ),
        "low_above_high": min_temp > max_temp,
        "spike": (deltas[0] * deltas[1] > 0)
        & (least(*map(F.abs, deltas)) > spike_threshold_c),
        "stuck": reduce(and_, unchanged_conditions),
    }
    flagged = station_weather.withColumns(issues).unpivot(
        [*STATION_DAY_KEY, *MEASURES], list(issues), "issue", "found"
    )
    return flagged.filter("found").select(*STATION_DAY_KEY, "issue", *MEASURES)
