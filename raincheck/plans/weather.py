"""Clean temperature and precipitation data, either as a single series or per station."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    first,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from raincheck.functions.dates import date_sequence, parse_compact_date
from raincheck.functions.weather import celsius, millimetres
from raincheck.operators.dedupe import exclude_lines
from raincheck.operators.frames import union_all, with_column_computed_once

MEASURES = ("min_temp_c", "max_temp_c", "precipitation_mm")
STATION_DAY_KEY = ("station_id", "date")


def day_key_columns(series: DataFrame) -> list[str]:
    """Return the key columns of a daily series: ``station_id``, if present, and ``date``."""
    return [name for name in STATION_DAY_KEY if name in series.columns]


def parse_series_dates(series: DataFrame) -> DataFrame:
    """Parse ``date`` in a raw series and drop rows with a null key column."""
    return with_column_computed_once(series, "date", parse_compact_date("date")).dropna(
        subset=day_key_columns(series)
    )


def merge_weather_series(
    temperature: DataFrame, precipitation: DataFrame, latest: bool = False
) -> DataFrame:
    """Return one row per day in either series, in metric units, with nulls for missing readings.

    Each series is deduplicated to its first line per day, or its last with ``latest``. Unioning the series
    lets a single aggregation do both the deduplication and the full outer join, and also works on streams.
    """
    key_columns = day_key_columns(temperature)
    line_no = col("line_no")
    temperature_readings = parse_series_dates(temperature).select(
        *key_columns,
        line_no.alias("temperature_line"),
        celsius("min").alias("min_temp_c"),
        celsius("max").alias("max_temp_c"),
    )
    precipitation_readings = parse_series_dates(precipitation).select(
        *key_columns,
        line_no.alias("precipitation_line"),
        millimetres("precipitation").alias("precipitation_mm"),
    )
    agg_fn = max_by if latest else min_by
    return (
        union_all([temperature_readings, precipitation_readings])
        .groupBy(*key_columns)
        .agg(
            agg_fn("min_temp_c", "temperature_line").alias("min_temp_c"),
            agg_fn("max_temp_c", "temperature_line").alias("max_temp_c"),
            agg_fn("precipitation_mm", "precipitation_line").alias("precipitation_mm"),
        )
    )


def clean_weather(
    temperature: DataFrame, precipitation: DataFrame, latest: bool = False
) -> DataFrame:
    """Apply :func:`merge_weather_series` and fill missing precipitation, including trace amounts, with zero."""
    merged = merge_weather_series(temperature, precipitation, latest)
    return merged.withColumn("precipitation_mm", coalesce("precipitation_mm", lit(0.0)))


def find_duplicate_lines(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Return the lines to quarantine because an earlier line in the same series has the same day key."""

    def find_duplicates(series_name: str, series: DataFrame) -> DataFrame:
        parsed = parse_series_dates(series)
        first_lines = parsed.groupBy(*day_key_columns(series)).agg(
            F.min("line_no").alias("line_no")
        )
        return exclude_lines(parsed, first_lines).withColumn("series", lit(series_name))

    duplicates = union_all(
        [
            find_duplicates("temperature", temperature),
            find_duplicates("precipitation", precipitation),
        ]
    )
    return duplicates.withColumn("reason", lit("repeated_day"))


def station_date_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by date.

    Use only on cleaned data. With one row per station and day, partition size is bounded by the date
    range regardless of the number of raw lines.
    """
    return Window.partitionBy("station_id").orderBy("date")


def fill_temperature_gaps(station_weather: DataFrame) -> DataFrame:
    """Return one row per day in each station's date range, with temperatures forward-filled.

    Days before the first reading are backfilled from it. ``min_source_date`` and ``max_source_date``
    record the date on which each value was measured.
    """
    running_window = station_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = station_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_readings = {}
    for field in ("min", "max"):
        value = col(f"{field}_temp_c")
        reading = when(value.isNotNull(), struct(value.alias("value"), "date"))
        filled_readings[field] = coalesce(
            last(reading, True).over(running_window),
            first(reading, True).over(full_window),
        )
    fill_end_date = coalesce(
        date_sub(lead("date").over(station_date_window()), 1), "date"
    )
    return station_weather.withColumns(
        {**filled_readings, "until": fill_end_date}
    ).select(
        "station_id",
        explode(date_sequence("date", "until")).alias("date"),
        *(col(f"{field}.value").alias(f"{field}_temp_c") for field in filled_readings),
        *(
            col(f"{field}.date").alias(f"{field}_source_date")
            for field in filled_readings
        ),
    )
