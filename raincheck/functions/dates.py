"""Date parsing and calendar attributes, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    lit,
    make_date,
    month,
    overlay,
    quarter,
    sequence,
    substring,
    transform,
    unix_date,
    weekday,
    when,
    year,
)

from raincheck.functions import ColumnOrName, as_column
from raincheck.functions.text import matches_stripped, strip

_COMPACT_DATE = r"(?!0000)\d{8}"
_DATE_AND_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)


def parse_compact_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyyMMdd`` date, ignoring surrounding whitespace; return null if invalid."""
    iso_date = overlay(overlay(strip(text), lit("-"), 7, 0), lit("-"), 5, 0)
    return when(matches_stripped(text, _COMPACT_DATE), iso_date.try_cast("date"))


def timestamp_to_day(text: ColumnOrName) -> Column:
    """Parse the date from ``yyyy-MM-dd`` with an optional ``HH:mm:ss``; return null if either part is invalid."""
    return when(
        as_column(text).rlike(_DATE_AND_TIME), substring(text, 1, 10).try_cast("date")
    )


def date_key(date: ColumnOrName) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a :func:`date_key` back to a date."""
    key_col = as_column(key)
    return make_date(
        (key_col / 10000).cast("int"), (key_col / 100).cast("int") % 100, key_col % 100
    )


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date, weekday(date))


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive, or null if a bound is null or the range is reversed."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    return when(
        as_column(start) <= as_column(end), transform(epoch_days, date_from_unix_date)
    )


def calendar_attributes(date: ColumnOrName) -> dict[str, Column]:
    """Return the date dimension's calendar columns, keyed by name. Monday is day 0 of the week."""
    return {
        "date_key": date_key(date),
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "day_of_week": weekday(date),
        "day_name": date_format(date, "EEEE"),
        "month_name": date_format(date, "MMMM"),
        "quarter": quarter(date),
        "is_weekend": is_weekend(date),
    }
