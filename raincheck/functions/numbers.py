"""Numeric parsing, rounding and aggregation."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    lit,
    nanvl,
    rint,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from raincheck.functions import ColumnOrName, as_column
from raincheck.functions.text import matches_stripped, strip

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_finite(number: ColumnOrName) -> Column:
    """Return true unless the number is null, NaN or infinite. The result is never null."""
    return as_column(number).isNotNull() & (F.abs(number) < math.inf)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace; return null if invalid.

    A plain cast is too lenient: it parses ``72F`` as 72 and accepts ``NaN``, which sorts above all other values.
    """
    number = when(matches_stripped(text, _DECIMAL), strip(text).try_cast("double"))
    # Values like 1e999 overflow to infinity. Zero times infinity is NaN, which nanvl replaces with null.
    return nanvl(number + 0 * number, lit(None))


def round_tenths(number: ColumnOrName) -> Column:
    """Round half to even at one decimal place using double arithmetic. Never returns negative zero.

    Spark's ``round`` and ``bround`` use the decimal representation and give different results for values like 107.95.
    """
    return rint(as_column(number) * 10.0) / 10.0 + 0.0


def varies(number: ColumnOrName) -> Column:
    """Check whether a group's values differ. Floating-point error makes variance unreliable for this."""
    return F.min(number) < F.max(number)


def sample_variance(number: ColumnOrName) -> Column:
    """Compute a group's sample variance: exactly 0 for constant values, null for fewer than two values."""
    return when(varies(number), var_samp(number)).when(count(number) > 1, 0.0)


def correlation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation over non-null pairs; return null if either side is constant."""
    x = when(as_column(right).isNotNull(), as_column(left))
    y = when(as_column(left).isNotNull(), as_column(right))
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
