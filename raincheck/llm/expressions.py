"""Column expressions that several operators share."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    split,
    transform,
    translate,
    when,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or in a loop."""
    return get(transform(array(value), body), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(coalesce(text, lit("")), "\n")


def strip_ascii(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(string.whitespace))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. All-ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
