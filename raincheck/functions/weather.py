"""Unit conversions, flags and banding for weather readings."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from raincheck.errors import RaincheckError
from raincheck.functions import ColumnOrName, as_column
from raincheck.functions.numbers import parse_number, round_tenths


@dataclass(frozen=True)
class Bands:
    """Labelled, contiguous ranges of a measure. Lower bounds are inclusive and upper bounds are exclusive."""

    limits: tuple[float, ...]
    labels: tuple[str, ...]
    unknown: str

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.limits) + 1 or list(self.limits) != sorted(
            set(self.limits)
        ):
            raise ValueError(
                "bands need ascending limits and one label more than limits"
            )

    @classmethod
    def between(cls, limits: Iterable[float]) -> "Bands":
        """Build temperature bands labelled by their Celsius limits, which must be finite and strictly increasing."""
        limits = tuple(map(float, limits))
        ranges = list(pairwise([-math.inf, *limits, math.inf]))
        if not all(low < high for low, high in ranges):
            raise RaincheckError(
                f"band limits must ascend: {', '.join(map(str, limits))}"
            )
        return cls(
            limits,
            tuple(f"{low} to {high} C" for low, high in ranges),
            TEMPERATURE_BANDS.unknown,
        )

    def label(self, measure: ColumnOrName) -> Column:
        """Return the label of the measure's band, or the ``unknown`` label for null."""
        value = as_column(measure)
        label_expr = when(value.isNull(), self.unknown)
        for upper_bound, band_label in zip(self.limits, self.labels):
            label_expr = label_expr.when(value < upper_bound, band_label)
        return label_expr.otherwise(self.labels[-1])


# Bands for the daily maximum temperature in degrees Celsius, in ascending order.
TEMPERATURE_BANDS = Bands(
    limits=(5, 15, 25, 35),
    labels=(
        "Very Cold (<5 C)",
        "Cold (5-15 C)",
        "Mild (15-25 C)",
        "Warm (25-35 C)",
        "Hot (>=35 C)",
    ),
    unknown="Unknown Temp",
)


def celsius(fahrenheit_text: ColumnOrName) -> Column:
    """Convert Fahrenheit to Celsius, rounded to one decimal place; return null for non-numeric input."""
    return round_tenths((parse_number(fahrenheit_text) - 32.0) * 5.0 / 9.0)


def millimetres(inches_text: ColumnOrName) -> Column:
    """Convert inches to millimetres, rounded to one decimal place; return null for non-numeric input."""
    return round_tenths(parse_number(inches_text) * 25.4)


def is_wet(precipitation_mm: ColumnOrName = "precipitation_mm") -> Column:
    """Check whether the already rounded precipitation is greater than zero."""
    return as_column(precipitation_mm) > 0


def temp_range(bands: Bands = TEMPERATURE_BANDS) -> Column:
    """Return the band label of ``max_temp_c`` as the ``temp_range`` report column."""
    return bands.label("max_temp_c").alias("temp_range")


def rain_label() -> Column:
    """Map ``had_precipitation`` to ``wet`` or ``dry``."""
    return when(col("had_precipitation"), "wet").otherwise("dry")


def day_type_label() -> Column:
    """Map ``is_weekend`` to ``weekend`` or ``weekday``."""
    return when(col("is_weekend"), "weekend").otherwise("weekday")
