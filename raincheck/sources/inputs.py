"""The four inputs of a warehouse load, as Parquet tables or as exported files."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.session import run_concurrently
from raincheck.sources.jsonl import BUSINESS_FIELDS, REVIEW_FIELDS, parse_export
from raincheck.sources.tables import read_table
from raincheck.sources.weather_csv import (
    PRECIPITATION_COLUMNS,
    TEMPERATURE_COLUMNS,
    read_series,
    write_series,
)


class Inputs(NamedTuple):
    """Raw input DataFrames, each with a ``line_no`` column that records source order."""

    temperature: DataFrame
    precipitation: DataFrame
    businesses: DataFrame
    reviews: DataFrame


class ParsedInputs(Inputs):
    """Inputs parsed from files, with the review digest if computed during parsing. Modified copies have no digest."""

    review_digest: str | None = None


# Source table names, in the same order as the fields of Inputs.
INPUT_TABLES = ("daily_temperature", "daily_precipitation", "businesses", "reviews")


def read_inputs(spark: SparkSession, input_dir: str) -> Inputs:
    """Read the four inputs from a directory of Parquet tables."""
    return Inputs(*(read_table(spark, input_dir, name) for name in INPUT_TABLES))


@dataclass(frozen=True)
class ExportFiles:
    """Paths to two weather CSV files and two JSON Lines exports; each may also be a directory of part files.

    ``numbered`` indicates that the records already include ``line_no``, so their order does not depend on
    how they are split across files.
    """

    temperature: str
    precipitation: str
    businesses: str
    reviews: str
    numbered: bool = False

    def read(
        self, spark: SparkSession, selection: Selection = DEFAULT_SELECTION
    ) -> Inputs:
        """Parse the files up to the selection's line limit. Raise an error naming any missing or malformed file."""
        temperature, precipitation, businesses, reviews = run_concurrently(
            spark,
            lambda: read_series(
                spark, self.temperature, TEMPERATURE_COLUMNS, self.numbered
            ),
            lambda: read_series(
                spark, self.precipitation, PRECIPITATION_COLUMNS, self.numbered
            ),
            lambda: parse_export(
                spark,
                self.businesses,
                BUSINESS_FIELDS,
                self.numbered,
                selection.line_limit,
            ),
            lambda: parse_export(
                spark,
                self.reviews,
                REVIEW_FIELDS,
                self.numbered,
                selection.review_line_limit,
            ),
        )
        inputs = ParsedInputs(temperature, precipitation, businesses.rows, reviews.rows)
        inputs.review_digest = reviews.digest
        return inputs


def write_exports(inputs: Inputs, output_dir: str) -> ExportFiles:
    """Write the inputs to a new directory as CSV and JSON Lines files that include ``line_no``."""
    files = ExportFiles(
        *(f"{output_dir}/{name}" for name in Inputs._fields), numbered=True
    )
    run_concurrently(
        inputs.reviews.sparkSession,
        lambda: write_series(inputs.temperature, files.temperature),
        lambda: write_series(inputs.precipitation, files.precipitation),
        lambda: inputs.businesses.write.json(files.businesses),
        lambda: inputs.reviews.write.json(files.reviews),
    )
    return files
