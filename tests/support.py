"""Test helpers for comparing results and simulating interrupted writes."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from raincheck.jobs import sql
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.schema import TABLES
from raincheck.plans.star import Star
from raincheck.session import overridden
from raincheck.sources.filesystem import Location
from raincheck.sources.jsonl import parse_lines
from raincheck.sources.tables import INPUT_SCHEMAS

STATION_WEATHER_SCHEMA = "station_id string, date date, min_temp_c double, max_temp_c double, precipitation_mm double"


def collect_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    """Sort rows with nulls first, using floats only as tie-breakers because they may be inexact."""

    def sort_key(row):
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [
            str(round(value, 6)) if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance
        )
    return a == b


def run_reference_query(data_dir, query_name):
    """Return the DuckDB relation for a named library SQL query over the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.sql(sql.build_statement(query_name))


def assert_matches_sql(df, data_dir, query_name):
    expected = run_reference_query(data_dir, query_name)
    assert df.columns == expected.columns
    assert_same_rows(collect_rows(df), expected.fetchall())


def make_input_df(spark, table_name, rows):
    """Create a DataFrame from tuples using the named input table's schema."""
    return create_local_dataframe(spark, rows, INPUT_SCHEMAS[table_name])


def make_delivery_df(spark, lines, fields):
    """Parse JSON lines into a DataFrame as if they were read from a single file."""
    numbered_lines = [
        (line_no, "delivery.jsonl", line) for line_no, line in enumerate(lines, 1)
    ]
    return parse_lines(make_input_df(spark, "review_lines", numbered_lines), fields)


def make_star_schema(spark, **tables):
    """Build a star schema from lists of dicts keyed by table name. Omitted columns are null; omitted tables are empty."""

    def make_table_df(spec):
        return create_local_dataframe(
            spark,
            [map(row.get, spec.columns) for row in tables.get(spec.name, [])],
            spec.ddl,
        )

    return Star(*map(make_table_df, TABLES))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that captures the physical plan of every DataFrame executed inside the ``with`` block."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, overridden(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        for name in (
            "approxQuantile",
            "checkpoint",
            "collect",
            "count",
            "isEmpty",
            "toArrow",
        ):
            patch.setattr(df_class, name, capture_plan(getattr(df_class, name)))
        patch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
        yield plans


def find_plan_steps(plans, pattern):
    return [
        step for plan in plans for step in plan.splitlines() if re.search(pattern, step)
    ]


def files_under(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a write."""


@contextmanager
def interrupted_at(table_name):
    """Inject and expect a crash after a table's files are written but before the write is committed."""
    original_publish = Location.publish_text

    def publish_or_crash(location, text):
        if f"/{table_name}/" in location.path:
            raise SimulatedCrash(f"interrupted while writing {table_name}")
        original_publish(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="interrupted while writing"
    ):
        patch.setattr(Location, "publish_text", publish_or_crash)
        yield
