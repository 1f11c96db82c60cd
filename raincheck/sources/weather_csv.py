"""Read and write weather CSV files. Columns are resolved by trimmed header name and read as strings."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    concat,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    min_by,
    nullif,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split_part,
    struct,
    substring,
    transform,
    url_decode,
    when,
)

from raincheck.errors import MalformedInput
from raincheck.functions.text import is_blank, strip
from raincheck.operators.checkpoints import materialize, observing
from raincheck.operators.frames import with_column_computed_once
from raincheck.operators.joins import lookup_join
from raincheck.sources.filesystem import Location
from raincheck.sources.lines import number_lines, read_lines, scan_lines

TEMPERATURE_COLUMNS = ("date", "min", "max")
PRECIPITATION_COLUMNS = ("date", "precipitation")
READING_COLUMNS = ("date", "min", "max", "precipitation")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA_PATTERN = rf"({_QUOTED_FIELD_PATTERN}|[^,]*+),"
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,\r\n]*+)'
# Matches a record and its line ending, anchored to the end of the previous match.
_NEXT_RECORD_PATTERN = rf"\G{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?:\r\n?|\n)"


def read_series(
    spark: SparkSession, path: str, columns: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read ``line_no`` and the given columns of a daily series from a CSV file or directory.

    A missing column, a line with extra fields, or a malformed quoted field raises ``MalformedInput``
    with the file name. If ``numbered`` is true, the files provide their own ``line_no`` column;
    otherwise it is assigned in file and record order. Quoted fields may contain line breaks, so each
    file is read by a single task.
    """
    files_df = scan_lines(spark, path, whole_files=True)
    file_paths = set(map(unquote, files_df.inputFiles()))
    if not file_paths:
        raise MalformedInput(f"no CSV file in {path}")
    error_message = F.min(concat("file_name", lit(" has "), "fault"))
    parsed_df = _parse_files(files_df, ["line_no", *columns] if numbered else columns)
    parsed_df, metrics = observing(
        materialize, parsed_df, complaint=error_message, files=count_if("is_header")
    )
    if metrics["complaint"]:
        raise MalformedInput(unquote(metrics["complaint"]))
    if metrics["files"] < len(file_paths):
        raise MalformedInput(
            f"{min(file_path for file_path in file_paths if not Location(spark, file_path).size())} is empty"
        )
    return (
        (parsed_df if numbered else number_lines(parsed_df))
        .filter(~F.col("is_header"))
        .select("line_no", *columns)
    )


def write_series(df: DataFrame, path: str) -> None:
    """Write CSV files that :func:`read_series` can read back with leading and trailing whitespace preserved."""
    df.write.options(header=True, **_CSV_OPTIONS).csv(path)


def _parse_files(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse whole files into one row per header or record, with the given columns and any error in ``fault``."""
    text = concat(regexp_replace("line", r"\A\uFEFF?[\r\n]*+", ""), lit("\n"))
    files_df = files_df.withColumn("line", text)
    files_df = with_column_computed_once(
        files_df, "records", regexp_extract_all("line", lit(_NEXT_RECORD_PATTERN), 0)
    )
    header = transform(
        _split_fields(_strip_line_ending(get("records", 0))), _normalize_header_name
    )
    positions = (
        array_position(header, name).cast("int").alias(name) for name in columns
    )
    is_fully_parsed = octet_length(array_join("records", "")) == octet_length("line")
    validation_cols = size(header).alias("width"), is_fully_parsed.alias("is_whole")
    files_df = with_column_computed_once(
        files_df, "layout", struct(*positions, *validation_cols)
    )

    records_df = files_df.select(
        "file_name",
        "_split",
        "layout",
        posexplode_outer("records").alias("_place", "record"),
    )
    records_df = with_column_computed_once(
        records_df, "fields", _split_fields(_strip_line_ending(F.col("record")))
    )
    layout = F.col("layout")
    is_header = F.col("_place") == 0
    value_cols = {
        name: _field_at(layout[name]).try_cast(
            "bigint" if name == "line_no" else "string"
        )
        for name in columns
    }
    missing_cols = concat_ws(", ", *(when(layout[name] == 0, name) for name in columns))
    parse_error = (
        when(~layout["is_whole"], "a quote that does not close at the end of its field")
        .when(missing_cols != "", concat(lit("no column "), missing_cols))
        .when(size("fields") > layout["width"], "a line with too many fields")
    )
    if "line_no" in value_cols:
        parse_error = parse_error.when(
            ~is_header & value_cols["line_no"].isNull(), "a line without a number"
        )
    output_cols = (
        col.alias(name)
        for name, col in {
            **value_cols,
            "is_header": is_header,
            "fault": parse_error,
        }.items()
    )
    is_empty = _strip_line_ending(F.col("record")).eqNullSafe("") & ~is_header
    return records_df.filter(~is_empty).select(
        "file_name", "_split", "_place", *output_cols
    )


def _strip_line_ending(record: Column) -> Column:
    return rtrim(record, lit("\r\n"))


@dataclass(frozen=True)
class StationDelivery:
    """Result of parsing station files: readings, files missing required columns, and lines with extra fields."""

    readings: DataFrame
    unusable_files: DataFrame
    overlong_lines: DataFrame


def read_station_files(spark: SparkSession, path: str) -> StationDelivery:
    """Read CSV files laid out as ``<path>/<station_id>/<file>``."""
    station_dir = split_part("file_name", lit("/"), lit(-2))
    station_id = url_decode(replace(station_dir, lit("+"), lit("%2B")))
    return parse_station_lines(
        read_lines(spark, path).withColumn("station_id", station_id)
    )


def parse_station_lines(lines_df: DataFrame) -> StationDelivery:
    """Parse rows of ``(line_no, file_name, station_id, line)``, one record per line.

    Spark's CSV reader applies one header to all files by position. Here each file's first line is joined
    to its remaining lines as their header, so files with different column orders are parsed in one job. A
    file is valid if its header contains ``date`` and either ``precipitation`` or both ``min`` and ``max``.
    """
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        min_by("line", "line_no").alias("header"),
    )
    positions = {
        f"{name}_place": array_position("names", name).cast("int")
        for name in READING_COLUMNS
    }
    headers_df = headers_df.withColumn(
        "names", transform(_split_fields("header"), _normalize_header_name)
    ).withColumns(positions)
    has_column = {name: F.col(f"{name}_place") > 0 for name in READING_COLUMNS}
    is_valid = has_column["date"] & (
        has_column["precipitation"] | (has_column["min"] & has_column["max"])
    )

    layouts_df = headers_df.filter(is_valid).select(
        "file_name", "header_line_no", size("names").alias("width"), *positions
    )
    records_df = lookup_join(lines_df, layouts_df, ["file_name"], sample_from=lines_df)
    records_df = records_df.filter(
        (F.col("line_no") > F.col("header_line_no")) & ~is_blank("line")
    )
    records_df = with_column_computed_once(records_df, "fields", _split_fields("line"))
    has_extra_fields = size("fields") > F.col("width")
    value_cols = [
        _field_at(F.col(f"{name}_place")).alias(name) for name in READING_COLUMNS
    ]
    lineage_cols = ["line_no", "file_name", "station_id"]
    return StationDelivery(
        readings=records_df.filter(~has_extra_fields).select(
            *lineage_cols, *value_cols
        ),
        unusable_files=headers_df.filter(~is_valid).select(
            "file_name", "header", lit("missing_column").alias("reason")
        ),
        overlong_lines=records_df.filter(has_extra_fields).select(
            *lineage_cols, "line", lit("too_many_fields").alias("reason")
        ),
    )


def _field_at(position: Column) -> Column:
    """Return the unquoted value at a 1-based position in ``fields``, or null if it is empty or missing."""
    return nullif(_unquote(get("fields", position - 1)), lit(""))


def _split_fields(line: Column | str) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA_PATTERN))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(field)


def _normalize_header_name(field: Column) -> Column:
    return strip(_unquote(strip(field)))
