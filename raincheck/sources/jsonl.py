"""Strict JSON Lines parsing with schema validation.

Spark's JSON reader is too permissive for a load: it unpacks top-level arrays and ignores anything after
the first value, silently dropping a second record on the same line. Here each line must be exactly one object.

Declared fields must be absent, null or of the expected JSON type. An *export* fails if any line is
malformed, and nearly all of its lines are parsed only once. A *delivery* flags malformed lines individually.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from raincheck.errors import MalformedInput
from raincheck.functions.text import flatten_list, is_blank, is_string_array
from raincheck.operators.checkpoints import observing, snapshot
from raincheck.operators.frames import digest, with_column_computed_once
from raincheck.sources.lines import (
    number_lines,
    read_lines,
    scan_first_lines,
    scan_lines,
    with_scan_position,
)

# Matches a JSON object, array, boolean or number that Spark has coerced to a string.
_NON_STRING_JSON_PATTERN = r'\A(?:[\[{]|(?:true|false|"?[-+]?(?:NaN|Infinity|INF)"?|-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)\z)'


@dataclass(frozen=True)
class FieldType:
    """A field's Spark SQL type and a predicate that validates a non-null value given its variant type name."""

    sql_type: str
    accepts: Callable[[Column, Column], Column]


TEXT = FieldType("string", lambda dtype, value: dtype == "STRING")
TEXT_OR_LIST = FieldType(
    "string", lambda dtype, value: (dtype == "STRING") | is_string_array(value)
)
INTEGER = FieldType("bigint", lambda dtype, value: dtype == "BIGINT")
NUMBER = FieldType(
    "double",
    lambda dtype, value: dtype.isin("BIGINT", "DOUBLE") | dtype.startswith("DECIMAL"),
)

Fields = Mapping[str, FieldType]

REVIEW_FIELDS = {
    "review_id": TEXT,
    "user_id": TEXT,
    "business_id": TEXT,
    "stars": NUMBER,
    "date": TEXT,
}
BUSINESS_FIELDS = {
    "business_id": TEXT,
    "name": TEXT,
    "categories": TEXT_OR_LIST,
    "city": TEXT,
    "state": TEXT,
    "postal_code": TEXT,
    "latitude": NUMBER,
    "longitude": NUMBER,
    "stars": NUMBER,
    "review_count": INTEGER,
}


class ParsedExport(NamedTuple):
    """The rows of an export, and their digest if it was computed during parsing."""

    rows: DataFrame
    digest: str | None


def read_export(
    spark: SparkSession, path: str, fields: Fields, numbered: bool = False
) -> DataFrame:
    """Read only ``line_no`` and the declared fields from a file or directory.

    A malformed line raises an error naming its file. Unlike deliveries, exports accept NaN and infinity
    as numbers, so tables containing them can round-trip.

    If ``numbered`` is set, every record must include a unique ``line_no``; otherwise it is derived from
    the record's position in the files.
    """
    return parse_export(spark, path, fields, numbered).rows


def parse_export(
    spark: SparkSession,
    path: str,
    fields: Fields,
    numbered: bool,
    limit: int | None = None,
) -> ParsedExport:
    """Parse an export as in :func:`read_export`. For trial runs, stop after ``limit`` lines unless ``numbered``."""
    if numbered:
        lines = scan_lines(spark, path).filter(~is_blank("line"))
    else:
        # Keep blank lines until after numbering, or line numbers would depend on input split boundaries.
        lines = (
            with_scan_position(scan_lines(spark, path))
            if limit is None
            else scan_first_lines(spark, path, limit)
        )
    meta_cols = [name for name in lines.columns if name != "line"]
    schema = _build_schema_ddl({"line_no": INTEGER, **fields} if numbered else fields)
    parsed = _with_parsed_record(lines, schema, non_finite=True)
    is_invalid = col(
        "_record.line_no" if numbered else "_record"
    ).isNull() | _has_mistyped_text(fields)
    blank = col("_record").isNull() & is_blank("line")
    records = parsed.select(
        *meta_cols, "_record.*", is_invalid.alias("faulty"), blank.alias("blank")
    ).drop("_seal")

    bad_file = when(col("faulty") & ~col("blank"), col("file_name"))
    columns = ["line_no", *fields]
    extra_aggs = {"digest": digest(columns)} if numbered else {}
    records, metrics = observing(
        snapshot,
        records,
        bad_lines=count(bad_file),
        bad_file=F.min(bad_file),
        **extra_aggs,
    )
    if metrics["bad_lines"]:
        raise MalformedInput(
            f"malformed JSON Lines in {metrics['bad_file']} ({metrics['bad_lines']} bad lines under {path})"
        )
    records = records if numbered else number_lines(records).filter(~col("blank"))
    return ParsedExport(records.select(*columns), metrics.get("digest"))


def _has_mistyped_text(fields: Fields) -> Column:
    """Check whether any string field of ``_record`` has an invalid JSON type.

    Spark coerces any JSON value to a string, so a line is reparsed only if a value looks like non-string JSON.
    """
    has_type_mismatch = lit(False)
    for name, field_type in fields.items():
        if field_type.sql_type == "string":
            value = col(f"_record.`{name}`")
            variant = from_json("line", f"`{name}` variant")[name]
            is_accepted = field_type.accepts(
                schema_of_variant(variant), value
            ).eqNullSafe(True)
            has_type_mismatch |= when(
                value.rlike(_NON_STRING_JSON_PATTERN), ~is_accepted
            ).otherwise(False)
    return has_type_mismatch


def read_delivery(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Parse a file or directory line by line, flagging malformed lines rather than failing."""
    return parse_lines(read_lines(spark, path), fields)


def parse_lines(lines: DataFrame, fields: Fields) -> DataFrame:
    """Return the non-blank lines with a ``malformed`` flag and the declared fields."""
    return validate_lines(lines, fields).filter(~col("blank")).drop("blank")


def validate_lines(lines: DataFrame, fields: Fields) -> DataFrame:
    """Parse the ``line`` column, adding ``blank`` and ``malformed`` flags and the declared fields.

    A line is malformed unless it is blank, or exactly one standard JSON object whose declared fields
    are absent, null or of the expected type. All fields of a malformed line are null.
    """
    # Variants preserve each field's JSON type. The values are parsed separately because variant
    # strings are decoded with the JVM's default charset.
    parsed = _with_parsed_record(
        lines, ", ".join(f"`{name}` variant" for name in fields), non_finite=False
    )
    parsed = with_column_computed_once(
        parsed, "_values", from_json("line", _build_schema_ddl(fields))
    )

    valid = col("_sound")
    matches_schema = col("_record").isNotNull()
    values = []
    for name, field_type in fields.items():
        variant = col(f"_record.`{name}`")
        value = col(f"_values.`{name}`")
        dtype = schema_of_variant(variant)
        matches_schema &= (
            variant.isNull()
            | is_variant_null(variant)
            | field_type.accepts(dtype, value)
        )
        if field_type is TEXT_OR_LIST:
            value = when(dtype == "STRING", value).otherwise(flatten_list(value))
        values.append(when(valid, value).alias(name))
    blank = is_blank("line")
    validated = with_column_computed_once(parsed, "_sound", matches_schema)
    return validated.select(
        *lines.columns,
        (~valid & blank).alias("blank"),
        (~valid & ~blank).alias("malformed"),
        *values,
    )


def select_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Select malformed lines with their file name and raw text for quarantine."""
    return parsed.filter("malformed").select(
        "line_no", "file_name", "line", lit("malformed").alias("reason")
    )


def _build_schema_ddl(fields: Fields) -> str:
    return ", ".join(
        f"`{name}` {field_type.sql_type}" for name, field_type in fields.items()
    )


def _with_parsed_record(lines: DataFrame, schema: str, non_finite: bool) -> DataFrame:
    """Parse each line into a ``_record`` struct, which is null unless the line is one object matching the schema.

    The line is wrapped in a JSON array, followed by a sentinel containing the line's hash. The sentinel is
    parsed as the second and last element only if the line is exactly one JSON value.
    """
    sentinel = xxhash64("line").cast("string")
    document = concat(
        lit('{"items":['), "line", lit(',{"_seal":"'), sentinel, lit('"}]}')
    )
    options = {
        "allowSingleQuotes": False,
        "allowNonNumericNumbers": non_finite,
        "columnNameOfCorruptRecord": "corrupt",
    }
    parsed = from_json(
        document,
        f"items array<struct<{schema}, _seal string>>, corrupt string",
        options,
    )
    items = col("_parsed.items")
    is_valid = (
        col("_parsed.corrupt").isNull()
        & (size(items) == 2)
        & (get(items, 1)["_seal"] == sentinel)
    )
    record = explode_outer(when(is_valid, F.slice(items, 1, 1)))
    return (
        lines.withColumn("_parsed", parsed)
        .withColumn("_record", record)
        .drop("_parsed")
    )
