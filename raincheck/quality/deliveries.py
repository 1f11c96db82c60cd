"""Validate delivered files before they are merged."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    least,
    when,
)

from raincheck.errors import MalformedInput
from raincheck.functions.numbers import is_finite
from raincheck.operators.changes import with_stored_row
from raincheck.operators.checkpoints import materialize
from raincheck.operators.joins import lookup_join
from raincheck.plans.selection import DEFAULT_SELECTION, Selection

log = logging.getLogger(__name__)

_FILTERED_FIELDS = ("state", "city", "categories")


def validate_jsonl_files(parsed_lines: DataFrame) -> DataFrame:
    """Validate JSON Lines files, accepting those with at least one record and no malformed lines.

    ``first_bad_line`` is the 1-based line number within the file. It is computed by counting the lines
    up to the first malformed one, which avoids sorting a large file in a single task.
    """
    lines = materialize(
        parsed_lines.select("file_name", "line_no", "blank", "malformed")
    )
    first_malformed = (
        lines.filter("malformed")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("bad_line_no"))
    )
    return (
        lookup_join(lines, first_malformed, ["file_name"], "left", sample_from=lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            count_if("blank").alias("blank_lines"),
            count_if("malformed").alias("malformed_lines"),
            F.sum(when(col("line_no") <= col("bad_line_no"), 1)).alias(
                "first_bad_line"
            ),
            (~bool_or("malformed") & ~bool_and("blank")).alias("accepted"),
        )
    )


def profile_business_files(
    parsed_lines: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Report which filter fields each business file has and how many of its records would be selected.

    An all-null field is treated as missing. A file without state or city is rejected; a file without
    categories is filtered by location only.
    """
    file_stats = parsed_lines.groupBy("file_name").agg(
        count_if(~col("blank") & ~col("malformed")).alias("records"),
        *((count(name) > 0).alias(f"has_{name}") for name in _FILTERED_FIELDS),
        count_if(selection.in_state() & selection.in_city()).alias("in_place"),
        count_if(selection.matches()).alias("in_category"),
    )
    status = (
        when(~col("has_state") | ~col("has_city"), "refused")
        .when(~col("has_categories"), "no_category_filter")
        .otherwise("ok")
    )
    selected_count = when(col("has_categories"), col("in_category")).otherwise(
        col("in_place")
    )
    return file_stats.withColumns({"verdict": status, "selected": selected_count}).drop(
        "in_place", "in_category"
    )


def selection_for_export(businesses: DataFrame, selection: Selection) -> Selection:
    """Apply the :func:`profile_business_files` rules to a full export and return the selection to load it with."""
    non_null_counts = businesses.agg(
        *(count(name).alias(name) for name in _FILTERED_FIELDS)
    ).first()
    for name in ("state", "city"):
        if not non_null_counts[name]:
            raise MalformedInput(f"the business export has no field {name}")
    if not non_null_counts["categories"]:
        log.warning(
            "the business export has no categories; selecting by state and city alone"
        )
        return replace(selection, category_pattern=None)
    return selection


def find_batch_conflicts(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """Return review ids duplicated in a parsed batch or already in the fact table, and whether their ratings differ."""
    finite_stars = when(is_finite("stars"), col("stars"))
    batch_stats = (
        batch.filter(col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            count("*").alias("batch_rows"),
            F.min("line_no").alias("first_line_no"),
            F.min(finite_stars).alias("lowest"),
            F.max(finite_stars).alias("highest"),
        )
    )
    joined = with_stored_row(
        materialize(batch_stats),
        facts.select("review_id", "review_fact_key", "rating"),
        ["review_id"],
    )
    rating_differs = least("lowest", "before.rating") < greatest(
        "highest", "before.rating"
    )
    return joined.filter((col("batch_rows") > 1) | col("before").isNotNull()).select(
        "review_id",
        "batch_rows",
        "first_line_no",
        col("before.review_fact_key").alias("stored_fact_key"),
        rating_differs.eqNullSafe(True).alias("rating_differs"),
    )
