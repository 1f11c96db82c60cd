"""Filter, validate and deduplicate reviews."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_date, when

from raincheck.functions.dates import timestamp_to_day
from raincheck.functions.numbers import is_finite
from raincheck.operators.checkpoints import observing, snapshot
from raincheck.operators.dedupe import first_per_key, exclude_lines
from raincheck.operators.frames import (
    create_local_dataframe,
    union_all,
    with_column_computed_once,
)
from raincheck.operators.joins import lookup_join

REVIEW_COLUMNS = ("line_no", "review_id", "user_id", "business_id", "stars", "date")


def is_complete() -> Column:
    """Check that the review, user and business ids are non-null and ``stars`` is finite."""
    has_ids = (
        col("review_id").isNotNull()
        & col("user_id").isNotNull()
        & col("business_id").isNotNull()
    )
    return has_ids & is_finite("stars")


def rejection_reason() -> Column:
    """Return a raw review's rejection reason (``missing_value`` or ``bad_date``), or null if it is valid."""
    return when(~is_complete(), "missing_value").when(
        timestamp_to_day("date").isNull(), "bad_date"
    )


def line_rejection_reason() -> Column:
    """Return ``malformed`` for a line that failed to parse, otherwise its :func:`rejection_reason`."""
    return when(col("malformed"), "malformed").otherwise(rejection_reason())


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Truncate ``date`` to the day and drop reviews without a valid date."""
    return with_column_computed_once(reviews, "date", timestamp_to_day("date")).filter(
        col("date").isNotNull()
    )


def select_reviews(
    reviews: DataFrame, businesses: DataFrame, *business_cols: str
) -> DataFrame:
    """Return the given businesses' reviews that have a valid date, truncated to the day. Duplicates are kept.

    ``business_cols`` are joined onto each review and must have a single value per ``business_id``.
    """
    business_lookup = businesses.select("business_id", *business_cols).distinct()
    selected = lookup_join(
        reviews,
        business_lookup,
        ["business_id"],
        "inner" if business_cols else "left_semi",
        sample_from=reviews,
    )
    return parse_review_dates(selected.select(*REVIEW_COLUMNS, *business_cols))


def snapshot_selected_reviews(
    selected: DataFrame, **aggregates: Column
) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
    """Snapshot the reviews, computing a DataFrame of their min and max ``date`` and any aggregates in the same pass."""
    date_bounds = {
        "first_day": unix_date(F.min("date")),
        "last_day": unix_date(F.max("date")),
    }
    snapshot_df, metrics = observing(snapshot, selected, **date_bounds, **aggregates)
    date_range = create_local_dataframe(
        selected.sparkSession, [[metrics[bound]] for bound in date_bounds], "date date"
    )
    return snapshot_df, date_range, {name: metrics[name] for name in aggregates}


def filter_valid_reviews(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return complete reviews with a valid, parsed date and ``stars`` renamed to ``rating``. Duplicates are kept."""
    complete = reviews.filter(is_complete()).withColumnRenamed("stars", "rating")
    return parse_review_dates(
        complete.select(
            "review_id",
            "line_no",
            "user_id",
            "business_id",
            "rating",
            "date",
            *extra_cols
        )
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, keeping the first valid row for each ``review_id``."""
    return first_per_key(filter_valid_reviews(reviews, "received_at"), ["review_id"])


def find_discarded_reviews(reviews: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the raw rows that are not in ``cleaned``, each with its rejection ``reason``."""
    discarded = exclude_lines(reviews.select(*REVIEW_COLUMNS), cleaned)
    return discarded.withColumn(
        "reason", coalesce(rejection_reason(), lit("repeated_id"))
    )


def union_review_batches(reviews: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Union the initial export with the well-formed rows of incremental batches, without deduplicating."""
    initial = reviews.withColumn("source", lit("reviews"))
    incremental = review_lines.filter(~col("malformed")).withColumn(
        "source", lit("review_lines")
    )
    return union_all([initial, incremental]).select(
        "source", "line_no", "file_name", *REVIEW_COLUMNS[1:], "received_at"
    )
