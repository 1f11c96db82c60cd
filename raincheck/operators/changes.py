"""Change detection for tables with unique, non-null keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from raincheck.operators.joins import filter_by_keys


def find_changes(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the incoming rows that are new or differ in ``value_cols``, using null-safe comparison.

    Adds ``change`` (inserted or updated) and ``before``, the stored row as a struct.
    """
    return filter_changed_rows(
        with_stored_row(incoming_df, stored_df, key_cols), value_cols
    )


def with_stored_row(
    incoming_df: DataFrame, stored_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a ``before`` struct holding the stored row with the same key, or null if there is no match."""
    non_key_cols = [name for name in stored_df.columns if name not in key_cols]
    matched_df = filter_by_keys(stored_df, incoming_df.select(*key_cols))
    return incoming_df.join(
        matched_df.select(*key_cols, struct(*non_key_cols).alias("before")),
        list(key_cols),
        "left",
    )


def filter_changed_rows(joined_df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Keep rows that are new or whose ``value_cols`` differ from ``before``, and label them in ``change``."""
    is_unchanged = struct(*value_cols).eqNullSafe(
        struct(*(col("before")[name].alias(name) for name in value_cols))
    )
    change_type = when(col("before").isNull(), "inserted").when(
        ~is_unchanged, "updated"
    )
    return joined_df.withColumn("change", change_type).filter(col("change").isNotNull())


def label_changes(
    merged_df: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Label each row of a merged table with its ``change``: inserted, updated or unchanged."""
    labelled_df = merged_df.join(
        changes.select(*key_cols, "change"), list(key_cols), "left"
    )
    return labelled_df.select(
        *merged_df.columns, coalesce("change", lit("unchanged")).alias("change")
    )
