"""Deduplicate rows by key, using source order to pick the row to keep.

Uses an aggregation rather than a window function: each task partially aggregates its duplicates
before the shuffle, and columns that are unused downstream are pruned from the aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Return the row with the lowest ``order_col`` per key. ``order_col`` must be unique within a key."""
    return _select_per_key(df, key_cols, order_col, "min_by")


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str = "line_no"
) -> DataFrame:
    """Return the row with the highest ``order_col`` per key. ``order_col`` must be unique within a key."""
    return _select_per_key(df, key_cols, order_col, "max_by")


def exclude_lines(df: DataFrame, exclude_df: DataFrame) -> DataFrame:
    """Return rows whose ``line_no`` is not in ``exclude_df``. The join key is unique, so there is no skew."""
    return df.join(exclude_df.select("line_no"), "line_no", "left_anti")


def _select_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, agg_func: str
) -> DataFrame:
    agg_exprs = [
        expr(f"{agg_func}(`{name}`, `{order_col}`) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    return df.groupBy(*key_cols).agg(*agg_exprs).select(*df.columns)
