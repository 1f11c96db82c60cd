"""Sorted copies of the fact table (layouts) that act as secondary indexes.

Parquet stores min/max statistics for every row group and page, so a filter on a layout's sort key
reads only the few pages containing that key. Facts appended after a layout was written have higher
surrogate keys than any row in it, and are read from their own directories in the fact table.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from raincheck.functions.dates import date_key
from raincheck.operators.joins import lookup_join, filter_by_keys
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    DIMENSIONS,
    FACT_REVIEWS,
    TableSpec,
)
from raincheck.session import map_concurrently
from raincheck.sources.stored import StoredTable
from raincheck.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def layout(warehouse: Warehouse, dimension: TableSpec) -> StoredTable:
    """Return the copy of the fact table sorted by the given dimension's key."""
    return warehouse.side_table(
        f"layouts/{dimension.primary_key}", counter=FACT_REVIEWS.primary_key
    )


def write_layouts(warehouse: Warehouse) -> None:
    """Rebuild the three layouts from the fact table, skipping any that are up to date."""
    tag = _layout_tag(warehouse, warehouse[FACT_REVIEWS])
    facts = warehouse[FACT_REVIEWS].read()

    def write_layout(dimension: TableSpec) -> None:
        # Use the fact key as a tiebreaker so that a skewed dimension key is spread across several files.
        sort_keys = (dimension.primary_key, FACT_REVIEWS.primary_key)
        layout(warehouse, dimension).replace(
            facts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys), tag
        )

    map_concurrently(warehouse.spark, DIMENSIONS, write_layout)


def ensure_layouts(warehouse: Warehouse) -> None:
    """Rebuild the layouts if any is missing or stale. Appends alone never require a rebuild."""
    if not all(
        _is_usable(warehouse, layout(warehouse, dimension)) for dimension in DIMENSIONS
    ):
        write_layouts(warehouse)


def read_reviews_between(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Read the reviews between two dates, inclusive."""
    in_range = col("date_key").between(
        date_key(lit(start_date)), date_key(lit(end_date))
    )
    return _with_natural_keys(
        warehouse, read_sorted_facts(warehouse, DIM_DATE).filter(in_range)
    )


def read_reviews_by_key(
    warehouse: Warehouse, dimension: TableSpec, natural_key: str | None
) -> DataFrame:
    """Read the reviews for one restaurant or user, looked up by business ID or user ID."""
    dim_row = (
        warehouse[dimension]
        .read()
        .filter(col(dimension.natural_key) == natural_key)
        .first()
    )
    predicate = (
        col(dimension.primary_key) == dim_row[dimension.primary_key]
        if dim_row
        else lit(False)
    )
    return _with_natural_keys(
        warehouse, read_sorted_facts(warehouse, dimension).filter(predicate)
    )


def read_sorted_facts(warehouse: Warehouse, dimension: TableSpec) -> DataFrame:
    """Read the layout plus any facts appended since, or the fact table if the layout is missing or stale."""
    layout_table = layout(warehouse, dimension)
    if _is_usable(warehouse, layout_table):
        return layout_table.read().unionByName(
            warehouse[FACT_REVIEWS].read_after(layout_table.highest())
        )
    log.warning(
        "the layout by %s is missing or stale; scanning all facts",
        dimension.primary_key,
    )
    return warehouse[FACT_REVIEWS].read()


def _is_usable(warehouse: Warehouse, layout_table: StoredTable) -> bool:
    return layout_table.holds(_layout_tag(warehouse, layout_table))


def _layout_tag(warehouse: Warehouse, watermark_table: StoredTable) -> str:
    return f"facts-{warehouse[FACT_REVIEWS].generation()}-{watermark_table.highest()}"


def _with_natural_keys(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    joined = facts.join(
        warehouse[DIM_DATE].read().select("date_key", "full_date"), "date_key"
    )
    for dimension in (DIM_RESTAURANT, DIM_USER):
        key = dimension.primary_key
        lookup = warehouse[dimension].read().select(key, dimension.natural_key)
        joined = lookup_join(
            joined,
            filter_by_keys(lookup, facts.select(key).distinct()),
            [key],
            sample_from=facts,
        )
    return joined.select("review_id", "full_date", "business_id", "user_id", "rating")
