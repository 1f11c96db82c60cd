"""Filter businesses and detect duplicate listings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from raincheck.functions.geo import has_valid_coordinates
from raincheck.functions.text import normalize, null_to_empty
from raincheck.operators.checkpoints import materialize
from raincheck.operators.dedupe import first_per_key
from raincheck.operators.ordering import take_first_lines
from raincheck.operators.proximity import cluster_by_proximity
from raincheck.plans.selection import DEFAULT_SELECTION, Selection


def select_businesses(
    businesses: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Filter to the target state, city and category, leaving rows unchanged and keeping duplicates."""
    return take_first_lines(businesses, selection.line_limit).filter(
        selection.matches()
    )


def deduplicate_businesses(businesses: DataFrame) -> DataFrame:
    """Return the first row in source order for each non-null ``business_id``."""
    return first_per_key(
        businesses.filter(col("business_id").isNotNull()), ["business_id"]
    )


def city_key_columns() -> list[Column]:
    """Return non-null keys for grouping businesses by city: the raw ``state`` and the normalised ``city``."""
    return [
        null_to_empty("state").alias("state"),
        null_to_empty(normalize("city")).alias("city"),
    ]


def group_duplicate_listings(
    businesses: DataFrame, radius_km: float = 0.1
) -> DataFrame:
    """Group listings that share a normalised name and are connected by hops of at most ``radius_km``.

    Returns ``(business_id, group_id, group_size)`` for every business. ``group_id`` is the smallest
    id in the group. A business without a name or valid coordinates forms a singleton group.
    """
    listings = materialize(
        deduplicate_businesses(businesses).select(
            col("business_id").alias("id"),
            normalize("name").alias("label"),
            "latitude",
            "longitude",
        )
    )
    is_matchable = ((col("label") != "") & has_valid_coordinates()).eqNullSafe(True)
    singletons = listings.filter(~is_matchable).select(
        "id", col("id").alias("group_id"), lit(1).alias("group_size")
    )
    clustered = cluster_by_proximity(listings.filter(is_matchable), radius_km)
    return clustered.unionByName(singletons).withColumnRenamed("id", "business_id")
