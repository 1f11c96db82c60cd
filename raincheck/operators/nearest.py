"""Exact nearest-neighbour join on the Earth's surface."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, min_by, struct

from raincheck.functions import geo
from raincheck.operators.checkpoints import store_and_count, materialize, snapshot
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join, measure

_SPLIT_FACTOR = 4
# After this many subdivisions, the cell size is below double precision.
_FINEST_LEVEL = 20
# Prevents rounding errors from pruning a site that ties for nearest or lies exactly at the radius.
_TOLERANCE_KM = 1e-9


def find_nearest_sites(
    places: DataFrame, sites: DataFrame, radius_km: float, crowd: int = 32
) -> DataFrame:
    """Return the nearest site as ``(place, site, distance_km)`` for each place that has one within the radius.

    Each input has an id column (``place`` or ``site``), ``latitude`` and ``longitude``. Rows with invalid
    coordinates are ignored. Ties are broken by the smallest site id.

    Each place is compared only with sites in neighbouring grid cells. Cells with more than ``crowd`` sites
    are subdivided, and the search continues only in subcells that could contain the nearest site. A dense
    city therefore costs a few extra passes rather than a cross join of its places and sites.
    """
    max_chord_km = geo.chord_km(radius_km) + _TOLERANCE_KM
    cell_size = 2 * max_chord_km
    queries = (
        places.filter(geo.has_valid_coordinates())
        .select(
            "place",
            "latitude",
            "longitude",
            geo.to_point().alias("point"),
            lit(max_chord_km).alias("bound"),
        )
        .withColumn("cell", explode(geo.neighbouring_cells("point", cell_size)))
    )
    sites = (
        sites.filter(geo.has_valid_coordinates())
        .groupBy("latitude", "longitude")
        .agg(F.min("site").alias("site"), geo.to_point().alias("site_point"))
        .withColumnsRenamed(
            {"latitude": "site_latitude", "longitude": "site_longitude"}
        )
        .withColumn("cell", geo.grid_cell("site_point", cell_size))
    )

    candidates = []
    for _ in range(_FINEST_LEVEL):
        site_counts = sites.groupBy("cell").count()
        dense_cells, num_dense_cells = store_and_count(
            materialize, site_counts.filter(col("count") > crowd).select("cell")
        )
        if not num_dense_cells:
            break
        candidates.append(
            _compute_distances(
                queries, lookup_join(sites, dense_cells, ["cell"], "left_anti")
            )
        )
        cell_size /= _SPLIT_FACTOR
        dense_sites = lookup_join(sites, dense_cells, ["cell"], "left_semi")
        dense_sites = snapshot(
            dense_sites.withColumn("part", geo.grid_cell("site_point", cell_size))
        )
        queries = snapshot(_descend_into_subcells(queries, dense_sites))
        sites = dense_sites.drop("cell").withColumnRenamed("part", "cell")
    candidates.append(_compute_distances(queries, sites))

    within_radius = union_all(candidates).filter(col("distance_km") <= radius_km)
    nearest = within_radius.groupBy("place").agg(
        F.min(struct("distance_km", "site")).alias("best")
    )
    return nearest.select("place", "best.site", "best.distance_km")


def _compute_distances(queries: DataFrame, sites: DataFrame) -> DataFrame:
    distance = geo.great_circle_km(
        "latitude", "longitude", "site_latitude", "site_longitude"
    )
    pairs = lookup_join(queries, sites, ["cell"], sample_from=queries)
    within_bound = pairs.filter(
        geo.euclidean_distance_km("point", "site_point") <= col("bound")
    )
    return within_bound.select("place", "site", distance.alias("distance_km"))


def _descend_into_subcells(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Reassign query points from subdivided cells to their subcells.

    A representative site from each subcell tightens the place's ``bound``; subcells entirely beyond it are pruned.
    """
    summary_aggs = geo.bounding_box("site_point").alias("box"), min_by(
        "site_point", "site"
    ).alias("witness")
    subcells = measure(sites.groupBy("cell", "part").agg(*summary_aggs))
    upper_bound = least(
        "bound", geo.euclidean_distance_km("point", "witness") + _TOLERANCE_KM
    )
    bounds = (
        lookup_join(queries, subcells, ["cell"], sample_from=queries)
        .groupBy("place")
        .agg(F.min(upper_bound).alias("bound"))
    )
    bounded_queries = (
        queries.drop("bound")
        .join(bounds, "place")
        .withColumn("spot", geo.point_to_box("point"))
    )
    return (
        lookup_join(bounded_queries, subcells, ["cell"], sample_from=queries)
        .filter(geo.min_box_distance_km("spot", "box") <= col("bound"))
        .withColumn("cell", col("part"))
        .select(*queries.columns)
    )
