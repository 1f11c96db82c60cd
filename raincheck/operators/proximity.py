"""Exact single-linkage clustering of nearby points, without enumerating point pairs.

As in grid-based DBSCAN (Gan and Tao, SIGMOD 2015), cells are small enough that all points in a cell are
connected, so each cell is a single graph node. The problem reduces to finding edges between neighbouring cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, explode

from raincheck.errors import RaincheckError
from raincheck.functions import geo
from raincheck.operators.checkpoints import (
    store_and_count,
    materialize,
    observing,
    snapshot,
)
from raincheck.operators.components import connected_components
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join, measure

# Slightly more than sqrt(3), so that a cell's diagonal is shorter than the radius.
_CELLS_PER_RADIUS = 1.75
_SPLIT_FACTOR = 4
# After this many subdivisions, the cell size is below double precision.
_FINEST_LEVEL = 18


def cluster_by_proximity(points: DataFrame, radius_km: float) -> DataFrame:
    """Cluster points with the same ``label`` that are connected by hops of at most ``radius_km``.

    ``points`` must have a unique ``id``, a non-null ``label`` and a valid ``latitude`` and ``longitude``.
    Returns ``(id, group_id, group_size)``, where ``group_id`` is the smallest id in the cluster. The
    input is read several times, so it should be stored or checkpointed.
    """
    max_chord_km = geo.chord_km(radius_km)
    cell_size = max_chord_km / _CELLS_PER_RADIUS
    indexed_points = points.select("id", "label", geo.to_point().alias("point"))
    indexed_points = indexed_points.withColumn(
        "cell", geo.grid_cell("point", cell_size)
    )
    cells = materialize(
        indexed_points.groupBy("label", "cell").agg(
            F.min("id").alias("node"), count("*").alias("size"), *_cell_summary_aggs()
        )
    )

    components = connected_components(
        _find_connected_cells(
            _pair_neighbouring_cells(cells, cell_size),
            indexed_points,
            cell_size,
            max_chord_km,
        )
    )
    cells = cells.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    cells = materialize(cells.select("label", "cell", "node", "size", "component"))
    clusters = cells.groupBy("component").agg(
        F.min("node").alias("group_id"), F.sum("size").alias("group_size")
    )
    cell_clusters = lookup_join(cells, clusters, ["component"], sample_from=cells).drop(
        "node", "size", "component"
    )
    return lookup_join(
        indexed_points, cell_clusters, ["label", "cell"], sample_from=indexed_points
    ).select("id", "group_id", "group_size")


def _cell_summary_aggs() -> list[Column]:
    """Return aggregates for a cell's bounding box and representative point (``witness``)."""
    return [geo.bounding_box("point").alias("box"), F.min("point").alias("witness")]


def _endpoint_column_names(suffix: str, cells: DataFrame) -> list[str]:
    """Return the column names for one side of a cell pair, suffixing all but ``label``."""
    return [name if name == "label" else f"{name}_{suffix}" for name in cells.columns]


def _pair_neighbouring_cells(cells: DataFrame, cell_size: float) -> DataFrame:
    """Pair each cell with its neighbours. The grid bounds the neighbour count regardless of point density."""
    block_size = 4 * cell_size
    left, right = (
        cells.toDF(*_endpoint_column_names(suffix, cells)) for suffix in "ab"
    )
    left = left.withColumn(
        "block", explode(geo.neighbouring_cells("witness_a", block_size))
    )
    right = right.withColumn("block", geo.grid_cell("witness_b", block_size))
    pairs = left.join(right, ["label", "block"]).withColumnsRenamed(
        {"node_a": "a", "node_b": "b"}
    )
    return pairs.filter(col("a") < col("b"))


def _find_connected_cells(
    pairs: DataFrame, points: DataFrame, cell_size: float, max_chord_km: float
) -> DataFrame:
    """Return the cell pairs ``(a, b)`` whose closest points are within ``max_chord_km`` of each other.

    A pair is pruned if its bounding boxes are too far apart, and confirmed if its representative points
    are close enough. Only the unresolved pairs are subdivided and checked again.
    """
    edges = []
    for _ in range(_FINEST_LEVEL):
        is_confirmed = (
            geo.euclidean_distance_km("witness_a", "witness_b") <= max_chord_km
        )
        candidates = pairs.filter(
            geo.min_box_distance_km("box_a", "box_b") <= max_chord_km
        )
        candidates = candidates.select(
            "a", "b", "label", "cell_a", "cell_b", is_confirmed.alias("proven")
        )
        candidates, metrics = observing(
            snapshot, candidates, unproven=count_if(~col("proven"))
        )
        edges.append(candidates.filter("proven").select("a", "b").distinct())
        if not metrics["unproven"]:
            return union_all(edges)
        unconfirmed = lookup_join(
            candidates, edges[-1], ["a", "b"], "left_anti", sample_from=candidates
        )
        unresolved, num_unresolved = store_and_count(snapshot, unconfirmed)
        if not num_unresolved:
            return union_all(edges)
        cell_size /= _SPLIT_FACTOR
        pairs, points = _subdivide_cell_pairs(unresolved, points, cell_size)
    raise RaincheckError(
        "some points lie so exactly at the radius that rounding decides; use another radius"
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, points: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Expand cell pairs into subcell pairs, and return them with the points in those subcells."""
    cells = pairs.select(
        "label", explode(array("cell_a", "cell_b")).alias("cell")
    ).distinct()
    points = lookup_join(
        points, cells, ["label", "cell"], "left_semi", sample_from=points
    )
    points = snapshot(points.withColumn("part", geo.grid_cell("point", cell_size)))
    subcells = measure(
        points.groupBy("label", "cell", "part").agg(*_cell_summary_aggs())
    )
    for suffix in "ab":
        pairs = lookup_join(
            pairs,
            subcells.renamed(*_endpoint_column_names(suffix, subcells.table)),
            ["label", f"cell_{suffix}"],
        )
        pairs = pairs.drop(f"cell_{suffix}").withColumnRenamed(
            f"part_{suffix}", f"cell_{suffix}"
        )
    return pairs, points.drop("cell").withColumnRenamed("part", "cell")
