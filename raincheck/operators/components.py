"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from raincheck.operators.checkpoints import store_and_count, snapshot
from raincheck.operators.frames import explode_variants
from raincheck.operators.joins import Measured, lookup_join, measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row for each node in the ``(a, b)`` edge list.

    Each component is labelled with one of its nodes. In each iteration, every node picks a leader, the
    node with the lowest hash among itself and its neighbours, and nodes with the same leader are merged.
    This removes a constant fraction of the nodes, so even a long chain takes only O(log n) iterations.
    """
    leader_mappings = []
    edges, num_edges = store_and_count(snapshot, edges.select("a", "b"))
    while num_edges:
        leaders = measure(_choose_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders.table)
        edges, num_edges = store_and_count(snapshot, _contract_edges(edges, leaders))
    if not leader_mappings:
        return edges.toDF("node", "component")

    labels = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        joined_df = lookup_join(
            leaders, leader_labels, ["leader"], "left", sample_from=leaders
        )
        labels = joined_df.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_endpoint = least(rank_by_hash("a"), rank_by_hash("b"))
    candidates = edges.select(
        explode_variants(
            {"node": col(endpoint), "offer": min_endpoint} for endpoint in "ab"
        )
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: Measured) -> DataFrame:
    joined_df = edges
    for endpoint in "ab":
        joined_df = lookup_join(
            joined_df,
            leaders.renamed(endpoint, f"leader_{endpoint}"),
            [endpoint],
            sample_from=edges,
        )
    leader_cols = ("leader_a", "leader_b")
    contracted_edges = joined_df.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return contracted_edges.filter(col("a") != col("b")).distinct()
