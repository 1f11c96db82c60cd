import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from raincheck.llm import queries
from raincheck.llm.runtime import ScratchSpace
from raincheck.llm.simhash import (
    assign_shards,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from raincheck.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def find_near_pairs(nodes, radius):
    return [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_clusters(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = {node for _, node in hashed_rows}
    components = find_connected_components(nodes, find_near_pairs(nodes, 3))
    rows_with_id = [
        (doc_id, node) for doc_id, node in hashed_rows if doc_id is not None
    ]
    return [
        (
            doc_id,
            node,
            min(
                other_id
                for other_id, other_node in rows_with_id
                if other_node in components[node]
            ),
        )
        for doc_id, node in hashed_rows
    ]


def test_query_matches_brute_force_reference(spark, medium_data, corpus_rows):
    expected = [
        (doc_id, f"{node:016x}", cluster_id)
        for doc_id, node, cluster_id in reference_clusters(corpus_rows)
    ]
    assert collect_rows(queries.simhash_groups(spark, medium_data)) == sort_rows(
        expected
    )


def test_clusters_incrementally_edited_versions_transitively(spark, as_if_large):
    words = generate_text("drift", 1200).split()
    rows = [
        (step * 37 % 200, " ".join(words[step : step + 1000])) for step in range(200)
    ]
    expected = reference_clusters(rows)
    assert len({node for _, node, _ in expected}) > 10 * len(
        {cluster_id for _, _, cluster_id in expected}
    )
    groups_df = find_near_duplicate_groups(documents(spark, rows), tree_size=16)
    assert [
        (doc_id, node % 2**64, cluster_id)
        for doc_id, node, cluster_id in collect_rows(groups_df)
    ] == sorted(expected)


def test_edge_case_rows_match_reference(odd_docs):
    result = [
        (doc_id, node % 2**64, cluster_id)
        for doc_id, node, cluster_id in collect_rows(
            find_near_duplicate_groups(odd_docs)
        )
    ]
    assert sort_rows(result) == sort_rows(reference_clusters(EDGE_CASE_ROWS))


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_preserves_connectivity_with_skewed_shards_and_long_chains(
    spark, as_if_large, radius
):
    rng = random.Random(radius)
    nodes = [rng.getrandbits(63) for _ in range(150)]
    for _ in range(150):
        nodes.append(
            nodes[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([3, 3, 3, 4])))
        )
    nodes = {*nodes, *(~rng.getrandbits(17) for _ in range(300))}
    with ScratchSpace() as scratch:
        edges = collect_rows(
            link_fingerprints(
                create_local_dataframe(spark, zip(nodes), "node long"),
                radius,
                16,
                scratch,
            )
        )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_pairs(nodes, radius)
    )


def make_same_shard_fingerprints(count, num_varying_bits):
    """Generate short chains of fingerprints that share a shard key and vary in only ``num_varying_bits`` other bits."""
    rng = random.Random(num_varying_bits)
    bit_masks = [-(2**63), *(1 << bit for bit in range(63) if bit % 4)][
        :num_varying_bits
    ]
    nodes = []
    for index in range(count):
        base_node = (
            nodes[-1]
            if index % 5
            else sum(mask for mask in bit_masks if rng.random() < 0.5)
        )
        nodes.append(base_node ^ sum(rng.sample(bit_masks, rng.choice([2, 3, 4]))))
    return set(nodes)


@pytest.mark.parametrize("varying", [48, 15])
def test_splits_oversized_shard_and_keeps_near_pairs_colocated(spark, varying):
    nodes = make_same_shard_fingerprints(1500, varying)
    shards_by_node = defaultdict(set)
    with ScratchSpace() as scratch:
        assignments = collect_rows(
            assign_shards(
                create_local_dataframe(spark, zip(nodes), "node long"), 3, 1, scratch
            ),
            "node",
            "shard",
        )
    for node, shard in assignments:
        shards_by_node[node].add(shard)
    assert all(
        shards_by_node[a] & shards_by_node[b] for a, b in find_near_pairs(nodes, 3)
    )
    assert max(Counter(shard for _, shard in assignments).values()) <= 64


@pytest.mark.parametrize("varying", [48, 8])
def test_preserves_connectivity_whether_or_not_oversized_shard_can_be_split(
    spark, as_if_large, varying
):
    nodes = make_same_shard_fingerprints(300, varying)
    with ScratchSpace() as scratch:
        edges = collect_rows(
            link_fingerprints(
                create_local_dataframe(spark, zip(nodes), "node long"), 3, 2, scratch
            )
        )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, find_near_pairs(nodes, 3)
    )


def test_keeps_one_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert collect_rows(deduped_df, "doc_id") == sorted(
        {(cluster_id,) for _, _, cluster_id in reference_clusters(EDGE_CASE_ROWS)}
    )


def test_handles_empty_input(spark):
    assert collect_rows(find_near_duplicate_groups(documents(spark, []))) == []
