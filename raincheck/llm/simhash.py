"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then sharded by subsets of their bits so that any two within the Hamming
radius share a shard (Manku, Jain and Das Sarma, 2007). A shard skewed by near-duplicates is resharded in
the same way, using the bits that vary within it. Each shard is then indexed as one or a few BK-trees of
bounded size. The trees are joined to their shard's probes with a broadcast join if they fit within the
broadcast limit, and a shuffle join otherwise. Each search returns a spanning forest of its matches rather
than all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    select_id_and_bytes,
    map_batches,
    map_groups,
    partition_count,
    hint_shuffle_hash,
    stored,
)
from raincheck.llm.structures.bk_tree import BKTree
from raincheck.operators.components import connected_components
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join, measure

_SEED = 42
_BITS = 64
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_BYTE_PLACES = 256 * np.arange(8)
# Resharding replicates a shard once per mask, so only consider it above this many trees per mask.
_TREES_PER_MASK = 8


def find_near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tree_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for every row.

    Fingerprints are linked if they differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    ``doc_id`` in the connected component. The search is exact; ``tree_size`` only affects load balancing.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Rows with duplicate ids
    each get their own result. A row with a null id joins a group but cannot supply its ``component_id``.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            "shingles need a word at least, and the distance is from 0 to 63"
        )
    fingerprints_df = map_batches(
        select_id_and_bytes(docs_df),
        partial(_compute_fingerprints, shingle_words),
        "doc_id long, node long",
    )
    members_df = stored(fingerprints_df)
    with ScratchSpace() as scratch:
        nodes_df = scratch.store(
            members_df.groupBy("node").agg(
                F.min("doc_id").alias("first"), count("*").alias("copies")
            )
        )
        components_df = connected_components(
            link_fingerprints(nodes_df, max_distance, tree_size, scratch)
        )
        grouped_df = nodes_df.join(components_df, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        grouped_df = scratch.store(
            grouped_df.select(
                "node", "first", coalesce("component", "node").alias("component")
            )
        )
        labels_df = grouped_df.groupBy("component").agg(F.min("first").alias("name"))
        node_labels_df = lookup_join(
            grouped_df, labels_df, ["component"], sample_from=grouped_df
        ).select("node", "name")
        result_df = lookup_join(
            members_df, node_labels_df, ["node"], "left", sample_from=members_df
        )
    component_id = coalesce("name", "doc_id").alias("component_id")
    return result_df.select("doc_id", col("node").alias("fingerprint"), component_id)


def drop_near_duplicates(docs_df: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each group, preserving all columns. Rows with null ids are dropped.

    If several rows share that id, only one is kept.
    """
    groups_df = find_near_duplicate_groups(docs_df, **options)
    canonical_df = docs_df.join(
        hint_shuffle_hash(groups_df.filter("doc_id = component_id").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    packed_df = canonical_df.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("row.text"))
    )
    return (
        packed_df.withColumn("place", row_number)
        .filter("place = 1")
        .select([col("row")[c].alias(c) for c in docs_df.columns])
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the XXH64 hashes of the lowercased word shingles."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_PLACES).ravel(), minlength=8 * 256
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def link_fingerprints(
    nodes_df: DataFrame, radius: int, tree_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``(a, b)`` between the distinct fingerprints in ``node``.

    The edges form the same connected components as linking all pairs within ``radius``.
    """
    tree_id = pmod(xxhash64("node", "shard"), "pieces").alias("piece")
    sharded_df = assign_shards(nodes_df, radius, tree_size, scratch).select(
        "shard", tree_id, "node"
    )
    schema = "shard long, piece long, values array<long>, edges array<int>"
    trees_df = scratch.store(
        map_groups(sharded_df, ["shard", "piece"], _build_tree, schema)
    )
    target_tree_ids = explode(sequence(lit(0).cast("long"), "piece"))
    probes_df = trees_df.select(
        "shard", target_tree_ids.alias("piece"), col("values").alias("probes")
    )
    searches_df = lookup_join(
        probes_df, trees_df, ["shard", "piece"], sample_from=probes_df
    )
    return map_batches(
        searches_df, partial(_search_trees, radius), "a long, b long"
    ).distinct()


def assign_shards(
    nodes_df: DataFrame, radius: int, tree_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a row per distinct ``node`` and assigned ``shard``, with that shard's tree count in ``pieces``.

    Any two nodes within ``radius`` share at least one shard.
    """
    num_shards = partition_count(nodes_df.count(), tree_size)
    shard_ids = (
        pmod(xxhash64(col("node").bitwiseAND(mask)), lit(num_shards))
        + mask_idx * num_shards
        for mask_idx, mask in enumerate(_routing_masks(radius, num_shards))
    )
    sharded_df = nodes_df.select("node", explode(array(*shard_ids)).alias("shard"))
    finalized_dfs = []
    num_trees = ceil(count("*") / (2 * tree_size)).alias("pieces")
    is_skewed = col("pieces") > _TREES_PER_MASK * (radius + 1)
    while True:
        large_shards = measure(
            sharded_df.groupBy("shard").agg(num_trees).filter("pieces > 1")
        )
        sized_df = lookup_join(
            sharded_df, large_shards, ["shard"], "left", sample_from=sharded_df
        ).fillna(1, ["pieces"])
        if large_shards.table.filter(is_skewed).isEmpty():
            return union_all([*finalized_dfs, sized_df])
        with_masks_df = lookup_join(
            sized_df,
            _refine_masks(sized_df.filter(is_skewed), radius),
            ["shard"],
            "left",
            sample_from=sharded_df,
        )
        finalized_dfs.append(with_masks_df.filter("masks IS NULL").drop("masks"))
        exploded_df = with_masks_df.withColumn("mask", explode("masks"))
        bucket = pmod(
            xxhash64("shard", col("node").bitwiseAND(col("mask"))), 2 * col("pieces")
        )
        sharded_df = scratch.store(
            exploded_df.select("node", xxhash64("shard", "mask", bucket).alias("shard"))
        )


def _refine_masks(sharded_df: DataFrame, radius: int) -> DataFrame:
    """Split each shard's varying bits into ``radius + 1`` disjoint ``masks``, if that reduces tree searches.

    Before resharding, a fingerprint searches half of its shard's trees. Afterwards it searches one tree
    per mask, plus the trees needed to hold the fingerprints that still match it under a mask.
    """

    def select_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            bit_counts = np.array(row["ones"], float)
            shard_size = row["size"]
            match_probs = 1 - bit_counts * (shard_size - bit_counts) / math.comb(
                shard_size, 2
            )
            blocks = [
                np.argsort(match_probs, kind="stable")[block :: radius + 1]
                for block in range(radius + 1)
            ]
            num_searches = row["pieces"] / 2
            if (
                sum(1 + num_searches * match_probs[bits].prod() for bits in blocks)
                < num_searches
            ):
                yield [row["shard"]], [
                    [np.bitwise_or.reduce(1 << bits) for bits in blocks]
                ]

    bit_counts_col = array(
        *(F.sum(getbit("node", lit(bit))) for bit in range(_BITS))
    ).alias("ones")
    shard_stats_df = sharded_df.groupBy("shard", "pieces").agg(
        count("*").alias("size"), bit_counts_col
    )
    return map_batches(shard_stats_df, select_masks, "shard long, masks array<long>")


def _routing_masks(radius: int, num_shards: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ. Each mask is a combination of all
    but ``radius`` blocks. The block count is chosen so that a mask has enough bits to distinguish the shards.
    """
    target_bits = min(num_shards.bit_length() + 4, _BITS // 2)
    num_blocks = min(
        max(radius + 1, math.ceil(_BITS * radius / (_BITS - target_bits))), _BITS
    )
    blocks = [
        sum(1 << bit for bit in range(block, _BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        yield batch["doc_id"], [
            simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]


def _build_tree(group: pa.Table) -> Columns:
    tree = BKTree.build(np.sort(group["node"].to_numpy()))
    return [group["shard"][0]], [group["piece"][0]], [tree.values], [tree.edges]


def _search_trees(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for row in zip(batch["probes"], batch["values"], batch["edges"]):
            probes, values, edges = (cell.values.to_numpy() for cell in row)
            nodes, inverse = np.unique(
                np.concatenate([values, probes]), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for probe_idx, node_idx in BKTree(values, edges).search(probes, radius):
                roots = _union_sets(
                    roots, inverse[len(values) + probe_idx], inverse[node_idx]
                )
            has_parent = roots != np.arange(len(nodes))
            yield nodes[roots[has_parent]], nodes[has_parent]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets with union-find and return every element's root, the smallest element of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
