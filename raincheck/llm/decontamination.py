"""Detect benchmark items in training documents, including edited or reworded copies.

1. Every word trigram of an item is a seed, regardless of its corpus frequency. Recall therefore does not drop
   for items that have leaked into a million documents or consist of common words.
2. A size-bounded Bloom filter of the seeds selects candidate passages from the corpus. Only those are
   shuffled and joined to the items by seed, with no cap on the number of items per seed.
3. Smith-Waterman alignment scores each passage against each of its candidate items.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from raincheck.llm.arrays import (
    as_lists,
    rebatch_by_size,
    distinct_rows,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    map_batches,
    hint_shuffle_hash,
    stored,
)
from raincheck.llm.structures.alignment import MATCH, align_all
from raincheck.llm.words import hash_words, unicode_words
from raincheck.operators.joins import lookup_join, measure

_CHUNK_BYTES = 1 << 19
_FILTER_SLOTS_PER_SEED = 512
_MAX_FILTER_SLOTS = 1 << 25
_FILTER_SHIFTS = (0, 19, 38)


class MatchCriteria(NamedTuple):
    """Seed length and alignment thresholds for matching benchmark items.

    A seed is any ``seed_words`` consecutive words of an item. A copy needs one intact seed to be detected.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion, so half its score
    is its effective length in words. It is a match if that length reaches ``passage_words``, or both
    ``min_words`` and ``min_similarity`` times the item length, or the full length of a shorter item.
    """

    seed_words: int = 3
    passage_words: int = 13
    min_similarity: float = 0.4
    min_words: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (``item_id``, ``text``) in each document that has one.

    Returns ``doc_id``, ``item_id``, ``score``, ``similarity`` (1 for an exact match of the whole item) and the
    matched word range ``[start, stop)`` in the document. Ties go to the earliest match.

    Words are case-insensitive runs of letters and digits in any script, and each ideograph starts a new word.
    Items with the same words are deduplicated, keeping the smallest id. Items shorter than a seed, including
    null ones, never match. Rows that share a ``doc_id`` count as one document, and rows with a null
    ``doc_id`` are skipped.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = _select_id_and_text(docs.filter(col("doc_id").isNotNull()), "doc_id")
    with ScratchSpace() as scratch:
        items = map_batches(
            _select_id_and_text(benchmark, "item_id"),
            _hash_item_words,
            "item_id long, item array<long>",
        )
        items = items.groupBy("item").agg(F.min("item_id").alias("item_id"))
        items = scratch.store(items.withColumn("item_key", xxhash64("item")))
        seeds = scratch.store(_extract_seeds(items, criteria))

        extract_passages = partial(
            _extract_candidate_passages, broadcast(_build_seed_filter(seeds)), criteria
        )
        schema = "doc_id long, offset long, passage array<int>, seeds array<long>"
        passages = scratch.store(
            map_batches(texts, extract_passages, schema).withColumn(
                "key", monotonically_increasing_id()
            )
        )
        pairs = _pairs(
            passages.select("key", explode("seeds").alias("seed")), seeds, scratch
        )
        candidates = lookup_join(
            passages.drop("seeds").join(pairs, "key"), items, ["item_key"]
        )

        schema = "doc_id long, item_id long, item_words long, score long, start long, stop long"
        return stored(
            _select_best_matches(
                map_batches(candidates, _align_batches, schema), criteria
            )
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id`` and ``similarity`` of its
    best match (null and 0 for a clean document). Ties go to the smallest item id."""
    best_item = min_by("item_id", struct(-col("similarity"), "item_id"))
    aggregates = (
        count("*").alias("n_items"),
        best_item.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    leaks = find_leaks(docs, benchmark, criteria).groupBy("doc_id").agg(*aggregates)
    joined = (
        docs.select("doc_id")
        .join(hint_shuffle_hash(leaks), "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
    )
    return joined.select(
        "doc_id",
        (col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the documents matched by :func:`find_leaks`, preserving all columns."""
    contaminated_ids, is_small = measure(
        find_leaks(docs, benchmark, criteria).select("doc_id").distinct()
    )
    return docs.join(
        (
            F.broadcast(contaminated_ids)
            if is_small
            else hint_shuffle_hash(contaminated_ids)
        ),
        docs.doc_id == contaminated_ids.doc_id,
        "anti",
    )


def _select_id_and_text(df: DataFrame, id_column: str) -> DataFrame:
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return df.select(col(id_column).cast("long").alias("id"), text.alias("text"))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased words and each text's offset into them."""
    words, row_offsets = unicode_words(pc.utf8_lower(texts))
    return hash_words(words), row_offsets


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of every complete n-gram, indexed by the position of its first word."""
    hashes = word_hashes
    for offset in range(1, ngram_size):
        hashes = mix64(hashes[:-1]) + word_hashes[offset:]
    return hashes


def _hash_item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        word_hashes, row_offsets = _hash_words(chunk["text"])
        yield chunk["id"], as_lists(word_hashes.view(np.int64), row_offsets)


def _extract_seeds(items: DataFrame, criteria: MatchCriteria) -> DataFrame:
    def generate_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            word_hashes, row_offsets = flatten(batch["item"])
            lengths = np.diff(row_offsets)
            seed_counts = np.maximum(lengths - criteria.seed_words + 1, 0)
            item_indices = np.repeat(np.arange(len(lengths)), seed_counts)
            hashes = _hash_ngrams(word_hashes.view(np.uint64), criteria.seed_words)[
                concat_ranges(row_offsets[:-1], seed_counts)
            ]
            yield hashes.view(np.int64), batch["item_key"].take(item_indices), lengths[
                item_indices
            ]

    return map_batches(
        items, generate_seeds, "seed long, item_key long, item_words long"
    ).distinct()


def _pairs(hits: DataFrame, seeds: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Pair each passage's ``key`` with the ``item_key`` of every item that shares a seed with it.

    Seeds that occur in the same set of items are grouped, so a span shared by many items joins to each item
    once rather than once per word.
    """
    seed_groups = measure(
        seeds.groupBy("seed").agg(bit_xor("item_key").alias("owners"))
    )
    group_items = (
        lookup_join(seeds, seed_groups, ["seed"], sample_from=seeds)
        .select("owners", "item_key")
        .distinct()
    )
    matched_groups = scratch.store(
        lookup_join(hits, seed_groups, ["seed"], sample_from=hits)
        .select("key", "owners")
        .distinct()
    )
    return (
        lookup_join(matched_groups, group_items, ["owners"], sample_from=matched_groups)
        .select("key", "item_key")
        .distinct()
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter whose slots store the log2 of the context radius needed around a seed.

    The filter is capped at 32 MiB. Beyond that capacity, extra seeds let more false positives into the join.
    """
    num_slots = min(
        1 << (seeds.count() * _FILTER_SLOTS_PER_SEED).bit_length(), _MAX_FILTER_SLOTS
    )
    probes = array(
        *(
            shiftrightunsigned("seed", shift).bitwiseAND(num_slots - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    log_radius = ceil(log2(col("item_words") * 1.5)).cast("byte")
    entries = seeds.select(
        explode(probes.cast("array<int>")).alias("slot"), log_radius.alias("reach")
    )
    occupied_slots = entries.groupBy("slot").max("reach").toArrow()
    table = np.zeros(num_slots, np.uint8)
    table[occupied_slots[0].to_numpy()] = occupied_slots[1].to_numpy()
    return table


def _extract_candidate_passages(
    seed_filter: Broadcast, criteria: MatchCriteria, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the blocks of words that may contain seeds, each with an equally sized block of context on both sides."""
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        word_hashes, row_offsets = _hash_words(chunk["text"])
        position, seed, radius = _probe_seed_filter(
            seed_filter.value, _hash_ngrams(word_hashes, criteria.seed_words)
        )
        row = np.searchsorted(row_offsets, position, "right") - 1
        (row, radius, block, seed), _ = distinct_rows(
            row, radius, (position - row_offsets[row]) // radius, seed
        )
        group_offsets = run_offsets(row, radius, block)
        row, radius, block = (
            column[group_offsets[:-1]] for column in (row, radius, block)
        )
        offset = np.maximum(block - 1, 0) * radius
        lengths = np.minimum((block + 2) * radius, np.diff(row_offsets)[row]) - offset
        passages = as_lists(
            word_hashes[concat_ranges(row_offsets[row] + offset, lengths)].astype(
                np.int32
            ),
            lengths_to_offsets(lengths),
        )
        yield chunk["id"].take(row), offset, passages, as_lists(
            seed.view(np.int64), group_offsets
        )


def _probe_seed_filter(
    table: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position, hash and context radius (in words) of each n-gram that passes the filter."""

    def read_slots(values: np.ndarray, shift: int) -> np.ndarray:
        return table[((values >> shift) & (len(table) - 1)).view(np.int64)]

    position = np.flatnonzero(read_slots(hashes, _FILTER_SHIFTS[0]))
    log_radius = np.minimum.reduce(
        [read_slots(hashes[position], shift) for shift in _FILTER_SHIFTS]
    )
    position = position[log_radius > 0]
    return position, hashes[position], 1 << log_radius[log_radius > 0].astype(np.int64)


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        (item_words, item_offsets), (passage_words, passage_offsets) = flatten(
            batch["item"]
        ), flatten(batch["passage"])
        alignments = align_all(
            np.split(item_words.astype(np.int32), item_offsets)[1:-1],
            np.split(passage_words, passage_offsets)[1:-1],
        )
        (score, start, stop), offset = alignments.T, batch["offset"].to_numpy()
        yield batch["doc_id"], batch["item_id"], batch[
            "item"
        ].value_lengths(), score, offset + start, offset + stop


def _select_best_matches(alignments: DataFrame, criteria: MatchCriteria) -> DataFrame:
    item_length = col("item_words")
    effective_length = col("score") / MATCH
    item_threshold = greatest(
        item_length * criteria.min_similarity, lit(criteria.min_words)
    )
    matches = alignments.filter(
        effective_length
        >= least(item_threshold, item_length, lit(criteria.passage_words))
    )
    match_struct = struct(
        "score", (effective_length / item_length).alias("similarity"), "start", "stop"
    )
    best_match = max_by(match_struct, struct("score", -col("start"), -col("stop")))
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(best_match.alias("best"))
        .select("doc_id", "item_id", "best.*")
    )
