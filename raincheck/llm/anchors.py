"""Select candidate suffixes for duplicate substring detection, so that only those need sorting.

The anchor (minimizer) of a fixed-length window is its half-length substring with the lowest hash. Identical
windows have the same anchor at the same offset, and adjacent windows usually share an anchor (Schleimer,
Wilkerson and Aiken, "Winnowing", 2003). An anchor unique to one document cannot be part of a cross-document
duplicate. Hash collisions can cause false positives, but never false negatives.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, shiftright

from raincheck.llm import parcels
from raincheck.llm.arrays import (
    aggregate_over_runs,
    as_lists,
    rebatch_by_size,
    distinct_rows,
    sliding_uint64_view,
    flatten,
    mix64,
    is_run_start,
    run_offsets,
    sort_order,
)
from raincheck.llm.runtime import Columns, ScratchSpace, map_batches, map_groups

_CHUNK_BYTES = 8 << 20
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HOT_SLOTS = 1 << 26

_OCCURRENCE_DTYPE = np.dtype(
    [("tag", "<i4"), ("doc_id", "<i8"), ("occurrences", "<i4"), ("is_shared", "?")]
)
_SHARED_ANCHOR_DTYPE = np.dtype([("tag", "<i4"), ("doc_id", "<i8")])
_PAYLOAD_SCHEMA = "bucket long, parcel binary"


class Anchors(NamedTuple):
    """Anchors in a chunk of texts. Each covers the windows starting ``nearest`` to ``farthest`` bytes before it."""

    hash: np.ndarray
    row: np.ndarray
    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @property
    def tag(self) -> np.ndarray:
        return self.hash.astype(np.int32)

    def is_hot(self, hot_bitmap: np.ndarray) -> np.ndarray:
        """Return whether each anchor's bit is set in the bitmap from :func:`find_shared_anchors`."""
        slots = self.tag & (_HOT_SLOTS - 1)
        return (hot_bitmap[slots >> 6] >> (slots & 63)) & 1 == 1

    def select(self, indexer: np.ndarray) -> "Anchors":
        return Anchors(*(column[indexer] for column in self))


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Anchors]:
    """Yield batches of anchors for all windows that do not cross a document boundary."""
    anchor_length = length // 2
    for start in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
        hashes = _substring_hashes(
            data[start : start + _WINDOW_BATCH_SIZE + length - 1], anchor_length
        )
        keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, length - anchor_length + 1)
        bounds = run_offsets(min_keys)
        batch_offset = (min_keys[bounds[:-1]] & _POSITION_MASK).view(np.int64)
        position = start + batch_offset
        row = np.searchsorted(offsets, position, "right") - 1
        first = np.maximum(start + bounds[:-1], offsets[row])
        last = np.minimum(start + bounds[1:] - 1, offsets[row + 1] - length)
        yield Anchors(
            mix64(hashes[batch_offset]),
            row,
            position,
            position - last,
            position - first,
        ).select(first <= last)


def find_shared_anchors(
    texts: DataFrame,
    length: int,
    buckets: int,
    hot_occurrences: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, np.ndarray]:
    """Return the anchor ``tags`` that each ``doc_id`` shares with another document, and a bitmap of hot anchors.

    A hot anchor occurs at least ``hot_occurrences`` times. The bitmap is 8 MiB regardless of corpus size; a
    collision with a hot anchor only adds work. Occurrence records are persisted before the shuffle because
    their buckets depend on a task's batch boundaries, which may differ when the task is retried.
    """
    occurrences = scratch.store(
        map_batches(
            texts, partial(_emit_anchor_occurrences, length, buckets), _PAYLOAD_SCHEMA
        )
    )
    find_shared = partial(_find_shared_in_bucket, buckets, hot_occurrences)
    shared = scratch.store(
        map_groups(
            occurrences,
            ["bucket"],
            find_shared,
            f"{_PAYLOAD_SCHEMA}, hot_slots array<int>",
        )
    )
    scratch.discard(occurrences)

    slots = shared.select(explode("hot_slots").alias("slot"))
    words = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot % 64))"))
        .toArrow()
    )
    hot_bitmap = np.zeros(_HOT_SLOTS // 64, np.int64)
    hot_bitmap[words[0].to_numpy()] = words[1].to_numpy()
    return (
        map_groups(
            shared.drop("hot_slots"),
            ["bucket"],
            _group_tags_by_document,
            "doc_id long, tags array<int>",
        ),
        hot_bitmap,
    )


def document_bucket(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    """Hash-partition document ids evenly across buckets."""
    return (mix64(doc_ids.astype(np.uint64)) % buckets).view(np.int64)


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    words = sliding_uint64_view(data) * _MULTIPLIER
    words ^= words >> 32
    count = len(data) - size + 1
    hashes = words[size - 8 :] * _MULTIPLIER
    for offset in range(0, size - 8, 8):
        hashes += words[offset : offset + count]
        hashes *= _MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _emit_anchor_occurrences(
    length: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit one occurrence record per anchor and document.

    Only an anchor's first record in a chunk is routed to the anchor's bucket. The rest are already known
    to be shared and can go to any bucket, which avoids skew from frequent anchors.
    """
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        anchor_batches = [
            (anchors.hash, anchors.row)
            for anchors in find_anchors(*flatten(chunk["text"]), length)
        ]
        if not anchor_batches:
            continue
        hashes, rows = map(np.concatenate, zip(*anchor_batches))
        order = sort_order(hashes >> 24)
        hashes = hashes[order]
        doc_ids = chunk["doc_id"].to_numpy()[rows[order]]
        pair_bounds = run_offsets(hashes, doc_ids)
        hashes = hashes[pair_bounds[:-1]]
        doc_ids = doc_ids[pair_bounds[:-1]]
        bounds = run_offsets(hashes)
        is_first = is_run_start(hashes)
        counts = aggregate_over_runs(np.add, np.diff(pair_bounds), bounds) * is_first
        is_shared = np.repeat(np.diff(bounds) > 1, np.diff(bounds))
        bucket = np.where(
            is_first,
            ((hashes >> 32) % buckets).view(np.int64),
            document_bucket(doc_ids, buckets),
        )
        doc_order = sort_order(doc_ids)
        records = parcels.to_records(
            _OCCURRENCE_DTYPE, hashes.astype(np.int32), doc_ids, counts, is_shared
        )
        yield parcels.scatter(bucket[doc_order], records.take(doc_order))


def _find_shared_in_bucket(
    buckets: int, hot_occurrences: int, group: pa.Table
) -> Columns:
    records = parcels.gather(group, _OCCURRENCE_DTYPE)
    records = records.take(sort_order(records["tag"]))
    bounds = run_offsets(records["tag"])
    shared_indices = np.flatnonzero(
        records["is_shared"] | np.repeat(np.diff(bounds) > 1, np.diff(bounds))
    )
    is_hot = (
        np.add.reduceat(records["occurrences"].astype(np.int64), bounds[:-1])
        >= hot_occurrences
    )
    hot_slots = records["tag"][bounds[:-1][is_hot]] & (_HOT_SLOTS - 1)
    tags = records["tag"][shared_indices]
    doc_ids = records["doc_id"][shared_indices]
    bucket_ids, payloads = parcels.scatter(
        document_bucket(doc_ids, buckets),
        parcels.to_records(_SHARED_ANCHOR_DTYPE, tags, doc_ids),
    )
    return (
        bucket_ids,
        payloads,
        [None if row else hot_slots for row in range(len(payloads))],
    )


def _group_tags_by_document(group: pa.Table) -> Columns:
    shared = parcels.gather(group, _SHARED_ANCHOR_DTYPE)
    (doc_ids, tags), _ = distinct_rows(shared["doc_id"], shared["tag"])
    bounds = run_offsets(doc_ids)
    return doc_ids[bounds[:-1]], as_lists(tags, bounds)
