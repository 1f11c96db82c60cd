"""Remove substrings that also occur in an earlier document, using a distributed suffix sort.

This is the distributed string merge sort of Bingmann, Sanders and Schimek, "Communication-efficient string
sorting" (2020), applied to a sparse suffix array:

1. Tasks sort the suffixes at their shared :mod:`~raincheck.llm.anchors` into runs and sample them.
2. Splitters chosen from the samples range-partition each run, and the parts are front-coded and shuffled.
3. A loser tree merges the parts of each range, producing the sort order and longest common prefix (LCP) array.
4. The LCP array and the few bytes preceding each suffix are used to group equal windows. Every occurrence
   outside a group's earliest document is a match, and each document's matches are merged into spans.

The result is exact because every match is based on a byte comparison. Suffixes are truncated to the window
length, since their order beyond it is irrelevant.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    spark_partition_id,
    substring,
    transform,
)

from raincheck.llm import parcels
from raincheck.llm.anchors import (
    Anchors,
    document_bucket,
    find_anchors,
    find_shared_anchors,
)
from raincheck.llm.arrays import (
    aggregate_over_runs,
    as_binary,
    as_lists,
    rebatch_by_size,
    flatten,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    run_offsets,
    sort_order,
)
from raincheck.llm.expressions import bind
from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    select_id_and_bytes,
    map_batches,
    map_groups,
    partition_count,
    hint_shuffle_hash,
    stored,
    sum_column,
)
from raincheck.llm.structures.string_merge import (
    as_byte_strings,
    common_prefix_lengths,
    front_code,
    merge_runs,
)
from raincheck.llm.words import hash_words

_CHUNK_BYTES = 16 << 20
_TEXT_BYTES_PER_BUCKET = 12 << 20
_SAMPLES_PER_RANGE = 64
_MAX_SPLITTERS = 1 << 16

# A suffix's location, the range of windows anchored at it, and its LCP length within its part of a run.
_ORIGIN_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i4"),
        ("position", "<i4"),
        ("nearest", "u1"),
        ("farthest", "u1"),
        ("is_window", "?"),
        ("shared", "u1"),
    ]
)
# A byte range to remove: [position - before, position + after). A match with a nonzero ``lead`` inherits
# ``before`` and ``after`` from the match ``lead`` bytes earlier, which has identical context.
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("text_hash", "<i4"),
        ("position", "<i4"),
        ("lead", "<i4"),
        ("before", "u1"),
        ("after", "u1"),
    ]
)
_RUNS_SCHEMA = """size long, samples array<binary>, surroundings binary, origins binary,
    marks array<struct<bucket: long, parcel: binary>>"""
_PARTS_SCHEMA = "range long, tails binary, preceding binary, origins binary"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def remove_repeated_substrings(
    docs: DataFrame, length: int = 50, range_size: int = 1 << 17
) -> DataFrame:
    """Deduplicate substrings across documents, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` per row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``length`` bytes (16 to 255) that also
    occurs in a document with a smaller id. Substrings are matched against the original input and never cross
    document boundaries. ``spans`` lists the maximal removed ranges as ``[start, stop)``. ``kept`` holds the
    remaining bytes and may contain partial characters. ``range_size`` is the number of suffixes a task sorts
    or merges at a time, and does not affect the result.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching and keep their full text.
    """
    if not 16 <= length <= 255:
        raise ValueError("the length of a repeated string is from 16 to 255 bytes")
    texts = select_id_and_bytes(docs).withColumn("text_hash", F.hash("text"))
    spans = _find_repeated_spans(
        texts.filter(col("doc_id").isNotNull()), length, range_size
    )
    with_spans = texts.join(hint_shuffle_hash(spans), ["doc_id", "text_hash"], "left")
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    deduped_text = bind(col("text"), lambda text: _remove_spans(text, col("spans")))
    return with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        "spans",
        deduped_text.alias("kept"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def segment_before_span(index: Column) -> Column:
        start = coalesce(get(spans, index - 1)["stop"], lit(0))
        stop = coalesce(get(spans, index)["start"], F.length(text))
        return substring(
            text, (start + 1).cast("int"), (stop - start).cast("int")
        ).cast("string")

    return array_join(
        transform(sequence(lit(0), size(spans)), segment_before_span), ""
    ).cast("binary")


def _find_repeated_spans(texts: DataFrame, length: int, range_size: int) -> DataFrame:
    broadcast = texts.sparkSession.sparkContext.broadcast
    buckets = partition_count(
        sum_column(texts, F.length("text")), _TEXT_BYTES_PER_BUCKET
    )
    with ScratchSpace() as scratch:
        tags, hot = find_shared_anchors(
            texts.drop("text_hash"), length, buckets, range_size, scratch
        )
        build_runs = partial(
            _build_sorted_runs, length, range_size, buckets, broadcast(hot)
        )
        runs = scratch.store(
            map_batches(
                texts.join(tags.hint("merge"), "doc_id"), build_runs, _RUNS_SCHEMA
            )
        )

        partition_runs = partial(
            _partition_and_front_code,
            length,
            broadcast(_Ranges.sample(runs, length, range_size)),
        )
        parts = map_batches(
            runs.select("surroundings", "origins"), partition_runs, _PARTS_SCHEMA
        )
        merged = map_groups(
            parts,
            ["range"],
            partial(_merge_range, length, buckets),
            "bucket long, parcel binary",
        )
        matches = merged.unionByName(runs.select(inline("marks")))
        return stored(
            map_groups(
                matches,
                ["bucket"],
                _build_spans,
                f"doc_id long, text_hash int, spans {_SPANS_TYPE}",
            )
        )


class _Ranges(NamedTuple):
    """Range partitioner for suffixes. Splitters are broadcast, so their count is capped; hashing subdivides ranges."""

    splitters: np.ndarray
    divisions: int

    @classmethod
    def sample(cls, runs: DataFrame, length: int, range_size: int) -> "_Ranges":
        n_ranges = partition_count(sum_column(runs, "size"), range_size)
        samples = runs.select(explode("samples").alias("key")).repartitionByRange(
            min(n_ranges, _MAX_SPLITTERS), "key"
        )
        min_keys = (
            samples.groupBy(spark_partition_id())
            .agg(F.min("key").alias("key"))
            .collect()
        )
        splitters = np.array(
            sorted(bytes(row.key) for row in min_keys)[1:], f"S{length}"
        )
        return cls(splitters, partition_count(n_ranges, _MAX_SPLITTERS))

    def of(self, keys: np.ndarray) -> np.ndarray:
        range_ids = np.searchsorted(self.splitters, keys, "right")
        if self.divisions == 1:
            return range_ids
        hashes = hash_words(as_binary(keys, np.arange(len(keys) + 1)))
        return range_ids * self.divisions + (hashes % self.divisions).view(np.int64)


def _build_sorted_runs(
    length: int,
    run_size: int,
    buckets: int,
    hot: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    stride = partition_count(run_size, _SAMPLES_PER_RANGE)
    for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
        for contexts, origins in _extract_suffixes(chunk, length, run_size, hot.value):
            origin_order = sort_order(
                origins["doc_id"], origins["text_hash"], origins["position"]
            )
            order = origin_order[
                np.argsort(as_byte_strings(contexts[origin_order]), kind="stable")
            ]
            contexts, origins, matches = _deduplicate_suffixes(
                contexts[order], origins.take(order), length
            )
            sample_slice = slice(zlib.crc32(contexts[-1]) % stride, None, stride)
            samples = _partition_keys(
                contexts[sample_slice], origins[sample_slice], length
            ).tolist()
            bucketed_matches = list(
                zip(
                    *parcels.scatter(
                        document_bucket(matches["doc_id"], buckets), matches
                    )
                )
            )
            run = (
                len(origins),
                samples,
                parcels.pack(contexts.ravel()),
                parcels.pack(origins),
                bucketed_matches,
            )
            yield [[value] for value in run]


def _extract_suffixes(
    chunk: pa.RecordBatch, length: int, run_size: int, hot: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unsorted runs of suffixes as ``(contexts, origins)``.

    Each context row holds the suffix followed by its preceding bytes in reverse order.
    Bytes outside the windows anchored at the suffix are zeroed.
    """
    data, offsets = flatten(chunk["text"])
    max_lookback = length - length // 2
    padded = np.pad(data, (max_lookback, length))
    following = sliding_window_view(padded[max_lookback:], length)
    preceding = sliding_window_view(padded, max_lookback)[:, ::-1]
    doc_ids = chunk["doc_id"].to_numpy()
    text_hashes = chunk["text_hash"].to_numpy()
    for anchors in _iter_candidate_anchors(
        data, offsets, np.unique(flatten(chunk["tags"])[0]), hot, length, run_size
    ):
        suffixes = following[anchors.position] * (
            np.arange(length) < length - anchors.nearest[:, None]
        )
        left_contexts = preceding[anchors.position] * (
            np.arange(max_lookback) < anchors.farthest[:, None]
        )
        location_fields = (
            doc_ids[anchors.row],
            text_hashes[anchors.row],
            anchors.position - offsets[anchors.row],
        )
        window_fields = anchors.nearest, anchors.farthest, anchors.is_hot(hot)
        yield np.hstack([suffixes, left_contexts]), parcels.to_records(
            _ORIGIN_DTYPE, *location_fields, *window_fields, 0
        )


def _iter_candidate_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    shared_tags: np.ndarray,
    hot: np.ndarray,
    length: int,
    run_size: int,
) -> Iterator[Anchors]:
    """Yield the shared anchors in batches of roughly ``run_size``.

    All suffixes at one anchor must land in the same range. To avoid skew, a hot anchor is replaced by one
    suffix per window, which the splitters can spread across ranges.
    """
    pending, count = [], 0
    for anchors in find_anchors(data, offsets, length):
        anchors = anchors.select(
            shared_tags.take(np.searchsorted(shared_tags, anchors.tag), mode="clip")
            == anchors.tag
        )
        is_hot = anchors.is_hot(hot)
        hot_anchors = anchors.select(is_hot)
        n_windows = hot_anchors.farthest - hot_anchors.nearest + 1
        starts = concat_ranges(hot_anchors.position - hot_anchors.farthest, n_windows)
        pending += [
            anchors.select(~is_hot),
            Anchors(
                hot_anchors.hash.repeat(n_windows),
                hot_anchors.row.repeat(n_windows),
                starts,
                0 * starts,
                0 * starts,
            ),
        ]
        count += len(anchors.row) - len(hot_anchors.row) + len(starts)
        if count >= run_size:
            yield Anchors(*map(np.concatenate, zip(*pending)))
            pending, count = [], 0
    if count:
        yield Anchors(*map(np.concatenate, zip(*pending)))


def _deduplicate_suffixes(
    contexts: np.ndarray, origins: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Keep only the earliest of a run's identical suffixes, so that duplicates do not skew a range.

    Also returns matches for the dropped suffixes. Those in later documents have all their windows removed,
    and those in the same text inherit the eventual match of the retained suffix.
    """
    dedup_keys = as_byte_strings(contexts), origins["nearest"], origins["farthest"]
    group_ids = np.cumsum(is_run_start(*dedup_keys))
    in_later_doc = origins["doc_id"] > aggregate_over_runs(
        np.minimum, origins["doc_id"], run_offsets(group_ids)
    )
    text_bounds = run_offsets(group_ids, origins["doc_id"], origins["text_hash"])
    lead = origins["position"] - aggregate_over_runs(
        np.minimum, origins["position"], text_bounds
    )
    extent = (
        origins["farthest"] * in_later_doc,
        (length - origins["nearest"]) * in_later_doc,
    )
    matches = parcels.to_records(
        _MATCH_DTYPE,
        origins["doc_id"],
        origins["text_hash"],
        origins["position"],
        lead,
        *extent,
    )
    keep_mask = (
        is_run_start(group_ids, origins["doc_id"], origins["text_hash"]) & ~in_later_doc
    )
    return contexts[keep_mask], origins[keep_mask], matches[~keep_mask]


def _partition_keys(
    contexts: np.ndarray, origins: np.ndarray, length: int
) -> np.ndarray:
    """Return each suffix's partition key: the prefix shared by all suffixes that have a window in common with it."""
    key_lengths = np.where(origins["is_window"], length, length // 2)
    return as_byte_strings(
        contexts[:, :length] * (np.arange(length) < key_lengths[:, None])
    )


def _partition_and_front_code(
    length: int, chosen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for run in batch.to_pylist():
            origins = parcels.unpack(run["origins"], _ORIGIN_DTYPE)
            contexts = parcels.unpack(run["surroundings"], np.uint8).reshape(
                len(origins), -1
            )
            keys = _partition_keys(contexts, origins, length)
            range_ids, order, bounds = parcels.group_by_destination(
                chosen.value.of(keys)
            )
            origins = origins.take(order)
            preceding = contexts[order, length:]
            origins["shared"], tails = front_code(contexts[order, :length], bounds)
            yield (
                range_ids,
                parcels.pack_runs(
                    tails, lengths_to_offsets(length - origins["shared"])[bounds]
                ),
                parcels.pack_runs(preceding.ravel(), bounds * preceding.shape[1]),
                parcels.pack_runs(origins, bounds),
            )


def _merge_range(length: int, buckets: int, parts: pa.Table) -> Columns:
    origins, bounds = parcels.unpack_runs(parts["origins"].to_pylist(), _ORIGIN_DTYPE)
    tails, preceding = (
        parcels.unpack_runs(parts[name].to_pylist(), np.uint8)[0]
        for name in ("tails", "preceding")
    )
    order, lcp = merge_runs(bounds, origins["shared"], tails.tobytes(), length)
    preceding = preceding.reshape(len(order), -1)[order]
    matches = _find_duplicate_windows(origins.take(order), lcp, preceding, length)
    return parcels.scatter(document_bucket(matches["doc_id"], buckets), matches)


def _find_duplicate_windows(
    origins: np.ndarray, lcp: np.ndarray, preceding: np.ndarray, length: int
) -> np.ndarray:
    """Return matches for the windows of sorted suffixes that also occur in an earlier document.

    Two windows that start n bytes before their suffixes are equal if the suffixes share a prefix of at least
    ``length - n`` bytes and the n preceding bytes are equal.
    """
    preceding_order = np.argsort(as_byte_strings(preceding), kind="stable")
    preceding_lcp = common_prefix_lengths(preceding[preceding_order])
    preceding_rank = np.argsort(preceding_order)
    doc_ids, nearest, farthest = (
        np.ascontiguousarray(origins[name])
        for name in ("doc_id", "nearest", "farthest")
    )
    before, after = np.zeros((2, len(origins)), np.uint8)
    for lookback in range(preceding.shape[1] + 1):
        rows = np.flatnonzero((nearest <= lookback) & (lookback <= farthest))
        suffix_groups = np.cumsum(lcp < length - lookback)[rows]
        prefix_groups = np.cumsum(preceding_lcp < lookback)[preceding_rank[rows]]
        order = sort_order(suffix_groups, prefix_groups)
        rows = rows[order]
        group_bounds = run_offsets(suffix_groups[order], prefix_groups[order])
        duplicates = rows[
            doc_ids[rows] > aggregate_over_runs(np.minimum, doc_ids[rows], group_bounds)
        ]
        before[duplicates], after[duplicates] = lookback, np.maximum(
            after[duplicates], length - lookback
        )
    return parcels.to_records(
        _MATCH_DTYPE,
        doc_ids,
        origins["text_hash"],
        origins["position"],
        0,
        before,
        after,
    )[after > 0]


def _build_spans(group: pa.Table) -> Columns:
    matches = parcels.gather(group, _MATCH_DTYPE)
    matches = matches.take(
        sort_order(
            matches["doc_id"],
            matches["text_hash"],
            matches["position"] - matches["lead"],
        )
    )
    is_text_start = is_run_start(matches["doc_id"], matches["text_hash"])
    text_indices = np.cumsum(is_text_start) - 1
    duplicate_bounds = run_offsets(text_indices, matches["position"] - matches["lead"])
    before, after = (
        aggregate_over_runs(np.maximum, matches[name], duplicate_bounds)
        for name in ("before", "after")
    )

    # Pack the text index into the high 32 bits so that a single sweep merges the intervals of all texts.
    positions = (text_indices << 32) + matches["position"]
    starts = np.sort((positions - before)[after > 0])
    stops = np.sort((positions + after)[after > 0])
    is_span_start = starts > np.concatenate([[-1], stops])[:-1]
    starts = starts[is_span_start]
    stops = stops[np.roll(is_span_start, -1)]
    bounds = run_offsets(starts >> 32)
    text_keys = matches[is_text_start].take(starts[bounds[:-1]] >> 32)
    spans = pc.make_struct(
        starts & 0xFFFFFFFF, stops & 0xFFFFFFFF, field_names=["start", "stop"]
    )
    return (
        text_keys["doc_id"].copy(),
        text_keys["text_hash"].copy(),
        as_lists(spans, bounds),
    )
