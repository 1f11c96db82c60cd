"""Map texts to word ids using an unbounded, hash-partitioned vocabulary that need not fit on one machine.

Texts are split into blocks. Each block dictionary-encodes its words and looks up only the distinct ones in the
vocabulary buckets, so even the most frequent word is shuffled only once per block.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from raincheck.llm import parcels
from raincheck.llm.arrays import (
    as_binary,
    rebatch_by_size,
    flatten,
    lengths_to_offsets,
    sort_order,
)
from raincheck.llm.runtime import Columns, map_batches, map_cogroups, map_groups
from raincheck.llm.words import find_words, hash_words, is_space, lower_ascii

VOCABULARY_SCHEMA = "bucket long, word binary, word_id long, count long"

_BLOCKS_SCHEMA = """doc_ids array<long>, lengths array<long>, tokens binary,
    requests array<struct<bucket: long, spellings: binary, uses: binary>>"""
_WORD_USAGE_DTYPE = np.dtype([("length", "<i4"), ("count", "<i4")])
_VOCAB_ENTRY_DTYPE = np.dtype([("word_id", "<i8"), ("count", "<i8")])


class TokenBlock(NamedTuple):
    """Documents as one token stream. An empty word before each marks its start and the end of the previous one.

    ``tokens`` are indices into ``word_ids`` and ``counts``, both of which are 0 for out-of-vocabulary words.
    """

    key: int
    doc_ids: list[int | None]
    offsets: np.ndarray
    tokens: np.ndarray
    word_ids: np.ndarray
    counts: np.ndarray


def split_into_blocks(texts: DataFrame, buckets: int, block_bytes: int) -> DataFrame:
    """Split texts into blocks of lowercased words. Materialize the result before use to keep block ids stable."""
    blocks = map_batches(
        texts, partial(_tokenize_batches, buckets, block_bytes), _BLOCKS_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def build_vocabulary(blocks: DataFrame, buckets: int) -> DataFrame:
    """Build a vocabulary from blocks. Words are ranked within each bucket, so frequent words get small ids."""
    return map_groups(
        blocks.select(inline("requests")),
        ["bucket"],
        partial(_count_bucket_words, buckets),
        VOCABULARY_SCHEMA,
    )


def with_word_ids(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each block with the vocabulary entries for its words, for use by :func:`read_blocks`."""
    requests = blocks.select("block", inline("requests"))
    responses = map_cogroups(
        requests,
        vocabulary,
        "bucket",
        _look_up_words,
        "block long, sender long, parcel binary",
    )
    return blocks.drop("requests").join(
        group_responses_by_block(responses, "entries"), "block"
    )


def group_responses_by_block(responses: DataFrame, output_col: str) -> DataFrame:
    """Collect each block's response payloads, sorted by sender. Their total size is bounded by the block size."""
    sorted_responses = sort_array(collect_list(struct("sender", "parcel")))
    return responses.groupBy("block").agg(sorted_responses["parcel"].alias(output_col))


def read_blocks(batch: pa.RecordBatch) -> Iterator[TokenBlock]:
    """Deserialize the blocks in a batch of :func:`with_word_ids` output."""
    for row in batch.select(
        ["block", "doc_ids", "lengths", "tokens", "entries"]
    ).to_pylist():
        entries = parcels.unpack_runs(row["entries"], _VOCAB_ENTRY_DTYPE)[0]
        tokens = parcels.unpack(row["tokens"], np.int32)
        offsets = lengths_to_offsets(row["lengths"])
        yield TokenBlock(
            row["block"],
            row["doc_ids"],
            offsets,
            tokens,
            entries["word_id"].copy(),
            entries["count"].copy(),
        )


def _tokenize_batches(
    buckets: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in rebatch_by_size(batches, block_bytes):
        data, offsets = flatten(chunk["text"])
        words, bounds = find_words(lower_ascii(data), offsets, ~is_space(data))
        word_bytes, starts = flatten(words)
        encoded = as_binary(
            word_bytes, np.insert(starts, bounds[:-1], starts[bounds[:-1]])
        ).dictionary_encode()
        distinct_words = encoded.dictionary
        tokens = encoded.indices.to_numpy()

        bucket_ids, order, bucket_bounds = parcels.group_by_destination(
            hash_words(distinct_words) % buckets
        )
        dict_bytes, dict_offsets = flatten(distinct_words.take(order))
        usage = parcels.to_records(
            _WORD_USAGE_DTYPE, np.diff(dict_offsets), np.bincount(tokens)[order]
        )
        requests = list(
            zip(
                bucket_ids,
                parcels.pack_runs(dict_bytes, dict_offsets[bucket_bounds]),
                parcels.pack_runs(usage, bucket_bounds),
            )
        )
        inverse_order = sort_order(order).astype(np.int32)
        yield [chunk["doc_id"].to_pylist()], [np.diff(bounds) + 1], [
            parcels.pack(inverse_order[tokens])
        ], [requests]


def _unpack_requests(requests: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the requested words, their per-block counts, and the offsets of each request."""
    usage, offsets = parcels.unpack_runs(
        requests["uses"].to_pylist(), _WORD_USAGE_DTYPE
    )
    word_bytes, _ = parcels.unpack_runs(requests["spellings"].to_pylist(), np.uint8)
    return (
        as_binary(word_bytes, lengths_to_offsets(usage["length"])),
        usage["count"].copy(),
        offsets,
    )


def _count_bucket_words(buckets: int, requests: pa.Table) -> Columns:
    words, counts, _ = _unpack_requests(requests)
    word_counts = pa.table({"word": words, "count": counts})
    totals = word_counts.group_by("word", use_threads=False).aggregate(
        [("count", "sum")]
    )
    ranked = totals.sort_by([("count_sum", "descending"), ("word", "ascending")])
    bucket = np.full(len(ranked), requests["bucket"][0].as_py())
    word_ids = 1 + bucket + buckets * np.arange(len(ranked))
    return (
        bucket,
        ranked["word"].combine_chunks(),
        word_ids,
        ranked["count_sum"].combine_chunks(),
    )


def _look_up_words(requests: pa.Table, vocabulary: pa.Table) -> Columns:
    if not len(requests):
        return [], [], []
    words, _, offsets = _unpack_requests(requests)
    vocab_indices = pc.index_in(words, vocabulary["word"].combine_chunks())
    entry_columns = (
        vocabulary[name].take(vocab_indices).fill_null(0).to_numpy()
        for name in _VOCAB_ENTRY_DTYPE.names
    )
    entries = parcels.pack_runs(
        parcels.to_records(_VOCAB_ENTRY_DTYPE, *entry_columns), offsets
    )
    return requests["block"].to_numpy(), requests["bucket"].to_numpy(), entries
