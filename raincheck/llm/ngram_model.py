"""Train and score with a corpus-wide n-gram language model, stored as a sharded Elias-Fano trie.

Smoothing is interpolated absolute discounting (Ney, Essen and Kneser, 1994), down to an add-one unigram::

    P(word | context) = share(context, word) + backoff(context) * P(word | shorter context)

The model is not pruned. N-grams are sharded by their first word, so a single trie traversal yields the
weights of all prefixes of an n-gram. To limit skew, a prefix too frequent for one shard is split by its next
word, and its own weights are stored in a small table instead. During scoring, each block sends lookup requests
for its distinct n-grams to the shards and receives a few bytes per n-gram, so no task loads the whole model.

A model directory contains the ``vocabulary``, ``split_prefixes`` and ``shards`` Parquet tables, the trie files
in ``tries``, and ``model.json``, which is written last.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, count, inline, length, lit

from raincheck.errors import RaincheckError
from raincheck.llm import parcels, task_files, vocabulary
from raincheck.llm.arrays import (
    rebatch_by_size,
    distinct_rows,
    mix64,
    lengths_to_offsets,
    is_run_start,
    run_offsets,
    sort_order,
)
from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    select_id_and_bytes,
    map_batches,
    map_groups,
    partition_count,
    materialize,
    stored,
    sum_column,
)
from raincheck.llm.structures import ngram_trie
from raincheck.llm.structures.ngram_trie import WEIGHTS, Level, quantise
from raincheck.llm.vocabulary import TokenBlock
from raincheck.sources.filesystem import Location, require_existing_path

_BYTES_PER_TOKEN = 6
_BLOCKS_PER_BUCKET = 4
# A prefix is split when its count exceeds both of these fractions: of a shard's tokens and of all tokens.
_SPLIT_FRACTION_OF_SHARD = 1 / 4
_SPLIT_FRACTION_OF_CORPUS = 2**-22
_LOOKUP_BATCH_BYTES = 5 << 20

_SHARD_SCHEMA = "shard long, n_ngrams long, n_bytes long, split_keys array<long>, split_children array<long>"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class NgramModel(NamedTuple):
    """Metadata of a saved model. ``tokens`` and ``words`` count total and distinct tokens, including end-of-text."""

    folder: str
    order: int
    discount: float
    buckets: int
    shards: int
    block_bytes: int
    tokens: int
    words: int
    id_type: str

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> "NgramModel":
        """Load the metadata of a model saved by :func:`train_ngram_model`."""
        metadata_json = Location(
            spark, require_existing_path(spark, f"{model_dir}/model.json")
        ).read_text()
        return cls(**json.loads(metadata_json))._replace(
            folder=Location(spark, model_dir).uri
        )

    def layout(self, *extra_fields: str) -> np.dtype:
        """Return the structured dtype for an n-gram's word ids followed by ``extra_fields``."""
        return np.dtype(
            [
                (name, self.id_type)
                for name in [*(f"word{n}" for n in range(self.order)), *extra_fields]
            ]
        )

    def answer_layout(self) -> np.dtype:
        """Return the lookup response dtype: share codes for prefixes of 2+ words, then backoff codes for contexts."""
        return np.dtype(
            [
                (f"{kind}{n}", "u1")
                for kind in ("share", "backoff")
                for n in range(1, self.order)
            ]
        )

    def trie_file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard:08d}.trie"


def train_ngram_model(
    docs: DataFrame,
    model_dir: str,
    order: int = 3,
    discount: float = 0.75,
    shard_tokens: int = 800_000,
) -> NgramModel:
    """Train a model on the text of every row and save it to a new directory.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased and an end-of-text token appended. Null or
    empty text yields only that token. Rows are not deduplicated. With empty input, every token is unknown.
    ``shard_tokens`` is the approximate number of tokens a task holds in memory and does not affect scores.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError("the order is at least 2, and the discount between 0 and 1")
    spark = docs.sparkSession
    texts = select_id_and_bytes(docs)
    location = Location(spark, model_dir)
    if location.names():
        raise RaincheckError(f"{model_dir} is not empty")
    block_bytes = shard_tokens * _BYTES_PER_TOKEN
    n_buckets = partition_count(
        sum_column(texts, length("text")), block_bytes * _BLOCKS_PER_BUCKET
    )
    with ScratchSpace() as scratch:
        raw_blocks = scratch.store(
            vocabulary.split_into_blocks(texts, n_buckets, block_bytes)
        )
        vocab = materialize(
            vocabulary.build_vocabulary(raw_blocks, n_buckets),
            f"{location.uri}/vocabulary",
        )
        blocks = scratch.store(vocabulary.with_word_ids(raw_blocks, vocab))
        scratch.discard(raw_blocks)

        n_tokens, n_words, max_id = (
            vocab.agg(F.sum("count"), count("*"), F.max("word_id")).fillna(0).first()
        )
        n_shards = partition_count(n_tokens, shard_tokens)
        id_type = "<i4" if max_id < 2**31 else "<i8"
        model = NgramModel(
            location.uri,
            order,
            discount,
            n_buckets,
            n_shards,
            block_bytes,
            n_tokens,
            n_words,
            id_type,
        )
        threshold = max(
            shard_tokens * _SPLIT_FRACTION_OF_SHARD,
            n_tokens * _SPLIT_FRACTION_OF_CORPUS,
        )
        frequent_prefixes = scratch.store(
            _find_frequent_prefixes(blocks, order, threshold)
        )
        _store_split_prefixes(
            frequent_prefixes, _build_tries(blocks, frequent_prefixes, model), model
        )
    (location / "model.json").publish_text(json.dumps(model._asdict()))
    return model


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Score every row, including duplicates and rows with a null id. Returns ``doc_id`` and:

    - ``n_tokens``, the token count including end-of-text, and ``n_known``, the in-vocabulary token count;
    - ``base_score``, the log10 probability under the add-one unigram model;
    - ``score``, the log10 probability under the full model, with weights quantised to about 4 %.

    All out-of-vocabulary words map to one unknown token. Null or empty text is scored as just end-of-text.
    """
    spark = docs.sparkSession
    vocab = spark.read.schema(vocabulary.VOCABULARY_SCHEMA).parquet(
        f"{model.folder}/vocabulary"
    )
    prefixes = _SplitPrefixes.broadcast(
        spark.read.parquet(f"{model.folder}/split_prefixes")
    )
    with ScratchSpace() as scratch:
        raw_blocks = scratch.store(
            vocabulary.split_into_blocks(
                select_id_and_bytes(docs), model.buckets, model.block_bytes
            )
        )
        blocks = scratch.store(vocabulary.with_word_ids(raw_blocks, vocab))
        scratch.discard(raw_blocks)

        requests = map_batches(
            blocks,
            partial(_emit_lookup_requests, model, prefixes),
            "block long, shard long, parcel binary",
        )
        # Any task can memory-map any trie, so Spark is free to split a skewed shard's requests across tasks.
        rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
        responses = map_batches(
            rebalanced,
            partial(_serve_lookup_requests, model),
            "block long, sender long, parcel binary",
        )
        joined = blocks.join(
            vocabulary.group_responses_by_block(scratch.store(responses), "answers"),
            "block",
        )
        return stored(
            map_batches(joined, partial(_score_batches, model, prefixes), _SCORE_SCHEMA)
        )


class _SplitPrefixes(NamedTuple):
    """Lookup table of the prefixes split across shards, sorted by 64-bit key.

    Each accounts for a minimum fraction of all tokens, so a level has fewer than 2 ** 22 at any corpus size.
    """

    keys: np.ndarray
    values: dict[str, np.ndarray]

    @classmethod
    def broadcast(cls, prefixes: DataFrame) -> Broadcast:
        table = prefixes.toArrow().sort_by("key")
        columns = {name: table[name].to_numpy() for name in table.column_names}
        return prefixes.sparkSession.sparkContext.broadcast(
            cls(columns.pop("key"), columns)
        )

    def trace(
        self, ngrams: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the key of each n-gram's shortest unsplit prefix. Expects sorted n-grams.

        Also returns, per prefix length, the rows whose prefix is split and that prefix's index in this table.
        """
        keys = np.zeros(len(ngrams[0]), np.int64)
        rows = np.arange(len(ngrams[0]))
        matches = []
        for column in ngrams:
            keys[rows] = extended_keys = _extend_prefix_keys(keys[rows], column[rows])
            runs = run_offsets(extended_keys)
            indices = np.searchsorted(self.keys, extended_keys[runs[:-1]])
            is_split = indices < np.searchsorted(
                self.keys, extended_keys[runs[:-1]], "right"
            )
            rows = rows[np.repeat(is_split, np.diff(runs))]
            matches.append(
                (rows, np.repeat(indices[is_split], np.diff(runs)[is_split]))
            )
        return keys, matches


def _extend_prefix_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the hash keys of the prefixes extended by one word. The empty prefix has key 0."""
    return mix64((keys + words + 1).view(np.uint64)).view(np.int64)


def _extract_ngrams(
    block: TokenBlock, order: int, word_ids: np.ndarray
) -> list[np.ndarray]:
    """Return the n-gram starting at each token, truncated at the document boundary or before word id 0."""
    token_ids = word_ids[block.tokens]
    is_word = np.ones(len(token_ids), bool)
    is_word[block.offsets[:-1]] = False
    columns = [token_ids]
    for shift in range(1, order):
        can_extend = (columns[-1] > 0) & (shift == 1 or np.roll(is_word, 1 - shift))
        columns.append(np.roll(token_ids, -shift) * can_extend)
    return columns


def _distinct_ngrams(
    block: TokenBlock, model: NgramModel
) -> tuple[list[np.ndarray], np.ndarray]:
    return distinct_rows(
        *_extract_ngrams(block, model.order, block.word_ids.astype(model.id_type))
    )


def _find_frequent_prefixes(
    blocks: DataFrame, order: int, threshold: float
) -> DataFrame:
    """Return ``key``, ``parent`` and exact ``count`` of the prefixes to split, which contain only frequent words."""

    def count_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            block for batch in batches for block in vocabulary.read_blocks(batch)
        ):
            columns = _extract_ngrams(
                block, order - 1, block.word_ids * (block.counts > threshold)
            )
            prefixes, inverse = distinct_rows(
                *(column[columns[0] > 0] for column in columns)
            )
            counts = np.bincount(inverse)
            keys = list(
                accumulate(
                    prefixes,
                    _extend_prefix_keys,
                    initial=np.zeros(len(counts), np.int64),
                )
            )
            for parent, key, word in zip(keys, keys[1:], prefixes):
                yield key[word > 0], parent[word > 0], counts[word > 0]

    by_prefix = map_batches(
        blocks, count_prefixes, "key long, parent long, count long"
    ).groupBy("key", "parent")
    return by_prefix.agg(F.sum("count").alias("count")).filter(col("count") > threshold)


def _build_tries(
    blocks: DataFrame, frequent_prefixes: DataFrame, model: NgramModel
) -> DataFrame:
    prefixes = _SplitPrefixes.broadcast(frequent_prefixes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in (
            block for batch in batches for block in vocabulary.read_blocks(batch)
        ):
            ngrams, inverse = _distinct_ngrams(block, model)
            count_records = parcels.to_records(
                model.layout("count"), *ngrams, np.bincount(inverse)
            )
            yield parcels.scatter(
                prefixes.value.trace(ngrams)[0] % model.shards, count_records
            )

    # Write a file even for empty shards, so that a missing file is always an error.
    placeholders = blocks.sparkSession.range(model.shards).select(
        "id", lit(parcels.EMPTY_PAYLOAD)
    )
    counts = map_batches(blocks, count_ngrams, "shard long, parcel binary").union(
        placeholders
    )
    shard_stats = map_groups(
        counts, ["shard"], partial(_build_trie, model, prefixes), _SHARD_SCHEMA
    )
    return materialize(shard_stats, f"{model.folder}/shards")


def _build_trie(model: NgramModel, prefixes: Broadcast, group: pa.Table) -> Columns:
    """Build and write one shard's trie. Return its size and its number of unsplit children per split prefix."""
    records = parcels.gather(group, model.layout("count"))
    ngrams, inverse = distinct_rows(*(records[name] for name in model.layout().names))
    cumulative_counts = lengths_to_offsets(
        np.bincount(inverse, records["count"]).astype(np.int64)
    )
    del records, inverse
    split_prefixes = prefixes.value
    split_children = np.zeros(len(split_prefixes.keys), np.int64)

    levels, n_ngrams = [], 0
    parent_counts = np.array([model.tokens])
    parent_indices = np.array([-1])
    is_prefix_start = [
        is_run_start(*ngrams[: depth + 1]) for depth in range(model.order)
    ]
    is_node = [
        *(mask & (column > 0) for mask, column in zip(is_prefix_start, ngrams)),
        np.zeros_like(is_prefix_start[0]),
    ]
    fanouts = np.array([is_node[0].sum()])
    for depth, (split_rows, split_indices) in enumerate(
        split_prefixes.trace(ngrams)[1]
    ):
        bounds = np.append(
            np.flatnonzero(is_prefix_start[depth]), len(is_prefix_start[depth])
        )
        starts, stops = (
            offsets[is_node[depth][bounds[:-1]]]
            for offsets in (bounds[:-1], bounds[1:])
        )
        prefix_indices = np.full(len(is_prefix_start[depth]), -1, np.int32)
        prefix_indices[split_rows] = split_indices
        prefix_indices = prefix_indices[starts]
        counts = cumulative_counts[stops] - cumulative_counts[starts]
        counts[prefix_indices >= 0] = split_prefixes.values["count"][
            prefix_indices[prefix_indices >= 0]
        ]
        parents_of_unsplit = np.repeat(parent_indices, fanouts)[prefix_indices < 0]
        split_children += np.bincount(
            parents_of_unsplit[parents_of_unsplit >= 0],
            minlength=len(split_prefixes.keys),
        )

        child_offsets = lengths_to_offsets(is_node[depth + 1])
        n_children = child_offsets[stops] - child_offsets[starts]
        shares = quantise((counts - model.discount) / np.repeat(parent_counts, fanouts))
        backoffs = quantise(
            np.where(n_children > 0, model.discount * n_children / counts, 1.0)
        )
        levels.append(Level.build(fanouts, ngrams[depth][starts], shares, backoffs))
        fanouts = n_children
        parent_counts = counts
        parent_indices = prefix_indices
        n_ngrams = n_ngrams + len(starts)

    shard = group["shard"][0].as_py()
    trie_bytes = ngram_trie.to_bytes(levels)
    task_files.write_atomically(model.trie_file(shard), trie_bytes)
    has_children = split_children > 0
    return (
        [shard],
        [n_ngrams],
        [len(trie_bytes)],
        [split_prefixes.keys[has_children]],
        [split_children[has_children]],
    )


def _store_split_prefixes(
    prefixes: DataFrame, shard_stats: DataFrame, model: NgramModel
) -> None:
    per_shard = shard_stats.select(
        inline(arrays_zip("split_keys", "split_children"))
    ).toDF("key", "children")
    child_counts = (
        per_shard.union(prefixes.select("parent", lit(1)))
        .groupBy("key")
        .agg(F.sum("children").alias("n"))
    )
    parent_counts = prefixes.select(
        col("key").alias("parent"), col("count").alias("parent_count")
    )
    joined = prefixes.join(child_counts, "key").join(parent_counts, "parent", "left")
    share = (col("count") - model.discount) / coalesce(
        "parent_count", lit(model.tokens)
    )
    backoff = model.discount * col("n") / col("count")
    weights = joined.select("key", share.alias("share"), backoff.alias("backoff"))
    materialize(weights, f"{model.folder}/split_prefixes")


def _emit_lookup_requests(
    model: NgramModel, prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        block for batch in batches for block in vocabulary.read_blocks(batch)
    ):
        ngrams, _ = _distinct_ngrams(block, model)
        destinations = prefixes.value.trace(ngrams)[0] % model.shards
        shards, requests = parcels.scatter(
            destinations, parcels.to_records(model.layout(), *ngrams)
        )
        yield [block.key] * len(shards), shards, requests


def _serve_lookup_requests(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in rebatch_by_size(batches, _LOOKUP_BATCH_BYTES, "parcel"):
        for start, stop in pairwise(run_offsets(chunk["shard"].to_numpy())):
            shard = chunk["shard"][start].as_py()
            requests, offsets = parcels.unpack_runs(
                chunk["parcel"][start:stop].to_pylist(), model.layout()
            )
            ngrams, inverse = distinct_rows(
                *(requests[name] for name in requests.dtype.names)
            )
            levels = ngram_trie.from_buffer(
                memoryview(task_files.memory_map(model.trie_file(shard)))
            )
            shares, backoffs = ngram_trie.lookup_prefixes(levels, ngrams)
            codes = parcels.to_records(
                model.answer_layout(), *shares[1:], *backoffs[:-1]
            )
            yield chunk["block"][start:stop], chunk["shard"][
                start:stop
            ], parcels.pack_runs(codes.take(inverse), offsets)


def _score_batches(
    model: NgramModel, prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for block, responses in zip(vocabulary.read_blocks(batch), batch["answers"]):
            ngrams, inverse = _distinct_ngrams(block, model)
            shares, backoffs = _assemble_weight_codes(
                ngrams, responses.as_py(), model, prefixes.value
            )
            unigram_probs = ((block.counts + 1) / (model.tokens + model.words + 1))[
                block.tokens
            ]
            probs = unigram_probs
            for context_length, (share, backoff) in enumerate(zip(shares, backoffs), 1):
                ngram_indices = np.roll(inverse, context_length)
                probs = (
                    WEIGHTS[share[ngram_indices]]
                    + WEIGHTS[backoff[ngram_indices]] * probs
                )
            per_token = (
                (block.counts > 0).astype(np.int64)[block.tokens],
                np.log10(unigram_probs),
                np.log10(probs),
            )
            # The empty token that starts a document is scored as the previous document's end-of-text.
            sums = (
                np.add.reduceat(np.roll(values, -1), block.offsets[:-1])
                for values in per_token
            )
            yield block.doc_ids, np.diff(block.offsets), *sums


def _assemble_weight_codes(
    ngrams: Sequence[np.ndarray],
    responses: Sequence[bytes],
    model: NgramModel,
    prefixes: _SplitPrefixes,
) -> list[np.ndarray]:
    """Return the share and backoff codes of a block's distinct n-grams, with one row per context length."""
    keys, split_matches = prefixes.trace(ngrams)
    records, _ = parcels.unpack_runs(responses, model.answer_layout())
    codes = np.empty((records.itemsize, len(keys)), np.uint8)
    codes[:, sort_order(keys % model.shards)] = (
        records.view(np.uint8).reshape(len(keys), -1).T
    )
    shares, backoffs = np.split(codes, 2)
    for depth, (rows, indices) in enumerate(split_matches[:-1]):
        backoffs[depth, rows] = quantise(prefixes.values["backoff"][indices])
        if depth:
            shares[depth - 1, rows] = quantise(prefixes.values["share"][indices])
    return [shares, backoffs]
