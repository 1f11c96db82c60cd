"""Byte-level BPE using dynamic programming over prefixes, equivalent to merging by rank.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to the same
two tokens. Each prefix of a piece therefore has one valid last token: the one compatible with the last
token of the preceding prefix. The table of last tokens is filled left to right, then backtracked from the end.
Later bytes never change an entry, which makes appends exact and keeps the effect of an edit local.
"""

import base64
import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from raincheck.llm.arrays import as_binary, as_lists, rebatch_by_size, flatten
from raincheck.llm.runtime import (
    Columns,
    broadcast_file,
    select_id_and_bytes,
    map_batches,
    text_bytes,
)
from raincheck.llm.words import CachedEncoder, find_word_boundaries

# Pre-tokenization pattern for the rank files: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2 << 20
_PAIR_CACHE_SIZE = 1 << 18
_START = -1


def encode_documents(
    docs: DataFrame, ranks_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id`` and ``ids`` using a file of base64 tokens and ranks, without a shuffle.

    Each match of :data:`SPLIT_PATTERN` is encoded independently, with no special tokens. Null or empty
    text yields no ids. Duplicate rows and rows with a null id are encoded like any other. Runtime is
    linear even for one very long piece. ``with_decoded`` adds a column with the decoded bytes.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = _get_codec(ranks.value)
        for chunk in rebatch_by_size(batches, _CHUNK_BYTES):
            ids = as_lists(*codec.texts.encode(chunk["text"]))
            yield chunk["doc_id"], ids, *([codec.decode(ids)] if with_decoded else [])

    return map_batches(
        select_id_and_bytes(docs),
        encode_batches,
        "doc_id long, ids array<int>" + ", decoded binary" * with_decoded,
    )


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids``. Nulls yield no bytes; an unknown id raises an error."""
    ranks = broadcast_file(encoded.sparkSession, ranks_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], _get_codec(ranks.value).decode(batch["ids"])

    return map_batches(
        encoded.select(*_id_columns()), decode_batches, "doc_id long, decoded binary"
    )


def apply_edits(edits: DataFrame, ranks_file: str) -> DataFrame:
    """Apply each row's edit and return ``doc_id`` and the new ``ids``, re-encoding only the affected words.

    Each row has ``doc_id``, ``ids``, and a ``replacement`` for the zero-based code point range
    ``[start, stop)``. A null position means the end of the text, so a row with both null is an append.
    A null replacement is a deletion.
    """
    ranks = broadcast_file(edits.sparkSession, ranks_file)
    edit_rows = edits.select(*_id_columns(), "start", "stop", text_bytes("replacement"))

    def splice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            arguments = (column.to_pylist() for column in batch.columns[1:])
            yield batch["doc_id"], list(map(_get_codec(ranks.value).splice, *arguments))

    return map_batches(edit_rows, splice_batches, "doc_id long, ids array<int>")


class PrefixCodec:
    """BPE encoder and decoder for one vocabulary. Bytes are represented internally as Latin-1 strings."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._spellings = {rank: token for token, rank in self._ranks.items()}
        self._size = max(self._spellings) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(map(tokens_by_rank.get, range(self._size)), pa.binary())
        self._endings = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._endings.add_word(token, (rank, len(token)))
        self._endings.make_automaton()
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._pairs: dict[int, bool] = {}
        self._latest = "", [_START]
        self.texts = CachedEncoder(self.encode)

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids."""
        ids = []
        for piece in self._pieces(text):
            ids += self._encode_piece(piece.encode().decode("latin-1"))
        return ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids, row_offsets = flatten(ids)
        data, token_offsets = self._spell(flat_ids)
        return as_binary(data, token_offsets[row_offsets])

    def splice(
        self, ids: list[int], start: int | None, stop: int | None, replacement: bytes
    ) -> list[int]:
        """Return the ids after replacing a code point range, reusing those outside the nearest safe boundaries."""
        data, token_offsets = self._spell(np.array(ids, np.int32))
        old_bytes = data.tobytes()
        text = old_bytes.decode()
        start_byte = len(text[:start].encode())
        stop_byte = max(start_byte, len(text[:stop].encode()))
        # A word boundary depends on the two bytes before it and the one after it.
        boundaries = find_word_boundaries(data, np.array([0, len(old_bytes)]))
        low = boundaries[boundaries < start_byte].max(initial=0)
        high = boundaries[boundaries > stop_byte + 1].min(initial=len(old_bytes))
        reencoded_ids = self.encode(
            (
                old_bytes[low:start_byte] + replacement + old_bytes[stop_byte:high]
            ).decode(errors="replace")
        )
        return (
            ids[: np.searchsorted(token_offsets, low)]
            + reencoded_ids
            + ids[np.searchsorted(token_offsets, high) :]
        )

    def last_tokens(
        self, piece: str, prefix_table: Sequence[int] = (_START,)
    ) -> list[int]:
        """Return the last token of each prefix of ``piece``, indexed by length, resuming from ``prefix_table``."""
        table = list(prefix_table)
        pair_cache = self._pairs
        vocab_size = self._size
        prefix_length = len(table) - 1
        for position, (token, length) in self._endings.iter(piece):
            if position == prefix_length:
                prev_token = table[-length]
                is_compatible = pair_cache.get(prev_token * vocab_size + token)
                if is_compatible or (
                    is_compatible is None and self._fits(prev_token, token)
                ):
                    table.append(token)
                    prefix_length += 1
        if prefix_length < len(piece):
            raise ValueError(
                f"the vocabulary has no token for the byte {ord(piece[prefix_length])}"
            )
        return table

    def _encode_piece(self, piece: str) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        cached_piece, table = self._latest
        table = self.last_tokens(
            piece, table if piece.startswith(cached_piece) else table[:1]
        )
        self._latest = piece, table
        ids, length = [], len(piece)
        while length:
            ids.append(table[length])
            length -= len(self._spellings[table[length]])
        return ids[::-1]

    def _fits(self, prev_token: int, token: int) -> bool:
        """Check whether merging the bytes of two tokens by rank reproduces the same pair."""
        expected = [
            self._spellings[rank] for rank in (prev_token, token) if rank != _START
        ]
        parts = list("".join(expected))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            merge_index = ranks.index(min_rank)
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        if len(self._pairs) >= _PAIR_CACHE_SIZE:
            self._pairs.clear()
        self._pairs[prev_token * self._size + token] = parts == expected
        return parts == expected

    def _spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        tokens = self._bytes.take(pa.array(ids, mask=(ids < 0) | (ids >= self._size)))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        return flatten(tokens)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file into a mapping from token to rank."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, content.splitlines()))
    }


@lru_cache(maxsize=1)
def _get_codec(content: bytes) -> PrefixCodec:
    """Return one codec per worker process, so that its caches are shared across tasks."""
    return PrefixCodec(parse_ranks(content))


def _id_columns() -> list[Column]:
    ids = array_compact(
        coalesce(col("ids").cast("array<int>"), array().cast("array<int>"))
    )
    return [col("doc_id").cast("long"), ids.alias("ids")]
