"""Vectorized word splitting, hashing and encoding for batches of texts."""

import unicodedata
from array import array
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import (
    as_binary,
    sliding_uint64_view,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_OVERHEAD = 130
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (space, and tab through carriage return)."""
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return (data | 0x20) - ord("a") < 26


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | ((data - ord("A") < 26).view(np.uint8) << 5)


def find_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words (runs of bytes selected by ``word_mask`` within a text) and each text's offset into them."""
    is_word_start = np.append(word_mask, False)
    is_word_start[1:-1] &= ~word_mask[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = word_mask[text_starts]
    word_bytes = data[word_mask]
    bounds = np.append(np.flatnonzero(is_word_start[:-1][word_mask]), len(word_bytes))
    return as_binary(word_bytes, bounds), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def unicode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply :func:`find_words` to Unicode letters, marks and digits. Texts must be valid UTF-8.

    Chinese and Japanese have no spaces between words, so every ideograph starts a new word.
    """
    data, offsets = flatten(texts)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    bounds = np.append(
        np.flatnonzero(data[non_ascii_indices] >= 0xC0), len(non_ascii_indices)
    )
    encoded = as_binary(data[non_ascii_indices], bounds).dictionary_encode()
    characters = [char_bytes.decode() for char_bytes in encoded.dictionary.tolist()]
    char_indices = encoded.indices.to_numpy()
    is_word_char = np.array(
        [unicodedata.category(character)[0] in "LMN" for character in characters], bool
    )
    is_ideograph = np.array(
        [unicodedata.name(character, "").startswith("CJK") for character in characters],
        bool,
    )

    word_mask = is_letter(data) | (data - ord("0") < 10)
    word_mask[non_ascii_indices] = np.repeat(
        is_word_char[char_indices], np.diff(bounds)
    )
    split_offsets = np.sort(
        np.concatenate(
            [offsets, non_ascii_indices[bounds[:-1][is_ideograph[char_indices]]]]
        )
    )
    words, segment_offsets = find_words(data, split_offsets, word_mask)
    return words, segment_offsets[np.searchsorted(split_offsets, offsets)]


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    data, offsets = flatten(words)
    lengths = np.diff(offsets)
    chunk_counts = lengths // 8 + 1
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).view(np.uint64)
    values = sliding_uint64_view(np.pad(data, (0, 8)))[
        np.repeat(offsets[:-1], chunk_counts) + chunk_offsets
    ]
    values <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        mix64(mix64(remaining_bytes) + values), lengths_to_offsets(chunk_counts)[:-1]
    )


class CachedEncoder:
    """Encodes texts word by word, memoizing each distinct word in a size-bounded cache.

    Texts are split before whitespace that follows non-whitespace, and before a comma or period that
    follows a letter. The result is exact for tokenizers whose tokens never span these boundaries.
    """

    def __init__(self, encode_word: Callable[[str], Sequence[int]]):
        self._encode_word = encode_word
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of UTF-8 texts and each text's offset into them. Invalid bytes become U+FFFD."""
        data, offsets = flatten(texts)
        split_offsets = find_word_boundaries(data, offsets)
        words = as_binary(data, split_offsets).dictionary_encode()
        cache = self._known
        encoded = pa.array(
            [
                cache.get(word) or self._learn(word)
                for word in words.dictionary.tolist()
            ],
            pa.binary(),
        )
        self._forget_newest()
        ids, bounds = flatten(encoded.take(words.indices))
        return ids.view(np.int32), bounds[np.searchsorted(split_offsets, offsets)] // 4

    def _learn(self, word: bytes) -> bytes:
        ids = array("i", self._encode_word(word.decode(errors="replace"))).tobytes()
        if ids:
            self._known[word] = ids
            self._known_bytes += len(word) + len(ids) + _CACHE_ENTRY_OVERHEAD
        return ids

    def _forget_newest(self) -> None:
        """Evict the newest entries until the cache fits its size limit, since frequent words are cached early."""
        while self._known_bytes > _CACHE_BYTES:
            word, ids = self._known.popitem()
            self._known_bytes -= len(word) + len(ids) + _CACHE_ENTRY_OVERHEAD


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which :class:`CachedEncoder` splits, including all text boundaries."""
    space_mask = is_space(data)
    maybe_space = space_mask.copy()
    for marker_byte in _WIDE_SPACE_BYTES:
        maybe_space[1:] |= (data[:-1] == marker_byte) & (data[1:] >= 0x80)
    punctuation_mask = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (space_mask[1:] & ~maybe_space[:-1]) | (
        punctuation_mask[1:] & is_letter(data[:-1])
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
