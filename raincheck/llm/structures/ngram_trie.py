"""One shard of an n-gram trie, stored as Elias-Fano encoded levels in a memory-mapped file.

Based on Pibiri and Venturini, "Handling massive n-gram datasets efficiently" (2019). Level k holds the
sorted k-grams. ``pointers`` holds the offset of each parent node's children. ``words`` holds each node's
last word id plus the value preceding its first sibling, so the whole level is non-decreasing and a child
can be found by a successor search relative to its context. Each node has two one-byte quantised weights.

N-grams are passed as columns of word ids and must be distinct and sorted. Id 0 terminates an n-gram early.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from raincheck.llm.arrays import lengths_to_offsets, is_run_start
from raincheck.llm.structures.elias_fano import EliasFano

_STEPS_PER_BIT = 8
ZERO, ONE = 255, 0
# Code-to-weight lookup table: steps of about 9% from 1 down to 2 ** -32, followed by zero.
WEIGHTS = np.append(np.exp2(-np.arange(ZERO) / _STEPS_PER_BIT), 0.0)

_SECTIONS_PER_LEVEL = 10


def quantise(weights: np.ndarray) -> np.ndarray:
    """Quantise weights in (0, 1] to the nearest one-byte codes."""
    return np.minimum(np.rint(-np.log2(weights) * _STEPS_PER_BIT), ZERO).astype(
        np.uint8
    )


class Level(NamedTuple):
    """A trie level. ``shares`` holds the nodes' discounted probabilities and ``backoffs`` their backoff weights.

    Backoff weights are omitted when they all equal one, as in the last level.
    """

    pointers: EliasFano
    words: EliasFano
    shares: bytes
    backoffs: bytes

    @classmethod
    def build(
        cls,
        child_counts: np.ndarray,
        words: np.ndarray,
        probs: np.ndarray,
        backoffs: np.ndarray,
    ) -> "Level":
        """Build a level from each parent's child count and the children's word ids and quantised weights."""
        pointers = lengths_to_offsets(child_counts)
        deltas = np.diff(words.astype(np.int64), prepend=0)
        first_child_idx = pointers[:-1][child_counts > 0]
        deltas[first_child_idx] = words[first_child_idx]
        weights = probs.tobytes(), (
            backoffs.tobytes() if (backoffs != ONE).any() else b""
        )
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(lengths_to_offsets(deltas)),
            *weights
        )

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, word) pair, or -1 if absent. Pairs must be in ascending order."""
        is_group_start = is_run_start(parents)
        group_idx = np.cumsum(is_group_start) - 1
        bounds = self.words.take(
            self.pointers.take((parents[is_group_start, None] + [0, 1]).ravel())
        )
        targets = bounds[0::2][group_idx] + words
        candidates = np.flatnonzero(targets <= bounds[1::2][group_idx])
        indices, values = self.words.successors(targets[candidates])
        nodes = np.full(len(parents), -1)
        nodes[candidates] = np.where(values == targets[candidates], indices - 1, -1)
        return nodes


def to_bytes(levels: Sequence[Level]) -> bytes:
    """Serialize a trie as the section count, the section sizes, and the 8-byte-aligned sections."""
    sections = [
        part
        for level in levels
        for part in (*level.pointers, *level.words, level.shares, level.backoffs)
    ]
    header = np.array([len(sections), *map(len, sections)], "<i8").tobytes()
    return b"".join(
        [header, *(section + bytes(-len(section) % 8) for section in sections)]
    )


def from_buffer(buffer: memoryview) -> list[Level]:
    """Return the levels of a serialized trie as zero-copy views, without decoding them."""
    count = int(np.frombuffer(buffer, "<i8", 1)[0])
    sizes = np.frombuffer(buffer, "<i8", count, 8)
    starts = 8 * (count + 1) + lengths_to_offsets(sizes + -sizes % 8)
    sections = [
        buffer[start : start + size]
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    levels = (
        sections[start : start + _SECTIONS_PER_LEVEL]
        for start in range(0, count, _SECTIONS_PER_LEVEL)
    )
    return [
        Level(EliasFano(*parts[:4]), EliasFano(*parts[4:8]), *parts[8:])
        for parts in levels
    ]


def lookup_prefixes(
    levels: Sequence[Level], ngrams: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quantised probability and backoff weight of every n-gram prefix, with one row per level.

    A prefix missing from the trie gets the codes for probability zero and backoff weight one.
    """
    shape = len(levels), len(ngrams[0])
    probs = np.full(shape, ZERO, np.uint8)
    backoffs = np.full(shape, ONE, np.uint8)
    rows = np.arange(shape[1])
    nodes = np.zeros(shape[1], np.int64)
    for depth, (level, column) in enumerate(zip(levels, ngrams)):
        has_word = column[rows] > 0
        rows, nodes = rows[has_word], nodes[has_word]
        words = column[rows]
        is_group_start = is_run_start(nodes, words)
        nodes = level.find(nodes[is_group_start], words[is_group_start])[
            np.cumsum(is_group_start) - 1
        ]
        rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        probs[depth, rows] = np.frombuffer(level.shares, np.uint8)[nodes]
        if len(level.backoffs):
            backoffs[depth, rows] = np.frombuffer(level.backoffs, np.uint8)[nodes]
    return probs, backoffs
