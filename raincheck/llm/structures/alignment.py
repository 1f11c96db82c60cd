"""Smith-Waterman local alignment of two word sequences."""

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_UNIT = 1 << 32
_BLOCK_CELLS = 1 << 14


class Alignment(NamedTuple):
    """The best alignment score and the passage span ``[start, stop)`` that achieves it."""

    score: int
    start: int
    stop: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Align one item with one passage."""
    return Alignment(*align_all([item], [passage])[0].tolist())


def align_all(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a row of :class:`Alignment` fields per item-passage pair, batching pairs of similar length."""

    def get_length_bucket(idx: int) -> tuple[int, int]:
        return len(passages[idx]).bit_length(), len(items[idx]).bit_length()

    alignments = np.zeros((len(items), len(Alignment._fields)), np.int64)
    order = sorted(
        range(len(items)), key=lambda idx: (get_length_bucket(idx), len(items[idx]))
    )
    for bucket, group in groupby(order, get_length_bucket):
        indices = list(group)
        block_size = max(_BLOCK_CELLS >> max(bucket), 1)
        for start in range(0, len(indices), block_size):
            block = indices[start : start + block_size]
            alignments[block] = _align_block(
                [items[idx] for idx in block], [passages[idx] for idx in block]
            )
    return alignments


def _align_block(
    items: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> np.ndarray:
    """Align a block of pairs one scoring-matrix row at a time, using memory linear in the passage lengths.

    Each cell packs its score in the high bits and its path's start column in the low bits. The gap penalty
    is linear, so horizontal gaps are resolved by a running maximum over the row plus per-column offsets.
    Padding never matches, so an optimal path cannot end in it.
    """
    (item_words, item_mask), (passage_words, passage_mask) = _pad_sequences(
        items
    ), _pad_sequences(passages)
    initial_row = np.arange(passage_words.shape[1] + 1)
    gap_offsets = initial_row * (-GAP * _UNIT)
    row = np.tile(initial_row, (len(passage_words), 1))
    best = row.copy()
    for word, is_word in zip(item_words.T[:, :, None], item_mask.T[:, :, None]):
        diagonal = row[:, :-1] + np.where(
            (passage_words == word) & passage_mask & is_word,
            MATCH * _UNIT,
            MISMATCH * _UNIT,
        )
        row = np.maximum(initial_row, row + GAP * _UNIT)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row + gap_offsets, axis=1) - gap_offsets
        np.maximum(best, row, out=best)
    stop = np.argmax(best // _UNIT, axis=1)
    return np.column_stack([*np.divmod(best[np.arange(len(best)), stop], _UNIT), stop])


def _pad_sequences(sequences: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one row per sequence, and a mask of its non-padding cells."""
    lengths = np.array(list(map(len, sequences)))
    words = np.concatenate(sequences)
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.zeros(mask.shape, words.dtype)
    padded[mask] = words
    return padded, mask
