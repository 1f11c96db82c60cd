"""Elias-Fano encoding of sorted integers, with in-place reads (Vigna, "Quasi-succinct indices", 2013).

The low bits of each value are bit-packed. The high bits are stored in a bit vector in which value i sets
bit ``high + i``. The first value of each page is also stored uncompressed as a skip index, so a batch of
lookups decodes only the pages it needs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from raincheck.llm.arrays import sliding_uint64_view, run_offsets

_PAGE_SIZE = 1 << 13


class EliasFano(NamedTuple):
    """An encoded sequence as four byte strings or memory-mapped views. ``shape`` holds the count and low-bit width."""

    shape: bytes
    firsts: bytes
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        values = values.astype("<i8")
        width = min(max(int(values[-1] // len(values)).bit_length() - 1, 0), 56)
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        high = np.zeros((values[-1] >> width) + len(values), bool)
        high[(values >> width) + np.arange(len(values))] = True
        return cls(
            np.array([len(values), width], "<i8").tobytes(),
            values[::_PAGE_SIZE].tobytes(),
            np.packbits(low, bitorder="little").tobytes() + bytes(8),
            np.packbits(high, bitorder="little").tobytes(),
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices. Fastest when the indices are in ascending order."""
        result = np.empty(len(indices), np.int64)
        for rows, start, values in self._pages(indices // _PAGE_SIZE):
            result[rows] = values[indices[rows] - start]
        return result

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and value of the first element >= each target. No target may exceed the last element."""
        indices, successor_values = np.empty((2, len(targets)), np.int64)
        pages = np.maximum(
            np.searchsorted(np.frombuffer(self.firsts, "<i8"), targets) - 1, 0
        )
        for rows, start, values in self._pages(pages):
            offsets = np.searchsorted(values, targets[rows])
            indices[rows], successor_values[rows] = start + offsets, values[offsets]
        return indices, successor_values

    def _pages(self, pages: np.ndarray) -> Iterator[tuple[slice, int, np.ndarray]]:
        """Yield (lookup slice, page start index, decoded values) for each run of lookups in the same page.

        The decoded values include the first value of the next page, if any.
        """
        count, width = np.frombuffer(self.shape, "<i8").tolist()
        first_values = np.frombuffer(self.firsts, "<i8")
        high = np.frombuffer(self.high, np.uint8)
        low = sliding_uint64_view(np.frombuffer(self.low, np.uint8))
        page_bit_offsets = np.append(
            (first_values >> width) + np.arange(0, count, _PAGE_SIZE), 8 * len(high)
        )
        bounds = run_offsets(pages).tolist()
        for start, end in zip(bounds, bounds[1:]):
            page = int(pages[start])
            indices = np.arange(
                page * _PAGE_SIZE, min((page + 1) * _PAGE_SIZE + 1, count)
            )
            first_bit, last_bit = page_bit_offsets[page : page + 2]
            bits = np.unpackbits(
                high[first_bit // 8 : last_bit // 8 + 1], bitorder="little"
            )[first_bit % 8 :]
            high_parts = (
                np.flatnonzero(bits.view(bool))[: len(indices)] + first_bit - indices
            )
            low_bit_offsets = indices * width
            low_parts = (
                low[low_bit_offsets >> 3].view(np.int64) >> (low_bit_offsets & 7)
            ) & ((1 << width) - 1)
            yield slice(start, end), page * _PAGE_SIZE, (
                high_parts << width
            ) | low_parts
