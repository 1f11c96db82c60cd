"""Static range asymmetric numeral systems (rANS) entropy coding with interleaved lanes.

Based on Duda, "Asymmetric numeral systems" (2013), and Giesen, "Interleaved entropy coders" (2014). Symbol i
is assigned to lane ``i % num_lanes``. Each lane has a 64-bit state, and all lanes share one stream of 32-bit
words, so each step processes one symbol per lane. A checkpoint stores the states and stream offset at a
given step, so decoding can start there without reading earlier data.
"""

import math
from typing import NamedTuple

import numpy as np

from raincheck.errors import MalformedInput

_STATE_LOWER_BOUND = 1 << 31
_MIN_PRECISION = 20
_STEPS = 1024
_STEPS_PER_CHECKPOINT = 256


class EncodedSymbols(NamedTuple):
    """An encoded block. Each checkpoint has a row in ``states`` and an offset into ``words`` stored in ``places``."""

    states: np.ndarray
    places: np.ndarray
    words: np.ndarray


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two and are nonzero for every observed symbol."""
    scale = 1 << max(_MIN_PRECISION, len(counts).bit_length() + 2)
    is_observed = counts > 0
    frequencies = (counts / max(counts.sum(), 1) * (scale - is_observed.sum())).astype(
        np.int64
    ) + is_observed
    frequencies[counts.argmax()] += scale - frequencies.sum()
    return frequencies.astype("<u4")


class RansCodec:
    """Encoder and decoder for a frequency table produced by :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbols = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)
        self._precision = len(self._symbols).bit_length() - 1

    def encode(self, symbols: np.ndarray) -> EncodedSymbols:
        """Encode a non-empty symbol array in reverse step order, so that decoding runs forwards."""
        num_lanes = math.ceil(len(symbols) / _STEPS)
        steps = np.pad(symbols, (0, -len(symbols) % num_lanes), "edge").reshape(
            -1, num_lanes
        )
        state = np.full(num_lanes, _STATE_LOWER_BOUND, np.uint64)
        emitted = []
        num_words = 0
        states = []
        word_counts = []
        for step in range(len(steps) - 1, -1, -1):
            frequency = self._frequencies.take(steps[step])
            renorm_lanes = np.flatnonzero(state >= frequency << (63 - self._precision))
            emitted.append(state[renorm_lanes].astype("<u4"))
            num_words += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state = (
                (quotient << self._precision)
                + remainder
                + self._starts.take(steps[step])
            )
            if step % _STEPS_PER_CHECKPOINT == 0:
                states.append(state.copy())
                word_counts.append(num_words)
        return EncodedSymbols(
            np.array(states[::-1]),
            num_words - np.array(word_counts[::-1]),
            np.concatenate(emitted[::-1]),
        )

    def decode(self, encoded: EncodedSymbols, start: int, stop: int) -> np.ndarray:
        """Decode the symbols in ``[start, stop)``, beginning at the last checkpoint at or before ``start``."""
        num_lanes = encoded.states.shape[1]
        checkpoint = start // (num_lanes * _STEPS_PER_CHECKPOINT)
        skipped_steps = checkpoint * _STEPS_PER_CHECKPOINT
        state = encoded.states[checkpoint]
        offset = int(encoded.places[checkpoint])
        steps = np.empty(
            (math.ceil(stop / num_lanes) - skipped_steps, num_lanes), "<u4"
        )
        for symbols in steps:
            slot = state & (len(self._symbols) - 1)
            symbols[:] = self._symbols.take(slot.view(np.int64))
            state = (
                self._frequencies.take(symbols) * (state >> self._precision)
                + slot
                - self._starts.take(symbols)
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            if offset + len(renorm_lanes) > len(encoded.words):
                raise MalformedInput("a block of coded tokens ends too early")
            state[renorm_lanes] = (state[renorm_lanes] << 32) | encoded.words[
                offset : offset + len(renorm_lanes)
            ]
            offset += len(renorm_lanes)
        return steps.ravel()[
            start - skipped_steps * num_lanes : stop - skipped_steps * num_lanes
        ]
