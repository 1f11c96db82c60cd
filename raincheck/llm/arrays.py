"""NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 16


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches that hold about ``target_bytes`` bytes of a binary column."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        start, consumed_bytes = 0, 0
        while start < len(cumulative_bytes):
            stop = min(
                int(np.searchsorted(cumulative_bytes, consumed_bytes + remaining_bytes))
                + 1,
                len(cumulative_bytes),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= cumulative_bytes[stop - 1] - consumed_bytes
            start = stop
            consumed_bytes = cumulative_bytes[stop - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or numeric list column."""
    if pa.types.is_list(column.type):
        values = column.values.to_numpy()
        offsets = column.offsets.to_numpy()
    else:
        column = column.cast(pa.binary())
        _, offset_buffer, data_buffer = column.buffers()
        values = np.frombuffer(data_buffer or b"", np.uint8)
        offsets = np.frombuffer(
            offset_buffer, np.int32, len(column) + 1, 4 * column.offset
        )
    return values[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of ``values``, split into rows at ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def as_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list column from ``values``, split into rows at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def aggregate_over_runs(
    reducer: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Aggregate each run (e.g. min, max or sum) and repeat the result for every value in the run."""
    return np.repeat(reducer.reduceat(values, offsets[:-1]), np.diff(offsets))


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by integer columns, most significant column first.

    Sorting integers is several times faster than ``lexsort``, so the row index is packed into the low bits
    of the sort key. Keys too wide for that are sorted in multiple passes.
    """
    num_rows = len(columns[0])
    row_indices = np.arange(num_rows, dtype=np.uint64)
    order = row_indices.view(np.int64)
    row_bits = num_rows.bit_length()
    for key in _pack_sort_keys(columns, 64 - row_bits) if num_rows else ():
        packed = (key[order] << row_bits) | row_indices
        packed.sort()
        order = order[(packed & ((1 << row_bits) - 1)).view(np.int64)]
    return order


def _pack_sort_keys(
    columns: tuple[np.ndarray, ...], key_bits: int
) -> Iterator[np.ndarray]:
    """Bit-pack the columns into sort keys of ``key_bits`` bits, yielding the least significant key first."""
    key, used_bits = np.uint64(0), 0
    for column in reversed(columns):
        values = column.astype(np.uint64) - column.min().astype(np.uint64)
        value_bits = int(values.max()).bit_length()
        while used_bits + value_bits > key_bits:
            yield key | (values << used_bits)
            values = values >> (key_bits - used_bits)
            value_bits = value_bits - (key_bits - used_bits)
            key, used_bits = np.uint64(0), 0
        key = key | (values << used_bits)
        used_bits = used_bits + value_bits
    yield key


def distinct_rows(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows and the inverse indices that map each input row to them."""
    order = sort_order(*columns)
    sorted_columns = [column[order] for column in columns]
    is_start = is_run_start(*sorted_columns)
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return [column[is_start] for column in sorted_columns], inverse


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the little-endian uint64 that starts at each byte except the last seven."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
