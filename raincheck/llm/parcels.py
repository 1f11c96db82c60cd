"""Pack small records into binary payloads (parcels) to shuffle one row per sender and destination.

The overhead of one Spark row per suffix or n-gram would be many times the record size. Payloads are
compressed unless they are tiny, as most are once destinations outnumber a sender's records. The worst
case therefore costs about the same as one row per record.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import lengths_to_offsets, run_offsets, sort_order

_CODEC = "zstd"
_MIN_COMPRESSED_BYTES = 256
# The header holds the uncompressed size, or zero if the payload is not compressed.
_HEADER_BYTES = 4
EMPTY_PAYLOAD = bytes(_HEADER_BYTES)


def to_records(dtype: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Combine columns into a structured array."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Pack each slice of ``values`` between consecutive offsets into its own payload."""
    buffer = memoryview(np.ascontiguousarray(values).view(np.uint8))
    bounds = (offsets * values.itemsize).tolist()
    return [
        _encode_payload(buffer[start:stop], values.itemsize)
        for start, stop in zip(bounds, bounds[1:])
    ]


def unpack_runs(
    payloads: Iterable[bytes], dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_runs` into the concatenated values and each payload's offset in them."""
    itemsize = np.dtype(dtype).itemsize
    buffers = [_decode_payload(payload, itemsize) for payload in payloads]
    return (
        np.frombuffer(b"".join(buffers), dtype),
        lengths_to_offsets(list(map(len, buffers))) // itemsize,
    )


def pack(values: np.ndarray) -> bytes:
    """Pack all values into a single payload."""
    return pack_runs(values, np.array([0, len(values)]))[0]


def unpack(payload: bytes, dtype: np.dtype | type) -> np.ndarray:
    """Decode a payload created by :func:`pack`."""
    return unpack_runs([payload], dtype)[0]


def group_by_destination(
    destinations: np.ndarray,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the sorted distinct destinations, the stable sort order of the rows, and the group offsets in it."""
    order = sort_order(destinations)
    offsets = run_offsets(destinations[order])
    return destinations[order[offsets[:-1]]].tolist(), order, offsets


def scatter(
    destinations: np.ndarray, values: np.ndarray
) -> tuple[list[int], list[bytes]]:
    """Partition values by destination, returning the sorted distinct destinations and one payload for each."""
    distinct, order, offsets = group_by_destination(destinations)
    return distinct, pack_runs(values.take(order), offsets)


def gather(group: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Decode and concatenate the payloads in the ``parcel`` column of one destination's rows."""
    return unpack_runs(group["parcel"].to_pylist(), dtype)[0]


def _encode_payload(buffer: memoryview, itemsize: int) -> bytes:
    """Add a header and compress unless tiny. Transposing into byte planes improves the compression ratio."""
    if len(buffer) < _MIN_COMPRESSED_BYTES:
        return EMPTY_PAYLOAD + buffer
    byte_planes = np.frombuffer(buffer, np.uint8).reshape(-1, itemsize).T.ravel()
    return len(buffer).to_bytes(_HEADER_BYTES, "little") + pa.compress(
        byte_planes, _CODEC, asbytes=True
    )


def _decode_payload(payload: bytes, itemsize: int) -> bytes | np.ndarray:
    if payload.startswith(EMPTY_PAYLOAD):
        return payload[_HEADER_BYTES:]
    size = int.from_bytes(payload[:_HEADER_BYTES], "little")
    byte_planes = pa.decompress(
        memoryview(payload)[_HEADER_BYTES:], size, _CODEC, asbytes=True
    )
    return np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1).T.ravel()
