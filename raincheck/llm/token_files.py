"""Read and write a corpus as compressed token ids, sorted by ascending document id.

Directory layout:

``frequencies``
    The corpus-wide frequency table used to encode all blocks, with one 32-bit integer per token id.
``tokens-<start>.rans``
    Concatenated blocks of whole documents. ``<start>`` is the file's global token offset, so file names
    sort in corpus order. Decoding a block requires only the frequency table. Each block contains a header,
    document ids and lengths, :mod:`~raincheck.llm.structures.rans` checkpoints and words, and a CRC-32.
``index``
    A Parquet index of the blocks. It is written last, so a directory without it is incomplete.

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, xxhash64

from raincheck.errors import MalformedInput, RaincheckError
from raincheck.llm import parcels, task_files
from raincheck.llm.arrays import (
    as_binary,
    rebatch_by_size,
    lengths_to_offsets,
    run_offsets,
)
from raincheck.llm.runtime import (
    Columns,
    ScratchSpace,
    broadcast_file,
    select_id_and_bytes,
    map_batches,
)
from raincheck.llm.structures.rans import (
    EncodedSymbols,
    RansCodec,
    normalize_frequencies,
)
from raincheck.llm.tokenizing import text_encoder
from raincheck.session import get_shuffle_partitions
from raincheck.sources.filesystem import Location, require_existing_path

_FILE_BYTES = 32 << 20
_MAGIC = b"rANS"
# Magic, frequency table CRC-32, global token offset, then counts of documents, checkpoints, lanes and words.
_HEADER = struct.Struct("<4sIQIIII")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<u4"), ("has_id", "<u4")])

_BLOCKS_SCHEMA = "range int, offset long, n_tokens long, documents binary, ids binary, symbols array<int>, counts array<long>"
_INDEX_SCHEMA = "file string, offset long, size long, start long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = 4 << 20,
) -> None:
    """Tokenize all texts with a ``tokenizers`` JSON file, append ``end_id`` to each, and write a new directory.

    Each block covers about ``block_bytes`` of text. A null or empty text is encoded as ``end_id`` alone. Every
    row is written: null ids sort first, and duplicate ids are ordered by text hash. Tasks write files
    atomically under deterministic names, so retries are idempotent.
    """
    spark = docs.sparkSession
    location = Location(spark, folder)
    if location.names():
        raise RaincheckError(f"{folder} is not empty")
    sorted_docs = select_id_and_bytes(docs).repartitionByRange(
        "doc_id", xxhash64("text")
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", xxhash64("text"))
    tokenize = partial(
        _tokenize_blocks, broadcast_file(spark, tokenizer_path), end_id, block_bytes
    )
    with ScratchSpace() as scratch:
        blocks = scratch.store(map_batches(sorted_docs, tokenize, _BLOCKS_SCHEMA))
        frequency_table = _build_frequency_table(blocks, end_id)
        (location / "frequencies").publish_bytes(frequency_table)
        write = partial(
            _write_files,
            location.uri,
            spark.sparkContext.broadcast(
                (frequency_table, _compute_range_offsets(blocks))
            ),
        )
        map_batches(
            blocks.drop("symbols", "counts"), write, _INDEX_SCHEMA
        ).write.parquet(f"{location.path}/index")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the tokenized documents in a directory, decoding blocks in parallel.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids`` (packed uint32
    values). Only documents that begin in the token range ``[start, stop)`` are decoded, starting from the
    nearest checkpoint. A corrupt block raises an error that names its file.
    """
    stop = np.iinfo(np.int64).max if stop is None else stop
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        require_existing_path(spark, f"{folder}/index")
    )
    overlapping_blocks = index.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    frequency_table = broadcast_file(spark, f"{folder}/frequencies")
    read = partial(
        _read_blocks, Location(spark, folder).uri, frequency_table, start, stop
    )
    repartitioned = overlapping_blocks.repartition(
        get_shuffle_partitions(spark), "start"
    )
    return map_batches(
        repartitioned, read, "doc_id long, start long, n_tokens long, ids binary"
    )


class _Block(NamedTuple):
    start: int
    documents: np.ndarray
    coded: EncodedSymbols

    def to_bytes(self, table_checksum: int) -> bytes:
        states, word_offsets, words = self.coded
        header = _HEADER.pack(
            _MAGIC,
            table_checksum,
            self.start,
            len(self.documents),
            *states.shape,
            len(words),
        )
        body = b"".join(
            [
                header,
                self.documents,
                states.astype("<u8"),
                word_offsets.astype("<u4"),
                words,
            ]
        )
        return body + _CHECKSUM.pack(zlib.crc32(body))

    @classmethod
    def from_bytes(cls, content: bytes, table_checksum: int, path: str) -> "_Block":
        body = memoryview(content)[: -_CHECKSUM.size]
        if not content.startswith(_MAGIC) or not content.endswith(
            _CHECKSUM.pack(zlib.crc32(body))
        ):
            raise MalformedInput(f"{path} has a damaged block")
        _, stored_table_checksum, start, n_docs, n_checkpoints, n_lanes, n_words = (
            _HEADER.unpack_from(body)
        )
        if stored_table_checksum != table_checksum:
            raise MalformedInput(f"{path} was coded with another frequency table")
        sections, offset = [], _HEADER.size
        for dtype, count in (
            (_DOCUMENT_DTYPE, n_docs),
            ("<u8", n_checkpoints * n_lanes),
            ("<u4", n_checkpoints),
            ("<u4", n_words),
        ):
            sections.append(np.frombuffer(body, dtype, count, offset))
            offset += sections[-1].nbytes
        return cls(
            start,
            sections[0],
            EncodedSymbols(sections[1].reshape(n_checkpoints, n_lanes), *sections[2:]),
        )


def _tokenize_blocks(
    tokenizer: Broadcast,
    end_id: int,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    offset = 0
    for chunk in rebatch_by_size(batches, block_bytes):
        ids, bounds = text_encoder(tokenizer.value)(chunk["text"])
        ids = np.insert(ids, bounds[1:], end_id)
        has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents = parcels.to_records(
            _DOCUMENT_DTYPE,
            chunk["doc_id"].fill_null(0).to_numpy(),
            np.diff(bounds) + 1,
            has_id,
        )
        counts = np.bincount(ids)
        metadata = TaskContext.get().partitionId(), offset, len(ids)
        payload = (
            documents.tobytes(),
            parcels.pack(ids),
            np.flatnonzero(counts).astype(np.int32),
            counts[counts > 0],
        )
        yield [[value] for value in (*metadata, *payload)]
        offset += len(ids)


def _build_frequency_table(blocks: DataFrame, end_id: int) -> bytes:
    """Build the normalized token frequency table. Collects only one row per distinct token id to the driver."""
    symbol_counts = blocks.select(inline(arrays_zip("symbols", "counts")))
    symbols, totals = (
        column.to_numpy()
        for column in symbol_counts.groupBy("symbols").sum("counts").toArrow().columns
    )
    counts = np.zeros(symbols.max(initial=end_id) + 1, np.int64)
    counts[symbols] = totals
    return normalize_frequencies(counts).tobytes()


def _compute_range_offsets(blocks: DataFrame) -> dict[int, int]:
    """Return each range partition's global token offset. Collects only one row per partition to the driver."""
    range_sizes = dict(sorted(blocks.groupBy("range").sum("n_tokens").collect()))
    return dict(zip(range_sizes, accumulate(range_sizes.values(), initial=0)))


def _write_files(
    folder: str, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    frequency_table, range_offsets = shared.value
    codec = RansCodec(np.frombuffer(frequency_table, "<u4"))
    table_checksum = zlib.crc32(frequency_table)
    for chunk in rebatch_by_size(batches, _FILE_BYTES, "ids"):
        starts = chunk["offset"].to_numpy() + [
            range_offsets[range_id] for range_id in chunk["range"].to_pylist()
        ]
        counts = chunk["n_tokens"].to_numpy()
        # Blocks that are contiguous in the corpus have the same difference between global and chunk-local offset.
        file_bounds = run_offsets(starts - lengths_to_offsets(counts)[:-1])
        for first, last in zip(file_bounds, file_bounds[1:]):
            blocks = []
            for row in range(first, last):
                encoded = codec.encode(
                    parcels.unpack(chunk["ids"][row].as_py(), np.int32)
                )
                documents = np.frombuffer(
                    chunk["documents"][row].as_py(), _DOCUMENT_DTYPE
                )
                blocks.append(
                    _Block(starts[row], documents, encoded).to_bytes(table_checksum)
                )
            filename = f"tokens-{starts[first]:020d}.rans"
            sizes = list(map(len, blocks))
            task_files.write_atomically(f"{folder}/{filename}", b"".join(blocks))
            yield [filename] * len(blocks), lengths_to_offsets(sizes)[
                :-1
            ], sizes, starts[first:last], counts[first:last]


def _read_blocks(
    folder: str,
    table: Broadcast,
    start: int,
    stop: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        codec = RansCodec(np.frombuffer(table.value, "<u4"))
        table_checksum = zlib.crc32(table.value)
        for entry in batch.to_pylist():
            path = f"{folder}/{entry['file']}"
            block = _Block.from_bytes(
                task_files.read_range(path, entry["offset"], entry["size"]),
                table_checksum,
                path,
            )
            bounds = lengths_to_offsets(block.documents["length"])
            first, last = np.searchsorted(block.start + bounds[:-1], [start, stop])
            if first < last:
                documents = block.documents[first:last]
                bounds = bounds[first : last + 1]
                ids = as_binary(
                    codec.decode(block.coded, bounds[0], bounds[-1]), bounds - bounds[0]
                )
                doc_ids = pa.array(
                    documents["doc_id"].copy(), mask=documents["has_id"] == 0
                )
                yield doc_ids, block.start + bounds[:-1], np.diff(bounds), ids
