"""Deduplicate lines repeated across many documents, using line hashes and keep bitmaps.

Each long line is reduced to a 128-bit hash, its document id and its position. These rows are range-partitioned
by hash and sorted by document and position within each hash, so a single streaming pass sees the document
that retains the line first. The text itself is not part of that shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    first,
    floor,
    get,
    getbit,
    length,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from raincheck.llm.expressions import bind, split_lines, lower_ascii, strip_ascii
from raincheck.llm.runtime import ScratchSpace, hint_shuffle_hash, stored
from raincheck.session import get_shuffle_partitions

_LINE_KEY_COLUMNS = ["hash_high", "hash_low"]
_WORD_BITS = 64
_SPLITS_PER_PARTITION = 4
_SAMPLES_PER_SPLIT = 100


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Drop repeated lines from ``text``; see :func:`build_keep_bitmaps` and :func:`apply_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_length, min_documents))


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    A line's key is the line with surrounding ASCII whitespace stripped and ASCII letters lowercased. If a key
    has at least ``min_length`` code points and occurs in at least ``min_documents`` documents, the document
    with the largest id keeps all its occurrences and the other documents drop theirs.

    ``keep`` maps n to a 64-bit word for lines 64n to 64n + 63, least significant bit first. A set bit keeps
    its line. Words and documents with no dropped lines are omitted.

    Rows that share an id count as one document, and ``text_hash`` distinguishes their texts. Rows with a null
    id are neither counted nor changed. Null or empty text is treated as one empty line.
    """
    with ScratchSpace() as scratch:
        duplicates = _find_duplicate_occurrences(
            scratch.store(_extract_line_occurrences(docs, min_length)), min_documents
        )
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), col("position") % _WORD_BITS
        )
        word_index = floor(col("position") / _WORD_BITS).cast("int").alias("word")
        bitmap_words = duplicates.groupBy("doc_id", "text_hash", word_index).agg(
            bitwise_not(bit_or(bit_mask)).alias("bits")
        )
        bitmap = map_from_entries(sort_array(collect_list(struct("word", "bits"))))
        return stored(
            bitmap_words.groupBy("doc_id", "text_hash").agg(bitmap.alias("keep"))
        )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each document's lines by its keep bitmap, returning one row per input row.

    The output has ``doc_id``, ``n_lines``, ``n_dropped``, ``text`` and the original row as ``document``.
    ``text`` is the retained lines joined by line feeds, and is empty if none remain or the input was null.
    """
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    joined = keyed_docs.join(
        hint_shuffle_hash(bitmaps), ["doc_id", "text_hash"], "left"
    )
    joined = joined.withColumn("lines", split_lines(col("document.text")))
    retained_lines = when(col("keep").isNull(), col("lines")).otherwise(
        _filter_by_bitmap(col("lines"), col("keep"))
    )
    return joined.withColumn("kept", retained_lines).select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("kept")).cast("long").alias("n_dropped"),
        array_join("kept", "\n").alias("text"),
        "document",
    )


def _filter_by_bitmap(lines: Column, bitmap: Column) -> Column:
    word_indices = sequence(lit(0), floor(size(lines) / _WORD_BITS).cast("int"))

    def filter_lines(bitmap_words: Column) -> Column:
        def should_keep(_line: Column, position: Column) -> Column:
            return (
                getbit(
                    get(bitmap_words, floor(position / _WORD_BITS).cast("int")),
                    position % _WORD_BITS,
                )
                == 1
            )

        return F.filter(lines, should_keep)

    return bind(
        transform(
            word_indices, lambda index: coalesce(try_element_at(bitmap, index), lit(-1))
        ),
        filter_lines,
    )


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    stripped = transform(split_lines(col("text")), strip_ascii)
    lines = texts.select(
        "doc_id", "text_hash", posexplode(stripped).alias("position", "line")
    )
    keyed_lines = lines.filter(length("line") >= min_length).withColumn(
        "key", lower_ascii(col("line"))
    )
    hashes = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_KEY_COLUMNS)
    )
    return keyed_lines.select(*hashes, "doc_id", "position", "text_hash")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of frequent keys, except those in the document that retains each key.

    Hot keys are salted to spread them across range partitions. No single split sees all of a hot key's rows,
    so its retaining document and document count are aggregated beforehand.
    """
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(
        occurrences.sparkSession
    )
    with_hot_stats = occurrences.join(
        broadcast(_hot_keys(occurrences, num_splits)), _LINE_KEY_COLUMNS, "left"
    )
    salt = when(col("hot_keeper").isNull(), 0).otherwise(
        pmod(xxhash64("doc_id", "position"), num_splits)
    )
    partitioned = with_hot_stats.withColumn("piece", salt).repartitionByRange(
        *_LINE_KEY_COLUMNS, "piece"
    )
    ordered = partitioned.sortWithinPartitions(
        *_LINE_KEY_COLUMNS, "piece", desc("doc_id"), "position"
    )

    window = Window.partitionBy(*_LINE_KEY_COLUMNS, "piece").orderBy(desc("doc_id"))
    ranked = ordered.withColumns(
        {"keeper": first("doc_id").over(window), "place": dense_rank().over(window)}
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_doc_counts = ranked.withColumn(
        "documents", F.max("place").over(unbounded_window)
    )
    is_frequent = coalesce("hot_documents", "documents") >= min_documents
    return with_doc_counts.filter(
        is_frequent & (col("doc_id") != coalesce("hot_keeper", "keeper"))
    )


def _hot_keys(occurrences: DataFrame, num_splits: int) -> DataFrame:
    """Compute exact aggregates for up to ``num_splits`` keys that a sample suggests are larger than one split.

    Sampling affects only partition balance, never the deduplication result.
    """
    fraction = min(1.0, num_splits * _SAMPLES_PER_SPLIT / max(occurrences.count(), 1))
    sample_counts = (
        occurrences.sample(fraction, seed=0).groupBy(*_LINE_KEY_COLUMNS).count()
    )
    hot_keys = (
        sample_counts.filter(col("count") >= _SAMPLES_PER_SPLIT)
        .orderBy(desc("count"), *_LINE_KEY_COLUMNS)
        .limit(num_splits)
    )
    aggregates = F.max("doc_id").alias("hot_keeper"), count_distinct("doc_id").alias(
        "hot_documents"
    )
    return (
        occurrences.join(broadcast(hot_keys), _LINE_KEY_COLUMNS, "left_semi")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(*aggregates)
    )
