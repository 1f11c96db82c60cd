"""Queries that run the operators with production settings on a directory of Parquet tables.

Each query takes the Spark session and that directory. Where an operator returns texts or ids, the query
returns their sizes and digests, which are the values compared when auditing a corpus release.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from raincheck.errors import RaincheckError
from raincheck.llm import (
    byte_bpe,
    decontamination,
    line_dedup,
    ngram_model,
    quality,
    simhash,
    suffix_dedup,
    token_files,
)
from raincheck.llm.url_filter import ALLOW, BLOCK, HostRule, classify_urls
from raincheck.operators.checkpoints import new_session_temp_path
from raincheck.sources.filesystem import require_existing_path

SITE_RULES = (
    HostRule(ALLOW, "org", "/"),
    HostRule(BLOCK, "example.org", "/es/"),
    HostRule(BLOCK, "example.org", "/en/1"),
    HostRule(ALLOW, "com", "/fr/"),
    HostRule(BLOCK, "com", "/de/"),
)
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the ``data`` directory."""
    return spark.read.parquet(require_existing_path(spark, f"{data}/{name}.parquet"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, falling back to the local ``TOKENIZER_DIR``."""
    if tokenizer_dir:
        return f"{tokenizer_dir}/{name}"
    if "TOKENIZER_DIR" not in os.environ:
        raise RaincheckError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def url_verdicts(spark: SparkSession, data: str) -> DataFrame:
    """Classify each page as allowed or blocked by its URL."""
    return classify_urls(read_table(spark, data, "pages"), SITE_RULES).drop("terms")


def simhash_groups(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's word-trigram SimHash and the first document in its group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def substring_removals(spark: SparkSession, data: str) -> DataFrame:
    """Return per-document statistics from removing 50-byte substrings that occur in an earlier document."""
    deduped = suffix_dedup.remove_repeated_substrings(
        read_table(spark, data, "documents"), length=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Flag documents that contain a copy of a benchmark item."""
    return decontamination.flag_contaminated(
        read_table(spark, data, "documents"), read_table(spark, data, "benchmark")
    )


def line_removals(spark: SparkSession, data: str) -> DataFrame:
    """Return per-document statistics from dropping lines of 20+ code points found in at least three documents."""
    deduped = line_dedup.drop_repeated_lines(
        read_table(spark, data, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def byte_bpe_round_trip(
    spark: SparkSession, data: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data, "documents")
    encoded = byte_bpe.encode_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizers), with_decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and its ``keep`` flag."""
    return quality.score_quality(
        read_table(spark, data, "documents"), read_table(spark, data, "labels")
    )


def language_model_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on six sevenths of the documents, save it to ``output`` and score all documents."""
    docs = read_table(spark, data, "documents")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    model = ngram_model.train_ngram_model(
        docs.filter(~is_held_out), output or new_session_temp_path(spark, "model")
    )
    return ngram_model.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def token_file_round_trip(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents as token files to ``output``, then read back each one's offset, length and CRC-32."""
    output_dir = output or new_session_temp_path(spark, "tokens")
    docs = read_table(spark, data, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_BPE_TOKENIZER, tokenizers), END_ID
    )
    encoded = token_files.read_token_files(spark, output_dir)
    return encoded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _sha256(value: Column | str) -> Column:
    return sha2(value, 256)
