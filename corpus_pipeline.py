"""Convert raw documents to token ids: filter, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns. Every stage treats null text as empty, processes long text
without truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from raincheck.llm import byte_bpe, decontamination, line_dedup, quality, simhash
from raincheck.llm.queries import BYTE_BPE_RANKS, read_table, resolve_tokenizer_path
from raincheck.llm.runtime import ScratchSpace, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as low quality or toxic by a classifier co-trained from ``labels``.

    A probability of exactly 0.5 keeps the row. If a row is rejected, all rows with the same id are dropped.
    Rows with a null id are kept.
    """
    return quality.filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``.

    Every row is kept, even if all its text is removed, and rows that lose no lines preserve their nulls.
    Rows with the same id count as one document; rows with a null id are unchanged.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs, min_length=20, min_documents=3)
    columns = {name: col("document")[name] for name in docs.columns}
    for name, value in {"text": col("text"), "n_chars": length("text")}.items():
        if name in columns:
            updated_value = value.cast(docs.schema[name].dataType)
            columns[name] = when(col("n_dropped") > 0, updated_value).otherwise(
                columns[name]
            )
    return deduped_df.select([value.alias(name) for name, value in columns.items()])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by word-trigram SimHash (Hamming distance <= 3) and keep the first of each cluster.

    All empty texts form one cluster. At most one row is kept per id, and rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a copy of a ``benchmark`` item.

    Rows with the same id are dropped together; rows with a null id are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the byte-level BPE ``ids`` and the SHA-256 of the decoded text.

    Produces one row per input row, including duplicates and rows with a null id.
    """
    encoded_df = byte_bpe.encode_documents(
        docs, resolve_tokenizer_path(BYTE_BPE_RANKS), with_decoded=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", n_tokens, "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace() as scratch:
        for stage_index, (_, stage) in enumerate(filter_stages):
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.discard(previous_docs)
        return stored(final_stage(spark, docs, sf_dir))
