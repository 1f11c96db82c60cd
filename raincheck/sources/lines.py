"""Read text files in parallel into ``(line_no, file_name, line)`` rows."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from raincheck.operators.checkpoints import store_and_count, snapshot
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join
from raincheck.sources.filesystem import require_existing_path, escape_glob


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file or directory tree, numbering them from 1 across files in name order."""
    return number_lines(snapshot(with_scan_position(scan_lines(spark, path))))


def scan_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Scan lines from a file or directory tree, with file metadata but without line numbers."""
    return with_file_metadata(
        spark.read.text(
            require_existing_path(spark, path),
            wholetext=whole_files,
            recursiveFileLookup=True,
        )
    )


def scan_first_lines(spark: SparkSession, path: str, limit: int) -> DataFrame:
    """Read only the first ``limit`` lines for a trial run, with positions from :func:`with_scan_position`."""
    all_lines = scan_lines(spark, path)
    heads = [with_scan_position(all_lines).limit(0)]
    for file in sorted(all_lines.inputFiles()):
        if limit <= 0:
            break
        file_lines = with_scan_position(
            scan_lines(spark, escape_glob(unquote(file)))
        ).coalesce(1)
        head, num_lines = store_and_count(snapshot, file_lines.limit(limit))
        heads.append(head)
        limit -= num_lines
    return union_all(heads)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and input split offset to each line of a batch or streaming text scan."""
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split"),
        col("value").alias("line"),
    )


def with_scan_position(lines: DataFrame) -> DataFrame:
    """Add a monotonically increasing id in scan order. Must be applied before any filter or shuffle."""
    return lines.withColumn("_place", monotonically_increasing_id())


def number_lines(lines: DataFrame, after: int = 0) -> DataFrame:
    """Convert positions from :func:`with_scan_position` into ``line_no``, starting at ``after + 1``.

    The rows must be materialized after positions are assigned, because a rescan may split the files
    differently. The cumulative sum runs over only one row per input split.
    """
    split_keys = ["file_name", "_split"]
    split_size = (F.max("_place") - F.min("_place") + 1).alias("size")
    split_ranges = lines.groupBy(*split_keys).agg(
        F.min("_place").alias("first"), split_size
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy(*split_keys)
    ) - col("size")
    offsets = split_ranges.select(
        *split_keys, (preceding_count + after + 1 - col("first")).alias("_shift")
    )
    output_cols = [name for name in lines.columns if name not in ("_split", "_place")]
    joined = lookup_join(lines, offsets, split_keys, sample_from=lines)
    return joined.select((col("_place") + col("_shift")).alias("line_no"), *output_cols)
