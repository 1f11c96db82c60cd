"""Incremental merges for the tables covering all cities: reviews, station weather and monthly ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, max_by, trunc, when, year

from raincheck.functions.weather import celsius, millimetres
from raincheck.operators.changes import (
    find_changes,
    filter_changed_rows,
    with_stored_row,
)
from raincheck.operators.checkpoints import store_and_count, materialize, snapshot
from raincheck.operators.dedupe import last_per_key
from raincheck.operators.frames import fingerprint, row_hash
from raincheck.plans.reviews import line_rejection_reason, filter_valid_reviews
from raincheck.plans.weather import MEASURES, STATION_DAY_KEY, parse_series_dates
from raincheck.reports import (
    rollup_min_max_aggs,
    rating_min_max_aggs,
    rating_total_aggs,
    rollup_summary_aggs,
)
from raincheck.session import run_concurrently
from raincheck.sources.stored import StoredTable


def review_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of cleaned reviews for all cities."""
    return StoredTable(spark, f"{root}/reviews", key=["review_id"])


def station_weather_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of cleaned weather readings for all stations."""
    return StoredTable(spark, f"{root}/station_weather", key=STATION_DAY_KEY)


def monthly_rating_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of rating totals per business, month and load, so each load can be merged independently."""
    return StoredTable(
        spark, f"{root}/monthly_ratings", key=["business_id", "month_start", "load_id"]
    )


def upsert_changes(table: StoredTable, changes: DataFrame) -> DataFrame:
    """Upsert any changed rows, writing only the target table's columns, and return the materialized changes."""
    changes, count = store_and_count(materialize, changes)
    if count:
        table.upsert(changes.select(*table.read().columns))
    return changes


def merge_review_edits(
    table: StoredTable, incoming: DataFrame, quarantine: StoredTable
) -> DataFrame:
    """Upsert the latest valid parsed line for each review and return the changes.

    Invalid lines are quarantined and never overwrite existing rows. Deliveries have no arrival timestamp,
    so ``received_at`` is null in the upserted rows.
    """
    lines = snapshot(incoming)

    def quarantine_invalid_lines() -> None:
        raw = lines.select(
            "line_no", "file_name", "line", line_rejection_reason().alias("reason")
        )
        quarantine.append(
            raw.filter(col("reason").isNotNull()), f"delivery-{fingerprint(raw)}"
        )

    def merge_valid_lines() -> DataFrame:
        latest = materialize(last_per_key(filter_valid_reviews(lines), table.key))
        changes = find_changes(
            table.read(),
            latest,
            table.key,
            ["user_id", "business_id", "rating", "date"],
        )
        return upsert_changes(
            table, changes.withColumn("received_at", lit(None).cast("timestamp_ntz"))
        )

    _, changes = run_concurrently(
        table.spark, quarantine_invalid_lines, merge_valid_lines
    )
    return changes


def merge_station_readings(table: StoredTable, readings: DataFrame) -> DataFrame:
    """Merge raw readings field by field and return the changes.

    Uses the latest numeric reading per station, day and field. Missing readings never overwrite existing values.
    """
    metric_columns = dict(
        zip(MEASURES, (celsius("min"), celsius("max"), millimetres("precipitation")))
    )
    converted = parse_series_dates(readings).withColumns(metric_columns)
    latest_aggs = (
        max_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)
        for name in MEASURES
    )
    latest = materialize(
        converted.groupBy(*table.key)
        .agg(*latest_aggs)
        .dropna(how="all", subset=MEASURES)
    )

    merged = with_stored_row(latest, table.read(), table.key)
    merged = merged.withColumns(
        {name: coalesce(name, col("before")[name]) for name in MEASURES}
    )
    return upsert_changes(
        table, filter_changed_rows(merged.fillna({"precipitation_mm": 0.0}), MEASURES)
    )


def refresh_monthly_ratings(
    spark: SparkSession, root: str, reviews: DataFrame
) -> StoredTable:
    """Refresh the monthly totals under ``root`` from cleaned reviews, some of which may already be loaded.

    Reviews are grouped into one load per arrival year. A ledger table tracks loaded reviews, keeping the
    earliest line for each. Loads whose checksum differs from the stored totals are merged one at a time.
    """
    table = monthly_rating_table(spark, root)
    ledger = StoredTable(
        spark, f"{root}/review_loads", key=["review_id"], partition_by=["load_id"]
    )
    load_id_col = coalesce(year("received_at").cast("string"), lit("undated")).alias(
        "load_id"
    )
    incoming = reviews.select(
        "review_id", "line_no", "business_id", "date", "rating", load_id_col
    )
    if ledger.exists():
        existing = ledger.read().select(
            "review_id", col("line_no").alias("loaded_line")
        )
        joined = incoming.join(existing, "review_id", "left")
        incoming = joined.filter("loaded_line IS NULL OR line_no < loaded_line").drop(
            "loaded_line"
        )
    all_reviews = ledger.upsert(incoming).read()

    source_checksums = dict(
        all_reviews.groupBy("load_id").agg(_content_checksum()).collect()
    )
    target_checksums = (
        dict(table.read().groupBy("load_id").agg(bit_xor("content")).collect())
        if table.exists()
        else {}
    )
    for load_id in sorted(source_checksums | target_checksums) or ["empty"]:
        if (
            source_checksums.get(load_id) != target_checksums.get(load_id)
            or not table.exists()
        ):
            merge_monthly_ratings(
                table, all_reviews.filter(col("load_id") == load_id), load_id
            )
    return table


def merge_monthly_ratings(table: StoredTable, reviews: DataFrame, load_id: str) -> None:
    """Aggregate one load of cleaned reviews by business and review month, and upsert the totals.

    Reprocessing a load replaces its previous totals. Only months that changed are written.
    """
    month_start = trunc("date", "month").alias("month_start")
    grouped = reviews.groupBy("business_id", month_start, lit(load_id).alias("load_id"))
    totals = grouped.agg(
        *rating_total_aggs(), *rating_min_max_aggs(), _content_checksum()
    )
    if table.exists():
        existing = (
            table.read()
            .filter(col("load_id") == load_id)
            .select(*table.key, col("content").alias("before"))
        )
        totals = (
            totals.join(existing, table.key, "full")
            .filter("content IS DISTINCT FROM before")
            .drop("before")
        )
    table.upsert(totals)


def _content_checksum() -> Column:
    return bit_xor(row_hash(["review_id", "business_id", "date", "rating"])).alias(
        "content"
    )


def monthly_ratings(table: StoredTable) -> DataFrame:
    """Roll up the stored totals across loads into one report row per business and month."""
    grouped = (
        table.read()
        .filter(col("num_reviews") > 0)
        .groupBy("business_id", "month_start")
    )
    return grouped.agg(
        *rollup_summary_aggs(),
        *rollup_min_max_aggs(),
        F.count("*").cast("int").alias("loads"),
    )
