"""Checks for not-null, unique and foreign-key constraints, which Parquet does not enforce."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    lpad,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from raincheck.functions.dates import date_key, timestamp_to_day
from raincheck.functions.numbers import is_finite
from raincheck.operators.frames import explode_variants, union_all
from raincheck.operators.joins import measure
from raincheck.plans.reviews import is_complete
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    FACT_REVIEWS,
    TABLES,
    TableSpec,
)
from raincheck.plans.star import StagedInputs, Star, compute_date_overlap, dim_date
from raincheck.plans.weather import clean_weather, parse_series_dates
from raincheck.session import run_concurrently
from raincheck.sources.inputs import INPUT_TABLES, Inputs

# The source columns that feed a required warehouse column.
_REQUIRED_SOURCE_COLUMNS = {
    "daily_temperature": ["date"],
    "daily_precipitation": ["date"],
    "businesses": ["business_id"],
    "reviews": ["review_id", "user_id", "business_id", "stars", "date"],
}


def find_constraint_violations(star: Star) -> list[str]:
    """Return a message for each not-null, unique or foreign-key constraint that the star schema violates."""
    tables = dict(zip(TABLES, star))
    checks = [partial(_find_null_violations, spec, df) for spec, df in tables.items()]
    checks += [
        partial(_find_key_violations, tables, "primary_key"),
        partial(_find_key_violations, tables, "natural_key"),
    ]
    return [
        violation
        for violations in run_concurrently(star.fact_reviews.sparkSession, *checks)
        for violation in violations
    ]


def _find_null_violations(spec: TableSpec, rows: DataFrame) -> list[str]:
    row_count, *non_null_counts = rows.agg(*map(F.count, ["*", *spec.required])).first()
    null_counts = (
        (name, row_count - count) for name, count in zip(spec.required, non_null_counts)
    )
    return [
        f"{spec.name}.{name} is null in {count} rows"
        for name, count in null_counts
        if count
    ]


def _find_key_violations(tables: dict[TableSpec, DataFrame], kind: str) -> list[str]:
    """Check one key type across all tables for duplicates and orphaned references in one pre-aggregated shuffle."""

    def build_key_columns(spec: TableSpec, is_own_key: bool) -> dict[str, Column]:
        value = col(getattr(spec, kind)).cast(
            "bigint" if kind == "primary_key" else "string"
        )
        return {
            "table": lit(TABLES.index(spec)),
            "value": value,
            "held": lit(is_own_key),
        }

    key_dfs = [
        df.withColumns(build_key_columns(spec, is_own_key=True)).select(
            "table", "value", "held"
        )
        for spec, df in tables.items()
    ]
    if kind == "primary_key":
        foreign_keys = explode_variants(
            build_key_columns(spec, is_own_key=False)
            for spec in FACT_REVIEWS.references
        )
        key_dfs.append(tables[FACT_REVIEWS].select(foreign_keys))
    key_count = col("holders")
    reference_count = col("referrers")
    violation_counts = (
        union_all(key_dfs)
        .filter(col("value").isNotNull())
        .groupBy("table", "value")
        .agg(
            count_if("held").alias("holders"), count_if(~col("held")).alias("referrers")
        )
        .groupBy("table")
        .agg(count_if(key_count > 1), F.sum(when(key_count == 0, reference_count)))
    )
    violations = []
    for table_index, duplicate_count, orphan_count in sorted(
        violation_counts.collect()
    ):
        column = f"{TABLES[table_index].name}.{getattr(TABLES[table_index], kind)}"
        if duplicate_count:
            violations.append(f"{column} has {duplicate_count} repeated values")
        if orphan_count:
            violations.append(f"{orphan_count} facts refer to a missing {column}")
    return violations


def count_candidate_violations(staged: StagedInputs) -> DataFrame:
    """Count the candidate rows and constraint violations per table for a load without quarantine.

    ``null_rows`` counts rows missing a required value. ``repeated_keys`` counts duplicate ids, or dates
    that appear more than once in a single weather series.
    """

    def summarize(
        spec: TableSpec,
        df: DataFrame,
        candidate_count: Column,
        null_count: Column,
        duplicate_count: Column,
    ) -> DataFrame:
        counts = {
            "candidate_rows": candidate_count,
            "null_rows": null_count,
            "repeated_keys": duplicate_count,
        }
        aggs = (
            coalesce(count, lit(0)).cast("bigint").alias(name)
            for name, count in counts.items()
        )
        return df.agg(lit(spec.name).alias("table_name"), *aggs)

    def summarize_by_natural_key(
        spec: TableSpec, df: DataFrame, has_required_values: Column
    ) -> DataFrame:
        key = col(spec.natural_key)
        key_counts = df.groupBy(key).agg(
            F.count("*").alias("copies"),
            count_if(~has_required_values).alias("incomplete"),
        )
        duplicate_count = count_if(key.isNotNull() & (col("copies") > 1))
        return summarize(
            spec, key_counts, F.sum("copies"), F.sum("incomplete"), duplicate_count
        )

    weather_series = (staged.inputs.temperature, staged.inputs.precipitation)
    date_counts = union_all(
        parse_series_dates(df).groupBy(col("date").alias("full_date")).count()
        for df in weather_series
    )
    date_counts = date_counts.groupBy("full_date").agg(F.max("count").alias("copies"))
    dates = dim_date(compute_date_overlap(staged), staged.weather).join(
        date_counts, "full_date", "left"
    )
    return union_all(
        [
            summarize(
                DIM_DATE, dates, F.count("*"), lit(0), count_if(col("copies") > 1)
            ),
            summarize_by_natural_key(
                DIM_RESTAURANT, staged.businesses, col("business_id").isNotNull()
            ),
            summarize_by_natural_key(
                DIM_USER,
                staged.reviews.select("user_id").distinct(),
                col("user_id").isNotNull(),
            ),
            summarize_by_natural_key(
                FACT_REVIEWS, staged.reviews.filter(staged.in_range()), is_complete()
            ),
        ]
    )


def count_missing_values(inputs: Inputs) -> DataFrame:
    """Count the null and non-finite values in each source column that feeds a required warehouse column."""

    def count_missing(table_name: str, df: DataFrame) -> DataFrame:
        column_stats = []
        for name in _REQUIRED_SOURCE_COLUMNS[table_name]:
            is_missing = (
                ~is_finite(name)
                if dict(df.dtypes)[name] == "double"
                else col(name).isNull()
            )
            column_stats.append(
                {
                    "table_name": table_name,
                    "column_name": name,
                    "total_rows": F.count("*"),
                    "null_rows": count_if(is_missing),
                    "first_line_no": F.min(when(is_missing, col("line_no"))),
                }
            )
        return df.agg(explode_variants(column_stats))

    return union_all(
        count_missing(table_name, df) for table_name, df in zip(INPUT_TABLES, inputs)
    )


def repeated_keys(inputs: Inputs) -> DataFrame:
    """Return the duplicate ids and dates in each source. ``versions`` is 1 for exact duplicates."""

    def hash_rows(table_name: str, df: DataFrame, key: str) -> DataFrame:
        # Adding 0.0 normalizes -0.0 to 0.0. Hash the content to avoid shuffling
        # review text.
        content_columns = [
            (col(name) + 0.0 if dtype == "double" else col(name)).alias(name)
            for name, dtype in df.dtypes
            if name not in (key, "line_no", "received_at")
        ]
        return df.filter(col(key).isNotNull()).select(
            lit(table_name).alias("table_name"),
            col(key).alias("key_value"),
            unhex(sha2(to_json(struct(*content_columns)), 256)).alias("digest"),
            "line_no",
        )

    def normalize_dates(series: DataFrame) -> DataFrame:
        return parse_series_dates(series).withColumn(
            "date", lpad(date_key("date").cast("string"), 8, "0")
        )

    # Duplicate ids are rare, so normally only their rows need hashing. A shuffle join would cost more than it saves.
    id_counts = inputs.reviews.groupBy("review_id").count()
    duplicate_ids, can_broadcast = measure(
        id_counts.filter(col("count") > 1).select("review_id")
    )
    reviews = (
        inputs.reviews.join(broadcast(duplicate_ids), "review_id", "left_semi")
        if can_broadcast
        else inputs.reviews
    )
    sources = (
        normalize_dates(inputs.temperature),
        normalize_dates(inputs.precipitation),
        inputs.businesses,
        reviews,
    )
    row_hashes = union_all(
        map(
            hash_rows,
            INPUT_TABLES,
            sources,
            ("date", "date", "business_id", "review_id"),
        )
    )
    return (
        row_hashes.groupBy("table_name", "key_value")
        .agg(
            F.count("*").alias("row_count"),
            count_distinct("digest").alias("versions"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(col("row_count") > 1)
    )


def find_dangling_references(inputs: Inputs, reviewers: DataFrame) -> DataFrame:
    """Return the businesses, users and dates that are referenced by reviews but missing from their sources."""
    weather_dates = clean_weather(inputs.temperature, inputs.precipitation).select(
        col("date").cast("string")
    )
    relations = {
        "business": (col("business_id"), inputs.businesses.select("business_id")),
        "user": (col("user_id"), reviewers.select("user_id")),
        "day": (timestamp_to_day("date").cast("string"), weather_dates),
    }
    join_keys = ["relation", "missing_value"]
    foreign_keys = explode_variants(
        dict(zip(join_keys, (name, value))) for name, (value, _) in relations.items()
    )
    parent_keys = union_all(
        source.select(lit(name), "*").toDF(*join_keys)
        for name, (_, source) in relations.items()
    )
    return (
        inputs.reviews.select("line_no", foreign_keys)
        .dropna(subset="missing_value")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("review_rows"), F.min("line_no").alias("first_line_no"))
        .join(parent_keys.distinct(), join_keys, "left_anti")
    )
