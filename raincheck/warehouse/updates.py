"""Incremental updates that apply new deliveries to a loaded warehouse.

Each update writes only new or changed rows and preserves existing keys. Updates are idempotent:
reapplying the same delivery is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from raincheck.functions.dates import timestamp_to_day
from raincheck.functions.text import strip
from raincheck.operators.changes import find_changes
from raincheck.operators.checkpoints import store_and_count, materialize, snapshot
from raincheck.operators.dedupe import first_per_key, last_per_key, exclude_lines
from raincheck.operators.frames import fingerprint
from raincheck.operators.joins import lookup_join, filter_by_keys
from raincheck.plans.reviews import line_rejection_reason
from raincheck.plans.schema import DIM_DATE, DIM_RESTAURANT, DIM_USER, FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import (
    Star,
    select_restaurant_attributes,
    assign_surrogate_keys,
    build_user_rows,
    resolve_surrogate_keys,
    enrich_calendar,
)
from raincheck.plans.weather import MEASURES
from raincheck.session import run_concurrently
from raincheck.sources.stored import StoredTable
from raincheck.warehouse.merges import upsert_changes
from raincheck.warehouse.store import Warehouse

_RAW_LINE_COLUMNS = ("line_no", "file_name", "line")


def append_reviews(warehouse: Warehouse, incoming: DataFrame) -> int:
    """Append new, valid reviews from parsed lines and return the number appended.

    Surrogate keys continue from the current maximum. All other lines are written to the
    ``review_lines`` quarantine table with a rejection reason.
    """
    lines = snapshot(judge_reviews(warehouse.star(), snapshot(incoming)))
    accepted, count = store_and_count(materialize, get_first_valid_reviews(lines))

    def quarantine_rejected_lines() -> None:
        quarantine_delivery(
            warehouse,
            lines,
            exclude_lines(lines, accepted).fillna({"reason": "repeated_id"}),
        )

    def build_new_facts() -> DataFrame | None:
        max_key = warehouse[FACT_REVIEWS].highest()
        return (
            assign_surrogate_keys(
                register_users_and_assign_keys(warehouse, accepted),
                FACT_REVIEWS,
                max_key,
            )
            if count
            else None
        )

    # Write the facts last: once they are committed, a retry would treat their lines as duplicates.
    _, facts = run_concurrently(
        warehouse.spark, quarantine_rejected_lines, build_new_facts
    )
    if count:
        warehouse[FACT_REVIEWS].append(FACT_REVIEWS.shape(facts))
    return count


def get_first_valid_reviews(checked_lines: DataFrame) -> DataFrame:
    """Return the first valid line per review from :func:`judge_reviews`, as fact rows without user or fact keys."""
    valid_lines = checked_lines.filter(col("reason").isNull()).withColumnRenamed(
        "stars", "rating"
    )
    facts = valid_lines.select(
        "line_no", "review_id", "date_key", "restaurant_key", "user_id", "rating"
    )
    return first_per_key(facts, ["review_id"])


def delivery_tag(lines: DataFrame) -> str:
    """Return the idempotency tag for a delivery's writes, derived from its content."""
    return f"delivery-{fingerprint(lines.select(*_RAW_LINE_COLUMNS))}"


def quarantine_delivery(
    warehouse: Warehouse, lines: DataFrame, rejected: DataFrame
) -> None:
    """Idempotently append a delivery's rejected review lines to the quarantine table."""
    warehouse.quarantine("review_lines").append(
        rejected.select(*_RAW_LINE_COLUMNS, "reason"), delivery_tag(lines)
    )


def append_if_not_empty(table: StoredTable, checkpointed_rows: DataFrame) -> None:
    """Append checkpointed rows, skipping the write if there are none."""
    if not checkpointed_rows.isEmpty():
        table.append(checkpointed_rows)


def register_users_and_assign_keys(
    warehouse: Warehouse, reviews: DataFrame
) -> DataFrame:
    """Insert new users into the dimension and return the reviews with ``user_id`` replaced by ``user_key``."""
    new_users, facts = resolve_user_keys(warehouse, reviews)
    append_if_not_empty(warehouse[DIM_USER], new_users)
    return facts


def resolve_user_keys(
    warehouse: Warehouse, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the new users with their surrogate keys, and the reviews with ``user_id`` replaced by ``user_key``."""
    table = warehouse[DIM_USER]
    users = build_user_rows(reviews)
    existing = materialize(filter_by_keys(table.read(), users.select("user_id")))
    new_users = DIM_USER.shape(
        assign_surrogate_keys(
            users.join(existing, "user_id", "left_anti"), DIM_USER, table.highest()
        )
    )
    return new_users, resolve_surrogate_keys(
        reviews, {DIM_USER: new_users.unionByName(existing)}, sample_from=reviews
    )


def judge_reviews(star: Star, lines: DataFrame) -> DataFrame:
    """Add date and restaurant keys to each parsed line, plus a rejection ``reason`` if it cannot be appended."""

    def filter_lookup(lookup: DataFrame, join_key: str) -> DataFrame:
        return filter_by_keys(lookup, lines.select(join_key).distinct())

    restaurants, facts = run_concurrently(
        lines.sparkSession,
        lambda: filter_lookup(
            star.dim_restaurant.select("business_id", "restaurant_key"), "business_id"
        ),
        lambda: filter_lookup(
            star.fact_reviews.select("review_id", "review_fact_key"), "review_id"
        ),
    )
    joined = lookup_join(lines, restaurants, ["business_id"], "left", sample_from=lines)
    joined = lookup_join(joined, facts, ["review_id"], "left", sample_from=lines)
    joined = joined.withColumn("full_date", timestamp_to_day("date"))
    joined = joined.join(
        star.dim_date.select("full_date", "date_key"), "full_date", "left"
    )
    conflict_reason = (
        when(col("review_fact_key").isNotNull(), "already_stored")
        .when(col("restaurant_key").isNull(), "unknown_restaurant")
        .when(col("date_key").isNull(), "outside_range")
    )
    return joined.withColumn(
        "reason", coalesce(line_rejection_reason(), conflict_reason)
    )


def upsert_restaurants(
    warehouse: Warehouse, incoming: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Upsert the latest selected record for each business into the dimension and return the changes.

    All attributes of an existing business are overwritten (SCD Type 1). Rows are never deleted, since
    facts may reference a restaurant that no longer matches the selection.
    """
    return upsert_changes(
        warehouse[DIM_RESTAURANT],
        compute_restaurant_changes(warehouse, incoming, selection),
    )


def compute_restaurant_changes(
    warehouse: Warehouse, incoming: DataFrame, selection: Selection
) -> DataFrame:
    """Return the rows that :func:`upsert_restaurants` would write, each with its ``change`` type."""
    table = warehouse[DIM_RESTAURANT]
    selected = incoming.filter(col("business_id").isNotNull() & selection.matches())
    latest = materialize(
        last_per_key(select_restaurant_attributes(selected), ["business_id"])
    )
    attributes = [
        name for name in DIM_RESTAURANT.columns if name not in DIM_RESTAURANT.required
    ]
    changes = materialize(
        find_changes(table.read(), latest, ["business_id"], attributes)
    )

    is_new = col("change") == "inserted"
    updated = changes.filter(~is_new).withColumn(
        "restaurant_key", col("before.restaurant_key")
    )
    inserted = assign_surrogate_keys(
        changes.filter(is_new), DIM_RESTAURANT, table.highest()
    )
    return updated.unionByName(inserted)


def restate_weather(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    """Update existing date dimension rows from a corrected, cleaned weather series.

    Returns the dates that changed, with their old and new readings and fact counts.
    """
    table = warehouse[DIM_DATE]
    existing_dates = table.read()
    facts = warehouse[FACT_REVIEWS].read()
    restated = materialize(
        enrich_calendar(existing_dates.drop(*MEASURES, "had_precipitation"), weather)
    )
    changes = upsert_changes(
        table, find_changes(existing_dates, restated, ["date_key"], MEASURES)
    )

    measure_columns = []
    for name in MEASURES:
        measure_columns += [
            col("before")[name].alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        ]
    return changes.join(facts.groupBy("date_key").count(), "date_key", "left").select(
        "date_key",
        *measure_columns,
        (col("had_precipitation") != col("before.had_precipitation")).alias(
            "flag_changed"
        ),
        coalesce("count", lit(0)).alias("num_reviews"),
    )


def extract_user_names(reviewers: DataFrame) -> DataFrame:
    """Return each exported user's lexicographically smallest non-empty trimmed name, or null if there is none."""
    return reviewers.groupBy("user_id").agg(
        F.min(nullif(strip("name"), lit(""))).alias("exported_name")
    )


def merge_user_names(warehouse: Warehouse, user_names: DataFrame) -> DataFrame:
    """Update existing users with the names from :func:`extract_user_names` and return the renamed users."""
    table = warehouse[DIM_USER]
    renamed = (
        table.read()
        .join(user_names, "user_id")
        .filter(col("exported_name") != col("name"))
    )
    return upsert_changes(table, renamed.withColumn("name", col("exported_name")))
