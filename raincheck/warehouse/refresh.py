"""Extend a loaded warehouse with new dates and restaurants, and backfill the reviews that become eligible.

Both jobs record their planned additions, then write dimensions, then facts. Remaining work is derived from
the stored tables, so an interrupted run is safe to retry and rerunning a completed one is a no-op.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_date, when

from raincheck.errors import LoadRejected
from raincheck.functions.dates import timestamp_to_day
from raincheck.operators.checkpoints import store_and_count, materialize, snapshot
from raincheck.operators.dedupe import exclude_lines
from raincheck.operators.frames import fingerprint, create_local_dataframe, union_all
from raincheck.operators.joins import lookup_join
from raincheck.plans.reviews import (
    REVIEW_COLUMNS,
    select_reviews,
    snapshot_selected_reviews,
)
from raincheck.plans.schema import (
    DIM_DATE,
    DIM_RESTAURANT,
    DIM_USER,
    FACT_REVIEWS,
    TABLES,
)
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import Star, dim_date, assign_surrogate_keys
from raincheck.quality.constraints import find_constraint_violations
from raincheck.session import run_concurrently, map_concurrently
from raincheck.sources.jsonl import select_malformed_lines
from raincheck.sources.stored import StoredTable
from raincheck.warehouse import updates
from raincheck.warehouse.merges import upsert_changes
from raincheck.warehouse.store import Warehouse

_EXPORT, _DELIVERY = 0, 1


class Deliveries(NamedTuple):
    """Data received since the initial load: parsed business and review lines, and a cleaned weather series."""

    businesses: DataFrame
    reviews: DataFrame
    weather: DataFrame


def extend_date_dimension(warehouse: Warehouse, new_weather: DataFrame) -> int:
    """Add the dates that new, cleaned weather data brings into range, and backfill their quarantined reviews.

    Weather for existing dates is not updated. Returns the number of reviews appended.
    """
    quarantined = (
        warehouse.quarantine("reviews").read().filter(col("reason") == "outside_range")
    )
    # Beyond the existing dates, quarantined reviews bound the review range and the new series bounds the weather range.
    existing_dates = warehouse[DIM_DATE].read().select(col("full_date").alias("date"))
    review_dates, weather_dates = (
        df.select("date").union(existing_dates) for df in (quarantined, new_weather)
    )
    _append_days(
        warehouse,
        _build_missing_date_rows(warehouse, review_dates, weather_dates, new_weather),
    )

    lines = snapshot(
        updates.judge_reviews(warehouse.star(), _as_parsed_lines(quarantined))
    )
    accepted, count = store_and_count(
        materialize, updates.get_first_valid_reviews(lines)
    )
    if count:
        facts = assign_surrogate_keys(
            updates.register_users_and_assign_keys(warehouse, accepted),
            FACT_REVIEWS,
            warehouse[FACT_REVIEWS].highest(),
        )
        _append_facts(warehouse, facts, recovered=facts)
    _remove_recovered_from_quarantine(warehouse)
    return count


def apply_deliveries(
    warehouse: Warehouse,
    reviews: DataFrame,
    weather: DataFrame,
    deliveries: Deliveries,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Apply all deliveries and return the number of rows added per table, as recorded in ``refresh_log``.

    ``reviews`` is the raw export and ``weather`` is the cleaned series from the initial load. That series
    takes precedence within its date range, and export lines take precedence over delivered lines. Nothing
    is written unless the resulting star schema satisfies all constraints.
    """
    current_star = warehouse.star()
    businesses, incoming_reviews = map_concurrently(
        warehouse.spark, deliveries[:2], snapshot
    )
    changes = materialize(
        updates.compute_restaurant_changes(warehouse, businesses, selection)
    )
    unchanged = current_star.dim_restaurant.join(changes, "business_id", "left_anti")
    restaurants = snapshot(DIM_RESTAURANT.shape(changes).unionByName(unchanged))

    export_reviews, export_range, _ = snapshot_selected_reviews(
        select_reviews(reviews, restaurants, "restaurant_key")
    )
    backlog = snapshot(_get_unloaded_lines(export_reviews, current_star.fact_reviews))
    review_dates = union_all(
        [export_range, select_reviews(incoming_reviews, restaurants)]
    )
    all_weather = _extend_weather_range(weather, deliveries.weather)
    new_dates = _build_missing_date_rows(
        warehouse, review_dates, all_weather, all_weather
    )
    extended_star = current_star._replace(
        dim_date=current_star.dim_date.unionByName(new_dates),
        dim_restaurant=restaurants,
    )

    lines = union_all(
        [
            _tag_with_source(_EXPORT, _as_parsed_lines(backlog)),
            _tag_with_source(_DELIVERY, incoming_reviews),
        ]
    )
    lines = snapshot(updates.judge_reviews(extended_star, lines))
    accepted = materialize(updates.get_first_valid_reviews(lines))
    new_users, facts = updates.resolve_user_keys(warehouse, accepted)
    facts = assign_surrogate_keys(
        facts, FACT_REVIEWS, warehouse[FACT_REVIEWS].highest()
    )
    inserts = Star(
        new_dates,
        changes.filter(col("change") == "inserted"),
        new_users,
        FACT_REVIEWS.shape(facts),
    )
    _validate(extended_star, inserts)

    tag = f"refresh-{fingerprint(businesses, incoming_reviews, deliveries.weather, salt=repr(selection))}"
    rejected = exclude_lines(lines, accepted).fillna({"reason": "repeated_id"})
    run_concurrently(
        warehouse.spark,
        lambda: _record_counts(warehouse, inserts, tag),
        lambda: _quarantine_backlog(
            warehouse, _filter_by_source(_EXPORT, rejected), inserts.dim_restaurant, tag
        ),
        lambda: updates.quarantine_delivery(
            warehouse, incoming_reviews, _filter_by_source(_DELIVERY, rejected)
        ),
        lambda: _quarantine_businesses(warehouse, businesses),
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert_changes(warehouse[DIM_RESTAURANT], changes),
        lambda: _append_days(warehouse, new_dates),
        lambda: updates.append_if_not_empty(warehouse[DIM_USER], new_users),
    )
    _append_facts(warehouse, facts, recovered=_filter_by_source(_EXPORT, facts))
    _remove_recovered_from_quarantine(warehouse)
    return warehouse.side_table("refresh_log").read().filter(col("refresh") == tag)


def with_origin(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add each fact's ``origin``: initial (the full load), backlog (backfilled from its export) or delivery."""
    is_recovered = lit(False)
    if _recovered_facts_table(warehouse).exists():
        recovered = (
            _recovered_facts_table(warehouse)
            .read()
            .withColumnRenamed("line_no", "_export_line")
        )
        facts = facts.join(recovered, ["review_fact_key", "review_id"], "left").select(
            *facts.columns, "_export_line"
        )
        is_recovered = col("_export_line").isNotNull()
    origin = when(
        col("review_fact_key") <= warehouse[FACT_REVIEWS].highest_replaced(), "initial"
    )
    return facts.withColumn(
        "origin", origin.when(is_recovered, "backlog").otherwise("delivery")
    ).drop("_export_line")


def read_dates_with_origin(warehouse: Warehouse) -> DataFrame:
    """Read the date dimension with an ``added`` flag for dates appended after the initial load."""
    dates = warehouse[DIM_DATE].read()
    if not _added_days_table(warehouse).exists():
        return dates.withColumn("added", lit(False))
    added_dates = _added_days_table(warehouse).read().withColumn("added", lit(True))
    return dates.join(added_dates, "date_key", "left").fillna({"added": False})


def _added_days_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.side_table("added_days", key=["date_key"])


def _recovered_facts_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.side_table("recovered_facts", key=["review_fact_key"])


def _get_unloaded_lines(export_reviews: DataFrame, facts: DataFrame) -> DataFrame:
    """Return export lines with no fact for the same review and restaurant, as candidates to append or quarantine.

    An existing review ID under a new restaurant is kept so it can be rejected downstream. Both sides of
    the join come directly from a shuffle, which lets Spark split partitions skewed by a frequent ID.
    """
    return export_reviews.join(
        facts, ["review_id", "restaurant_key"], "left_anti"
    ).select(*REVIEW_COLUMNS)


def _build_missing_date_rows(
    warehouse: Warehouse,
    review_dates: DataFrame,
    weather_dates: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Build the missing date dimension rows for the overlap of the review and weather ``date`` ranges."""
    bounds = F.min("date").alias("first"), F.max("date").alias("last")
    overlap = union_all(df.agg(*bounds) for df in (review_dates, weather_dates)).agg(
        when(F.count("first") == 2, F.max("first")).alias("start_date"),
        F.min("last").alias("end_date"),
    )
    return materialize(
        dim_date(overlap, weather).join(
            warehouse[DIM_DATE].read(), "date_key", "left_anti"
        )
    )


def _extend_weather_range(weather: DataFrame, new_weather: DataFrame) -> DataFrame:
    start, end = weather.agg(unix_date(F.min("date")), unix_date(F.max("date"))).first()
    return materialize(
        weather.unionByName(
            new_weather.filter(~unix_date("date").between(start, end).eqNullSafe(True))
        )
    )


def _as_parsed_lines(reviews: DataFrame) -> DataFrame:
    parsed_columns = {"date": col("date").cast("string"), "malformed": lit(False)}
    return reviews.select(*REVIEW_COLUMNS).withColumns(parsed_columns)


def _tag_with_source(source: int, lines: DataFrame) -> DataFrame:
    """Replace ``line_no`` with a struct that sorts by source, then by line number."""
    return lines.withColumn(
        "line_no", struct(lit(source).alias("source"), col("line_no").alias("place"))
    )


def _filter_by_source(source: int, lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no.source") == source).withColumn(
        "line_no", col("line_no.place")
    )


def _validate(star: Star, inserts: Star) -> None:
    users = star.dim_user.unionByName(inserts.dim_user)
    facts = star.fact_reviews.unionByName(inserts.fact_reviews)
    if violations := find_constraint_violations(
        star._replace(dim_user=users, fact_reviews=facts)
    ):
        raise LoadRejected("; ".join(violations))


def _record_counts(warehouse: Warehouse, inserts: Star, tag: str) -> None:
    counts = map_concurrently(warehouse.spark, inserts, lambda df: df.count())
    entries = [(tag, spec.name, count) for spec, count in zip(TABLES, counts)]
    log_rows = create_local_dataframe(
        warehouse.spark, entries, "refresh string, table_name string, rows_added bigint"
    )
    warehouse.side_table("refresh_log").append(log_rows, tag)


def _quarantine_businesses(warehouse: Warehouse, lines: DataFrame) -> None:
    warehouse.quarantine("business_lines").append(
        select_malformed_lines(lines), updates.delivery_tag(lines)
    )


def _quarantine_backlog(
    warehouse: Warehouse, rejected: DataFrame, new_restaurants: DataFrame, tag: str
) -> None:
    """Quarantine rejected lines for new restaurants only; the rest were quarantined when their restaurant was loaded."""
    lines = lookup_join(
        rejected, new_restaurants.select("business_id"), ["business_id"], "left_semi"
    )
    dated_lines = lines.withColumn("date", timestamp_to_day("date"))
    warehouse.quarantine("reviews").append(
        dated_lines.select(*REVIEW_COLUMNS, "reason"), tag
    )


def _append_days(warehouse: Warehouse, new_dates: DataFrame) -> None:
    if not new_dates.isEmpty():
        _added_days_table(warehouse).upsert(new_dates.select("date_key"))
        warehouse[DIM_DATE].append(new_dates)


def _append_facts(warehouse: Warehouse, facts: DataFrame, recovered: DataFrame) -> None:
    if not facts.isEmpty():
        _recovered_facts_table(warehouse).upsert(
            recovered.select("review_fact_key", "review_id", "line_no")
        )
        warehouse[FACT_REVIEWS].append(FACT_REVIEWS.shape(facts))


def _remove_recovered_from_quarantine(warehouse: Warehouse) -> None:
    """Remove quarantined lines that have since been loaded into the fact table."""
    if not _recovered_facts_table(warehouse).exists():
        return
    quarantine = warehouse.quarantine("reviews")
    fact_table = warehouse[FACT_REVIEWS]
    appended_facts = fact_table.read_after(fact_table.highest_replaced())
    recovered = (
        _recovered_facts_table(warehouse)
        .read()
        .join(appended_facts, ["review_fact_key", "review_id"], "left_semi")
    )
    if not quarantine.read().join(recovered, "line_no", "left_semi").isEmpty():
        quarantine.replace(exclude_lines(quarantine.read(), recovered))
