"""Jobs that merge incremental batches into stored tables. Each first creates its target table if it is missing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from raincheck.jobs import common, modelling
from raincheck.operators.changes import label_changes
from raincheck.operators.checkpoints import materialize
from raincheck.plans.schema import DIM_RESTAURANT, DIM_USER, FACT_REVIEWS
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.weather import clean_weather
from raincheck.reports import rating_summary_aggs
from raincheck.sources.stored import StoredTable, quarantine_table
from raincheck.sources.tables import read_table
from raincheck.sources.weather_csv import parse_station_lines
from raincheck.warehouse import merges, refresh, updates
from raincheck.warehouse.store import Warehouse


def append_review_batch(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Append the incoming reviews and their new users; return all facts, flagging incremental ones as ``appended``."""
    warehouse = common.get_or_load_warehouse(spark, data, output, selection)
    updates.append_reviews(warehouse, common.delivered_reviews(spark, data))
    facts = refresh.with_origin(warehouse, warehouse.star().joined(user=["user_id"]))
    return facts.select(
        *FACT_REVIEWS.columns,
        "user_id",
        (col("origin") == "delivery").alias("appended")
    )


def extend_dim_date(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Add the new weather dates and load their pending reviews; return every date with its fact aggregates."""
    warehouse = common.get_or_load_warehouse(spark, data, output, selection)
    if warehouse[FACT_REVIEWS].highest():
        refresh.extend_date_dimension(warehouse, common.later_weather(spark, data))
    key_range_aggs = F.min("review_fact_key").alias("min_fact_key"), F.max(
        "review_fact_key"
    ).alias("max_fact_key")
    totals = (
        warehouse[FACT_REVIEWS]
        .read()
        .groupBy("date_key")
        .agg(*rating_summary_aggs(), *key_range_aggs)
    )
    return (
        refresh.read_dates_with_origin(warehouse)
        .join(totals, "date_key", "left")
        .fillna({"num_reviews": 0})
    )


def refresh_warehouse(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Apply the incremental business, weather and review batches in one run; return every fact with its ``origin``."""
    warehouse = common.get_or_load_warehouse(spark, data, output, selection)
    if warehouse[FACT_REVIEWS].highest():
        readers = (
            common.delivered_businesses,
            common.delivered_reviews,
            common.later_weather,
        )
        deliveries = refresh.Deliveries(*(read(spark, data) for read in readers))
        weather = clean_weather(*common.read_daily_series(spark, data))
        refresh.apply_deliveries(
            warehouse,
            read_table(spark, data, "reviews"),
            weather,
            deliveries,
            selection,
        )
    return refresh.with_origin(
        warehouse, common.denormalize_facts(warehouse.star(), "name")
    )


def upsert_dim_restaurant(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Upsert incoming business records into the restaurant dimension; return it with a ``change`` column."""
    warehouse = Warehouse(spark, common.resolve_output_folder(spark, output))
    table = warehouse[DIM_RESTAURANT]
    _create_if_missing(
        table,
        lambda: modelling.build_dim_restaurant(
            spark, data, warehouse.location, selection
        ),
    )
    changes = updates.upsert_restaurants(
        warehouse, common.delivered_businesses(spark, data), selection
    )
    return label_changes(table.read(), changes, table.key)


def merge_user_names(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Populate user names from the user export; ``matched`` indicates whether the user appears in the export."""
    warehouse = Warehouse(spark, common.resolve_output_folder(spark, output))
    _create_if_missing(
        warehouse[DIM_USER], lambda: modelling.build_dim_user(spark, data, selection)
    )
    names = materialize(
        updates.extract_user_names(read_table(spark, data, "reviewers"))
    )
    updates.merge_user_names(warehouse, names)
    users = (
        warehouse[DIM_USER]
        .read()
        .join(names.withColumn("matched", lit(True)), "user_id", "left")
    )
    return users.select(*DIM_USER.columns, "matched").fillna({"matched": False})


def restate_weather(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Update the date dimension from the latest weather record for each date; return the dates that changed."""
    warehouse = common.get_or_load_warehouse(spark, data, output, selection)
    return updates.restate_weather(
        warehouse, clean_weather(*common.read_daily_series(spark, data), latest=True)
    )


def upsert_review_edits(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews into the table of all reviews; return it with a ``change`` column."""
    root = common.resolve_output_folder(spark, output)
    table = merges.review_table(spark, root)
    _create_if_missing(table, lambda: common.read_cleaned_reviews(spark, data))
    quarantine = quarantine_table(spark, root, "review_edits")
    changes = merges.merge_review_edits(
        table, common.delivered_reviews(spark, data), quarantine
    )
    return label_changes(
        table.read().drop("line_no", "received_at"), changes, table.key
    )


def merge_station_weather(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Merge incoming readings into the station weather table field by field; return it with a ``change`` column."""
    table = merges.station_weather_table(
        spark, common.resolve_output_folder(spark, output)
    )
    _create_if_missing(table, lambda: common.station_weather(spark, data))
    parsed = parse_station_lines(read_table(spark, data, "weather_lines"))
    changes = merges.merge_station_readings(table, parsed.readings)
    return label_changes(table.read(), changes, table.key)


def refresh_monthly_ratings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the monthly ratings per business, with one load for each review arrival year."""
    table = merges.refresh_monthly_ratings(
        spark,
        common.resolve_output_folder(spark, output),
        common.read_cleaned_reviews(spark, data),
    )
    return merges.monthly_ratings(table)


def _create_if_missing(
    table: StoredTable, build_initial_df: Callable[[], DataFrame]
) -> None:
    if not table.exists():
        table.replace(build_initial_df())
