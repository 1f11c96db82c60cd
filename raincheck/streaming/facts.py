"""Streaming load of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from raincheck.errors import LoadRejected
from raincheck.functions.dates import date_key
from raincheck.operators.changes import with_stored_row
from raincheck.plans.schema import DIM_DATE, DIM_RESTAURANT, FACT_REVIEWS
from raincheck.plans.star import (
    StagedInputs,
    build_dimension,
    assign_surrogate_keys,
    build_weather_date_dimension,
)
from raincheck.session import run_concurrently
from raincheck.sources.filesystem import Location
from raincheck.streaming.reviews import (
    find_superseded_periods,
    select_stream_fact_candidates,
    filter_by_periods,
    deduplicate_review_stream,
    materialize_upserts,
)
from raincheck.streaming.runner import (
    AVAILABLE_NOW,
    StreamSettings,
    batch_tag,
    get_checkpoint_location,
    start,
)
from raincheck.warehouse.store import Warehouse
from raincheck.warehouse.updates import register_users_and_assign_keys

_PREPARED_TAG = "stream"


def prepare_warehouse(warehouse: Warehouse, staged: StagedInputs) -> None:
    """Write the static dimensions for a streaming load. Repeated calls do not rewrite them.

    The date range of the reviews is not known in advance, so the date dimension covers all weather dates.
    """
    _require_stream_owned_facts(warehouse)

    def write_restaurants() -> None:
        warehouse[DIM_RESTAURANT].replace(
            DIM_RESTAURANT.shape(build_dimension(staged, DIM_RESTAURANT).table),
            _PREPARED_TAG,
        )

    run_concurrently(
        warehouse.spark,
        write_restaurants,
        lambda: warehouse[DIM_DATE].replace(
            build_weather_date_dimension(staged), _PREPARED_TAG
        ),
    )
    warehouse.create()


def start_fact_load(
    reviews_df: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load a stream of raw reviews into a prepared warehouse: new users first, then their facts.

    A record that supersedes an existing fact reuses its ``review_fact_key``, so surrogate keys are stable.
    The streaming state tracks the dates seen for each review, which limits the lookup of the existing fact.
    """
    _require_stream_owned_facts(warehouse)
    fact_table = warehouse[FACT_REVIEWS]
    restaurants_df = (
        warehouse[DIM_RESTAURANT].read().select("business_id", "restaurant_key")
    )
    min_date_key, max_date_key = (
        warehouse[DIM_DATE].read().agg(F.min("date_key"), F.max("date_key")).first()
    )
    date_key_col = date_key("date")
    candidates_df = select_stream_fact_candidates(
        reviews_df,
        restaurants_df,
        date_key_col.between(min_date_key or 0, max_date_key or 0),
        settings,
    ).withColumn("period", date_key_col)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df, has_updates = materialize_upserts(batch_df)
        tag = batch_tag(batch_id)
        if fact_table.holds(tag):
            return
        facts_df = register_users_and_assign_keys(
            warehouse,
            upserts_df.drop("periods").withColumnRenamed("period", "date_key"),
        )
        inserts_df = FACT_REVIEWS.shape(
            assign_surrogate_keys(
                facts_df.filter(~col("replaces")), FACT_REVIEWS, fact_table.highest()
            )
        )
        if has_updates:
            existing_df = filter_by_periods(
                fact_table, find_superseded_periods(upserts_df), "date_key"
            )
            updates_df = with_stored_row(
                facts_df.filter("replaces"), existing_df, ["review_id"]
            )
            updates_df = updates_df.withColumn(
                "review_fact_key", col("before.review_fact_key")
            )
            fact_table.upsert(
                inserts_df.unionByName(FACT_REVIEWS.shape(updates_df)), tag
            )
        else:
            fact_table.append(inserts_df, tag)

    return start(
        deduplicate_review_stream(candidates_df.drop("business_id", "date")),
        write_batch,
        warehouse.location,
        settings,
    )


def _require_stream_owned_facts(warehouse: Warehouse) -> None:
    """Reject a warehouse that was loaded or reset outside this stream, whose state tracks the stored reviews."""
    has_checkpoint = Location(
        warehouse.spark, get_checkpoint_location(warehouse.location)
    ).exists()
    if warehouse[FACT_REVIEWS].highest() and not has_checkpoint:
        raise LoadRejected(
            f"{warehouse.location} holds facts that this stream did not load"
        )
    if has_checkpoint and not warehouse[DIM_DATE].holds(_PREPARED_TAG):
        raise LoadRejected(
            f"{warehouse.location} was reset after its stream started; stream to a new location"
        )
