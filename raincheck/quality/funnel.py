"""Track where rows are dropped between the inputs and the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from raincheck.functions.dates import timestamp_to_day
from raincheck.operators.checkpoints import snapshot
from raincheck.operators.frames import (
    explode_variants,
    create_local_dataframe,
    union_all,
)
from raincheck.operators.joins import lookup_join
from raincheck.plans.reviews import REVIEW_COLUMNS, is_complete
from raincheck.plans.star import StagedInputs, Star


def stage_counts(
    staged: StagedInputs, star: Star, reviews_read: int | None = None
) -> DataFrame:
    """Return the row count after each of the twelve filter and build stages, flagging empty stages.

    Pass ``reviews_read``, if known, to avoid a scan of the raw reviews. Counts collected during
    staging are also reused.
    """
    selection = staged.selection
    count_all = F.count("*")
    business_aggs = {
        "businesses_read": count_all,
        "in_state": count_if(selection.in_state()),
        "in_city": count_if(selection.in_state() & selection.in_city()),
        "in_category": count_if(selection.matches()),
    }
    known_counts = {} if reviews_read is None else {"reviews_read": reviews_read}
    if metrics := staged.observed:
        known_counts.update(
            weather_days=metrics.weather_rows,
            reviews_selected=metrics.reviews,
            reviews_in_range=metrics.in_range,
        )
    scans = [
        (staged.weather, {"weather_days": count_all}),
        (staged.inputs.businesses, business_aggs),
        (staged.inputs.reviews, {"reviews_read": count_all}),
        (
            staged.reviews,
            {
                "reviews_selected": count_all,
                "reviews_in_range": count_if(staged.in_range()),
            },
        ),
        *((df, {name: count_all}) for name, df in star._asdict().items()),
    ]
    stage_order = [name for _, aggs in scans for name in aggs]
    counts_df = union_all(
        df.agg(
            explode_variants(
                {
                    "stage": name,
                    "position": stage_order.index(name) + 1,
                    "row_count": count,
                }
                for name, count in aggs.items()
            )
        )
        for df, aggs in scans
        if aggs.keys() - known_counts.keys()
    )
    known_count_rows = [
        (name, stage_order.index(name) + 1, count)
        for name, count in known_counts.items()
    ]
    counts_df = counts_df.union(
        create_local_dataframe(
            counts_df.sparkSession,
            known_count_rows,
            "stage string, position int, row_count bigint",
        )
    )
    return counts_df.withColumn("is_empty", col("row_count") == 0)


def find_rejected_reviews(staged: StagedInputs) -> DataFrame:
    """Return each review line excluded from the fact table, with its raw values and first rejection reason.

    For a duplicate id, ``kept_line_no`` is the line that was kept as the fact.
    """
    reviews = staged.inputs.reviews.select(*REVIEW_COLUMNS)
    is_selected = bool_or(staged.selection.matches().eqNullSafe(True)).alias("selected")
    businesses = staged.inputs.businesses.groupBy("business_id").agg(is_selected)
    reason = (
        when(col("selected").isNull(), "unknown_business")
        .when(~col("selected"), "not_selected")
        .when(col("day").isNull(), "bad_date")
        .when(~staged.in_range("day"), "outside_range")
        .when(~is_complete(), "missing_value")
    )
    classified = lookup_join(
        reviews, businesses, ["business_id"], "left", sample_from=reviews
    )
    classified = classified.withColumn("day", timestamp_to_day("date"))
    classified = snapshot(classified.select(*REVIEW_COLUMNS, reason.alias("reason")))

    candidates = classified.filter(col("reason").isNull())
    duplicate_ids = candidates.groupBy("review_id").agg(
        F.min("line_no").alias("kept_line_no"), F.count("*").alias("lines")
    )
    duplicate_ids = duplicate_ids.filter(col("lines") > 1).drop("lines")
    duplicates = lookup_join(
        candidates, duplicate_ids, ["review_id"], sample_from=candidates
    )
    duplicates = duplicates.filter(col("line_no") != col("kept_line_no")).withColumn(
        "reason", lit("repeated_id")
    )
    rejected = union_all([duplicates, classified.filter(col("reason").isNotNull())])
    return rejected.select("line_no", "reason", "kept_line_no", *REVIEW_COLUMNS[1:])
