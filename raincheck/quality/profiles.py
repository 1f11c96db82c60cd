"""Profile the business and review exports to decide what to load and to assess data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    try_divide,
    try_subtract,
    when,
)

from raincheck.functions.numbers import is_finite
from raincheck.functions.text import flatten_list, split_distinct_items
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join
from raincheck.plans.businesses import deduplicate_businesses, city_key_columns
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.reports import rating_total_aggs
from raincheck.session import map_concurrently


def reconcile_business_totals(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compare each business's reported stars and review count with those computed from its cleaned reviews."""
    review_stats = reviews.groupBy("business_id").agg(
        count("*").alias("count"), avg("rating").alias("average_rating")
    )
    num_reviews = coalesce("count", lit(0))
    is_comparable = is_finite("average_rating") & is_finite("stars")
    return (
        deduplicate_businesses(businesses)
        .join(review_stats, "business_id", "left")
        .select(
            "business_id",
            col("review_count").alias("business_review_count"),
            col("stars").alias("business_stars"),
            num_reviews.alias("num_reviews"),
            "average_rating",
            try_subtract(num_reviews, "review_count").alias("count_gap"),
            when(is_comparable, col("average_rating") - col("stars")).alias(
                "stars_gap"
            ),
        )
    )


def city_coverage(
    businesses: DataFrame,
    reviews: DataFrame,
    sample_from: DataFrame,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return each city's business and restaurant counts, and the volume and date range of its cleaned restaurant reviews.

    ``sample_from`` is the raw reviews, which the join samples to detect hot keys if needed.
    """
    listings = deduplicate_businesses(businesses).select(
        "business_id",
        *city_key_columns(),
        selection.in_category().alias("is_restaurant"),
    )
    business_counts = listings.groupBy("state", "city").agg(
        count("*").alias("businesses"), count_if("is_restaurant").alias("restaurants")
    )
    projected_reviews = reviews.select("line_no", "business_id", "user_id", "date")
    review_stats = (
        lookup_join(
            projected_reviews,
            listings.filter("is_restaurant").drop("is_restaurant"),
            ["business_id"],
            sample_from=sample_from,
        )
        .groupBy("state", "city")
        .agg(
            count("*").alias("num_reviews"),
            count_distinct("user_id").alias("reviewers"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )
    return business_counts.join(review_stats, ["state", "city"], "left").fillna(
        0, ["num_reviews", "reviewers"]
    )


def category_counts(
    businesses: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Count the businesses in each category and flag the categories that match the selection pattern."""
    return (
        deduplicate_businesses(businesses)
        .select(
            (selection.in_state() & selection.in_city()).alias("in_target"),
            explode(split_distinct_items(flatten_list("categories"))).alias("category"),
        )
        .groupBy("category")
        .agg(
            count("*").alias("businesses"),
            count_if("in_target").alias("target_businesses"),
        )
        .withColumn("matches_pattern", selection.in_category("category"))
    )


def find_hot_keys(reviews: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the business and user ids that account for at least ``min_share`` of the raw review lines.

    A frequent-items sketch yields a bounded candidate list with no false negatives, and a second pass
    counts only those candidates. This gives exact counts without shuffling every distinct id.
    """

    def count_candidates(entity: str) -> DataFrame:
        ids = reviews.select(
            lit(entity).alias("kind"), col(f"{entity}_id").alias("id")
        ).dropna()
        (candidates,) = ids.freqItems(["id"], min_share / 2).first()
        # Group all other ids under null so that they still count towards the total.
        candidate_id = when(col("id").isin(candidates), col("id")).alias("id")
        return ids.groupBy("kind", candidate_id).agg(count("*").alias("approx_rows"))

    total_rows = (
        F.sum("approx_rows").over(Window.partitionBy("kind")).alias("total_rows")
    )
    return (
        union_all(
            map_concurrently(
                reviews.sparkSession, ("business", "user"), count_candidates
            )
        )
        .select("kind", "id", total_rows, "approx_rows")
        .filter(
            col("id").isNotNull()
            & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )


def late_arrival_stats(
    reviews: DataFrame, grace_days: Sequence[int] = (0, 1, 7, 14, 30, 60, 90)
) -> DataFrame:
    """Return the count and average rating of on-time and late cleaned reviews for each grace period."""
    delay_days = coalesce(datediff(col("received_at").cast("date"), "date"), lit(0))
    is_late = col("delay") > col("grace_days")
    aggs = []
    for name, condition in (("on_time", ~is_late), ("late", is_late)):
        review_count, rating_sum = (
            F.sum(when(condition, col(column)).otherwise(0))
            for column in ("num_reviews", "rating_sum")
        )
        aggs += [
            review_count.alias(f"{name}_reviews"),
            try_divide(rating_sum, review_count).alias(f"{name}_rating"),
        ]
    return (
        reviews.groupBy(delay_days.alias("delay"))
        .agg(*rating_total_aggs())
        .withColumn("grace_days", explode(lit(list(grace_days))))
        .groupBy("grace_days")
        .agg(*aggs)
    )
