"""Per-user restaurant recommendations for wet and dry days.

A predicted rating is the restaurant's score in that weather, plus the user's bias (``leniency``), plus
the user's highest affinity (``liking``) for any of the restaurant's categories. Each term is a mean
residual of the preceding terms, shrunk towards 0 when there are few reviews.

This form gives exact top-N recommendations without cross joining users and restaurants. Restaurants
are ranked by score within each category (``shelf``), including a catch-all category that contains them
all. Affinities are never negative, so a user's best unvisited restaurants all rank near the top of the
catch-all category or of a category for which the user has a positive affinity.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from raincheck.functions.weather import rain_label
from raincheck.operators.checkpoints import store_and_count, materialize, observing
from raincheck.operators.frames import explode_variants, union_all
from raincheck.operators.joins import lookup_join
from raincheck.operators.ordering import number_rows, top_per_group
from raincheck.plans.star import Star
from raincheck.reports.breakdowns import restaurant_categories
from raincheck.session import get_shuffle_partitions

CATCH_ALL_CATEGORY = ""

# Prior strengths: the review count at which the data and the prior get equal weight.
_QUALITY_PRIOR = 5
_WEATHER_PRIOR = 50
_USER_BIAS_PRIOR = 5
# Candidate affinity priors for tuning. The last disables affinities and serves as the baseline.
AFFINITY_PRIORS = (2.0, 5.0, 10.0, 20.0, 50.0, 200.0, math.inf)
_RANKS_PER_ROW = 1000


@dataclass(frozen=True)
class PreferenceModel:
    """Restaurant scores and user preferences fitted on a star schema.

    ``scores``: ``(restaurant_key, business_id, shelves, weather, score)``.
    ``likings``: ``(user_key, user_id, leniency, shelf, liking, reviews, visited)``; every user has a row
    for the catch-all category.
    ``visits``: the distinct ``(user_key, restaurant_key)`` pairs that have a review.
    """

    scores: DataFrame
    likings: DataFrame
    visits: DataFrame


def fit_preference_model(star: Star, liking_prior: float = 20.0) -> PreferenceModel:
    """Fit restaurant scores, user biases and category affinities on the review facts."""
    n, wet = col("n"), col("had_precipitation")
    visits = (
        star.facts_with_days()
        .groupBy("user_key", "restaurant_key")
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("total"),
            count_if(wet).alias("wet_n"),
            F.sum(when(wet, col("rating")).otherwise(0.0)).alias("wet_total"),
        )
    )
    visits, metrics = observing(
        materialize, visits, mean=try_divide(F.sum("total"), F.sum(n))
    )
    restaurants, num_restaurants = store_and_count(
        materialize,
        _score_restaurants(star.dim_restaurant, visits, metrics["mean"] or 0.0),
    )

    category = explode("shelves")
    residual_sum = F.sum(col("total") - n * col("quality"))
    quality_scores = restaurants.select("restaurant_key", "quality", "shelves")
    user_category_stats = materialize(
        lookup_join(visits, quality_scores, ["restaurant_key"], sample_from=visits)
        .withColumn("shelf", category)
        .groupBy("user_key", "shelf")
        .agg(
            F.sum(n).alias("n"),
            residual_sum.alias("surplus"),
            F.count("*").alias("visited"),
        )
    )
    is_catch_all = col("shelf") == CATCH_ALL_CATEGORY
    user_bias = coalesce(col("surplus") / (n + _USER_BIAS_PRIOR), lit(0.0)).alias(
        "leniency"
    )
    users = star.dim_user.join(
        user_category_stats.filter(is_catch_all), "user_key", "left"
    ).fillna({"visited": 0})
    users = users.select("user_key", "user_id", user_bias, "visited")
    default_affinities = users.withColumns(
        {"shelf": lit(CATCH_ALL_CATEGORY), "liking": lit(0.0), "reviews": lit(0)}
    )

    # Downweight categories that most restaurants share, since they say little about user preference.
    rarity = (
        restaurants.select(category.alias("shelf"))
        .groupBy("shelf")
        .agg((1 - F.count("*") / num_restaurants).alias("rarity"))
    )
    affinity = (
        col("rarity") * (col("surplus") - n * col("leniency")) / (n + liking_prior)
    )
    category_affinities = (
        lookup_join(
            user_category_stats.filter(~is_catch_all),
            rarity,
            ["shelf"],
            sample_from=user_category_stats,
        )
        .join(users.drop("visited"), "user_key")
        .withColumns({"liking": affinity, "reviews": n})
        .filter(col("liking") > 0)
    )
    by_weather = explode_variants(
        {"weather": weather, "score": col(f"{weather}_score")}
        for weather in ("wet", "dry")
    )
    return PreferenceModel(
        scores=restaurants.select(
            "restaurant_key", "business_id", "shelves", by_weather
        ),
        likings=materialize(
            default_affinities.unionByName(
                category_affinities.select(*default_affinities.columns)
            )
        ),
        visits=visits.select("user_key", "restaurant_key"),
    )


def compute_holdout_rmse(star: Star) -> DataFrame:
    """Compute the RMSE on held-out ratings for each of :data:`AFFINITY_PRIORS`.

    A fifth of the (user, restaurant) pairs is held out and split in half: ``tuning_rmse`` is for selecting
    the prior and ``test_rmse`` is for evaluating it. Each is null if its split has no ratings.
    """
    bucket = pmod(xxhash64("user_key", "restaurant_key"), 10)
    # Fit once with a prior of 1; affinities can be rescaled to any other prior using their review counts.
    model = fit_preference_model(
        star._replace(fact_reviews=star.fact_reviews.filter(bucket > 1)),
        liking_prior=1.0,
    )
    holdout_facts = star.with_days(star.fact_reviews.filter(bucket <= 1)).withColumn(
        "weather", rain_label()
    )
    rating_cols = ["user_key", "restaurant_key", "weather", "rating", "copies"]
    holdout_ratings = materialize(
        holdout_facts.groupBy(*rating_cols[:-1]).agg(F.count("*").alias("copies"))
    )
    scored = lookup_join(
        holdout_ratings,
        model.scores,
        ["restaurant_key", "weather"],
        sample_from=holdout_ratings,
    )
    by_category = scored.select(
        *rating_cols, "score", explode("shelves").alias("shelf")
    )
    review_count = col("reviews")
    affinity = col("liking") * (review_count + 1) / (review_count + col("liking_prior"))
    errors = (
        lookup_join(by_category, model.likings, ["user_key", "shelf"])
        .withColumn("liking_prior", explode(lit(list(AFFINITY_PRIORS))))
        .groupBy(*rating_cols, "liking_prior")
        .agg(
            (F.max(col("score") + col("leniency") + affinity) - col("rating")).alias(
                "error"
            )
        )
    )

    def rmse(prior: float, bucket_id: int) -> Column:
        weight = when(
            (col("liking_prior") == prior) & (bucket == bucket_id), col("copies")
        )
        return sqrt(F.sum(weight * col("error") ** 2) / F.sum(weight))

    rows = (
        {
            "liking_prior": prior,
            "tuning_rmse": rmse(prior, 0),
            "test_rmse": rmse(prior, 1),
        }
        for prior in AFFINITY_PRIORS
    )
    return errors.agg(explode_variants(rows))


def _score_restaurants(
    restaurants: DataFrame, visits: DataFrame, global_mean: float
) -> DataFrame:
    sum_cols = ["n", "total", "wet_n", "wet_total"]
    n, total, wet_n, wet_total = map(col, sum_cols)
    totals = visits.groupBy("restaurant_key").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    quality = (total + _QUALITY_PRIOR * global_mean) / (n + _QUALITY_PRIOR)
    categories = array_append(
        coalesce(restaurant_categories(), array()), CATCH_ALL_CATEGORY
    )
    return (
        restaurants.join(totals, "restaurant_key", "left")
        .fillna(0, sum_cols)
        .select(
            "restaurant_key",
            "business_id",
            categories.alias("shelves"),
            quality.alias("quality"),
            ((wet_total + _WEATHER_PRIOR * quality) / (wet_n + _WEATHER_PRIOR)).alias(
                "wet_score"
            ),
            (
                (total - wet_total + _WEATHER_PRIOR * quality)
                / (n - wet_n + _WEATHER_PRIOR)
            ).alias("dry_score"),
        )
    )


def recommend(model: PreferenceModel, count: int = 10) -> DataFrame:
    """Return each user's top ``count`` unvisited restaurants per weather, with the contributing category, if any."""
    rankings = model.scores.withColumn("shelf", explode("shelves")).drop("shelves")
    rankings = number_rows(
        rankings, ["shelf", "weather", desc("score"), "business_id"], "slot"
    )
    rank_bounds = rankings.groupBy("shelf", "weather").agg(
        F.min("slot").alias("top"), F.max("slot").alias("bottom")
    )
    rank_bounds = materialize(
        rank_bounds.withColumn(
            "best", sequence("top", least("bottom", col("top") + count - 1))
        )
    )
    rank_overrides = materialize(
        _first_unvisited_ranks(model, rankings, rank_bounds, count)
    )

    candidate_ranks = rank_bounds.select(explode("best").alias("slot")).union(
        rank_overrides.select(explode("unvisited"))
    )
    candidates = rankings.join(candidate_ranks.distinct(), "slot", "left_semi").select(
        "slot", "business_id", "score"
    )
    # From here on a user has at most `count` rows per category and weather, so partitioning by user is safe.
    user_candidates = (
        lookup_join(model.likings, rank_bounds, ["shelf"], sample_from=model.likings)
        .join(rank_overrides, ["user_key", "top"], "left")
        .select(
            "user_id",
            "weather",
            "shelf",
            "leniency",
            "liking",
            coalesce("unvisited", "best").alias("slots"),
        )
        .repartition(get_shuffle_partitions(rankings.sparkSession), "user_id")
        .withColumn("slot", explode("slots"))
        .drop("slots")
    )
    predictions = (
        lookup_join(user_candidates, candidates, ["slot"], sample_from=user_candidates)
        .withColumn("predicted_rating", col("score") + col("leniency") + col("liking"))
        .withColumn("preference", row_number().over(_affinity_window()))
        .filter(col("preference") == 1)
    )
    recommendations = top_per_group(
        predictions,
        ["user_id", "weather"],
        [desc("predicted_rating"), "business_id"],
        count,
    )
    liked_category = nullif("shelf", lit(CATCH_ALL_CATEGORY)).alias("liked_category")
    return recommendations.select(
        "user_id",
        "weather",
        "position",
        "business_id",
        "predicted_rating",
        liked_category,
    )


def _affinity_window() -> WindowSpec:
    """Return a window that orders categories by descending affinity per user, weather and restaurant."""
    return Window.partitionBy("user_id", "weather", "business_id").orderBy(
        desc("liking"), "shelf"
    )


def _first_unvisited_ranks(
    model: PreferenceModel, rankings: DataFrame, rank_bounds: DataFrame, count: int
) -> DataFrame:
    """Return a category's first ``unvisited`` ranks for the few users who visited restaurants near its top.

    A visit can only affect the result if it falls within the category's first ``count + visited`` ranks,
    where ``visited`` is the number of restaurants the user has reviewed.
    """
    group_cols = ["user_key", "top"]
    visit_counts = model.likings.filter(col("shelf") == CATCH_ALL_CATEGORY).select(
        "user_key", "visited"
    )
    restaurant_ranks = lookup_join(
        rankings, rank_bounds.drop("best"), ["shelf", "weather"], sample_from=rankings
    )
    restaurant_ranks = restaurant_ranks.select(
        "restaurant_key", "slot", "top", "bottom"
    )
    visits = lookup_join(
        model.visits, visit_counts, ["user_key"], sample_from=model.visits
    )
    visits = lookup_join(
        visits, restaurant_ranks, ["restaurant_key"], sample_from=model.visits
    )
    excluded_ranks = visits.filter(col("slot") < col("top") + col("visited") + count)
    excluded_ranks = materialize(excluded_ranks.select(*group_cols, "bottom", "slot"))

    last_rank = least(F.max("bottom"), col("top") + F.count("*") + count - 1)
    chunk_end = least("last", col("start") + _RANKS_PER_ROW - 1)
    unvisited_ranks = (
        excluded_ranks.groupBy(*group_cols)
        .agg(last_rank.alias("last"))
        # Chunk and repartition long rank ranges before exploding them, to avoid skew from very active users.
        .withColumn("start", explode(sequence("top", "last", lit(_RANKS_PER_ROW))))
        .repartition("user_key", "start")
        .select(*group_cols, explode(sequence("start", chunk_end)).alias("slot"))
        .join(excluded_ranks, ["user_key", "slot"], "left_anti")
    )
    top_unvisited = top_per_group(unvisited_ranks, group_cols, ["slot"], count).drop(
        "position"
    )
    # Add a null-rank placeholder per group so that a fully visited category yields an empty list.
    with_placeholders = union_all(
        [top_unvisited, excluded_ranks.select(*group_cols).distinct()]
    )
    return with_placeholders.groupBy(*group_cols).agg(
        collect_list("slot").alias("unvisited")
    )
