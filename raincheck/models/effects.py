"""Model ratings as the global mean plus additive user, restaurant and weather effects.

Given the other effects, each user effect has a closed-form solution. Substituting it leaves a much
smaller, better-conditioned system over the *items* (the restaurants and the two weather conditions),
which the conjugate gradient method solves in about a dozen iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, try_divide, when

from raincheck.operators.checkpoints import observing, snapshot
from raincheck.operators.frames import union_all
from raincheck.operators.joins import lookup_join
from raincheck.operators.solver import solve_ridge_system
from raincheck.plans.star import Star

# Restaurants use their key as the item ID. Keys are positive, so these weather IDs cannot collide with them.
_DRY, _WET = 0, -1


def fit_rating_effects(star: Star, penalty: float = 5.0) -> DataFrame:
    """Fit all effects with ridge regression and return each member's ``adjusted_rating``.

    The restaurant and user dimensions must have their numeric surrogate keys.
    """
    n = col("n")
    weather = when(col("had_precipitation"), _WET).otherwise(_DRY).alias("weather")
    rating_totals = star.facts_with_days().groupBy(
        "user_key", "restaurant_key", weather
    )
    rating_totals = rating_totals.agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    rating_totals, metrics = observing(
        snapshot, rating_totals, mean=try_divide(F.sum("total"), F.sum(n))
    )
    global_mean = metrics["mean"] or 0.0
    user_items = _aggregate_user_items(rating_totals, global_mean, penalty)

    target = F.sum(col("surplus") - n * col("user_surplus") * col("shrink"))
    items = user_items.groupBy("item").agg(
        F.sum(n).alias("num_reviews"), target.alias("target")
    )
    solution = solve_ridge_system(
        _build_reduced_system(rating_totals, user_items), items, penalty
    )

    user_effects = (
        lookup_join(user_items, solution, ["item"], sample_from=user_items)
        .groupBy("user_key", "num_reviews", "user_surplus", "shrink")
        .agg(((col("user_surplus") - F.sum(n * col("x"))) * col("shrink")).alias("x"))
    )
    item = col("item")
    item_effects = items.join(solution, "item")
    factors = [
        ("user", col("user_id"), user_effects.join(star.dim_user, "user_key")),
        (
            "restaurant",
            col("business_id"),
            item_effects.join(star.dim_restaurant, item == col("restaurant_key")),
        ),
        (
            "weather",
            when(item == _WET, "wet").otherwise("dry"),
            item_effects.filter(item.isin(_DRY, _WET)),
        ),
    ]
    adjusted_rating = (col("x") + global_mean).alias("adjusted_rating")
    return union_all(
        effects.select(
            lit(factor).alias("factor"),
            member.alias("member"),
            "num_reviews",
            adjusted_rating,
        )
        for factor, member, effects in factors
    )


def _aggregate_user_items(
    rating_totals: DataFrame, global_mean: float, penalty: float
) -> DataFrame:
    """Return the review count (``n``) and residual sum (``surplus``) per user and item, with per-user totals."""
    review_count = F.sum("n")
    residual_sum = F.sum(col("total") - col("n") * global_mean)
    user_totals = rating_totals.groupBy("user_key").agg(
        review_count.alias("num_reviews"),
        residual_sum.alias("user_surplus"),
        (1 / (review_count + penalty)).alias("shrink"),
    )
    user_items = (
        _explode_items(rating_totals)
        .groupBy("user_key", "item")
        .agg(review_count.alias("n"), residual_sum.alias("surplus"))
    )
    return snapshot(
        lookup_join(user_items, user_totals, ["user_key"], sample_from=rating_totals)
    )


def _build_reduced_system(rating_totals: DataFrame, user_items: DataFrame) -> DataFrame:
    """Build the Schur complement in factored form: item co-occurrence minus the part absorbed by user effects."""
    pairs = rating_totals.groupBy("restaurant_key", "weather").agg(
        F.sum("n").cast("double").alias("scale")
    )
    # Pair group IDs are negative so they never collide with user keys.
    pair_group_id = col("weather") - 2 * col("restaurant_key")
    cooccurrence_terms = _explode_items(pairs).select(
        pair_group_id, "item", lit(1), "scale"
    )
    user_terms = user_items.select("user_key", "item", "n", -col("shrink"))
    return cooccurrence_terms.union(user_terms).toDF("group", "item", "weight", "scale")


def _explode_items(df: DataFrame) -> DataFrame:
    return df.withColumn("item", explode(array("restaurant_key", "weather")))
