"""Tests that recommendations are the model's exact top-k and that the model recovers known preferences."""

import math

import numpy as np
import pytest

from raincheck.jobs.learning import recommend_restaurants, recommend_to_regulars
from raincheck.models.recommendations import fit_preference_model, recommend
from raincheck.sources.stored import StoredTable
from tests.support import assert_same_rows, collect_rows, make_star_schema

CUISINES = ("Pizza", "Tacos", "Noodles", "Salads")
RESTAURANTS, USERS = 80, 60


@pytest.fixture(scope="module")
def tastes(spark):
    """Fit a preference model on synthetic ratings in which every user prefers one cuisine.

    Users 0, 1 and 2 have reviewed all, most and none of the restaurants, respectively.
    """
    rng = np.random.default_rng(0)
    visit_counts = {0: RESTAURANTS, 1: RESTAURANTS - 3, 2: 0}
    facts = [
        {
            "user_key": user,
            "restaurant_key": int(restaurant),
            "date_key": int(rng.integers(2)),
            "rating": 2.5 + 2 * (restaurant % 4 == user % 4) + rng.normal(0, 0.5),
        }
        for user in range(USERS)
        for restaurant in rng.permutation(RESTAURANTS)[: visit_counts.get(user, 25)]
    ]
    restaurants = [
        {
            "restaurant_key": key,
            "business_id": str(key),
            "categories": f"Food, {CUISINES[key % 4]}" if key else None,
        }
        for key in range(RESTAURANTS)
    ]
    users = [{"user_key": key, "user_id": str(key)} for key in range(USERS)]
    days = [{"date_key": key, "had_precipitation": bool(key)} for key in range(2)]
    return fit_preference_model(
        make_star_schema(
            spark,
            dim_date=days,
            dim_restaurant=restaurants,
            dim_user=users,
            fact_reviews=facts,
        )
    )


def test_recommendations_match_brute_force_scoring(tastes, as_if_large):
    category_scores = (
        tastes.scores.toPandas().explode("shelves").rename(columns={"shelves": "shelf"})
    )
    pairs = (
        tastes.likings.toPandas()
        .merge(category_scores)
        .merge(tastes.visits.toPandas(), "left", indicator=True)
    )
    pairs = pairs[pairs._merge == "left_only"].eval(
        "rating = score + leniency + liking"
    )
    pairs = pairs.groupby(
        ["user_id", "weather", "business_id"], as_index=False
    ).rating.max()
    pairs = pairs.sort_values(["rating", "business_id"], ascending=[False, True])
    pairs.insert(2, "position", pairs.groupby(["user_id", "weather"]).cumcount() + 1)
    expected = pairs[pairs.position <= 10]
    assert [(expected.user_id == user).sum() for user in "012"] == [0, 6, 20]
    assert_same_rows(
        collect_rows(recommend(tastes).drop("liked_category")),
        expected.itertuples(index=False),
    )


def test_unvisited_restaurants_of_preferred_cuisine_rank_first(tastes):
    recommendations = collect_rows(recommend(tastes, count=5), "user_id", "business_id")
    assert np.mean(
        [int(user) % 4 == int(restaurant) % 4 for user, restaurant in recommendations]
    ) > 2 / len(CUISINES)


def test_frequent_reviewer_preferences_outperform_baseline_on_held_out_ratings(
    spark, medium_data, tmp_path
):
    recommendations_df = recommend_to_regulars(spark, medium_data, output=tmp_path)
    assert not recommendations_df.where("liked_category IS NOT NULL").isEmpty()
    accuracy_df = StoredTable(spark, tmp_path / "recommendation_accuracy").read()
    metrics_by_prior = {row.liking_prior: row for row in accuracy_df.collect()}
    assert (
        min(metrics_by_prior.values(), key=lambda row: row.tuning_rmse).test_rmse
        < metrics_by_prior[math.inf].test_rmse
    )
