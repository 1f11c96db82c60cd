"""Jobs that fit models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from raincheck.jobs import common
from raincheck.models import (
    effects,
    low_ratings,
    recommendations,
    regression,
    temperatures,
    weather_types,
)
from raincheck.operators.checkpoints import materialize, snapshot
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.schema import DIM_RESTAURANT, DIM_USER
from raincheck.plans.selection import DEFAULT_SELECTION, Selection
from raincheck.plans.star import build_ad_hoc_star, stage_inputs
from raincheck.sources.inputs import read_inputs
from raincheck.sources.stored import StoredTable
from raincheck.sources.tables import read_table
from raincheck.warehouse import scoring, updates

log = logging.getLogger(__name__)


def fit_rating_regression(
    spark: SparkSession, data: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Fit a multiple regression of ratings on temperature, rain and weekends."""
    return regression.fit_rating_regression(
        common.build_draft_star(spark, data, selection)
    )


def fit_rating_effects(
    spark: SparkSession,
    data: str,
    selection: Selection = DEFAULT_SELECTION,
    penalty: float = 5.0,
) -> DataFrame:
    """Estimate reviewer, restaurant and rain effects, with an adjusted rating for each."""
    star = build_ad_hoc_star(
        common.staged(spark, data, selection),
        [DIM_RESTAURANT, DIM_USER],
        calendar=False,
    )
    return effects.fit_rating_effects(star, penalty)


def predict_low_rating(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    score_from: str = "2021-01-01",
    seed: int = 0,
) -> DataFrame:
    """Train a low-rating classifier on reviews before ``score_from`` and score those on or after it.

    Saves the model and its area under the ROC curve on the scored reviews.
    """
    root = common.resolve_output_folder(spark, output)
    facts = _facts_with_natural_keys(spark, data, selection)
    model = _train_low_ratings(facts, root, score_from, seed)
    scored = materialize(model.score(facts.filter(model.is_later())))

    auc = low_ratings.area_under_roc(scored)
    log.info("area under the ROC curve: %s", auc)
    StoredTable(spark, f"{root}/low_rating_accuracy").replace(
        create_local_dataframe(spark, [(auc,)], "area_under_roc double")
    )
    return scored


def score_stored_reviews(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    score_from: str = "2021-01-01",
    seed: int = 0,
) -> DataFrame:
    """Score the warehouse facts that the saved low-rating model was not trained on, including incremental batches.

    Creates the warehouse and model first if they are missing from ``output``. An existing model is not retrained.
    """
    warehouse = common.get_or_load_warehouse(spark, data, output, selection)
    updates.append_reviews(warehouse, common.delivered_reviews(spark, data))
    model_table = _low_rating_table(spark, warehouse.location)
    if not model_table.exists():
        _train_low_ratings(
            _facts_with_natural_keys(spark, data, selection),
            warehouse.location,
            score_from,
            seed,
        )
    return scoring.score_unseen_facts(warehouse, model_table.location.path)


def _facts_with_natural_keys(
    spark: SparkSession, data: str, selection: Selection
) -> DataFrame:
    """Return facts with ``business_id`` and ``user_id``, which the draft star schema holds in its key columns."""
    facts = common.build_draft_star(spark, data, selection).facts_with_days()
    renamed = facts.withColumnsRenamed(
        {"restaurant_key": "business_id", "user_key": "user_id"}
    )
    return materialize(renamed.select(*low_ratings.COLUMNS))


def _low_rating_table(spark: SparkSession, root: str) -> StoredTable:
    return StoredTable(spark, f"{root}/low_rating_model")


def _train_low_ratings(
    facts: DataFrame, root: str, before: str, seed: int
) -> low_ratings.LowRatingModel:
    model = low_ratings.LowRatingModel.train(facts, seed, date.fromisoformat(before))
    return low_ratings.LowRatingModel(
        _low_rating_table(facts.sparkSession, root).replace(model.parameters).read()
    )


def recommend_restaurants(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    count: int = 10,
    reviews: str = "reviews",
) -> DataFrame:
    """Recommend the top restaurants that each user has not reviewed, for wet and dry days.

    The prior on category preferences is tuned on held-out ratings. The holdout RMSE is saved along with
    that of a baseline without category preferences.
    """
    inputs = read_inputs(spark, data)._replace(reviews=read_table(spark, data, reviews))
    star = build_ad_hoc_star(
        stage_inputs(inputs, selection, reuse=True), calendar=False
    )
    star = star._replace(fact_reviews=snapshot(star.fact_reviews))
    metrics_table = StoredTable(
        spark, f"{common.resolve_output_folder(spark, output)}/recommendation_accuracy"
    )
    metrics = (
        metrics_table.replace(recommendations.compute_holdout_rmse(star))
        .read()
        .collect()
    )
    best = min(
        metrics, key=lambda row: (round(row.tuning_rmse or 0, 9), -row.liking_prior)
    )
    log.info("chosen on held-out ratings: %s", best)
    return recommendations.recommend(
        recommendations.fit_preference_model(star, best.liking_prior), count
    )


def recommend_to_regulars(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    selection: Selection = DEFAULT_SELECTION,
    count: int = 10,
) -> DataFrame:
    """Recommend restaurants to frequent reviewers, who have enough history to estimate category preferences."""
    return recommend_restaurants(
        spark, data, output, selection, count, reviews="regular_reviews"
    )


def cluster_weather_types(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    types: int = 5,
    seed: int = 0,
    partitions: int = 16,
) -> DataFrame:
    """Cluster station-days into weather types, and save the cluster means."""
    clusters = weather_types.cluster_weather_types(
        common.station_weather(spark, data), types, seed, partitions
    )
    StoredTable(
        spark, f"{common.resolve_output_folder(spark, output)}/weather_types"
    ).replace(clusters.means)
    return clusters.days


def estimate_missing_temperatures(
    spark: SparkSession, data: str, output: str | None = None, hidden_day: int = 15
) -> DataFrame:
    """Impute missing daily highs, and save the backtest error from holding out one day of every month."""
    is_holdout = dayofmonth("date") == hidden_day
    stations = read_table(spark, data, "stations")
    results = materialize(
        temperatures.backtest(common.station_weather(spark, data), stations, is_holdout)
    )
    metrics_table = StoredTable(
        spark, f"{common.resolve_output_folder(spark, output)}/temperature_accuracy"
    )
    log.info(
        "error on the hidden days: %s",
        metrics_table.replace(temperatures.backtest_error(results)).read().first(),
    )
    return results
