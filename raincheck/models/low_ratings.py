"""Predict the probability of a low rating from restaurant, user and day features."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log1p,
    pmod,
    tanh,
    xxhash64,
)

from raincheck.operators.checkpoints import materialize, observing
from raincheck.operators.frames import create_local_dataframe, union_all
from raincheck.operators.joins import lookup_join

LOW_RATING_THRESHOLD = 2

_KEY_COLUMNS = ("business_id", "user_id")
_DAY_COLUMNS = (
    "full_date",
    "max_temp_c",
    "precipitation_mm",
    "had_precipitation",
    "is_weekend",
)
# Input columns the model requires from the facts joined with their days.
COLUMNS = ("review_id", "rating", *_KEY_COLUMNS, *_DAY_COLUMNS)

_NUM_FOLDS = 5
# Pseudo-count that smooths each restaurant's or user's low-rating rate towards the global rate.
_PRIOR_REVIEWS = 8
_MODEL_SCHEMA = "part string, member string, value double"


def _is_low_rating() -> Column:
    return (col("rating") <= LOW_RATING_THRESHOLD).alias("is_low")


def _features() -> dict[str, Column]:
    """Return the feature expressions. Both lifts are log-odds relative to the global rate, or 0 for unseen IDs."""
    scaled_temp = coalesce(tanh((col("max_temp_c") - 20) / 30), lit(0.0))
    features = {
        **{f"{key}_lift": coalesce(f"{key}_lift", lit(0.0)) for key in _KEY_COLUMNS},
        "warmth": scaled_temp,
        "extreme_temperature": scaled_temp**2,
        "no_temperature": col("max_temp_c").isNull(),
        "wet": col("had_precipitation"),
        "rainfall": tanh(col("precipitation_mm") / 25),
        "weekend": col("is_weekend"),
    }
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class LowRatingModel:
    """Logistic regression on weather features and target-encoded restaurant and user IDs.

    The whole model is one ``(part, member, value)`` table: write ``parameters`` to save it, and pass
    the stored table to the constructor to load it. Restaurants and users are identified by natural
    key, so the model can score any warehouse regardless of its surrogate keys.
    """

    parameters: DataFrame

    @classmethod
    def train(
        cls, facts: DataFrame, seed: int = 0, cutoff_date: date = date.max
    ) -> "LowRatingModel":
        """Train on facts dated before ``cutoff_date``. They must include their day columns and natural keys.

        The weights are fitted on out-of-fold target encodings. Otherwise a review's own rating would
        leak into its features and the model would overweight the encodings.
        """
        spark = facts.sparkSession
        fold = pmod(xxhash64(lit(seed), "review_id"), _NUM_FOLDS).alias("fold")
        train_df = facts.filter(col("full_date") < cutoff_date).select(
            *COLUMNS, _is_low_rating(), fold
        )
        train_df, metrics = observing(
            materialize, train_df, count=count("*"), low=count_if("is_low")
        )
        if not metrics["count"]:
            return cls(create_local_dataframe(spark, [], _MODEL_SCHEMA))
        base_rate = (metrics["low"] + 1) / (metrics["count"] + 2)

        def compute_lift(low_count: Column, other_count: Column) -> Column:
            return log1p(low_count / (_PRIOR_REVIEWS * base_rate)) - log1p(
                other_count / (_PRIOR_REVIEWS * (1 - base_rate))
            )

        encoded_df, encodings = train_df, []
        for key in _KEY_COLUMNS:
            fold_counts = train_df.groupBy(key, "fold").agg(
                count_if("is_low").alias("low"), count_if(~col("is_low")).alias("other")
            )
            out_of_fold_counts = (
                F.sum(name).over(Window.partitionBy(key)) - col(name)
                for name in ("low", "other")
            )
            out_of_fold_lifts = fold_counts.select(
                key, "fold", compute_lift(*out_of_fold_counts).alias(f"{key}_lift")
            )
            encoded_df = lookup_join(
                encoded_df, out_of_fold_lifts, [key, "fold"], sample_from=train_df
            )
            by_member = fold_counts.groupBy(
                lit(key).alias("part"), col(key).cast("string").alias("member")
            )
            encodings.append(
                by_member.agg(compute_lift(F.sum("low"), F.sum("other")).alias("value"))
            )

        weights = [
            ("weight", name, value) for name, value in _fit_weights(encoded_df).items()
        ]
        return cls(
            union_all(
                [
                    create_local_dataframe(
                        spark,
                        [*weights, ("before", cutoff_date.isoformat(), None)],
                        _MODEL_SCHEMA,
                    ),
                    *encodings,
                ]
            )
        )

    def is_later(self) -> Column:
        """Return a predicate for facts whose ``full_date`` is on or after the training cutoff."""
        cutoff_row = self._part("before").first()
        return col("full_date") >= lit(cutoff_row and cutoff_row.member).cast("date")

    def score(self, facts: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``review_id``, ``passthrough_cols``, ``is_low`` and ``low_probability``; no rows if untrained."""
        weights = dict(self._part("weight").collect())
        encoded_df = facts
        for key in _KEY_COLUMNS:
            encoded_df = lookup_join(
                encoded_df,
                self._part(key).toDF(key, f"{key}_lift"),
                [key],
                "left",
                sample_from=facts,
            )
        terms = {"intercept": lit(1.0), **_features()}
        log_odds = sum(
            (terms[name] * weight for name, weight in sorted(weights.items())), lit(0.0)
        )
        probability = (1 / (1 + exp(-log_odds))).alias("low_probability")
        return encoded_df.filter(lit(bool(weights))).select(
            "review_id", *passthrough_cols, _is_low_rating(), probability
        )

    def _part(self, name: str) -> DataFrame:
        return self.parameters.filter(col("part") == name).select("member", "value")


def _fit_weights(encoded_df: DataFrame) -> dict[str, float]:
    features = _features()
    train_df = encoded_df.withColumns(features).select(
        *features, col("is_low").cast("double").alias("label")
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(materialize(train_df))
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-5).fit(
        assembled_df
    )
    weights = zip(["intercept", *features], [model.intercept, *model.coefficients])
    # The last digits depend on task completion order; round so that a given seed is reproducible.
    return {name: round(float(weight), 6) for name, weight in weights}


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of the low-rating predictions, or None unless both classes are present."""
    score_counts = predictions.groupBy(
        col("is_low").cast("double").alias("label"),
        F.round("low_probability", 5).alias("score"),
    )
    score_counts, metrics = observing(
        materialize, score_counts.count(), both=F.min("label") < F.max("label")
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    )
    return evaluator.evaluate(score_counts) if metrics["both"] else None
