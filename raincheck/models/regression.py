"""Ordinary least squares regression of ratings on daily weather."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop

from raincheck.functions.numbers import varies
from raincheck.operators.frames import create_local_dataframe
from raincheck.plans.star import Star

FEATURE_COLUMNS = ("max_temp_c", "precipitation_mm", "had_precipitation", "is_weekend")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-11


def fit_rating_regression(star: Star) -> DataFrame:
    """Fit the regression and return one row per term with its coefficient and classical standard error.

    Facts with a temperature are aggregated to means and covariances in one pass, so only those
    statistics reach the driver. Returns no rows if there are too few facts or the features are
    constant or collinear.
    """
    columns = [*FEATURE_COLUMNS, "rating"]
    facts = star.facts_with_days().filter(col("max_temp_c").isNotNull())
    num_reviews, means, has_variance, upper_triangle = (
        facts.select(*(col(name).cast("double") for name in columns))
        .agg(
            count("*"),
            array(*map(avg, columns)),
            array(*map(varies, columns)),
            array(
                *(
                    covar_pop(*pair)
                    for pair in combinations_with_replacement(columns, 2)
                )
            ),
        )
        .first()
    )
    rows = []
    if num_reviews > len(columns) and all(has_variance[:-1]):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance = (covariance + np.triu(covariance, 1).T) * np.outer(
            has_variance, has_variance
        )
        estimates = _estimate_coefficients(num_reviews, np.array(means), covariance)
        rows = [
            (term, *estimate, num_reviews)
            for term, estimate in zip(("intercept", *FEATURE_COLUMNS), estimates)
        ]
    schema = "term string, coefficient double, std_error double, num_reviews bigint"
    return create_local_dataframe(facts.sparkSession, rows, schema)


def _estimate_coefficients(
    num_samples: int, means: np.ndarray, covariance: np.ndarray
) -> list[tuple[float, float]]:
    """Return (coefficient, standard error) pairs, intercept first. The last input variable is the target."""
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    feature_means = means[:-1]
    scale = np.outer(*[np.sqrt(np.diag(feature_cov))] * 2)
    if np.linalg.eigvalsh(feature_cov / scale)[0] < _SINGULARITY_TOLERANCE:
        return []
    inverse_cov = np.linalg.inv(feature_cov / scale) / scale
    slopes = inverse_cov @ target_cov
    variance_scale = max(covariance[-1, -1] - slopes @ target_cov, 0.0) / (
        num_samples - len(means)
    )
    coefficients = np.append(means[-1] - slopes @ feature_means, slopes)
    variances = variance_scale * np.append(
        1 + feature_means @ inverse_cov @ feature_means, np.diag(inverse_cov)
    )
    return list(zip(coefficients.tolist(), np.sqrt(variances).tolist()))
