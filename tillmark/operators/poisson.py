"""Poisson regression by Newton's method, with one Spark aggregation per iteration.

MLlib's generalized linear model finds the same fit, but converts every row to a vector on every
iteration, and returns arbitrary coefficients when no maximum likelihood estimate exists.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

from tillmark.operators.least_squares import LinearFit, compute_group_moments

# The solver converges in about six iterations if a solution exists, and diverges otherwise.
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_CONDITION_NUMBER = 1e12


def fit_poisson(
    df: DataFrame, feature_cols: Sequence[str], count_col: str
) -> tuple[LinearFit, int]:
    """Fit a Poisson regression with a log link, and return the fit and the row count.

    Raises ``ValueError`` if there is no unique, finite maximum likelihood estimate.
    """
    smoothed_df = df.withColumn("_log_count", log(col(count_col) + 0.5))
    moments = compute_group_moments(smoothed_df, feature_cols, "_log_count").get(())
    if moments is None or not moments.has_unique_fit():
        raise ValueError(
            f"no unique fit: {', '.join(feature_cols)} must vary independently"
        )

    feature_means = moments.means[:-1]
    design_cols = [
        lit(1.0),
        *(col(name) - mean for name, mean in zip(feature_cols, feature_means.tolist())),
    ]
    weights = np.array([moments.label_mean, *moments.fit().slopes])
    best_log_likelihood = -np.inf
    step = np.zeros_like(weights)
    for _ in range(_MAX_ITERATIONS):
        log_likelihood, gradient, neg_hessian = _evaluate_log_likelihood(
            df, design_cols, col(count_col), weights
        )
        if not log_likelihood >= best_log_likelihood - _CONVERGENCE_TOLERANCE * abs(
            best_log_likelihood
        ):
            # Step halving: the last step overshot, so backtrack by half.
            step /= 2
            weights -= step
            continue
        if np.linalg.cond(neg_hessian) > _MAX_CONDITION_NUMBER:
            break
        best_log_likelihood = log_likelihood
        step = np.linalg.solve(neg_hessian, gradient)
        weights += step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            intercept = weights[0] - weights[1:] @ feature_means
            slopes = weights[1:]
            return LinearFit(float(intercept), tuple(slopes.tolist())), moments.count
    raise ValueError(
        f"no finite fit: the rows with zero {count_col} can be told apart perfectly"
    )


def _evaluate_log_likelihood(
    df: DataFrame, design_cols: Sequence[Column], counts: Column, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log-likelihood (up to a constant), gradient and negative Hessian at ``weights``."""
    log_mean = sum(weight * x for weight, x in zip(weights.tolist(), design_cols))
    mean = exp(log_mean)
    log_likelihood, gradient, neg_hessian = df.agg(
        F.sum(counts * log_mean - mean),
        array(*(F.sum((counts - mean) * x) for x in design_cols)),
        array(
            *(array(*(F.sum(mean * (x * y)) for y in design_cols)) for x in design_cols)
        ),
    ).first()
    return log_likelihood, np.array(gradient), np.array(neg_hessian)
