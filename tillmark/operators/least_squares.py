"""Linear regression from means and covariances.

Spark reduces each group of rows to its :class:`Moments` in one aggregation. Moments are mergeable,
so all fits in a backtest or cross-validation share that single pass, whereas MLlib would scan the
data once per fit. The solution also stays exact when features are constant or collinear.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_pop, lit

# Relative tolerance below which a standard deviation or singular value is floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """An intercept and one slope per feature, on the original feature scale."""

    intercept: float
    slopes: tuple[float, ...]

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the prediction for ``features`` as a column expression."""
        terms = (
            slope * feature
            for slope, feature in zip(self.slopes, features, strict=True)
        )
        return sum(terms, lit(self.intercept))


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and scatter matrix of the features and label, with the label last."""

    count: int
    means: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        mean_diff = other.means - self.means
        between_scatter = np.outer(mean_diff, mean_diff) * (
            self.count * other.count / count
        )
        means = self.means + mean_diff * (other.count / count)
        return Moments(count, means, self.scatter + other.scatter + between_scatter)

    @property
    def label_mean(self) -> float:
        """The mean of the label, which is the best constant prediction."""
        return float(self.means[-1])

    def with_constant_features(self, values: Sequence[float]) -> "Moments":
        """Return these moments with ``values`` prepended as constant features."""
        scatter = np.pad(self.scatter, (len(values), 0))
        return Moments(self.count, np.concatenate([values, self.means]), scatter)

    def fit(self, penalty: float = 0.0) -> LinearFit:
        """Minimize mean squared error plus an L2 (ridge) ``penalty`` on the standardized slopes.

        Constant features get a zero slope. If the fit is not unique, the minimum-norm one is used.
        """
        active_idx, stddevs, correlations = self._standardized_features()
        label_covariances = self.scatter[active_idx, -1] / self.count / stddevs
        regularized = correlations + penalty * np.eye(len(active_idx))
        slopes = np.zeros(len(self.means) - 1)
        slopes[active_idx] = (
            np.linalg.lstsq(regularized, label_covariances, rcond=_NUMERICAL_TOLERANCE)[
                0
            ]
            / stddevs
        )
        return LinearFit(
            float(self.means[-1] - slopes @ self.means[:-1]), tuple(slopes.tolist())
        )

    def has_unique_fit(self) -> bool:
        """Return whether all features are non-constant and linearly independent."""
        active_idx, _, correlations = self._standardized_features()
        return (
            len(active_idx) == len(self.means) - 1
            and np.linalg.eigvalsh(correlations)[0] > _NUMERICAL_TOLERANCE
        )

    def squared_error(self, fit: LinearFit) -> float:
        """Return the sum of squared errors of ``fit`` over the rows these moments summarize."""
        weights = np.append(np.negative(fit.slopes), 1.0)
        bias = weights @ self.means - fit.intercept
        return float(max(weights @ self.scatter @ weights, 0.0) + self.count * bias**2)

    def uncertainty(self) -> tuple[float, np.ndarray]:
        """Return the residual variance of :meth:`fit` and the inverse feature scatter matrix.

        Their product is the covariance matrix of the slopes.
        """
        degrees_of_freedom = self.count - len(self.means)
        if degrees_of_freedom < 1 or not self.has_unique_fit():
            raise ValueError(
                "errors can be estimated only for a unique fit with rows to spare"
            )
        _, stddevs, correlations = self._standardized_features()
        inv_scatter = (
            np.linalg.inv(correlations) / np.outer(stddevs, stddevs) / self.count
        )
        return self.squared_error(self.fit()) / degrees_of_freedom, inv_scatter

    def _standardized_features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, standard deviations and correlations of non-constant features."""
        stddevs = np.sqrt(np.diag(self.scatter)[:-1] / self.count)
        active_idx = np.flatnonzero(
            stddevs > _NUMERICAL_TOLERANCE * np.abs(self.means[:-1])
        )
        covariances = self.scatter[np.ix_(active_idx, active_idx)] / self.count
        return (
            active_idx,
            stddevs[active_idx],
            covariances / np.outer(stddevs[active_idx], stddevs[active_idx]),
        )


def compute_group_moments(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    group_by: Sequence[Column] = (),
) -> dict[tuple, Moments]:
    """Compute the moments of each non-empty group.

    Values must be finite, and there must be few enough groups to collect to the driver.
    """
    columns = [col(name).cast("double") for name in [*feature_cols, label_col]]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    stats_df = df.groupBy(*group_by).agg(
        F.count("*").alias("_rows"),
        array(*(avg(column) for column in columns)).alias("_means"),
        array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)).alias(
            "_covariances"
        ),
    )
    moments = {}
    for *group_key, count, means, covariances in stats_df.filter(
        col("_rows") > 0
    ).collect():
        scatter = np.empty((len(columns), len(columns)))
        for (i, j), covariance in zip(pairs, covariances, strict=True):
            scatter[i, j] = scatter[j, i] = covariance * count
        moments[tuple(group_key)] = Moments(count, np.array(means), scatter)
    return moments
