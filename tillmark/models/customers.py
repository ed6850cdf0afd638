"""Customer segmentation by k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from tillmark.analytics.customers import compute_rfm_metrics
from tillmark.functions.numbers import has_multiple_values
from tillmark.scratch import materialize
from tillmark.session import run_concurrently

_PROFILE_FEATURES = ("recency_days", "total_orders", "total_revenue")
# The grid combines fixed-width bins (in standard deviations) with quantile bins. This bounds the
# number of cells while keeping a fine resolution in both sparse and dense regions.
_CELL_WIDTH, _QUANTILES = 0.1, 16
# Squared distances up to this value are treated as rounding error.
_SAME_POINT_TOLERANCE = 1e-24
# One initialization mode per k-means run. k-means|| finds small, distant clusters; random
# initialization is not biased towards a single outlier such as the guest email address.
_INIT_MODES = ("k-means||", "k-means||", "random", "random")


def segment_customers(orders: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Cluster customers by the standardized logarithms of recency, orders and revenue.

    k-means runs on a fine grid of weighted points, so the cost of its iterations does not grow with
    the number of customers. The best of several runs then labels every customer in one pass.
    """
    profiles = compute_rfm_metrics(orders)
    features = _standardize(
        profiles, {f"_{name}": log1p(name) for name in _PROFILE_FEATURES}
    )
    customers = profiles.withColumns(features)
    centroids = _fit_best_centroids(
        _aggregate_to_grid(customers, list(features)), k, seed
    )
    # With fewer cells than segments, add the customers farthest from any centroid as new centroids.
    while 0 < len(centroids) < k:
        min_distance = array_min(_squared_distances(list(features), centroids))
        farthest = customers.agg(F.max(struct(min_distance, *features))).first()[0]
        if not farthest[0] > _SAME_POINT_TOLERANCE:
            break
        centroids.append(list(farthest[1:]))
    distances = _squared_distances(list(features), centroids)
    nearest = (
        array_position(distances, array_min(distances)) - 1 if centroids else lit(0)
    )
    return customers.select(*profiles.columns, nearest.cast("int").alias("segment"))


def _standardize(df: DataFrame, features: dict[str, Column]) -> dict[str, Column]:
    """Scale ``features`` to zero mean and unit variance over ``df``; constant features become 0."""
    agg_exprs = (
        when(has_multiple_values(c), array(avg(c), stddev_pop(c)))
        for c in features.values()
    )
    return {
        name: (column - stats[0]) / stats[1] if stats else lit(0.0)
        for (name, column), stats in zip(
            features.items(), df.agg(*agg_exprs).first(), strict=True
        )
    }


def _aggregate_to_grid(customers: DataFrame, columns: list[str]) -> DataFrame:
    """Return the mean feature vector and customer count of each non-empty grid cell."""
    percentiles = [step / _QUANTILES for step in range(1, _QUANTILES + 1)]
    quantiles = customers.agg(
        *(percentile_approx(name, percentiles) for name in columns)
    ).first()
    cell_key = [floor(col(name) / _CELL_WIDTH) for name in columns]
    for name, edges in zip(columns, quantiles, strict=True):
        cell_key.append(
            sum(((col(name) > edge).cast("long") for edge in edges or []), lit(0))
        )
    by_cell = customers.groupBy(array(*cell_key).alias("cell"))
    cell_means = by_cell.agg(
        *(avg(c).alias(c) for c in columns), count("*").alias("weight")
    )
    return materialize(
        _assemble_features(cell_means, columns).select("features", "weight")
    )


def _squared_distances(columns: list[str], centroids: list[list[float]]) -> Column:
    """Return an array of a customer's squared Euclidean distances to each centroid."""
    return array(
        *(
            sum((col(c) - x) ** 2 for c, x in zip(columns, centroid))
            for centroid in centroids
        )
    )


def _fit_best_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Run k-means several times and return the sorted centroids of the lowest-cost run."""
    first_points = points.take(k + 1)
    if len(first_points) <= k:
        return sorted(point.features.toArray().tolist() for point in first_points)

    def fit(run_index: int, init_mode: str) -> KMeansModel:
        params = {"initMode": init_mode, "initSteps": 5, "maxIter": 100, "tol": 5e-3}
        return KMeans(k=k, weightCol="weight", seed=seed + run_index, **params).fit(
            points
        )

    runs = (
        partial(fit, run_index, init_mode)
        for run_index, init_mode in enumerate(_INIT_MODES)
    )
    best = min(
        run_concurrently(points.sparkSession, *runs),
        key=lambda m: m.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best.clusterCenters())


def _assemble_features(df: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol="features").transform(df)
