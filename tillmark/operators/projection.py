"""Compute least-squares fitted values for any number of sparse features.

Fitted values are the projection of the labels onto the span of the features, whose dimension is at
most the number of observations. Each task therefore reduces its features to a triangular QR factor
with the same span, and the factors are merged by tree reduction (Demmel et al.,
"Communication-optimal Parallel and Sequential QR and LU Factorizations", 2012). The number of
observations must be small, such as one per calendar day.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from tillmark.session import get_shuffle_partitions

# Relative tolerances below which a standard deviation or a singular value is rounding noise.
_CONSTANT, _DEPENDENT = 1e-12, 1e-8
_FAN_IN, _VECTORS_AT_ONCE = 16, 1_024


def fitted_values(entries: DataFrame, labels: np.ndarray) -> np.ndarray:
    """Regress ``labels`` on an intercept and all features, and return the fitted values.

    ``entries`` is a sparse matrix with columns ``feature``, ``observation`` (an index into
    ``labels``) and a finite ``value``. Each (feature, observation) pair must be unique, and missing
    pairs are 0. Features may be constant, be collinear or outnumber the observations.
    """
    num_obs = len(labels)

    def standardize_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_AT_ONCE):
                cells = batch["cells"][start : start + _VECTORS_AT_ONCE]
                feature_idx = np.repeat(np.arange(len(cells)), cells.value_lengths())
                vectors, (obs_idx, values) = (
                    np.zeros((len(cells), num_obs)),
                    cells.flatten().flatten(),
                )
                vectors[feature_idx, obs_idx.to_numpy()] = values.to_numpy()
                means = vectors.mean(axis=1, keepdims=True)
                stddevs = vectors.std(axis=1)
                has_variance = stddevs > _CONSTANT * np.abs(means[:, 0])
                yield to_record_batch(
                    (vectors - means)[has_variance] / stddevs[has_variance, None]
                )

    def qr_reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r_factor = np.empty((0, num_obs))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(-1, num_obs)
            r_factor = np.linalg.qr(np.vstack([r_factor, vectors]), mode="r")
        yield to_record_batch(r_factor)

    def to_record_batch(vectors: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"vector": pa.array(list(vectors), pa.list_(pa.float64()))}
        )

    cells = collect_list(struct("observation", col("value").cast("double"))).alias(
        "cells"
    )
    features_df = entries.groupBy("feature").agg(cells).select("cells")
    schema = "vector array<double>"
    factors_df = features_df.mapInArrow(
        lambda batches: qr_reduce(standardize_features(batches)), schema
    )
    num_factors = get_shuffle_partitions(entries.sparkSession)
    while num_factors > 1:
        num_factors = math.ceil(num_factors / _FAN_IN)
        factors_df = factors_df.repartition(num_factors).mapInArrow(qr_reduce, schema)
    r_factor = (
        factors_df.toArrow()["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_obs)
    )
    _, singular_values, singular_vectors = np.linalg.svd(r_factor, full_matrices=False)
    basis = singular_vectors[
        singular_values > _DEPENDENT * singular_values.max(initial=0)
    ]
    return labels.mean() + basis.T @ (basis @ (labels - labels.mean()))
