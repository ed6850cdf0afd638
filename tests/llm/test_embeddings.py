"""Test near-duplicate vector detection against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tests.llm.support import with_conflicting_columns, reference_component_roots
from tests.support import INF, NAN, assert_rows_equal, collect_rows, table
from tillmark.llm import embeddings
from tillmark.llm.embeddings import NNDescentConfig, find_near_duplicate_vectors
from tillmark.llm.vectors import CERTAIN_LINK_SCORE, quantize_vectors, local_joins

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def planted(clusters, dimensions=32):
    """Generate a random cluster per ``(size, noise)``; return rows and the true adjacency matrix."""
    rng = np.random.default_rng(0)
    cluster_vectors = [
        rng.standard_normal(dimensions)
        + noise * rng.standard_normal((size, dimensions))
        for size, noise in clusters
    ]
    vectors = rng.permutation(np.concatenate(cluster_vectors))
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    return list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), links


def test_pairs_dense_clusters_and_exact_duplicates_match_brute_force(spark):
    clusters = (
        [(1, 0)] * 600
        + [(2, 0.1)] * 100
        + [(12, 0.1), (30, 0.1), (400, 0.13), (300, 0)]
    )
    rows, links = planted(clusters)
    roots = reference_component_roots(range(len(rows)), zip(*np.nonzero(links)))
    expected = [
        (n, links[n].sum(), roots[n], roots[n] == n, 1.0) for n in range(len(rows))
    ]
    vectors = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "vector", "group", "kept"
    )
    assert_rows_equal(find_near_duplicate_vectors(vectors), expected)


def test_nn_descent_finds_borderline_links_missed_by_projections(spark):
    rows, links = planted([(2, 0.25)] * 500 + [(6, 0.25)] * 100, dimensions=16)
    vectors = table(spark, rows, VECTORS_SCHEMA)
    with pytest.raises(RuntimeError, match="recall is"):
        find_near_duplicate_vectors(
            vectors, descent=NNDescentConfig(projections=2, attempts=1, rounds=0)
        )
    result = find_near_duplicate_vectors(
        vectors, descent=NNDescentConfig(projections=2, attempts=1)
    )
    n_links = np.array([row.n_links for row in result.orderBy("vec_id").collect()])
    assert (n_links <= links.sum(axis=1)).all() and n_links.sum() >= 0.95 * links.sum()


@pytest.mark.parametrize("threshold", [-1.0, 0.0, 0.93, 1.0])
@pytest.mark.parametrize(
    ("dimensions", "outlier"), [(1, 1), (2, 1), (64, 1), (1_024, 300)]
)
def test_quantization_never_drops_true_links_or_confirms_false_links(
    threshold, dimensions, outlier
):
    rng, size = np.random.default_rng(dimensions), 80
    noise = rng.random((size, 1)) * rng.standard_normal((size, dimensions))
    vectors = rng.standard_normal(dimensions) + noise
    vectors[:, 0] *= outlier
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).clip(-1, 1)
    codes = quantize_vectors(pa.array(vectors.tolist()))
    np.fill_diagonal(cosines, -INF)
    batch = pa.record_batch(
        {"meeting": [0] * size, "node": np.arange(size), "code": codes}
    )
    similarity = np.full((size, size), -INF)
    for nodes, neighbors, scores in local_joins([batch], size, threshold, size, 1):
        similarity[nodes, neighbors] = scores
        assert (scores >= cosines[nodes, neighbors]).all()
    assert (similarity[cosines >= threshold] >= threshold).all()
    assert (cosines[similarity == CERTAIN_LINK_SCORE] >= threshold).all()


def test_borderline_pairs_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for label, margin in enumerate(
        sign * 0.1**power for power in range(2, 13) for sign in (1, -1)
    ):
        vector, orthogonal = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        neighbor = (0.93 + margin) * vector + np.sqrt(
            1 - (0.93 + margin) ** 2
        ) * orthogonal
        rows += [
            (2 * label, vector.tolist(), label),
            (2 * label + 1, neighbor.tolist(), label),
        ]
        expected += [(2 * label, int(margin > 0)), (2 * label + 1, int(margin > 0))]
    result = find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA))
    assert_rows_equal(result.select("vec_id", "n_links"), expected)


def test_dense_clusters_joined_by_single_link_form_one_component(spark):
    # Two dense clusters on an arc, connected only through one boundary vector from each.
    angles = np.radians([0] * 400 + [18, 38] + [56] * 400)
    rng = np.random.default_rng(0)
    rows = []
    expected = []
    for label, first_id in enumerate(range(0, 4_000, 1_000)):
        vectors = 0.002 * rng.standard_normal((len(angles), 16))
        vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
        for n, vector in enumerate(vectors.tolist()):
            rows.append((first_id + n, vector, label))
            expected.append(
                (first_id + n, 400 + (n in (400, 401)), first_id, n == 0, 1.0)
            )
    assert_rows_equal(
        find_near_duplicate_vectors(table(spark, rows, VECTORS_SCHEMA)), expected
    )


@pytest.mark.parametrize(
    ("others", "audit_size"),
    [([(1, 0)] * 3_000, 1), ([(1_500, 0.02)] + [(1, 0)] * 1_500, 2_000)],
)
def test_recall_audit_detects_missed_pairs_in_sparse_or_skewed_data(
    spark, others, audit_size
):
    rows, _ = planted([(2, 0.25)] * 20 + others)
    low_recall_config = NNDescentConfig(
        projections=1, attempts=1, rounds=0, audit_size=audit_size
    )
    with pytest.raises(RuntimeError, match="recall is"):
        find_near_duplicate_vectors(
            table(spark, rows, VECTORS_SCHEMA), descent=low_recall_config
        )


@pytest.fixture
def compared(monkeypatch):
    """Count the exact pairwise comparisons in a search, keyed by grouping column."""
    original_in_tiles = embeddings._in_tiles
    pair_counts = Counter()

    def count_comparisons(rows, key, is_query, is_target, *args):
        pairs_per_group = rows.groupBy(key).agg(
            (count_if(is_query) * count_if(is_target)).alias("pairs")
        )
        pair_counts[key] += pairs_per_group.agg(F.sum("pairs")).first()[0] or 0
        return original_in_tiles(rows, key, is_query, is_target, *args)

    monkeypatch.setattr(embeddings, "_in_tiles", count_comparisons)
    return pair_counts


def test_recall_audit_uses_synthetic_neighbors_when_no_near_duplicates_exist(
    spark, compared
):
    rows, links = planted([(1, 0)] * 4_000)
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), descent=NNDescentConfig(audit_size=100)
    )
    result = collect_rows(result)
    assert not links.any() and all(row[-1] >= 0.95 for row in result)
    assert_rows_equal(
        [row[:-1] for row in result], [(n, 0, n, True) for n in range(4_000)]
    )
    assert compared.total() < 4_000**2 / 20


def test_many_dense_clusters_avoid_all_pairs_comparison_within_label(spark, compared):
    rows, links = planted([(60, 0.05)] * 40 + [(1, 0)] * 600)
    roots = reference_component_roots(range(len(rows)), zip(*np.nonzero(links)))
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), descent=NNDescentConfig(audit_size=100)
    )
    expected = [(n, links[n].sum(), roots[n], roots[n] == n) for n in range(len(rows))]
    assert_rows_equal(result.drop("recall"), expected)
    assert compared["group"] < 3_000**2 / 20 and compared["crowd"] < 3_000 * 10


def test_recall_is_null_without_links(spark):
    vectors = table(spark, [(0, [1.0, 0.0], 1), (1, [0.0, 1.0], 1)], VECTORS_SCHEMA)
    assert_rows_equal(
        find_near_duplicate_vectors(vectors), [(n, 0, n, True, None) for n in range(2)]
    )


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 0.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0], 2)]
    rows += [(23, [1.0, 0.0, 0.0], 1), (24, [0.0, 1.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (31, [1e-300, 0.0], 1),
        *[(30, [1e300, 0.0], 1)] * 2,
        (None, [2.0, 0.0], 1),
    ]
    expected_linked = [
        (31, 3, 30, False),
        *[(30, 3, 30, True)] * 2,
        (None, 3, 30, False),
    ]
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA), threshold=1.0
    )
    assert_rows_equal(result.drop("recall"), expected_singletons + expected_linked)


def test_empty_table(spark):
    assert_rows_equal(find_near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)), [])
