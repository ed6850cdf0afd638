"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    ascii_lower,
    with_conflicting_columns,
    documents,
    random_text,
    reference_component_roots,
)
from tests.support import assert_rows_equal, table
from tillmark.llm import jaccard
from tillmark.llm.jaccard import cluster_similar_documents


def brute_force_clusters(texts, width, threshold):
    shingle_sets = []
    for text in texts:
        words = re.findall("[^ \t-\r]+", ascii_lower(text))
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    ]
    roots = reference_component_roots(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(6)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(4, 0.85, 2_000), (2, 0.7, 8)]
)
def test_clusters_match_brute_force(spark, width, threshold, tile):
    rng = random.Random(width)
    base_text = random_text(1, 90)
    passage = random_text(2, 60)
    near_duplicates = [
        apply_random_edits(base_text, rng.choice([1, 1, 2, 3, 8]), rng)
        for _ in range(150)
    ]
    windows = [
        " ".join(random_text(3, 300).split()[start : start + 80])
        for start in range(0, 200, 5)
    ]
    prefixed_texts = [
        f"{passage} {random_text(n + 9, rng.randrange(20))}" for n in range(60)
    ]
    short_texts = [" ".join(rng.choices("abc", k=rng.randrange(9))) for _ in range(120)]
    edge_cases = [None, "", " \t\n", "É b", "é B", "É\vB ", "x\xa0y", "x y"]
    texts = (
        near_duplicates
        + windows
        + prefixed_texts
        + short_texts
        + edge_cases
        + [random_text(n, 40) for n in range(100, 130)]
    )
    rng.shuffle(texts)
    docs = with_conflicting_columns(
        documents(spark, texts).repartition(3), "n_shingles", "component_id"
    )
    result = cluster_similar_documents(
        docs, width=width, threshold=threshold, tile=tile
    )
    assert_rows_equal(result, brute_force_clusters(texts, width, threshold))


def test_candidate_count_stays_linear_for_texts_sharing_a_template(spark, monkeypatch):
    find_candidates = jaccard._meetings
    candidate_counts = []

    def spy_find_candidates(*args):
        candidates = find_candidates(*args)
        candidate_counts.append(candidates.count())
        return candidates

    monkeypatch.setattr(jaccard, "_meetings", spy_find_candidates)
    for size in (150, 600):
        # Unique suffixes keep the similarity just below the threshold. One text in ten has a near-duplicate.
        texts = [
            f"{random_text(0, 100)} {random_text(n + 1, 10 + n % 5, 'klmnopq')}"
            for n in range(size)
        ]
        texts += [f"{text} again" for text in texts[::10]]
        result = cluster_similar_documents(
            documents(spark, texts), width=4, threshold=0.85
        )
        assert_rows_equal(result, brute_force_clusters(texts, 4, 0.85))
        assert candidate_counts[-1] <= size


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(20)]
    prefix = random_text(0, 200_000)
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    texts += [
        f"{prefix} {random_text(1, 40_000, 'klmnop')}",
        f"{prefix} {random_text(2, 40_000, 'qrstuv')}",
    ]
    texts += [texts[-1] + " more"]
    result = cluster_similar_documents(documents(spark, texts), width=1, threshold=0.85)
    assert_rows_equal(result, brute_force_clusters(texts, 1, 0.85))
    assert_rows_equal(
        result.select("component_id"), [(0,), (0,), (2,), (3,), (4,), (4,)]
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (None, "c"),
        (5, None),
        (5, None),
        (9, "a b"),
    ]
    expected = [(None, 1, 7), *[(7, 1, 7), (5, 0, 5)] * 2, (None, 1, None), (9, 1, 7)]
    assert_rows_equal(
        cluster_similar_documents(table(spark, rows, DOCS_SCHEMA)), expected
    )


def test_handles_empty_input(spark):
    assert_rows_equal(cluster_similar_documents(documents(spark, [])), [])
