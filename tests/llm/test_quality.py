"""Test the quality classifier: gradients, chunk coverage and held-out accuracy."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, table
from tillmark.llm import convnet
from tillmark.llm.quality import score_quality, train_quality_model
from tillmark.llm.queries import quality_scores, read_table

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("size", [0, 1, 256, 257, 496, 497, 5_000])
def test_chunks_overlap_and_cover_every_byte(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [bytes(row[row < 256].tolist()) for row in convnet.chunks_of(text)]
    windows = (text[start : start + convnet.OVERLAP] for start in range(size))
    assert chunks and all(
        any(window in chunk for chunk in chunks) for window in windows
    )


def reference_probability(weights, text):
    """Run the forward pass in pure Python: chunk size 256 bytes, stride 240; kernel size 6, stride 2."""
    w = {name: value.tolist() for name, value in weights.items()}
    padded_ids = [*text, *[256] * (256 - len(text))]
    features = []
    for start in [*range(0, len(padded_ids) - 256, 240), len(padded_ids) - 256]:
        windows = [padded_ids[i : i + 6] for i in range(start, start + 251, 2)]
        patches = [
            [value for byte_id in window for value in w["embedding"][byte_id]]
            for window in windows
        ]
        activations = [
            max(
                0,
                bias
                + max(
                    math.fsum(map(float.__mul__, patch, kernel)) for patch in patches
                ),
            )
            for kernel, bias in zip(zip(*w["filters"]), w["filter_bias"])
        ]
        hidden_units = zip(zip(*w["hidden"]), w["hidden_bias"])
        features.append(
            [
                max(0, b + sum(x * y for x, y in zip(activations, unit_weights)))
                for unit_weights, b in hidden_units
            ]
        )
    pooled = [sum(channel) / len(channel) for channel in zip(*features)] + [
        max(channel) for channel in zip(*features)
    ]
    logit = w["output_bias"][0] + sum(x * y for x, y in zip(pooled, w["output"]))
    return 1 / (1 + math.exp(-logit))


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(1)
    initial_weights = convnet.init_weights(1).items()
    weights = {
        name: value + 0.05 * rng.standard_normal(value.shape)
        for name, value in initial_weights
    }
    texts = ["", "é", "x" * 256, random_text(0, 52), random_text(1, 300, "abc雲")]
    expected = [
        (n, reference_probability(weights, text.encode()))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(score_quality(documents(spark, texts), weights), expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_weights = convnet.init_weights(0).items()
    weights = {
        name: value + 0.1 * rng.standard_normal(value.shape)
        for name, value in initial_weights
    }
    texts = [rng.bytes(size) for size in (0, 40, 700)]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, perturbation):
        predicted = convnet.predict_probabilities(
            weights | {name: weights[name] + perturbation}, texts
        )
        return -np.mean(np.log(np.where(labels, predicted, 1 - predicted)))

    gradients = convnet.compute_gradients(
        weights, list(map(convnet.chunks_of, texts)), labels
    )
    for name, gradient in gradients.items():
        step = 1e-7 * rng.standard_normal(gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_handles_edge_case_rows_and_training_is_independent_of_partitioning(spark):
    # The low-quality texts are synthetic, generated for this test.
    texts = [random_text(n, 60, "ab#$%" if n % 2 else "abcde") for n in range(40)]
    rows = [*enumerate([*texts, None]), (0, texts[0]), (None, "unnamed")]
    label_rows = [
        *((n, 1 - n % 2) for n in range(41)),
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (99, 0),
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "y")
    labels = with_conflicting_columns(table(spark, label_rows, LABELS_SCHEMA))
    train_kwargs = {"steps": 60, "max_documents": 30}
    model = train_quality_model(docs, labels, **train_kwargs)
    retrained_model = train_quality_model(
        docs.repartition(5), labels.repartition(3), **train_kwargs
    )
    assert all(np.array_equal(model[name], retrained_model[name]) for name in model)

    clean_text = random_text(50, 700_000, "abcde")
    unseen_texts = [
        clean_text,
        f"{clean_text} {random_text(51, 60, 'ab#$%')}",
        random_text(52, 60, "ab#$%"),
        None,
        "",
    ]
    scored = score_quality(
        with_conflicting_columns(documents(spark, unseen_texts), "score"),
        model,
        keep=["score"],
    )
    clean_score, mixed_score, noise_score, null_score, empty_score = (
        row.score for row in scored.collect()
    )
    assert (
        1 >= clean_score > 0.5 > noise_score >= 0
        and mixed_score < clean_score
        and null_score == empty_score
    )


def test_handles_empty_input(spark):
    model = train_quality_model(
        documents(spark, ["a"]), table(spark, [], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(documents(spark, ["a", "a"]), model), [(0, 0.5), (1, 0.5)]
    )
    assert_rows_equal(score_quality(documents(spark, []), model), [])


def test_held_out_accuracy(spark, typical_extract):
    labels = read_table(spark, typical_extract, "labels")
    rows = (
        quality_scores(spark, typical_extract)
        .join(labels, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.quality == row.predicted for row in rows]) >= 0.95
