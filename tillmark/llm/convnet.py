"""Training and inference for a small byte-level convolutional network in NumPy.

Each text is split into overlapping chunks. The bytes of a chunk are embedded, convolved with
learned filters and max-pooled, and a hidden layer maps the result to chunk features. The text's
probability is computed from the mean and maximum of those features over all chunks, so both its
overall content and its strongest local signal contribute.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillmark.llm.arrays import lengths_to_offsets, offsets_to_run_ids

CHUNK, OVERLAP = 256, 16

_PADDING = 256
_EMBEDDING = 8
_WIDTH = 6
_STRIDE = 2
_FILTERS = 32
_HIDDEN = 16
_CHUNK_BATCH_SIZE = 64

Weights = dict[str, np.ndarray]


def init_weights(seed: int) -> Weights:
    """Initialize random weights with a zero output layer, so every initial prediction is 0.5."""
    normal = np.random.default_rng(seed).standard_normal
    weights = {
        "embedding": normal((_PADDING + 1, _EMBEDDING)),
        "filters": normal((_WIDTH * _EMBEDDING, _FILTERS))
        / np.sqrt(_WIDTH * _EMBEDDING),
        "filter_bias": np.full(_FILTERS, -1.5),
        "hidden": normal((_FILTERS, _HIDDEN)) / np.sqrt(_FILTERS),
        "hidden_bias": np.full(_HIDDEN, 0.5),
        "output": np.zeros(2 * _HIDDEN),
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def chunks_of(text: bytes) -> np.ndarray:
    """Split ``text`` into rows of ``CHUNK`` symbols, the last aligned to its end. Pad if short."""
    symbols = np.full(max(len(text), CHUNK), _PADDING, np.int16)
    symbols[: len(text)] = np.frombuffer(text, np.uint8)
    last_start = len(symbols) - CHUNK
    starts = np.append(np.arange(0, last_start, CHUNK - OVERLAP), last_start)
    return symbols[starts[:, None] + np.arange(CHUNK)]


def predict_probabilities(weights: Weights, texts: Sequence[bytes]) -> np.ndarray:
    """Return the probability of label 1 for each text."""
    chunks, offsets = _stack_chunks([chunks_of(text) for text in texts])
    pooled = np.concatenate(
        [responses.max(axis=1) for responses in _convolve(weights, chunks)]
    )
    return _forward_head(weights, pooled, offsets)[-1]


def compute_gradients(
    weights: Weights, chunked_texts: Sequence[np.ndarray], labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss for a batch of chunked texts."""
    chunks, offsets = _stack_chunks(chunked_texts)
    max_indices, pooled = [], []
    for responses in _convolve(weights, chunks):
        max_indices.append(responses.argmax(axis=1))
        pooled.append(
            np.take_along_axis(responses, max_indices[-1][:, None], axis=1)[:, 0]
        )
    activations, features, text_features, probs = _forward_head(
        weights, np.concatenate(pooled), offsets
    )

    text_ids = offsets_to_run_ids(offsets)
    grad_logits = (probs - labels) / len(labels)
    grad_mean, grad_max = np.split(grad_logits[:, None] * weights["output"], 2, axis=1)
    is_max = features == text_features[text_ids, _HIDDEN:]
    grad_max /= np.add.reduceat(is_max, offsets[:-1], dtype=np.int64)
    grad_features = (grad_mean / np.diff(offsets)[:, None])[text_ids] + grad_max[
        text_ids
    ] * is_max
    grad_features *= features > 0
    grad_pooled = (grad_features @ weights["hidden"].T * (activations > 0)).astype(
        activations.dtype
    )

    # Max pooling passes gradients only to the receptive field of each filter's maximum response.
    positions = np.concatenate(max_indices)[:, :, None] * _STRIDE + np.arange(_WIDTH)
    symbols = chunks[np.arange(len(chunks))[:, None, None], positions]
    flat_indices = (
        np.arange(_FILTERS * _WIDTH).reshape(_FILTERS, _WIDTH) * (_PADDING + 1)
        + symbols
    ).ravel()
    grad_by_symbol = np.bincount(
        flat_indices,
        np.repeat(grad_pooled.ravel(), _WIDTH),
        _FILTERS * _WIDTH * (_PADDING + 1),
    ).reshape(_FILTERS * _WIDTH, _PADDING + 1)
    taps = weights["filters"].T.reshape(_FILTERS * _WIDTH, _EMBEDDING)
    return {
        "embedding": grad_by_symbol.T @ taps,
        "filters": (grad_by_symbol @ weights["embedding"]).reshape(_FILTERS, -1).T,
        "filter_bias": grad_pooled.sum(axis=0),
        "hidden": activations.T @ grad_features,
        "hidden_bias": grad_features.sum(axis=0),
        "output": grad_logits @ text_features,
        "output_bias": grad_logits.sum(keepdims=True),
    }


def fit(texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int) -> Weights:
    """Train with Adam on random batches of 32 whole texts, decaying the learning rate to zero."""
    weights = init_weights(seed)
    rng = np.random.default_rng(seed)
    chunked_texts = [chunks_of(text) for text in texts]
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1 if texts else 0):
        batch = rng.choice(len(texts), min(32, len(texts)), replace=False)
        gradients = compute_gradients(
            weights, [chunked_texts[i] for i in batch], labels[batch]
        )
        step_size = (
            0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights


def _stack_chunks(chunked_texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(chunked_texts), lengths_to_offsets(
        [len(chunks) for chunks in chunked_texts]
    )


def _convolve(weights: Weights, chunks: np.ndarray):
    """Yield filter responses of shape (chunk, position, filter) for each batch of chunks."""
    for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        embedded = weights["embedding"].take(
            chunks[start : start + _CHUNK_BATCH_SIZE], axis=0
        )
        flat = embedded.reshape(len(embedded), -1)
        windows = sliding_window_view(flat, _WIDTH * _EMBEDDING, axis=1)[
            :, :: _STRIDE * _EMBEDDING
        ]
        yield np.ascontiguousarray(windows) @ weights["filters"]


def _forward_head(
    weights: Weights, pooled: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the filter activations, chunk features, pooled text features and probabilities."""
    activations = np.maximum(pooled + weights["filter_bias"], 0)
    features = np.maximum(
        activations.astype(np.float64) @ weights["hidden"] + weights["hidden_bias"], 0
    )
    means = np.add.reduceat(features, offsets[:-1]) / np.diff(offsets)[:, None]
    text_features = np.hstack([means, np.maximum.reduceat(features, offsets[:-1])])
    logits = text_features @ weights["output"] + weights["output_bias"]
    return activations, features, text_features, 0.5 * (1 + np.tanh(logits / 2))
