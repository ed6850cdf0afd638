"""Cosine similarity between vectors that have been shuffled to the same task.

A vector that is replicated to many tasks is quantized to a *code* of one byte per component. The
maximum angular error of the quantization can be derived from the code itself. Two codes therefore
give lower and upper bounds on the cosine, and only pairs near the threshold need the full vectors.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.arrays import mix64, lengths_to_offsets, is_run_start
from tillmark.llm.batches import pack_runs, unpack_runs

# A pair's *score* is the upper bound on its cosine, or this value if it is guaranteed to link.
CERTAIN_LINK_SCORE = 2.0

_CELLS_PER_BLOCK = 1 << 20
# Covers the rounding error of recovering an angle from a double-precision cosine.
_ROUNDING_TOLERANCE = 1e-6


def normalize_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension in double precision."""
    vectors = (
        pc.list_flatten(list_array)
        .to_numpy()
        .reshape(len(list_array), -1)
        .astype(np.float64)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantize_vectors(list_array: pa.Array) -> pa.BinaryArray:
    """Quantize each vector to int8, scaling its largest absolute component to 127."""
    vectors = normalize_vectors(list_array)
    codes = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(
        np.int8
    )
    return pack_runs(codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1])


def _decode_quantized(
    codes: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the components, norms and angular error bounds of equal-length codes.

    The bounds follow from a rounding error of at most 1/2 per component.
    """
    values = unpack_runs(pa.chunked_array(codes), "i1")[0]
    values = values.reshape(len(codes), -1).astype(np.float64)
    norms = np.linalg.norm(values, axis=1)
    errors = (
        np.arcsin(np.minimum(np.sqrt(values.shape[1]) / 2 / norms, 1))
        + _ROUNDING_TOLERANCE
    )
    return values, norms, errors


def split_by_length(
    rows: pa.Table | pa.RecordBatch, column: str = "vector"
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Split ``rows`` by the length of their ``vector`` or ``code``, preserving row order."""
    length_fn = pc.binary_length if column == "code" else pc.list_value_length
    lengths = length_fn(rows[column]).to_numpy()
    unique_lengths = np.unique(lengths)
    for length in unique_lengths:
        yield rows if len(unique_lengths) == 1 else rows.filter(lengths == length)


def paired_cosines(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute row-wise cosine similarity. Paired vectors must have the same dimension."""
    cosines = np.empty(len(left))
    pairs = pa.table({"row": np.arange(len(left)), "vector": left, "other": right})
    for group in split_by_length(pairs):
        products = normalize_vectors(group["vector"]) * normalize_vectors(
            group["other"]
        )
        cosines[group["row"].to_numpy()] = products.sum(axis=1)
    return cosines


def simhash_signatures(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Compute SimHash signatures from 64 random hyperplanes, so similar vectors sort nearby."""
    planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], 64))
    return np.packbits(vectors @ planes > 0, axis=1).view(">i8")[:, 0].astype(np.int64)


def rotate_vectors(vectors: pa.Array, seeds: np.ndarray, angle: float) -> pa.Array:
    """Normalize each vector and rotate it by ``angle`` in a random direction set by its seed."""
    rotated = []
    for row, seed in enumerate(seeds.view(np.uint64)):
        unit = normalize_vectors(vectors[row : row + 1])[0]
        tangent = np.random.default_rng(seed).standard_normal(len(unit))
        tangent -= tangent @ unit * unit
        # A one-dimensional vector has no orthogonal direction to rotate towards.
        if len(unit) > 1:
            unit = np.cos(angle) * unit + np.sin(angle) * tangent / np.linalg.norm(
                tangent
            )
        rotated.append(unit)
    return pa.array(rotated, pa.list_(pa.float64()))


def touching_balls(
    batches: Iterator[pa.RecordBatch], size: int, gap: float
) -> Iterator[list]:
    """Yield ``ball`` pairs with different ``root`` whose boundaries may be within angle ``gap``.

    Rows must be sorted by the bucket key ``meeting`` and are compared in groups of ``size``
    distinct balls. The ball with the larger ``radius`` around its ``code`` comes first in each
    pair. Pairs of two zero-radius balls are skipped.
    """
    for group in _batch_by_distinct_balls(batches, size):
        ball, root, radius = (
            group[name].to_numpy() for name in ("ball", "root", "radius")
        )
        if radius.any():
            centres, norms, errors = _decode_quantized(group["code"])
            angles = np.arccos(
                (centres @ centres.T / np.outer(norms, norms)).clip(-1, 1)
            )
            angles -= errors[:, None] + errors
            rank = np.lexsort((ball, radius)).argsort()
            is_pair = (
                (radius > 0)[:, None] & (rank[:, None] > rank) & (root[:, None] != root)
            )
            left, right = np.nonzero(
                is_pair & (angles <= radius[:, None] + radius + gap)
            )
            yield [ball[left], ball[right]]


def _batch_by_distinct_balls(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    chunks, seen, current_bucket = [], set(), None
    for batch in batches:
        indices = []
        keys = zip(batch["meeting"].to_pylist(), batch["ball"].to_pylist())
        for row, (bucket, ball) in enumerate(keys):
            if seen and (bucket != current_bucket or len(seen) == size):
                yield pa.Table.from_batches(
                    [*chunks, batch.take(np.array(indices, np.int64))]
                )
                chunks, seen, indices = [], set(), []
            if ball not in seen:
                seen.add(ball)
                indices.append(row)
            current_bucket = bucket
        if indices:
            chunks.append(batch.take(indices))
    if chunks:
        yield pa.Table.from_batches(chunks)


def local_joins(
    batches: Iterator[pa.RecordBatch],
    size: int,
    threshold: float,
    n_links: int,
    n_near: int,
) -> Iterator[list]:
    """Compare codes within each bucket in groups of ``size``. Rows must be sorted by ``meeting``.

    Yields ``node``, ``other`` and their score: for each member, up to ``n_links`` candidates that
    may reach ``threshold``, plus any others among its ``n_near`` nearest neighbours.
    """
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_start = _group_starts(rows, size)[-1]
        yield from _compare_within_groups(
            rows[:last_start], size, threshold, n_links, n_near
        )
        pending = rows[last_start:]
    if pending is not None:
        yield from _compare_within_groups(pending, size, threshold, n_links, n_near)


def _group_starts(batch: pa.RecordBatch, size: int) -> np.ndarray:
    index = np.arange(len(batch))
    starts = np.maximum.accumulate(
        np.where(is_run_start(batch["meeting"].to_numpy()), index, 0)
    )
    return np.flatnonzero((index - starts) % size == 0)


def _compare_within_groups(
    batch: pa.RecordBatch, size: int, threshold: float, n_links: int, n_near: int
) -> Iterator[list]:
    max_angle = np.arccos(threshold)
    for rows in split_by_length(batch, "code"):
        (codes, norms, errors), nodes = (
            _decode_quantized(rows["code"]),
            rows["node"].to_numpy(),
        )
        starts = _group_starts(rows, size)
        lengths = np.diff(np.append(starts, len(rows)))
        max_group_errors = np.repeat(np.maximum.reduceat(errors, starts), lengths)
        min_cosines = np.cos(np.minimum(max_angle + errors + max_group_errors, np.pi))
        step = max(1, _CELLS_PER_BLOCK // (size * max(size, codes.shape[1])))
        for start, stop in pairwise([*range(0, len(starts), step), len(starts)]):
            slots = np.arange(lengths[start:stop].max())
            valid = slots < lengths[start:stop, None]
            members = np.where(valid, starts[start:stop, None] + slots, 0)
            group_codes, ids = codes[members], nodes[members]
            # Integer sums are exact, so a pair gets the same cosine in every group it appears in.
            cosines = group_codes @ group_codes.transpose(0, 2, 1)
            cosines /= norms[members][:, :, None] * norms[members][:, None, :]
            is_pair = (
                valid[:, :, None]
                & valid[:, None, :]
                & (ids[:, :, None] != ids[:, None, :])
            )
            cosines = np.where(is_pair, cosines.clip(-1, 1), -np.inf)
            kth_cosine = np.sort(cosines, axis=2)[:, :, -min(n_near, len(slots))]
            mask = is_pair & (
                cosines >= np.minimum(kth_cosine, min_cosines[members])[:, :, None]
            )
            group, left_slot, right_slot = np.nonzero(mask)
            left = members[group, left_slot]
            right = members[group, right_slot]
            angles = np.arccos(cosines[mask])
            error = errors[left] + errors[right]
            scores = np.where(
                angles + error <= max_angle,
                CERTAIN_LINK_SCORE,
                np.cos((angles - error).clip(0)),
            )
            yield _top_pairs_per_member(
                nodes[left], nodes[right], scores, left, max(n_links, n_near)
            )


def _top_pairs_per_member(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    member: np.ndarray,
    limit: int,
) -> list:
    """Return each member's ``limit`` highest-scoring pairs, deduplicated across groups.

    Ties, such as guaranteed links, are broken by hash so that no node becomes a hub.
    """
    pair_hashes = mix64(mix64(nodes.astype(np.uint64)) ^ neighbours.view(np.uint64))
    order = np.lexsort((pair_hashes, -scores, member))
    top = order[
        np.arange(len(order)) - lengths_to_offsets(np.bincount(member))[member] < limit
    ]
    top = top[np.unique(pair_hashes[top], return_index=True)[1]]
    return [nodes[top], neighbours[top], scores[top]]


def iter_link_masks(
    queries: pa.Table, targets: pa.Table, threshold: float | np.ndarray
) -> Iterator[np.ndarray]:
    """Yield blockwise boolean masks of the ``targets`` each query links to, excluding itself.

    ``threshold`` is either a scalar or one value per query.
    """
    thresholds = np.broadcast_to(threshold, len(queries))
    query_ids = queries["node"].to_numpy()
    target_ids = targets["node"].to_numpy()
    query_vecs = normalize_vectors(queries["vector"])
    target_vecs = normalize_vectors(targets["vector"])
    step = max(1, _CELLS_PER_BLOCK // len(target_vecs))
    for start in range(0, len(query_vecs), step):
        block = slice(start, start + step)
        yield (query_vecs[block] @ target_vecs.T >= thresholds[block, None]) & (
            query_ids[block, None] != target_ids
        )
