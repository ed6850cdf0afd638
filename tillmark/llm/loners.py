"""Prefilter for texts that have too many unique shingles to be similar to any other text.

In typical text most shingles occur once, so this prunes most of the input to a similarity join.
Each shingle is shuffled as six packed bytes, once per block of texts regardless of its frequency.
A hash collision can only make a shingle appear shared, so a text with a match is never pruned.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillmark.llm.arrays import lengths_to_offsets, offsets_to_run_ids, is_run_start
from tillmark.llm.batches import map_batches, pack_runs, iter_text_slices, unpack_runs
from tillmark.llm.groups import grouped
from tillmark.llm.words import shingle_sets
from tillmark.session import get_shuffle_partitions

_SHINGLES_PER_FRAGMENT = 1_500_000
# Sentinel row id for a shingle that occurs in multiple rows of its block.
_MULTIPLE_OWNERS = 0xFFFF
_ROW_BITS = np.uint64(16)


def find_low_overlap_texts(
    texts_df: DataFrame, width: int, min_overlap: Fraction, n_shingles: int
) -> DataFrame:
    """Return the ``node`` of each ``text`` whose shared shingle fraction is below ``min_overlap``.

    ``n_shingles`` is the total across all rows and is used to size the tasks.
    """
    n_fragments = max(
        get_shuffle_partitions(texts_df.sparkSession),
        math.ceil(n_shingles / _SHINGLES_PER_FRAGMENT),
    )
    range_bounds = np.arange(n_fragments, dtype=np.uint64) * np.uint64(
        2**48 // n_fragments
    )

    def partition_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for (nodes,), batch in iter_text_slices(batches):
            hashes, offsets = shingle_sets(batch, width)
            entries = hashes << _ROW_BITS | offsets_to_run_ids(offsets).astype(
                np.uint64
            )
            entries.sort()
            hash_keys = entries >> _ROW_BITS
            row_ids = entries.astype("<u2")
            is_first = is_run_start(hash_keys)
            row_ids[:-1][~is_first[1:]] = _MULTIPLE_OWNERS
            hash_keys = hash_keys[is_first]
            row_ids = row_ids[is_first]
            fragment_offsets = np.append(
                np.searchsorted(hash_keys, range_bounds), len(hash_keys)
            )
            fragment_ids = np.flatnonzero(np.diff(fragment_offsets))
            fragment_offsets = np.append(fragment_offsets[fragment_ids], len(hash_keys))

            # The block id is a content hash, so a retried task cannot mislabel its rows.
            max_unique = (
                np.diff(offsets)
                * (min_overlap.denominator - min_overlap.numerator)
                // min_overlap.denominator
            )
            node_limits = (
                np.column_stack([nodes.to_numpy(), max_unique]).astype("<i8").tobytes()
            )
            block_id = xxh3_64_intdigest(node_limits) >> 1
            fingerprints = pack_runs(hash_keys.astype("<u4"), fragment_offsets)
            yield [
                fragment_ids,
                [block_id] * len(fragment_ids),
                fingerprints,
                pack_runs(row_ids, fragment_offsets),
                [None] * len(fragment_ids),
            ]
            yield [[block_id % n_fragments], [block_id], [b""], [b""], [node_limits]]

    shingles_df = map_batches(
        texts_df.select("node", "text"),
        "fragment long, block long, marks binary, rows binary, roster binary",
        partition_shingles,
    )
    unique_shingles_df = grouped(shingles_df, ["fragment"], n_fragments).applyInArrow(
        _find_unique_shingle_rows, "block long, rows binary, roster binary"
    )
    return grouped(unique_shingles_df, ["block"], n_fragments).applyInArrow(
        _find_nodes_over_unique_limit, "node long"
    )


def _find_unique_shingle_rows(fragment: pa.Table) -> pa.Table:
    """Return, per block, the row id of each shingle that occurs in only one text."""
    fingerprints, offsets = unpack_runs(fragment["marks"], "<u4")
    row_ids, _ = unpack_runs(fragment["rows"], "<u2")
    entries = fingerprints.astype(np.uint64) << np.uint64(32) | np.arange(
        len(fingerprints), dtype=np.uint64
    )
    entries.sort()
    is_singleton = is_run_start(entries >> np.uint64(32))
    is_singleton[:-1] &= is_singleton[1:].copy()
    is_unique = np.zeros(len(fingerprints), bool)
    is_unique[entries[is_singleton].astype(np.uint32)] = True
    is_unique &= row_ids != _MULTIPLE_OWNERS
    packed_row_ids = pack_runs(
        row_ids[is_unique], lengths_to_offsets(is_unique)[offsets]
    )
    return pa.table(
        {
            "block": fragment["block"],
            "rows": packed_row_ids,
            "roster": fragment["roster"],
        }
    )


def _find_nodes_over_unique_limit(block: pa.Table) -> pa.Table:
    """Return the nodes in a block whose unique shingle count exceeds their limit."""
    non_null_limits = block["roster"].drop_null()
    node_limits = non_null_limits[0].as_py() if len(non_null_limits) else b""
    nodes, max_unique = np.frombuffer(node_limits, "<i8").reshape(-1, 2).T
    unique_counts = np.bincount(
        unpack_runs(block["rows"], "<u2")[0], minlength=len(nodes)
    )
    return pa.table({"node": nodes[unique_counts[: len(nodes)] > max_unique]})
