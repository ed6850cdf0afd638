"""Pack documents into fixed-length training sequences without splitting those that fit.

Bin packing uses only the lengths; token ids stay in shared storage. Pieces of each length are
distributed round-robin across pools of bounded size, so every pool has the corpus's length
distribution. Each pool is packed with best-fit decreasing and improved by swaps. Underfilled
sequences are then repeatedly reshuffled across pools and repacked, until they all fit in one pool
or an iteration eliminates almost no sequences.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillmark.llm.arrays import lengths_to_offsets, concat_ranges, offsets_to_run_ids
from tillmark.llm.batches import (
    column,
    map_batches,
    pack_runs,
    text_bytes,
    iter_text_slices,
)
from tillmark.llm.bins import pack_best_fit_decreasing, improve_packing
from tillmark.llm.groups import stored
from tillmark.llm.token_ids import Encoder, read_tokenizer
from tillmark.operators.ranking import number_rows
from tillmark.session import get_shuffle_partitions, temporary_settings

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_SLICE_BYTES = 4 << 20
# Half the bytes of packed token ids are zeros, which the default codec compresses poorly.
_PARQUET_COMPRESSION_OPTIONS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
_PLACEMENT_SCHEMA = "key long, length long, sequence_id long, offset long, fill long"
# Pools of very short pieces are limited by piece count rather than token count.
_PIECES_PER_SEQUENCE = 100
# The search has converged when an iteration eliminates at most this fraction of its sequences.
_CONVERGENCE_TOLERANCE = 1e-4


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end_id: int = 1,
    pool_sequences: int = 2_000,
) -> DataFrame:
    """Bin-pack documents, each followed by ``end_id``, into sequences of up to ``capacity`` tokens.

    Only documents that exceed ``capacity`` are split, into full-size pieces plus a remainder.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR`` and is read only on
    the submitting machine. Each task optimizes about ``pool_sequences`` sequences at a time.

    Returns one row per piece: ``id_column``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length``, ``token_ids`` (little-endian uint32), ``sequence_id`` and ``offset``
    (token offset in the sequence, with no gaps). Null or empty text yields only ``end_id``. Texts
    are encoded in full regardless of length. Duplicate rows and rows with null ids are all packed.
    Length ties are broken by a hash of the id and tokens, so the result does not depend on
    partitioning. Empty input returns no rows, and other columns are ignored.
    """
    if capacity < 1 or pool_sequences < 2:
        raise ValueError("capacity must be positive, and a pool needs two sequences")
    tokenizer = read_tokenizer(tokenizer_path, DEFAULT_TOKENIZER)
    texts = docs.select(column(id_column).alias("id"), text_bytes(text))
    with temporary_settings(docs.sparkSession, _PARQUET_COMPRESSION_OPTIONS):
        pieces = stored(_tokenize_and_split(texts, tokenizer, capacity, end_id))
    lengths = pieces.select("serial", "length", "lot")
    numbered = number_rows(lengths, ["length"], [col("lot"), col("serial")], "turn")
    key = col("turn") * capacity + col("length")
    items = stored(numbered.select("serial", "length", "turn", key.alias("key")))
    placements = _assign_sequences(items, capacity, pool_sequences).select(
        "key", "sequence_id", "offset"
    )
    piece_placements = items.select("serial", "key").join(
        placements.hint("shuffle_hash"), "key"
    )
    return pieces.join(piece_placements.hint("shuffle_hash"), "serial").select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        "length",
        "token_ids",
        "sequence_id",
        "offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence for a data loader.

    ``offsets`` holds each piece's start position, for building attention masks. No padding is added.
    """
    parts = sort_array(collect_list(struct("offset", "token_ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        aggregate("parts.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
    )


def _tokenize_and_split(
    texts: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize texts and split them into pieces. ``serial`` is a stable id once materialized."""

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = None
        for (doc_ids,), batch in iter_text_slices(batches, _SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer)
            tokens, offsets = encoder.encode(batch)
            tokens = np.insert(tokens, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            counts = -(-np.diff(offsets) // capacity)
            doc_indices = offsets_to_run_ids(lengths_to_offsets(counts))
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(tokens)
            )
            yield [
                doc_ids.take(doc_indices),
                piece_indices,
                np.diff(bounds),
                pack_runs(tokens, bounds),
            ]

    ddl = (
        f"{texts.select('id').schema.toDDL()}, piece int, length long, token_ids binary"
    )
    tiebreaker = xxhash64("id", "piece", "token_ids")
    return map_batches(texts, ddl, tokenize_partition).withColumns(
        {"lot": tiebreaker, "serial": monotonically_increasing_id()}
    )


def _assign_sequences(
    items: DataFrame, capacity: int, pool_sequences: int
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each item's ``key``."""

    def compute_pool_count(n_sequences: float, n_pieces: int) -> int:
        return max(
            1,
            math.ceil(
                max(n_sequences, n_pieces / _PIECES_PER_SEQUENCE) / pool_sequences
            ),
        )

    def optimize_pools(df: DataFrame, n_pools: int) -> DataFrame:
        # Pools are small but CPU-intensive, so Spark must not coalesce their partitions by size.
        n_partitions = max(
            min(n_pools, get_shuffle_partitions(df.sparkSession)), n_pools // 32
        )
        pools = df.withColumn("pool", pmod("pool", lit(n_pools))).repartition(
            n_partitions, "pool"
        )
        optimized = pools.groupBy("pool").applyInArrow(
            lambda pool: _optimize_pool(pool, capacity), _PLACEMENT_SCHEMA
        )
        return stored(optimized)

    n_pieces, n_tokens = items.agg(count("*"), F.sum("length")).first()
    n_pools = compute_pool_count((n_tokens or 0) / capacity, n_pieces)
    round_robin_pool = (col("turn") + F.hash("length")).alias("pool")
    placements = optimize_pools(
        items.select("key", "length", round_robin_pool), n_pools
    )
    result = placements.limit(0)
    is_first_piece = col("offset") == 0
    iteration = 0
    while n_pools > 1:
        underfilled = placements.filter(col("fill") < capacity)
        totals = underfilled.agg(count_if(is_first_piece), count("*"), F.sum("length"))
        n_sequences, n_pieces, n_tokens = totals.first()
        if n_sequences * capacity - (n_tokens or 0) < capacity:
            break
        result = result.union(placements.filter(col("fill") == capacity))
        iteration = iteration + 1
        n_pools = compute_pool_count(n_sequences, n_pieces)
        hashed_pool = xxhash64("sequence_id", lit(iteration)).alias("pool")
        placements = optimize_pools(
            underfilled.select("key", "length", "sequence_id", hashed_pool), n_pools
        )
        if (
            n_sequences - placements.filter(is_first_piece).count()
            <= _CONVERGENCE_TOLERANCE * n_sequences
        ):
            break
    return result.union(placements)


def _optimize_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Improve a pool's packing, initializing it if needed. A sequence's id is its smallest key."""
    pool = pool.sort_by("key")
    keys = pool["key"].to_numpy()
    lengths = pool["length"].to_numpy()
    if "sequence_id" in pool.column_names:
        items_by_sequence = {}
        for item_index, sequence_id in enumerate(pool["sequence_id"].to_pylist()):
            items_by_sequence.setdefault(sequence_id, []).append(item_index)
        initial_bins = items_by_sequence.values()
    else:
        initial_bins = pack_best_fit_decreasing(lengths.tolist(), capacity)
    bins = [
        sorted(items)
        for items in improve_packing(initial_bins, lengths.tolist(), capacity)
    ]
    order = np.concatenate(bins)
    bin_offsets = lengths_to_offsets(list(map(len, bins)))
    bin_ids = offsets_to_run_ids(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[order])
    return pa.table(
        {
            "key": keys[order],
            "length": lengths[order],
            "sequence_id": keys[order[bin_offsets[bin_ids]]],
            "offset": token_offsets[:-1] - token_offsets[bin_offsets[bin_ids]],
            "fill": np.diff(token_offsets[bin_offsets])[bin_ids],
        }
    )
