"""Deterministic shuffling of rows into equally sized shards.

Rows are numbered in key order. A keyed Feistel network permutes the integers below the next power
of four, and cycle walking reapplies it until the result is a valid row number. The permuted numbers
are assigned round-robin to shards and slots. This mapping depends only on the row number and is
invertible, so a reader can resume or look up any position without a stored ordering.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tillmark.llm.arrays import mix64
from tillmark.llm.batches import column
from tillmark.llm.groups import stored
from tillmark.session import get_shuffle_partitions, create_small_dataframe

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``0 .. size - 1``, determined by ``seed``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions. A row's shard is ``position % n_shards``."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * n_shards + shard``) back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        base = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(base + np.arange(1, _ROUNDS + 1, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"numbers must lie from 0 to {self.size - 1}")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in keys:
                left, right = right, left ^ mix64(right ^ key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, *, keys: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. The result
    depends on the data and ``seed``, not on input partitioning. Null keys sort first, and key ties
    are broken by a hash of the other columns. Duplicate rows and identical texts each get their own
    slot. Text length is not considered. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    numbered_df, n_rows = _add_global_row_numbers(df, keys)
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("long")
    def permute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for row_numbers in batches:
            yield pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted_df = numbered_df.withColumn("position", permute("row_number"))
    data_cols = [
        name
        for name in df.columns
        if name.lower() not in ("row_number", "shard", "slot")
    ]
    return permuted_df.select(
        *(F.col(f"_{df.columns.index(name)}").alias(name) for name in data_cols),
        "row_number",
        pmod("position", lit(n_shards)).cast("int").alias("shard"),
        call_function("div", F.col("position"), lit(n_shards)).alias("slot"),
    )


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new ``folder`` as ``shard=<n>`` partitions.

    Large shards are written by multiple tasks. Reading their files in name order gives slot order.
    """
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def _add_global_row_numbers(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with positional column names and a global ``row_number``, plus its row count.

    Each task numbers one sorted range partition. The partitions are materialized before counting,
    so a task retry cannot move rows after the offsets have been computed.
    """
    spark = df.sparkSession
    # Spark cannot hash map columns, so cast them to strings.
    hash_cols = [
        column(name).cast("string") if "map<" in dtype else column(name)
        for name, dtype in df.dtypes
    ]
    sort_keys = {f"key_{i}": column(name) for i, name in enumerate(keys)}
    sort_keys["content"] = xxhash64(*hash_cols, *(col.isNull() for col in hash_cols))
    # Identical rows are interchangeable, so an arbitrary salt can spread them across partitions.
    sort_keys["copy"] = monotonically_increasing_id()
    keyed_df = df.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(df.columns)),
        *(col.alias(name) for name, col in sort_keys.items()),
    )
    partitioned_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    )
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    sorted_df = stored(
        partitioned_df.sortWithinPartitions(*sort_keys)
        .withColumns(id_cols)
        .drop(*sort_keys)
    )

    stats = sorted(sorted_df.groupBy("part").agg(count("*"), F.min("serial")).collect())
    starts = list(accumulate((size for _, size, _ in stats), initial=0))
    offsets = [
        (partition, start - min_id)
        for (partition, _, min_id), start in zip(stats, starts)
    ]
    joined_df = sorted_df.join(
        broadcast(create_small_dataframe(spark, offsets, "part int, shift long")),
        "part",
    )
    return (
        joined_df.withColumn("row_number", F.col("serial") + F.col("shift")),
        starts[-1],
    )
