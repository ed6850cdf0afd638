"""Mitigate skew in windows and joins caused by hot keys, such as the guest checkout address.

Aggregations combine a hot key's rows before the shuffle, but a window or join sends them all to one
task. These operators process regular keys as usual and handle the few hot keys separately.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillmark.session import get_shuffle_partitions

# A key is hot if its row count reaches both this share of an average task and this minimum.
_HOT_SHARE_OF_TASK = 0.25
_MIN_HOT_ROWS = 1_000
# Expected sample count for a key at that threshold. Keys with at least half this count are hot.
_EXPECTED_HITS = 100


def _detect_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each hot key to the number of tasks its rows should be spread over.

    Hot keys are detected from a sample whose size scales with the number of shuffle partitions
    rather than the data volume, so there are at most about eight per partition.
    """
    row_count = rows.count()
    if row_count < _MIN_HOT_ROWS:
        return {}
    threshold = max(
        _MIN_HOT_ROWS,
        _HOT_SHARE_OF_TASK * row_count / get_shuffle_partitions(rows.sparkSession),
    )
    hot_keys_df = (
        rows.select(key_hash.alias("fingerprint"))
        .sample(_EXPECTED_HITS / threshold, seed=0)
        .groupBy("fingerprint")
        .count()
        .filter(col("count") >= _EXPECTED_HITS / 2)
    )
    return {
        key: math.ceil(sample_count / _EXPECTED_HITS)
        for key, sample_count in hot_keys_df.collect()
    }


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], *, counted: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into regular-key and hot-key rows; the latter is ``None`` if no key is hot.

    Sampling only decides which code path a key takes; both paths give the same result. ``rows`` is
    scanned several times and should be materialized, unless ``counted``, a materialized table with
    the same keys, is provided to be sampled instead.
    """
    key_hash = xxhash64(*keys)
    hot_keys = _detect_hot_keys(rows if counted is None else counted, key_hash)
    if not hot_keys:
        return rows, None
    is_hot = key_hash.isin(list(hot_keys))
    return rows.filter(~is_hot), rows.filter(is_hot)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` with ``other``, which has few rows per key, salting the hot keys of ``rows``.

    Each hot key gets salt buckets in proportion to its row count, and its matches in ``other`` are
    replicated to each bucket. The salt is derived from the input partition ID, so duplicate rows
    are spread too and a retried task assigns the same salts.

    If ``rows`` is expensive to scan, pass ``counted`` for hot key detection instead: a materialized
    table with some or all of the join key columns and about the same key distribution.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    counted = rows.select(*keys) if counted is None else counted
    # Cast to a common type, since equal keys of different types would hash differently.
    key_hash = xxhash64(
        *(col(field.name).try_cast(field.dataType) for field in counted.schema)
    )
    hot_keys = _detect_hot_keys(counted, key_hash)
    if not hot_keys:
        return rows.join(other, list(keys), how)
    salt_counts = map_from_arrays(
        lit(list(hot_keys)).cast("array<long>"), lit(list(hot_keys.values()))
    )
    num_salts = when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    salted_df = rows.withColumn("_lane", spark_partition_id() % num_salts)
    replicated_df = other.withColumn("_lane", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_lane"], how).drop("_lane")


def aggregate_in_one_shuffle(
    rows: DataFrame, keys: Sequence[str], aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate_fn``, a chain of successively coarser aggregations over at least ``keys``.

    Spark normally shuffles for each aggregation. That spreads out hot keys but is redundant for
    regular keys, so those are repartitioned by ``keys`` once for the whole chain.
    """
    regular_df, hot_df = split_hot_keys(rows, keys)
    result_df = aggregate_fn(regular_df.repartition(*keys))
    return result_df if hot_df is None else result_df.unionByName(aggregate_fn(hot_df))


def look_up(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` to the small table ``lookup``, broadcasting it to avoid a shuffle.

    The join is null-safe: null keys match each other, as they do in ``groupBy``.
    """
    join_key = struct(*keys)
    broadcast_df = broadcast(lookup.withColumn("_key", join_key).drop(*keys))
    return (
        rows.withColumn("_key", join_key)
        .join(broadcast_df, "_key", "left")
        .drop("_key")
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, like an unbounded window partitioned by ``keys``."""
    regular_df, hot_df = split_hot_keys(rows, keys)
    window = Window.partitionBy(*keys)
    result_df = regular_df.withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if hot_df is None:
        return result_df
    hot_aggregates_df = hot_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return result_df.unionByName(look_up(hot_df, hot_aggregates_df, keys))
