"""Helpers for materializing intermediate results and for skew-resistant joins and grouping."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
)

from tillmark.operators.skew import salted_join, with_group_aggregates
from tillmark.scratch import materialize_to_scratch
from tillmark.session import get_shuffle_partitions, temporary_settings

# Maximum size of a single broadcast.
BROADCAST_BYTES = 32 << 20

# Shuffle files are never read again once a result is materialized, even after executor loss.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ROWS_PER_TASK = 1_000_000
_GROUPS_PER_TASK = 4


def scale_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Temporarily raise the shuffle partition count as needed for ``n_rows`` narrow rows."""
    n_partitions = max(get_shuffle_partitions(spark), n_rows // _ROWS_PER_TASK)
    return temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
    )


def grouped(rows: DataFrame, keys: Sequence[str], n_groups: int) -> GroupedData:
    """Group by ``keys`` so that each task gets only a few of the ``n_groups`` multi-MB groups.

    Bounding group size is not enough: the session's shuffle partitions do not scale with the data.
    """
    columns = list(map(col, keys))
    n_tasks = n_groups // _GROUPS_PER_TASK
    if n_tasks > get_shuffle_partitions(rows.sparkSession):
        rows = rows.repartition(n_tasks, *columns)
    return rows.groupBy(*columns)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_to_scratch(rows)


def join_by_size(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str,
    *,
    row_bytes: Column | int = 16,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, and a salted join otherwise.

    ``table`` should be materialized and have one row per key. ``counted`` is a DataFrame containing
    ``key`` that is cheaper to scan for hot keys than ``rows``.
    """
    table_bytes = table.agg(F.sum(lit(row_bytes))).first()[0] or 0
    if table_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(table), key, how)
    counted = rows if counted is None else counted
    return salted_join(rows, table, [key], how, counted=counted.select(key))


def with_roots(
    rows: DataFrame,
    roots: DataFrame,
    node: str,
    name: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add the root of column ``node`` as ``name``. A node missing from ``roots`` is its own root."""
    root_lookup = roots.select(col("node").alias(node), col("root").alias(name))
    joined = join_by_size(rows, root_lookup, node, "left", counted=counted)
    return joined.withColumn(name, coalesce(name, node))


def with_component_ids(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` among the rows whose ``node`` has the same root.

    A row with a null node forms a singleton component.
    """
    linkable = stored(
        with_roots(members.filter(col("node").isNotNull()), roots, "node", "root")
    )
    labelled = with_group_aggregates(linkable, ["root"], {"component_id": F.min("id")})
    singletons = members.filter(col("node").isNull()).withColumn(
        "component_id", col("id")
    )
    return labelled.drop("root").unionByName(singletons)


def tile_groups(
    rows: DataFrame, key: str, is_query: Column, is_target: Column, side: int
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Partition each group's cross join of queries and targets into tiles of bounded size.

    Returns the queries, the targets and the tile key columns. Each query-target pair with the same
    ``key`` appears in exactly one tile, which holds up to about ``side`` rows of each kind. Groups
    missing either kind are dropped. ``rows`` should be materialized, with a hash in ``node``.
    """
    count_aggs = {"_queries": count_if(is_query), "_targets": count_if(is_target)}
    with_counts = stored(
        with_group_aggregates(rows, [key], count_aggs).filter(least(*count_aggs) > 0)
    )

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        n_blocks = {name: ceil(col(name) / side) for name in count_aggs}
        bucketed = df.withColumn(bucket_col, pmod("node", n_blocks[bucket_col]))
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), n_blocks[replica_col] - 1))
        )

    queries = assign_tiles(with_counts.filter(is_query), "_queries", "_targets")
    return (
        queries,
        assign_tiles(with_counts.filter(is_target), "_targets", "_queries"),
        [key, *count_aggs],
    )
