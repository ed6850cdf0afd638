"""Row numbers, running totals and exact ranks within groups of any size.

Large groups are range-partitioned into slices. Each slice evaluates its own window and then adds
the totals of the preceding slices, taken from a lookup table with about one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tillmark.operators.copies import (
    COPY_COUNT_COL,
    COPY_NUMBER_COL,
    count_copies,
    restore_copies,
)
from tillmark.operators.skew import look_up, split_hot_keys
from tillmark.scratch import materialize
from tillmark.session import get_shuffle_partitions

_SLICE_COL = "_slice"


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each key. Only exact duplicates may tie in ``order``."""
    regular_df, hot_df = split_hot_keys(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order)
    numbered_df = regular_df.withColumn(
        output_col, row_number().over(window).cast("long")
    )
    if hot_df is None:
        return numbered_df
    # Range partitioning cannot split exact duplicates, so collapse them into one row first.
    offsets_df = _aggregate_preceding_in_slices(
        count_copies(hot_df), keys, order, {"_before": col(COPY_COUNT_COL)}, {}
    )
    restored_df = restore_copies(offsets_df).withColumn(
        output_col, col("_before") + col(COPY_NUMBER_COL)
    )
    return numbered_df.unionByName(restored_df.select(*numbered_df.columns))


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Add running sums and maxima within each key, excluding the current row.

    A key's first row gets 0 for sums and null for maxima. ``order`` must have no ties within a key.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    result_df = regular_df.withColumns(
        _window_aggregates(_preceding_window(keys, order), sums, maxima)
    )
    if hot_df is None:
        return result_df
    return result_df.unionByName(
        _aggregate_preceding_in_slices(hot_df, keys, order, sums, maxima)
    )


def value_positions(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ascending rank range of each distinct value of ``value_col`` within its group.

    A value occupies the 1-based positions ``first_place`` to ``last_place`` out of ``group_size``.
    Groups may be arbitrarily large, but the number of groups must be bounded.
    """
    counts_df = count_copies(df.select(*keys, value_col))
    offsets_df = _aggregate_preceding_in_slices(
        counts_df, keys, [col(value_col)], {"_before": col(COPY_COUNT_COL)}, {}
    )
    group_sizes_df = offsets_df.groupBy(*keys).agg(
        F.sum(COPY_COUNT_COL).alias("group_size")
    )
    return look_up(offsets_df, group_sizes_df, keys).select(
        *keys,
        value_col,
        (col("_before") + 1).alias("first_place"),
        (col("_before") + col(COPY_COUNT_COL)).alias("last_place"),
        "group_size",
    )


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over :func:`value_positions` that selects the value at ``position``."""
    in_range = position.between(col("first_place"), col("last_place"))
    return F.max(when(in_range, col(value_col)))


def _aggregate_preceding_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
) -> DataFrame:
    """Compute :func:`with_preceding_aggregates` for a bounded number of keys of any size."""
    num_slices = get_shuffle_partitions(df.sparkSession)
    slice_keys = [*keys, _SLICE_COL]
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    sliced_df = materialize(
        df.repartitionByRange(num_slices, *keys, *order)
        .withColumn(_SLICE_COL, spark_partition_id())
        .repartitionById(num_slices, col(_SLICE_COL))
        .withColumns(
            _window_aggregates(_preceding_window(slice_keys, order), sums, maxima)
        )
    )
    carry_cols = {name: f"_carried_{name}" for name in [*sums, *maxima]}
    slice_totals_df = sliced_df.groupBy(*slice_keys).agg(
        *(F.sum(expr).alias(carry_cols[name]) for name, expr in sums.items()),
        *(F.max(expr).alias(carry_cols[name]) for name, expr in maxima.items()),
    )
    preceding_totals_df = slice_totals_df.withColumns(
        _window_aggregates(
            _preceding_window(keys, [col(_SLICE_COL)]),
            {carry_cols[name]: col(carry_cols[name]) for name in sums},
            {carry_cols[name]: col(carry_cols[name]) for name in maxima},
        )
    )
    return (
        look_up(sliced_df, preceding_totals_df, slice_keys)
        .withColumns({name: col(carry_cols[name]) + col(name) for name in sums})
        .withColumns({name: greatest(carry_cols[name], name) for name in maxima})
        .drop(_SLICE_COL, *carry_cols.values())
    )


def _preceding_window(keys: Sequence[str], order: Sequence[Column]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _window_aggregates(
    window: WindowSpec, sums: Mapping[str, Column], maxima: Mapping[str, Column]
) -> dict[str, Column]:
    return {
        **{
            name: coalesce(F.sum(expr).over(window), lit(0))
            for name, expr in sums.items()
        },
        **{name: F.max(expr).over(window) for name, expr in maxima.items()},
    }
