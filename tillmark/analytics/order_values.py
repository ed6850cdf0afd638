"""Order value percentiles, which are robust to outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from tillmark.functions.dates import month_start
from tillmark.operators.ranking import value_at, value_positions
from tillmark.scratch import materialize

# KLL sketch size (k). This value keeps the rank error below 0.1%.
_SKETCH_SIZE = 8_000
_MERGE_GROUPS = 64


def compute_monthly_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated monthly percentiles. Undated orders get a null month.

    Spark's ``percentile`` would collect a month's amounts in a single task. Instead, this uses a
    distributed sort and selects only the two values adjacent to each percentile.
    """
    amounts = orders.select(
        month_start(col("transaction_date")).alias("month"), "amount"
    )
    return (
        value_positions(amounts, ["month"], "amount")
        .groupBy("month")
        .agg(
            F.max("group_size").alias("total_orders"),
            *(_percentile(percent).alias(f"p{percent}") for percent in percentiles),
        )
    )


def estimate_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate daily and overall percentiles using bounded-size KLL sketches.

    Sketches are merged in stages, so no task receives one from every scan task, even on a peak
    sales day. The overall estimate merges the daily sketches without rescanning the orders.
    """
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")
    daily_sketches = materialize(
        orders.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(col("transaction_date").alias("date"), "_group")
        .agg(kll_sketch_agg_double("amount", _SKETCH_SIZE).alias("sketch"))
        .groupBy("date")
        .agg(merged_sketch)
    )
    overall_sketch = daily_sketches.groupBy(lit("all").alias("scope")).agg(
        merged_sketch
    )
    dated_sketches = daily_sketches.dropna().withColumn("scope", lit("day"))
    return dated_sketches.unionByName(overall_sketch, allowMissingColumns=True).select(
        "scope",
        "date",
        kll_sketch_get_n_double("sketch").alias("total_orders"),
        *(
            kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
                f"p{percent}"
            )
            for percent in percentiles
        ),
    )


def _percentile(percent: int) -> Column:
    """Return an aggregate expression for a linearly interpolated percentile of ``amount``."""
    scaled_index = (col("group_size") - 1) * percent
    lower_rank = floor(scaled_index / 100) + 1
    lower = value_at("amount", lower_rank)
    upper = value_at("amount", lower_rank + 1)
    weight = F.max(scaled_index % 100) / 100
    return when((weight == 0) | (lower == upper), lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
