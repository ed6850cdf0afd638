"""Approximate distinct customer counts over any date range, using daily HyperLogLog sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from tillmark.analytics.customers import get_dated_orders
from tillmark.analytics.trends import compute_trailing_aggregates

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of ``customers`` for each date."""
    orders_by_date = get_dated_orders(orders).groupBy("date")
    return orders_by_date.agg(
        count("*").alias("total_orders"),
        hll_sketch_agg("customer_email", _REGISTER_BITS).alias("customers"),
    )


def active_customers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct customers per date and over the ``window_days`` calendar days ending on it."""
    is_current_day = col("age") == 0
    return compute_trailing_aggregates(
        sketches,
        window_days - 1,
        F.max(when(is_current_day, col("total_orders"))).alias("total_orders"),
        F.max(when(is_current_day, hll_sketch_estimate("customers"))).alias(
            "customers_1"
        ),
        _estimate_distinct_customers().alias(f"customers_{window_days}"),
    )


def estimate_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct customers from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(col("date").between(start_date, end_date))
        .agg(_estimate_distinct_customers())
        .first()[0]
    )


def _estimate_distinct_customers() -> Column:
    return hll_sketch_estimate(hll_union_agg("customers"))
