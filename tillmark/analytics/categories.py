"""Revenue by product category and order line reconciliation.

Order lines reflect the order as first ingested and are not updated by later versions. They are
therefore used only as weights for allocating the order's final amount.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from tillmark.analytics.cleaning import get_latest_versions
from tillmark.functions.numbers import is_finite, safe_divide
from tillmark.functions.orders import is_valid_order

UNKNOWN = "unknown"

# Half a cent.
_TOLERANCE = 0.005


def category_sales(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return revenue, order count and share of daily revenue per date and category.

    Lines are pre-aggregated before the join, so even a very large order contributes at most one
    row per category. Orders without a priced line are assigned to the ``UNKNOWN`` category.
    """
    amount = col("amount")
    category_name = lower(trim("product_category"))
    category = (
        when(category_name != "", category_name)
        .otherwise(UNKNOWN)
        .alias("product_category")
    )
    weights = (
        order_lines.filter(is_finite(amount) & (amount > 0))
        .distinct()
        .groupBy("order_id", category)
        .agg(F.sum("amount").alias("weight"))
        .withColumn(
            "share",
            col("weight") / F.sum("weight").over(Window.partitionBy("order_id")),
        )
    )
    grouped = orders.join(weights, "order_id", "left").groupBy(
        col("transaction_date").alias("date"),
        coalesce("product_category", lit(UNKNOWN)).alias("product_category"),
    )
    category_totals = grouped.agg(
        F.sum(amount * coalesce("share", lit(1.0))).alias("revenue"),
        count("*").alias("total_orders"),
    )
    daily_revenue = F.sum("revenue").over(Window.partitionBy("date"))
    return category_totals.withColumn(
        "revenue_share", safe_divide(col("revenue"), daily_revenue)
    )


def reconcile_order_lines(raw_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return orders whose lines are orphaned, missing, unpriced or do not sum to their amount."""
    amount = col("amount")
    orders = get_latest_versions(raw_orders).select(
        "order_id",
        is_valid_order().alias("kept"),
        when(is_valid_order(), amount).alias("order_amount"),
    )
    line_totals = (
        order_lines.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("lines"),
            F.sum(when(is_finite(amount), amount)).alias("line_total"),
            bool_or(~is_finite(amount)).alias("unpriced"),
        )
    )
    finding = (
        when(isnull("kept"), "unknown_order")
        .when(~col("kept"), when(isnotnull("lines"), "dropped_order"))
        .when(isnull("lines"), "no_lines")
        .when(col("unpriced"), "unpriced_line")
        .when(
            F.abs(col("line_total") - col("order_amount")) > _TOLERANCE,
            "amount_differs",
        )
    )
    reconciled = orders.join(line_totals, "order_id", "full").select(
        "order_id",
        finding.alias("finding"),
        "order_amount",
        coalesce("lines", lit(0)).alias("line_count"),
        "line_total",
    )
    return reconciled.filter(isnotnull("finding"))
