"""The daily report of return on ad spend (ROAS) and cost per acquisition (CPA).

Orders are not linked to campaigns, so both sources are aggregated by day and then joined on date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from tillmark.functions.dates import try_parse_date
from tillmark.functions.numbers import safe_divide
from tillmark.functions.orders import is_valid_order, version, version_fields
from tillmark.operators.skew import aggregate_in_one_shuffle


def roas() -> Column:
    """Return revenue per unit of spend, or null if spend is zero or null."""
    return safe_divide(col("total_revenue"), col("total_spend")).alias("roas")


def cpa() -> Column:
    """Return spend per order, using actual orders rather than platform-reported conversions."""
    return safe_divide(col("total_spend"), col("total_orders")).alias("cpa")


def marketing_totals() -> list[Column]:
    """Return sums of spend, clicks and conversions. Each is null if all its inputs are null."""
    return [
        F.sum("ad_spend").alias("total_spend"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
    ]


def daily_sales(orders: DataFrame, distinct: bool = False) -> DataFrame:
    """Aggregate revenue and order count by date.

    Cleaned orders have unique IDs, so a plain count is exact. For other input, set ``distinct`` to
    count each ID once per date, at the cost of shuffling all IDs.
    """
    count_fn = count_distinct if distinct else count
    return orders.groupBy(col("transaction_date").alias("date")).agg(
        F.sum("amount").alias("total_revenue"),
        count_fn("order_id").alias("total_orders"),
    )


def daily_marketing(marketing: DataFrame) -> DataFrame:
    """Aggregate spend, clicks and conversions by date across all campaigns."""
    return marketing.groupBy("date").agg(*marketing_totals())


def join_daily_totals(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Inner join the daily sales and marketing totals on date."""
    return daily_sales(orders).join(daily_marketing(marketing), "date")


def daily_roas(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Build the short report: :func:`join_daily_totals` plus ``roas``."""
    return join_daily_totals(orders, marketing).select("*", roas())


def daily_report(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Build the full report: :func:`join_daily_totals` plus ``roas`` and ``cpa``."""
    return daily_roas(orders, marketing).select("*", cpa())


def sort_newest_first(df: DataFrame) -> DataFrame:
    """Sort by date descending for the dashboard. Stored tables do not preserve row order."""
    return df.orderBy(desc("date"))


def compare_raw_and_cleaned_sales(raw: DataFrame) -> DataFrame:
    """Compare raw row and order counts with cleaned sales per date, including null dates."""

    def aggregate_by_order_and_date(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            "order_id", try_parse_date(col("transaction_date")).alias("date")
        )
        per_date = grouped.agg(
            count("*").alias("rows"), F.max(version()).alias("latest")
        )
        # Each order now has one row per date, so even runaway retries cannot skew the window.
        is_latest = col("latest") == F.max("latest").over(
            Window.partitionBy("order_id")
        )
        return per_date.select(
            "date", "rows", is_latest.alias("wins"), *version_fields("latest")
        )

    is_retained = col("wins") & is_valid_order()
    return (
        aggregate_in_one_shuffle(raw, ["order_id"], aggregate_by_order_and_date)
        .groupBy("date")
        .agg(
            F.sum("rows").alias("raw_rows"),
            count("*").alias("raw_orders"),
            count_if(is_retained).alias("total_orders"),
            coalesce(F.sum(when(is_retained, col("amount"))), lit(0.0)).alias(
                "total_revenue"
            ),
        )
    )
