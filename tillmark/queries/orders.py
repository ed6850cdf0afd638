"""Order queries: cleaning, version history and order value statistics."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import cleaning, history, order_values, roi
from tillmark.plans.refresh import rebuild_staging
from tillmark.queries import inputs
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import CLEANED_ORDERS, RAW_TRANSACTIONS, Warehouse


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the staging table: the normalized latest version of each order, if it is valid.

    These rows are the source of truth for orders downstream. The query fails if a retained order
    has an unparseable date.
    """
    warehouse = inputs.create_extract_warehouse(spark, folder, RAW_TRANSACTIONS)
    rebuild_staging(warehouse)
    return warehouse.read(CLEANED_ORDERS)


def rank_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each order's versions, latest first, to show which one deduplication keeps.

    No rows are dropped, and exact duplicates get consecutive row numbers.
    """
    return cleaning.rank_versions(inputs.raw_transactions(spark, folder))


def rejected_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows dropped by cleaning, with the rejection reason.

    The reason is ``superseded``, ``bad_amount`` or ``bad_email``, whichever applies first. Together
    with the cleaned orders these rows make up the raw table.
    """
    return cleaning.get_rejected_rows(inputs.raw_transactions(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue and orders after cleaning, with raw row and order id counts.

    The difference between the counts shows how much cleaning removes each day. Includes days
    without marketing data, and one row for undated versions.
    """
    return roi.compare_raw_and_cleaned_sales(inputs.raw_transactions(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly percentiles of order value.

    Unlike the mean, percentiles are robust to outliers. Undated orders are grouped under a null
    month.
    """
    return order_values.compute_monthly_percentiles(inputs.orders(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per day and overall.

    This is a cheaper alternative to exact percentiles. Each estimate is an actual order amount,
    with a rank error of at most about 0.05%.
    """
    return order_values.estimate_quantiles(inputs.orders(spark, folder))


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 table recording which version of each order was current on each day.

    Returns one row per order and period, from ``valid_from`` (inclusive) to ``valid_to``
    (exclusive). Use it to audit a past report after its orders have changed.
    """
    feed_df = read_extract(spark, folder, "transaction_feed")
    table = Warehouse.scratch(spark).table("staging.order_history")
    table.replace(
        history.order_history(inputs.raw_transactions(spark, folder), feed_df)
    )
    return table.read()


def revenue_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's point-in-time revenue after one and seven days, and its final revenue.

    Late-arriving orders raise a day's revenue; refunds and date changes lower it. The differences
    show how long daily revenue takes to stabilize. Reads only the transaction feed.
    """
    return history.compute_point_in_time_revenue(
        read_extract(spark, folder, "transaction_feed")
    )


def order_revision_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly order cancellation and repricing rates, and the remaining revenue.

    Each order is assigned to the month of its earliest valid version, so results can be compared
    with the figures originally reported.
    """
    return history.compute_revision_rates(inputs.raw_transactions(spark, folder))
