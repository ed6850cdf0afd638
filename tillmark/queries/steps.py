"""Individual cleaning and reporting steps, for tracing how a metric is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.analytics import cleaning, roi
from tillmark.functions.orders import has_valid_amount, has_valid_email
from tillmark.queries import inputs


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw campaign rows, failing if any campaign id is null."""
    return cleaning.require_non_null(inputs.raw_marketing(spark, folder), "campaign_id")


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each order, before validation."""
    return cleaning.get_latest_versions(inputs.raw_transactions(spark, folder))


def filter_positive_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions with a valid amount."""
    return inputs.raw_transactions(spark, folder).filter(has_valid_amount())


def filter_valid_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions with a valid email."""
    return inputs.raw_transactions(spark, folder).filter(has_valid_email())


def lower_email(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw email with its standardized value."""
    return _compare_with_standardized(
        inputs.raw_transactions(spark, folder), "customer_email"
    )


def cast_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw amount with its standardized value."""
    return _compare_with_standardized(inputs.raw_transactions(spark, folder), "amount")


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw date string with its parsed date, or null if it is unparseable."""
    return _compare_with_standardized(
        inputs.raw_transactions(spark, folder), "transaction_date"
    )


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the cleaned order columns used by the report."""
    date_col = col("transaction_date").alias("date")
    return inputs.orders(spark, folder).select(date_col, "order_id", "amount")


def daily_sales_count(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cleaned orders into the report's daily revenue and order count."""
    return roi.daily_sales(inputs.orders(spark, folder))


def daily_sales_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales counting distinct order ids; differs only if deduplication failed."""
    return roi.daily_sales(inputs.orders(spark, folder), distinct=True)


def join_sales_marketing(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the daily sales and marketing totals on date."""
    return roi.join_daily_totals(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def safe_divide_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily ROAS with the revenue and spend used to compute it."""
    return inputs.report(spark, folder).select(
        "date", "total_revenue", "total_spend", "roas"
    )


def safe_divide_cpa(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily cost per acquisition with the spend and order count used to compute it."""
    return inputs.report(spark, folder).select(
        "date", "total_spend", "total_orders", "cpa"
    )


def sort_date_desc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report in dashboard order (date descending) without writing any tables."""
    return roi.sort_newest_first(inputs.report(spark, folder))


def _compare_with_standardized(raw_df: DataFrame, column: str) -> DataFrame:
    return raw_df.select(
        "order_id", column, cleaning.staging_columns()[column].alias("standard")
    )
