"""Incremental updates that merge feed batches into tables built from the raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillmark.analytics import history
from tillmark.plans import incremental, merges, star_schema
from tillmark.queries import inputs
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import CLEANED_ORDERS, ROI_DASHBOARD, Warehouse


def staging_upsert(spark: SparkSession, folder: str, num_batches: int = 2) -> DataFrame:
    """Upsert the transaction feed into the cleaned orders table and return the result.

    The result matches a full rebuild, except that feed rows with unparseable dates are quarantined.
    Each batch appends its changed orders, which are compacted as they accumulate.
    """
    warehouse = Warehouse.scratch(spark)
    merges.start_orders(warehouse, inputs.raw_transactions(spark, folder))
    for batch_df in _read_feed_batches(spark, folder, "transaction_feed", num_batches):
        merges.merge_orders(warehouse, batch_df)
    return warehouse.read(CLEANED_ORDERS)


def staging_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders the transaction feed inserts, updates or deletes, with old and new values.

    This is a change data capture (CDC) log for consumers that replicate the orders table: applying
    it to the old table produces the new one.
    """
    feed_df = read_extract(spark, folder, "transaction_feed")
    return history.compute_order_changes(
        inputs.raw_transactions(spark, folder), feed_df
    )


def marketing_upsert(
    spark: SparkSession, folder: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the ad platform's restatements and return one row per campaign and day.

    Appending a restatement would double-count the day. ``source`` indicates whether a row holds the
    raw totals or the latest values from the feed.
    """
    warehouse = Warehouse.scratch(spark)
    merges.start_campaign_days(warehouse, inputs.raw_marketing(spark, folder))
    for batch_df in _read_feed_batches(spark, folder, "marketing_feed", num_batches):
        merges.merge_campaign_days(warehouse, batch_df)
    return warehouse.read(merges.CAMPAIGN_DAYS)


def marketing_restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the change in daily spend and conversions between the first and last values received.

    This indicates how reliable the most recent days of the report are.
    """
    return history.compute_restatement_impact(
        read_extract(spark, folder, "marketing_feed")
    )


def gold_incremental_refresh(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Incrementally refresh the daily report from both feeds, replacing only the affected days.

    A day is affected if an order is added to it, updated in it or removed from it, or if a
    campaign's metrics for that day are restated. Days with no remaining orders are deleted.
    """
    warehouse = Warehouse.scratch(spark)
    incremental.initialize_report(
        warehouse,
        inputs.raw_transactions(spark, folder),
        inputs.raw_marketing(spark, folder),
    )
    transaction_batches = _read_feed_batches(
        spark, folder, "transaction_feed", num_batches
    )
    marketing_batches = _read_feed_batches(spark, folder, "marketing_feed", num_batches)
    for transactions_df, marketing_df in zip(
        transaction_batches, marketing_batches, strict=True
    ):
        incremental.merge_into_report(warehouse, transactions_df, marketing_df)
    return warehouse.read(ROI_DASHBOARD)


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's key, orders and revenue after the raw load and after the feed load.

    The fact table contains no email addresses. Customers keep the surrogate key assigned when they
    were first loaded, and remain in the dimension even if a refund removes their last order.
    """
    warehouse = Warehouse.scratch(spark)

    def load_and_get_totals(load_no: int) -> DataFrame:
        star_schema.load_star_schema(warehouse)
        return star_schema.customer_totals(warehouse).select(
            lit(load_no).alias("load_no"), "*"
        )

    merges.start_orders(warehouse, inputs.raw_transactions(spark, folder))
    initial_totals_df = load_and_get_totals(1)
    merges.merge_orders(warehouse, read_extract(spark, folder, "transaction_feed"))
    return initial_totals_df.union(load_and_get_totals(2))


def _read_feed_batches(
    spark: SparkSession, folder: str, feed_name: str, num_batches: int
) -> list[DataFrame]:
    return merges.split_by_arrival_time(
        read_extract(spark, folder, feed_name), num_batches
    )
