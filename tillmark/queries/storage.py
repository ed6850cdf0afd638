"""Queries that write tables to warehouse zones, look them up in the catalog and export them."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillmark.analytics.cleaning import clean_orders
from tillmark.analytics.cleaning import require_non_null as require
from tillmark.analytics.roi import daily_marketing
from tillmark.functions.dates import is_invalid_date
from tillmark.plans.refresh import rebuild_from
from tillmark.plans.retention import purge_addresses
from tillmark.queries import inputs
from tillmark.schemas import TRANSACTIONS_SCHEMA
from tillmark.scratch import materialize, new_scratch_path
from tillmark.sources.exports import CsvExport
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import (
    CLEANED_ORDERS,
    RAW_MARKETING,
    RAW_TRANSACTIONS,
    ROI_DASHBOARD,
    Warehouse,
    list_catalog_tables,
)


def zone_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the four tables of a newly initialized warehouse as they appear in the SQL catalog."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create_zones()
    raw_df = inputs.raw_transactions(spark, folder)
    rebuild_from(warehouse, raw_df, inputs.raw_marketing(spark, folder))
    return list_catalog_tables(
        spark, _register_with_unique_prefix(Warehouse(spark, warehouse.folder.path))
    )


def query_before_and_after_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the same dashboard query after each of two refreshes.

    The second refresh adds the transaction feed, excluding rows with unparseable dates. The query
    references only the table name, which each refresh repoints to the new data.
    """
    warehouse = Warehouse.scratch(spark)
    columns = "date, total_revenue, total_orders, total_spend, roas"
    dashboard_sql = f"SELECT {columns} FROM {_register_with_unique_prefix(warehouse)}{ROI_DASHBOARD}"
    raw_df = inputs.raw_transactions(spark, folder)
    feed_df = read_extract(spark, folder, "transaction_feed")
    valid_feed_df = feed_df.filter(~is_invalid_date(col("transaction_date"))).select(
        *raw_df.columns
    )

    def refresh_and_query(refresh_no: int, transactions_df: DataFrame) -> DataFrame:
        rebuild_from(warehouse, transactions_df, inputs.raw_marketing(spark, folder))
        return materialize(spark.sql(dashboard_sql)).select(
            lit(refresh_no).alias("refresh_no"), "*"
        )

    return refresh_and_query(1, raw_df).union(
        refresh_and_query(2, raw_df.union(valid_feed_df))
    )


def overwrite_load(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a table of feed rows with raw transactions (order ids required) and return it."""
    table = Warehouse.scratch(spark).table(RAW_TRANSACTIONS)
    table.replace(
        read_extract(spark, folder, "transaction_feed").select(
            *TRANSACTIONS_SCHEMA.names
        )
    )
    table.replace(require(inputs.raw_transactions(spark, folder), "order_id"))
    return table.read()


def replace_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return a gold table with the rows and schema of the daily marketing query."""
    table = Warehouse.scratch(spark).table("gold.daily_marketing")
    table.replace(daily_marketing(inputs.marketing(spark, folder)))
    return table.read()


def scan_zone_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw marketing table from the Spark catalog by its zone-qualified name."""
    prefix = _register_with_unique_prefix(
        inputs.create_extract_warehouse(spark, folder, RAW_MARKETING)
    )
    return spark.table(prefix + RAW_MARKETING)


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw transactions to CSV and read them back.

    The round trip is lossless, except that empty strings are read back as null.
    """
    export = CsvExport(spark, new_scratch_path(spark, "export"))
    export.replace(inputs.raw_transactions(spark, folder))
    return export.read(TRANSACTIONS_SCHEMA)


def email_retention_purge(
    spark: SparkSession, folder: str, active_since: date = date(2025, 1, 1)
) -> DataFrame:
    """Purge email addresses with no rows since ``active_since`` and return the stored raw table.

    The staging table is also purged, and the unpurged versions of both tables are deleted. Cleaning
    still produces the same orders, amounts and dates.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.table(RAW_TRANSACTIONS).replace(inputs.raw_transactions(spark, folder))
    warehouse.table(CLEANED_ORDERS).replace(
        clean_orders(warehouse.read(RAW_TRANSACTIONS))
    )
    purge_addresses(warehouse, active_since)
    return warehouse.read(RAW_TRANSACTIONS)


def _register_with_unique_prefix(warehouse: Warehouse) -> str:
    """Register a scratch warehouse under a unique prefix and return the prefix."""
    prefix = f"run_{uuid.uuid4().hex}_"
    warehouse.register(prefix)
    return prefix
