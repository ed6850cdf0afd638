"""Input DataFrames shared by most queries. Date parsing returns null for unparseable values."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics.cleaning import clean_orders, parse_marketing_dates
from tillmark.analytics.roi import daily_report
from tillmark.sources.extracts import SCHEMAS, get_extract_path, read_extract
from tillmark.sources.warehouse import RAW_MARKETING, RAW_TRANSACTIONS, Warehouse

RAW_TABLES = {RAW_TRANSACTIONS: "raw_transactions", RAW_MARKETING: "raw_marketing"}


def raw_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw transactions, including every version of each order."""
    return read_extract(spark, folder, "raw_transactions")


def raw_marketing(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw campaign rows, with dates as strings."""
    return read_extract(spark, folder, "raw_marketing")


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned orders."""
    return clean_orders(raw_transactions(spark, folder))


def marketing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the campaign rows with parsed dates."""
    return parse_marketing_dates(raw_marketing(spark, folder))


def report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily report."""
    return daily_report(orders(spark, folder), marketing(spark, folder))


def create_extract_warehouse(
    spark: SparkSession, folder: str, *raw_tables: str
) -> Warehouse:
    """Create a scratch warehouse with ``raw_tables`` backed directly by the extract's files."""
    warehouse = Warehouse.scratch(spark)
    for table_name in raw_tables:
        extract_name = RAW_TABLES[table_name]
        warehouse.table(table_name).attach(
            get_extract_path(folder, extract_name), SCHEMAS[extract_name]
        )
    return warehouse
