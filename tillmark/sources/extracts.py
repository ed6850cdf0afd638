"""Readers for extracts: directories that store the input tables as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas

SCHEMAS = {
    "raw_transactions": schemas.TRANSACTIONS_SCHEMA,
    "raw_marketing": schemas.MARKETING_SCHEMA,
    "transaction_feed": schemas.TRANSACTION_FEED_SCHEMA,
    "marketing_feed": schemas.MARKETING_FEED_SCHEMA,
    "landing_transactions": schemas.FILE_LINES_SCHEMA,
    "landing_marketing": schemas.FILE_LINES_SCHEMA,
    "unchecked_transactions": schemas.FILE_LINES_SCHEMA,
    "unchecked_marketing": schemas.FILE_LINES_SCHEMA,
    "order_lines": schemas.ORDER_LINES_SCHEMA,
    "spend_plans": schemas.SPEND_PLANS_SCHEMA,
}


def get_extract_path(folder: str, table_name: str) -> str:
    """Return the path of a table in an extract."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_extract(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from an extract using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_extract_path(folder, table_name)
    )
