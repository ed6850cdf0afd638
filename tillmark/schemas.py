"""Explicit schemas for all warehouse inputs. Schema inference is never used."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# One row per delivered order version. Dates remain strings until they are parsed during cleaning.
TRANSACTIONS_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("customer_email", StringType()),
        StructField("amount", DoubleType()),
        StructField("transaction_date", StringType()),
    ]
)

# Nominally one row per campaign and day, but the ad platform does not enforce this grain.
MARKETING_SCHEMA = StructType(
    [
        StructField("campaign_id", StringType()),
        StructField("ad_spend", DoubleType()),
        StructField("clicks", LongType()),
        StructField("conversions", LongType()),
        StructField("date", StringType()),
    ]
)
MEASURE_COLUMNS = ("ad_spend", "clicks", "conversions")

# Metadata added to each row of a continuous feed. The timestamp is UTC, stored without a time zone,
# so the session time zone cannot shift a row to a different day or hour.
_FEED_METADATA_FIELDS = [
    StructField("row_id", LongType()),
    StructField("received_at", TimestampNTZType()),
]
TRANSACTION_FEED_SCHEMA = StructType(_FEED_METADATA_FIELDS + TRANSACTIONS_SCHEMA.fields)
MARKETING_FEED_SCHEMA = StructType(_FEED_METADATA_FIELDS + MARKETING_SCHEMA.fields)

# Delivered CSV files, one row per line. Line 1 of a file is its header.
FILE_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Order line items as first delivered. Rows with the same order_id and line_no are exact duplicates.
ORDER_LINES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("line_no", LongType()),
        StructField("product_category", StringType()),
        StructField("amount", DoubleType()),
    ]
)

# Daily what-if scenarios for the ROAS model to score.
SPEND_PLANS_SCHEMA = StructType(
    [
        StructField("plan_id", LongType()),
        StructField("plan_date", DateType()),
        StructField("total_spend", DoubleType()),
        StructField("total_clicks", LongType()),
        StructField("total_conversions", LongType()),
    ]
)


@dataclass(frozen=True)
class CsvSource:
    """A CSV source definition, including its positional schema and target raw table."""

    feed: str
    schema: StructType
    id_column: str
    table: str


TRANSACTIONS_SOURCE = CsvSource(
    "transactions", TRANSACTIONS_SCHEMA, "order_id", "raw.transactions"
)
MARKETING_SOURCE = CsvSource(
    "marketing", MARKETING_SCHEMA, "campaign_id", "raw.marketing_performance"
)
