"""Generate mock transactions and campaign results that match the raw table schemas."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, date_sub, floor, lit

from tillmark.functions.draws import RowRandomGenerator
from tillmark.mockdata.faults import (
    append_duplicates,
    inject_amount_faults,
    inject_email_faults,
)

# Values are sampled uniformly from these ranges.
_ORDER_AMOUNT_RANGE = (10, 500)
_CAMPAIGN_NUMBER_RANGE = (100, 999)
_DAILY_SPEND_RANGE = (100, 1000)
_CLICKS_PER_SPEND_RANGE = (0.5, 2.5)
_CONVERSION_RATE_RANGE = (0.01, 0.1)

# Reserved example domains, so generated addresses can never reach a real recipient.
_MAIL_DOMAINS = ("example.com", "example.net", "example.org")
_ROWS_PER_TASK = 2_000_000


def mock_transactions(
    spark: SparkSession, n_orders: int, end_date: date, seed: int, days: int = 31
) -> DataFrame:
    """Generate ``n_orders`` orders over the ``days`` ending ``end_date``, with all fault types."""
    rng = RowRandomGenerator(seed, ["id"])
    buyer_id = rng.integer("buyer", 1, max(n_orders, 1))
    email = concat(
        lit("buyer"), buyer_id, lit("@"), rng.choice("domain", _MAIL_DOMAINS)
    )
    # Every field is derived from the id, so duplicating an id duplicates its row, faults included.
    base_df = append_duplicates(_ids(spark, n_orders), seed, distinct=True).select(
        rng.uuid("order").alias("order_id"),
        email.alias("customer_email"),
        rng.money("amount", *_ORDER_AMOUNT_RANGE).alias("amount"),
        _date_text(end_date, rng.integer("age", 0, days - 1)).alias("transaction_date"),
    )
    faulty_df = base_df.transform(inject_email_faults, seed).transform(
        inject_amount_faults, seed
    )
    replacements = {"customer_email": col("new_email"), "amount": col("new_amount")}
    return faulty_df.withColumns(replacements).select(*base_df.columns)


def mock_marketing(
    spark: SparkSession, rows_per_day: int, end_date: date, seed: int, days: int = 30
) -> DataFrame:
    """Generate daily campaign rows, deriving clicks from spend and conversions from clicks."""
    rng = RowRandomGenerator(seed, ["id"])
    spend = rng.money("spend", *_DAILY_SPEND_RANGE)
    clicks = floor(spend * rng.uniform("clicks", *_CLICKS_PER_SPEND_RANGE))
    conversions = floor(clicks * rng.uniform("conversions", *_CONVERSION_RATE_RANGE))
    campaign_id = concat(lit("CAMP-"), rng.integer("campaign", *_CAMPAIGN_NUMBER_RANGE))
    return _ids(spark, rows_per_day * days).select(
        campaign_id.alias("campaign_id"),
        spend.alias("ad_spend"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        _date_text(end_date, col("id") % days).alias("date"),
    )


def _ids(spark: SparkSession, count: int) -> DataFrame:
    n_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(count, numPartitions=n_partitions)


def _date_text(end_date: date, days_ago: Column) -> Column:
    return date_sub(lit(end_date), days_ago.cast("int")).cast("string")
