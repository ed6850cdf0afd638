"""Clean raw orders: deduplicate to the latest version, then validate, then standardize.

Deduplication must run before validation. An order whose latest version is a refund must be dropped
rather than fall back to the purchase that it cancels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, raise_error, when

from tillmark.functions.dates import parse_date, try_parse_date
from tillmark.functions.orders import (
    invalid_reason,
    is_valid_order,
    latest_first,
    version,
    version_fields,
)
from tillmark.operators.ranking import number_rows


def require_non_null(rows: DataFrame, *names: str) -> DataFrame:
    """Add a lazy not-null check to the named columns, failing the job when a null is read."""
    return rows.withColumns(
        {
            name: coalesce(name, raise_error(lit(f"{name} is required")))
            for name in names
        }
    )


def get_latest_versions(raw_orders: DataFrame) -> DataFrame:
    """Return the latest version of each order, whether or not it is valid.

    The aggregation is partially computed map-side, so a hot order id does not cause skew.
    """
    latest = raw_orders.groupBy("order_id").agg(F.max(version()).alias("latest"))
    return latest.select("order_id", *version_fields("latest"))


def staging_columns(strict: bool = False) -> dict[str, Column]:
    """Return expressions that lowercase the email, cast the amount to double and parse the date."""
    raw_date = col("transaction_date")
    return {
        "customer_email": lower("customer_email"),
        "amount": col("amount").cast("double"),
        "transaction_date": (
            parse_date(raw_date) if strict else try_parse_date(raw_date)
        ),
    }


def clean_orders(raw_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Return one standardized row per valid order.

    Unparseable dates become null or, if ``strict``, fail the job when they occur in a valid order.
    Materialize a strict result before filtering on its date: otherwise the optimizer may evaluate
    the date predicate before the validity rules and fail on a row that would have been dropped.
    """
    return (
        get_latest_versions(raw_orders)
        .filter(is_valid_order())
        .withColumns(staging_columns(strict))
    )


def parse_marketing_dates(raw_marketing: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the marketing ``date`` column, keeping all rows, including duplicates and credits."""
    raw_date = col("date")
    return raw_marketing.withColumn(
        "date", parse_date(raw_date) if strict else try_parse_date(raw_date)
    )


def rank_versions(raw_orders: DataFrame) -> DataFrame:
    """Rank each order's versions in ``row_num``, latest first. Cleaning selects rank 1."""
    return number_rows(raw_orders, ["order_id"], latest_first(), "row_num")


def with_rejection_reason(raw_orders: DataFrame) -> DataFrame:
    """Add a ``reason`` column stating why cleaning rejects each row, or null if it is kept."""
    reason = when(col("row_num") > 1, "superseded").otherwise(invalid_reason())
    return rank_versions(raw_orders).select(*raw_orders.columns, reason.alias("reason"))


def get_rejected_rows(raw_orders: DataFrame) -> DataFrame:
    """Return the rows rejected by cleaning, each with its ``reason``."""
    return with_rejection_reason(raw_orders).filter(col("reason").isNotNull())
