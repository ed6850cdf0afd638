"""Point-in-time history and change tracking for orders, revenue and campaign metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from tillmark.analytics.cleaning import parse_marketing_dates, staging_columns
from tillmark.functions.dates import is_invalid_date, month_start, try_parse_date
from tillmark.functions.numbers import nan_to_null, sum_or_zero
from tillmark.functions.orders import is_valid_order, version, version_fields
from tillmark.schemas import MEASURE_COLUMNS, TRANSACTIONS_SCHEMA


def order_history(raw_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order from its end-of-day versions.

    ``raw_orders`` is the initial snapshot, so its versions have a null ``valid_from``. Duplicate
    and stale versions do not start a new validity period.
    """
    snapshot = raw_orders.withColumn("known_from", lit(None).cast("date"))
    return _build_validity_periods(snapshot.unionByName(_with_ingestion_date(feed)))


def compute_point_in_time_revenue(
    feed: DataFrame, delays: Sequence[int] = (1, 7)
) -> DataFrame:
    """Return each date's revenue as of ``delays`` days later, along with its final revenue."""
    date = try_parse_date(col("transaction_date")).alias("date")
    accepted = feed.filter(~is_invalid_date(col("transaction_date")))
    periods = (
        _build_validity_periods(_with_ingestion_date(accepted))
        .filter("is_valid")
        .withColumn("date", date)
    )

    def sum_revenue_if(condition: Column) -> Column:
        return F.sum(when(condition, col("amount")))

    def is_current_after(delay: int) -> Column:
        as_of = date_add("date", delay)
        return (col("valid_from") <= as_of) & (
            isnull("valid_to") | (as_of < col("valid_to"))
        )

    revenue = periods.groupBy("date").agg(
        *(
            sum_revenue_if(is_current_after(delay)).alias(f"revenue_day{delay}")
            for delay in delays
        ),
        sum_revenue_if(isnull("valid_to")).alias("revenue_final"),
    )
    dates = accepted.select(date).dropna().distinct()
    zero_filled_cols = {name: coalesce(name, lit(0.0)) for name in revenue.columns[1:]}
    return dates.join(revenue, "date", "left").withColumns(zero_filled_cols)


def compute_order_changes(raw_orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that ``feed`` makes to the cleaned ``raw_orders``."""
    accepted = feed.filter(~is_invalid_date(col("transaction_date")))
    versions = raw_orders.select("order_id", version().alias("old")).unionByName(
        accepted.select("order_id", version().alias("offered")),
        allowMissingColumns=True,
    )
    candidates = (
        versions.groupBy("order_id")
        .agg(F.max("old").alias("old"), F.max("offered").alias("offered"))
        .filter(isnull("old") | (col("offered") > col("old")))
    )
    cleaned = candidates.transform(_with_cleaned_version, "old", "old").transform(
        _with_cleaned_version, "offered", "new"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    fields = {"email": "customer_email", "amount": "amount", "date": "transaction_date"}
    return cleaned.filter(~old.eqNullSafe(new)).select(
        "order_id",
        change_type.alias("change_type"),
        *(
            col(f"{side}.{column}").alias(f"{side}_{name}")
            for name, column in fields.items()
            for side in ("old", "new")
        ),
    )


def compute_revision_rates(raw_orders: DataFrame) -> DataFrame:
    """Summarize cancellations, repricing and revenue by the month each order was first placed.

    An order is placed by its earliest valid version, and cancelled if its latest one is invalid.
    """
    orders = (
        raw_orders.groupBy("order_id")
        .agg(
            F.min(when(is_valid_order(), version())).alias("first"),
            F.max(version()).alias("latest"),
        )
        .filter(isnotnull("first"))
        .select("first", *version_fields("latest"))
    )
    initial_amount = col("first.amount")
    final_amount = when(is_valid_order(), col("amount"))
    month = month_start(try_parse_date(col("first.transaction_date")))
    return orders.groupBy(month.alias("month")).agg(
        count("*").alias("placed_orders"),
        count_if(final_amount.isNull()).alias("cancelled_orders"),
        count_if(final_amount != initial_amount).alias("repriced_orders"),
        F.sum(initial_amount).alias("placed_revenue"),
        sum_or_zero(final_amount).alias("final_revenue"),
    )


def compute_restatement_impact(marketing_feed: DataFrame) -> DataFrame:
    """Compare each date's initially reported spend and conversions with the latest restatement."""
    revision = F.struct(
        "received_at", "row_id", F.struct(*MEASURE_COLUMNS).alias("figures")
    )
    campaign_days = (
        parse_marketing_dates(marketing_feed)
        .filter(isnotnull("date"))
        .groupBy("campaign_id", "date")
        .agg(
            F.min(revision).figures.alias("first"),
            F.max(revision).figures.alias("last"),
        )
    )
    return campaign_days.groupBy("date").agg(
        count("*").alias("campaigns"),
        count_if(col("first") != col("last")).alias("restated_campaigns"),
        F.sum("first.ad_spend").alias("first_spend"),
        F.sum("last.ad_spend").alias("last_spend"),
        F.sum("first.conversions").alias("first_conversions"),
        F.sum("last.conversions").alias("last_conversions"),
    )


def _with_ingestion_date(feed: DataFrame) -> DataFrame:
    return feed.select(
        *TRANSACTIONS_SCHEMA.names, col("received_at").cast("date").alias("known_from")
    )


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build validity periods, deduplicating by order and day so resends cannot skew the windows."""
    daily_latest = (
        versions.withColumn("amount", nan_to_null(col("amount")))
        .groupBy("order_id", "known_from")
        .agg(F.max(version()).alias("best"))
    )
    order_window = Window.partitionBy("order_id").orderBy(asc_nulls_first("known_from"))
    previous_latest = F.max("best").over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    period_starts = daily_latest.withColumn("before", previous_latest).filter(
        isnull("before") | (col("best") > col("before"))
    )
    return period_starts.select(
        "order_id",
        row_number().over(order_window).alias("version_no"),
        *version_fields("best"),
        col("known_from").alias("valid_from"),
        lead("known_from").over(order_window).alias("valid_to"),
    ).withColumn("is_valid", is_valid_order())


def _with_cleaned_version(rows: DataFrame, struct: str, name: str) -> DataFrame:
    """Add column ``name`` with the standardized version from ``struct``, or null if invalid."""
    staging_cols = staging_columns()
    cleaned_order = F.struct(
        *(expr.alias(column) for column, expr in staging_cols.items())
    )
    flattened = rows.select("*", *version_fields(struct))
    return flattened.withColumn(name, when(is_valid_order(), cleaned_order)).drop(
        *staging_cols
    )
