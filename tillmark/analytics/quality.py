"""Data quality checks and the impact of data issues on the daily report."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring_index,
    trim,
    upper,
    when,
)

from tillmark.analytics.cleaning import get_latest_versions, with_rejection_reason
from tillmark.analytics.roi import daily_sales
from tillmark.functions.dates import month_start, try_parse_date
from tillmark.functions.numbers import nan_to_null, safe_divide, sum_or_zero
from tillmark.functions.orders import (
    has_valid_amount,
    has_valid_email,
    is_valid_order,
    version,
    version_fields,
)
from tillmark.operators.skew import aggregate_in_one_shuffle, with_group_aggregates
from tillmark.schemas import MEASURE_COLUMNS, TRANSACTIONS_SCHEMA, CsvSource
from tillmark.scratch import materialize
from tillmark.sources.landing import REJECT_REASON_COLUMN, is_record, parse_records

_PADDED_DATE_LENGTH = 10


def audit_files(lines: DataFrame, source: CsvSource) -> DataFrame:
    """Count total and invalid records per file, and flag the files a strict load would accept."""
    is_invalid = is_record() & isnotnull(REJECT_REASON_COLUMN)
    file_stats = (
        parse_records(lines, source)
        .groupBy(lit(source.feed).alias("feed"), "file_name")
        .agg(
            count_if(is_record()).alias("records"),
            count_if(is_invalid).alias("faulty_records"),
            F.min(when(is_invalid, col("line_no"))).alias("first_faulty_line"),
        )
    )
    return file_stats.withColumn("loadable", col("faulty_records") == 0)


def reconcile_revenue(raw: DataFrame, marketing: DataFrame) -> DataFrame:
    """Aggregate raw row counts and amounts by month and outcome (``fate``).

    Only rows with the outcome ``reported`` are included in the daily report.
    """
    daily_totals = (
        with_rejection_reason(raw)
        .groupBy(try_parse_date(col("transaction_date")).alias("date"), "reason")
        .agg(count("*").alias("row_count"), sum_or_zero(col("amount")).alias("amount"))
    )
    marketing_dates = marketing.select("date", lit(True).alias("marketed")).distinct()
    outcome = (
        when(isnotnull("reason"), col("reason"))
        .when(isnull("date"), "undated")
        .when(isnull("marketed"), "no_marketing")
        .otherwise("reported")
    )
    return (
        daily_totals.join(marketing_dates, "date", "left")
        .groupBy(month_start(col("date")).alias("month"), outcome.alias("fate"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.round(F.sum("amount"), 2).alias("amount"),
        )
    )


def find_version_conflicts(raw: DataFrame) -> DataFrame:
    """Find orders with conflicting versions on their latest date.

    The revenue of these orders depends on the deduplication tie-breaker.
    """

    def summarize_latest_date(versions: DataFrame) -> DataFrame:
        grouped = versions.distinct().groupBy("order_id", "transaction_date")
        per_date = grouped.agg(
            count("*").alias("rivals"),
            count_if(is_valid_order()).alias("valid_rivals"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        sort_key = struct(*per_date.columns[1:])
        return per_date.groupBy("order_id").agg(F.max(sort_key).alias("latest"))

    versions = raw.select(*TRANSACTIONS_SCHEMA.names).withColumn(
        "amount", nan_to_null(col("amount"))
    )
    orders = aggregate_in_one_shuffle(versions, ["order_id"], summarize_latest_date)
    return orders.select("order_id", "latest.*").filter(col("rivals") > 1)


def find_misranked_versions(raw: DataFrame) -> DataFrame:
    """Find orders where cleaning selects a version that is not chronologically the latest.

    Cleaning compares dates as strings, so ``2025-3-7`` sorts after ``2025-10-01``.
    """
    parsed_date = try_parse_date(col("transaction_date"))
    chronological_key = struct(parsed_date.alias("day"), version().alias("row"))
    orders = raw.groupBy("order_id").agg(
        F.max(version()).alias("picked"), F.max(chronological_key).alias("latest")
    )
    picked_date = try_parse_date(col("picked.transaction_date"))
    return orders.filter(~picked_date.eqNullSafe(col("latest.day"))).select(
        "order_id",
        col("picked.transaction_date").alias("picked_date_text"),
        col("picked.amount").alias("picked_amount"),
        col("latest.row.transaction_date").alias("latest_date_text"),
        col("latest.row.amount").alias("latest_amount"),
    )


def compute_invalid_email_losses(raw: DataFrame) -> DataFrame:
    """Total the paid orders and revenue dropped solely for an invalid email, by month and error.

    ``repairable_orders`` counts the orders that have a valid email on an earlier version.
    """
    orders = raw.groupBy("order_id").agg(
        F.max(version()).alias("latest"), bool_or(has_valid_email()).alias("repairable")
    )
    email = col("customer_email")
    error_type = (
        when(email.isNull() | (email == ""), "missing")
        .when(
            email.contains("\N{FULLWIDTH COMMERCIAL AT}") | email.contains(" at "),
            "misspelt_at",
        )
        .otherwise("no_at")
    )
    month = month_start(try_parse_date(col("transaction_date")))
    return (
        orders.select("repairable", *version_fields("latest"))
        .filter(has_valid_amount() & ~has_valid_email())
        .groupBy(month.alias("month"), error_type.alias("fault"))
        .agg(
            count("*").alias("lost_orders"),
            F.sum("amount").alias("lost_revenue"),
            count_if("repairable").alias("repairable_orders"),
        )
    )


def audit_date_strings(raw: DataFrame, raw_marketing: DataFrame) -> DataFrame:
    """Count rows with missing, unparseable or unpadded dates, and how many a rebuild would use.

    Missing dates drop revenue from the report, unparseable dates fail the rebuild, and unpadded
    dates cause an order's versions to sort incorrectly.
    """

    def tag_dates(
        df: DataFrame, source: str, column: str, found: int, used: int
    ) -> DataFrame:
        return df.select(
            lit(source).alias("source"),
            col(column).alias("date_text"),
            lit(found).alias("row_count"),
            lit(used).alias("used_rows"),
        )

    valid_orders = get_latest_versions(raw).filter(is_valid_order())
    date_strings = (
        tag_dates(raw, "transactions", "transaction_date", found=1, used=0)
        .union(
            tag_dates(valid_orders, "transactions", "transaction_date", found=0, used=1)
        )
        .union(tag_dates(raw_marketing, "marketing", "date", found=1, used=1))
    )
    date_text = col("date_text")
    error_type = (
        when(date_text.isNull(), "missing")
        .when(try_parse_date(date_text).isNull(), "unreadable")
        .when(length(date_text) < _PADDED_DATE_LENGTH, "unpadded")
    )
    return (
        date_strings.withColumn("problem", error_type)
        .filter(isnotnull("problem"))
        .groupBy("source", "date_text", "problem")
        .agg(
            F.sum("row_count").alias("row_count"), F.sum("used_rows").alias("used_rows")
        )
    )


def audit_campaigns(marketing: DataFrame) -> DataFrame:
    """Count duplicates, conflicting days, and incomplete or invalid rows per campaign."""
    measures = [col(name) for name in MEASURE_COLUMNS]
    checks = {
        "undated_rows": isnull("date"),
        "incomplete_rows": reduce(
            or_, (value.isNull() | isnan(value) for value in measures)
        ),
        "negative_rows": reduce(or_, (value < 0 for value in measures)),
        "impossible_rows": col("conversions") > col("clicks"),
    }
    copies = col("copies")
    daily_counts = (
        _deduplicate_campaign_rows(marketing)
        .groupBy("campaign_id", "date")
        .agg(
            F.sum(copies).alias("row_count"),
            count("*").alias("kinds"),
            *(
                F.sum(when(check, copies).otherwise(0)).alias(n)
                for n, check in checks.items()
            ),
        )
    )
    return daily_counts.groupBy("campaign_id").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") - col("kinds")).alias("extra_copies"),
        count_if(isnotnull("date") & (col("kinds") > 1)).alias("conflicting_days"),
        *(F.sum(name).alias(name) for name in checks),
    )


def find_campaign_id_variants(marketing: DataFrame) -> DataFrame:
    """Find campaign IDs that differ only in case, surrounding spaces or a suffix after ``|``."""
    canonical_id = upper(trim(substring_index("campaign_id", "|", 1)))
    variants = marketing.groupBy("campaign_id").agg(
        count("*").alias("row_count"), F.sum("ad_spend").alias("total_spend")
    )
    campaigns = with_group_aggregates(
        materialize(variants.select(canonical_id.alias("canonical_id"), "*")),
        ["canonical_id"],
        {"spellings": count("*"), "campaign_rows": F.sum("row_count")},
    )
    return campaigns.filter(col("spellings") > 1)


def compute_duplicate_impact(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Compare each report day's spend and ROAS before and after deduplicating campaign rows."""
    spend = (
        _deduplicate_campaign_rows(marketing)
        .groupBy("date")
        .agg(
            F.sum(col("copies") - 1).alias("extra_copies"),
            F.sum(col("ad_spend") * col("copies")).alias("reported_spend"),
            F.sum("ad_spend").alias("distinct_spend"),
        )
    )
    revenue = col("total_revenue")
    return spend.join(daily_sales(orders), "date").select(
        *spend.columns,
        safe_divide(revenue, col("reported_spend")).alias("reported_roas"),
        safe_divide(revenue, col("distinct_spend")).alias("distinct_roas"),
    )


def _deduplicate_campaign_rows(marketing: DataFrame) -> DataFrame:
    return marketing.groupBy("campaign_id", "date", *MEASURE_COLUMNS).agg(
        count("*").alias("copies")
    )
