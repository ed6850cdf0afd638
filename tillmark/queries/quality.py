"""Data quality checks on files, rows and dates, and the impact of bad data on the report."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import drift, profiling, quality
from tillmark.plans.loads import QUARANTINE, load_with_quarantine
from tillmark.queries import inputs
from tillmark.schemas import (
    MARKETING_SOURCE,
    MEASURE_COLUMNS,
    TRANSACTIONS_SOURCE,
    CsvSource,
)
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import Warehouse


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each landing file's invalid records and whether a strict load would reject it.

    Run this on a rejected delivery to find which files need to be resent and the first invalid line
    in each.
    """
    transactions_audit_df, marketing_audit_df = (
        quality.audit_files(lines_df, source)
        for source, lines_df in _read_unchecked_deliveries(spark, folder).items()
    )
    return transactions_audit_df.unionByName(marketing_audit_df)


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records quarantined by a permissive load, each with its rejection reason.

    Valid records are loaded into the two raw tables, so one bad line does not block the daily load.
    The reason is ``bad_shape``, ``missing_id`` or ``bad_number``.
    """
    warehouse = Warehouse.scratch(spark)
    load_with_quarantine(warehouse, _read_unchecked_deliveries(spark, folder))
    return warehouse.read(QUARANTINE)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw row counts and amounts with the report, by month.

    Each row is assigned exactly one outcome, so the counts sum to the raw row count and the
    ``reported`` amounts sum to the report's revenue.
    """
    raw_df = inputs.raw_transactions(spark, folder)
    marketing_df = inputs.marketing(spark, folder)
    return quality.reconcile_revenue(raw_df, marketing_df)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values, range, length and skew for every column of the raw tables.

    All statistics are exact. Compare them across deliveries to detect upstream changes.
    """
    names = inputs.RAW_TABLES.values()
    return profiling.profile_columns(
        {name: read_extract(spark, folder, name) for name in names}
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters among the order ids, emails and dates in the raw transactions.

    These can indicate shared accounts, retry loops and data skew. Values in at least 0.5% of rows
    are always returned, and values in under 0.25% never are.
    """
    raw_df = inputs.raw_transactions(spark, folder)
    return profiling.find_heavy_hitters(
        raw_df, ["order_id", "customer_email", "transaction_date"]
    )


def order_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders with conflicting versions on their latest date, where a tie-break sets revenue.

    Exact duplicates are not conflicts. The minimum and maximum amounts show how much revenue
    depends on the tie-break.
    """
    return quality.find_version_conflicts(inputs.raw_transactions(spark, folder))


def date_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find date strings that would fail, drop rows or sort incorrectly in a rebuild with the feeds.

    ``used_rows`` counts only the rows the rebuild would keep. Any unparseable date with nonzero
    ``used_rows`` must be fixed before the daily job runs.
    """

    def union_with_feed(raw_df: DataFrame, feed_name: str) -> DataFrame:
        return raw_df.unionByName(
            read_extract(spark, folder, feed_name).select(*raw_df.columns)
        )

    return quality.audit_date_strings(
        union_with_feed(inputs.raw_transactions(spark, folder), "transaction_feed"),
        union_with_feed(inputs.raw_marketing(spark, folder), "marketing_feed"),
    )


def marketing_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues per campaign. The affected rows reach the report uncleaned.

    Counts duplicates, days with conflicting rows, and rows with missing dates, missing or negative
    values, or more conversions than clicks. A row can count toward multiple checks.
    """
    return quality.audit_campaigns(inputs.marketing(spark, folder))


def marketing_repeat_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much duplicate campaign rows overstate daily spend and understate ROAS.

    The report counts every delivered row. The ``distinct`` columns show the same metrics after
    removing exact duplicates.
    """
    return quality.compute_duplicate_impact(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of feed arrival delays in days, to size the refresh lookback window.

    Choose the delay at which ``cumulative_share`` is high enough. Rows without a parseable date are
    grouped under a null delay.
    """
    return profiling.compute_arrival_delays(
        read_extract(spark, folder, "transaction_feed"),
        read_extract(spark, folder, "marketing_feed"),
    )


def misranked_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders where comparing dates as strings selects a version that is not the latest.

    This is caused by unpadded or unparseable dates. Each row shows both the version the report uses
    and the version it should use.
    """
    return quality.find_misranked_versions(inputs.raw_transactions(spark, folder))


def email_fault_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize paid orders and revenue dropped for invalid emails, by month and error type.

    These are real sales, so dropping them understates the reported ROAS. ``repairable_orders``
    counts orders that had a valid email in an earlier version.
    """
    return quality.compute_invalid_email_losses(inputs.raw_transactions(spark, folder))


def campaign_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find campaign id spelling variants that split a single campaign's metrics.

    All other queries match ids exactly, so they treat each variant as a separate campaign.
    """
    return quality.find_campaign_id_variants(inputs.raw_marketing(spark, folder))


def delivery_volume_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with unusually low row counts for their weekday, which suggest a missing delivery.

    Every calendar day is included. A day is flagged if its row count is below half the median for
    the same weekday over the previous four weeks.
    """
    transactions_df = inputs.raw_transactions(spark, folder)
    marketing_df = inputs.raw_marketing(spark, folder)
    return profiling.detect_volume_drops(transactions_df, marketing_df)


def feed_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift in the feeds' order amounts and campaign metrics against the raw tables.

    The distance is the largest gap between the cumulative distributions (Kolmogorov-Smirnov), from
    0 to 1. A rising distance means the model's inputs are diverging from its training data.
    """
    feed_dfs = (
        read_extract(spark, folder, name)
        for name in ("transaction_feed", "marketing_feed")
    )
    baseline_dfs = inputs.raw_transactions(spark, folder), inputs.raw_marketing(
        spark, folder
    )
    order_counts_df, campaign_counts_df = map(
        drift.value_counts, baseline_dfs, feed_dfs, (["amount"], MEASURE_COLUMNS)
    )
    return drift.compute_weekly_drift(order_counts_df.union(campaign_counts_df))


def _read_unchecked_deliveries(
    spark: SparkSession, folder: str
) -> dict[CsvSource, DataFrame]:
    return {
        TRANSACTIONS_SOURCE: read_extract(spark, folder, "unchecked_transactions"),
        MARKETING_SOURCE: read_extract(spark, folder, "unchecked_marketing"),
    }
