"""Incrementally propagate changes from staging merges to the gold tables.

Each gold table records the staging versions it was built from and recomputes the days that have
changed since. If a job fails between the staging and gold writes, the next batch catches up.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct

from tillmark.analytics.roi import (
    cpa,
    daily_marketing,
    daily_sales,
    marketing_totals,
    roas,
)
from tillmark.functions.dates import is_in_dates, month_start
from tillmark.plans import merges
from tillmark.plans.merges import CAMPAIGN_DAYS
from tillmark.scratch import materialize
from tillmark.session import run_concurrently
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import CLEANED_ORDERS, ROI_DASHBOARD, Warehouse

CAMPAIGN_MONTHS = "gold.campaign_months"

# The report stores sales and spend for every day internally; its view shows only days with both.
_SALES, _SPEND = "_sales", "_spend"
_COMPLETE_DAYS_SQL = (
    f"SELECT * FROM {{rows}} WHERE {_SALES} IS NOT NULL AND {_SPEND} IS NOT NULL"
)


class _SourceSnapshot:
    """A staging table pinned to its current version, plus the days that are stale in the target."""

    def __init__(self, table: Table, target: Table):
        self.table, self.version = table, table.current()
        processed_version = target.tags().get("sources", {}).get(table.name)
        # None if the target needs a full rebuild.
        self.days = (
            merges.days_touched(table, processed_version, self.version)
            if processed_version
            else None
        )

    def read(self) -> DataFrame:
        return self.table.read(self.version)


def initialize_report(
    warehouse: Warehouse, raw_transactions: DataFrame, raw_marketing: DataFrame
) -> None:
    """Build both staging tables and the daily report, ready for :func:`merge_into_report`."""
    run_concurrently(
        warehouse.spark,
        partial(merges.start_orders, warehouse, raw_transactions),
        partial(merges.start_campaign_days, warehouse, raw_marketing),
    )
    refresh_report_days(warehouse)


def merge_into_report(
    warehouse: Warehouse, transactions: DataFrame, marketing: DataFrame
) -> None:
    """Merge one batch of each feed into staging and propagate the changes to the daily report."""
    run_concurrently(
        warehouse.spark,
        partial(merges.merge_orders, warehouse, transactions),
        partial(merges.merge_campaign_days, warehouse, marketing),
    )
    refresh_report_days(warehouse)


def refresh_report_days(warehouse: Warehouse, sales_by_day: str | None = None) -> None:
    """Recompute the report days affected by merges, including the previous dates of moved orders.

    Sales are aggregated from the cleaned orders unless ``sales_by_day`` names a daily sales table.
    """
    report = warehouse.table(ROI_DASHBOARD)
    orders = _SourceSnapshot(warehouse.table(sales_by_day or CLEANED_ORDERS), report)
    campaign_days = _SourceSnapshot(warehouse.table(CAMPAIGN_DAYS), report)
    if orders.days == campaign_days.days == []:
        return
    sales_df = orders.read() if sales_by_day else daily_sales(orders.read())
    join_sides = [
        _refresh_report_side(
            report,
            _SALES,
            sales_df.select("date", "total_revenue", "total_orders"),
            orders,
        ),
        _refresh_report_side(
            report, _SPEND, daily_marketing(campaign_days.read()), campaign_days
        ),
    ]
    joined_df = join_sides[0].join(join_sides[1], "date", "full")
    totals_df = joined_df.select("date", f"{_SALES}.*", f"{_SPEND}.*", _SALES, _SPEND)
    report_df = totals_df.select("*", roas(), cpa())
    report.replace(
        report_df,
        view=_COMPLETE_DAYS_SQL,
        tags=_source_version_tags(orders, campaign_days),
    )


def refresh_campaign_months(warehouse: Warehouse) -> None:
    """Recompute month-to-date totals for the months affected by merges."""
    target = warehouse.table(CAMPAIGN_MONTHS)
    source = _SourceSnapshot(warehouse.table(CAMPAIGN_DAYS), target)
    if source.days == []:
        return
    days_df = source.read().withColumn("month", month_start(col("date")))
    keys = ["campaign_id", "month"]
    aggregates = [count("*").alias("days"), *marketing_totals()]
    if source.days is None:
        target.replace(
            days_df.groupBy(*keys).agg(*aggregates),
            by_month="month",
            tags=_source_version_tags(source),
        )
        return
    changed_months = sorted({day.replace(day=1) for day in source.days})
    # The date predicate lets the scan prune months before the earliest restatement.
    changed_df = days_df.filter(
        (col("date") >= changed_months[0]) & is_in_dates("month", changed_months)
    )
    updates_df = materialize(changed_df.groupBy(*keys).agg(*aggregates))
    target.merge(
        updates_df, keys, days=changed_months, tags=_source_version_tags(source)
    )


def _refresh_report_side(
    report: Table, struct_col: str, totals: DataFrame, source: _SourceSnapshot
) -> DataFrame:
    """Return sales or spend by date: ``totals`` for changed days and stored values for the rest."""
    recomputed_df = totals.select(
        "date", struct(*totals.columns[1:]).alias(struct_col)
    ).dropna()
    if source.days is None:
        return recomputed_df
    is_changed = is_in_dates("date", source.days)
    return recomputed_df.filter(is_changed).union(
        report.read_stored().select("date", struct_col).filter(~is_changed)
    )


def _source_version_tags(*sources: _SourceSnapshot) -> dict:
    """Return tags recording the source versions a gold table was built from."""
    return {"sources": {source.table.name: source.version.number for source in sources}}
