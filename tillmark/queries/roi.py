"""The daily return on ad spend (ROAS) report, with its rollups and trends."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import roi, trends
from tillmark.analytics.cleaning import parse_marketing_dates
from tillmark.plans.refresh import ReportBuilder, rebuild_gold, rebuild_staging
from tillmark.queries import inputs
from tillmark.sources.warehouse import ROI_DASHBOARD


def marketing_roi(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue, orders, spend, ROAS and cost per acquisition, newest day first.

    This is the dashboard's gold table, built from a persisted staging table. Only days with both
    orders and campaign rows are included. The query fails on an unparseable date in a retained
    order or in any campaign row.
    """
    return roi.sort_newest_first(
        _build_and_read_report(spark, folder, roi.daily_report)
    )


def marketing_roi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary version of the gold table, unsorted and without cost per acquisition."""
    return _build_and_read_report(spark, folder, roi.daily_roas)


def daily_marketing(spark: SparkSession, folder: str) -> DataFrame:
    """Sum daily spend, clicks and conversions across campaigns, failing on unparseable dates.

    Unlike the report, this includes days without sales and one row for spend with a null date, so
    it accounts for all spend.
    """
    return roi.daily_marketing(
        parse_marketing_dates(inputs.raw_marketing(spark, folder), strict=True)
    )


def roi_full_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report on a full date spine, including the days and amounts its inner join drops.

    ``coverage`` indicates which sides of the join have data for a day. A missing side is filled
    with zero, but spend stays null if campaign rows exist and all of them have null spend.
    """
    return trends.build_date_spine(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def roi_period_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the report by week, month, quarter and year, with a grand total.

    Weeks start on Monday. Ratios are computed after aggregation, so low-volume days are not
    weighted equally with high-volume days.
    """
    return trends.roll_up_by_period(inputs.report(spark, folder))


def roi_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in monthly revenue and ROAS.

    Growth is expressed as a ratio, so 1 means no change. It is null if the comparison month is
    missing from the report.
    """
    return trends.compute_monthly_growth(inputs.report(spark, folder))


def rolling_roas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROAS and cost per acquisition over the trailing 7 and 28 calendar days.

    The rolling windows smooth out day-of-week effects to show the trend. ``days_7`` and ``days_28``
    count the report days in each window.
    """
    return trends.compute_rolling_ratios(inputs.report(spark, folder))


def roas_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days whose ROAS is an outlier relative to the preceding four weeks.

    ``baseline`` is the median of that window and ``spread`` is its median absolute deviation (MAD).
    Days more than five MADs from the baseline are flagged, which catches both promotions and
    tracking outages. Days with less than two weeks of history are not evaluated.
    """
    return trends.flag_roas_anomalies(inputs.report(spark, folder))


def spend_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate daily spend with revenue on the same day and up to two weeks later.

    Returns one row per lag. A peak after lag 0 suggests that same-day ROAS attributes revenue to
    the wrong days. Days missing either value are excluded rather than treated as zero.
    """
    orders_df = inputs.orders(spark, folder)
    marketing_df = inputs.marketing(spark, folder)
    return trends.spend_lag_correlation(orders_df, marketing_df)


def _build_and_read_report(
    spark: SparkSession, folder: str, report: ReportBuilder
) -> DataFrame:
    warehouse = inputs.create_extract_warehouse(spark, folder, *inputs.RAW_TABLES)
    rebuild_staging(warehouse)
    rebuild_gold(warehouse, report=report)
    return warehouse.read(ROI_DASHBOARD)
