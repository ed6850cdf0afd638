"""Time series analysis of the daily report: date spine, rollups, trailing windows and anomalies.

Trailing windows span calendar days rather than rows, so a missing day does not extend a window.
Each row is exploded to the end date of every window that contains it and then grouped by that
date, which avoids sorting all rows in a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    explode,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
)

from tillmark.analytics.roi import cpa, daily_marketing, daily_sales, roas
from tillmark.functions.dates import month_start
from tillmark.functions.numbers import array_median, correlation, is_finite, safe_divide
from tillmark.scratch import materialize

_GRAINS = ("week", "month", "quarter", "year")


def build_date_spine(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return totals and source coverage for every date from the first to the last with data."""
    sales = daily_sales(orders)
    spend = daily_marketing(marketing).select(
        "date", "total_spend", lit(True).alias("marketed")
    )
    totals = materialize(
        sales.join(spend, "date", "full").filter(col("date").isNotNull())
    )
    date_spine = totals.agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    ).select(explode("dates").alias("date"))
    has_sales = isnotnull("total_orders")
    has_marketing = isnotnull("marketed")
    coverage = (
        when(has_sales & has_marketing, "both")
        .when(has_sales, "sales_only")
        .when(has_marketing, "marketing_only")
        .otherwise("neither")
    )
    filled = date_spine.join(totals, "date", "left").select(
        "date",
        coverage.alias("coverage"),
        coalesce("total_orders", lit(0)).alias("total_orders"),
        coalesce("total_revenue", lit(0.0)).alias("total_revenue"),
        when(has_marketing, col("total_spend")).otherwise(0.0).alias("total_spend"),
    )
    return filled.select("*", roas())


def roll_up_by_period(report: DataFrame) -> DataFrame:
    """Aggregate by week, month, quarter, year and overall, deriving ROAS and CPA from the sums."""
    period_starts = {grain: trunc("date", grain) for grain in _GRAINS}
    period_starts["all"] = lit(None).cast("date")
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    totals = (
        report.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("days"),
            *_sums("total_orders", "total_revenue", "total_spend"),
        )
    )
    return totals.select("*", roas(), cpa())


def compute_monthly_growth(report: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios for revenue and ROAS."""
    monthly_totals = (
        report.groupBy(month_start(col("date")).alias("month"))
        .agg(*_sums("total_revenue", "total_spend"))
        .select("month", "total_revenue", roas())
    )

    def lagged_value(lag_months: int, column: str) -> Column:
        return F.max(when(col("age") == lag_months, col(column)))

    def growth_ratio(lag_months: int, column: str) -> Column:
        return safe_divide(lagged_value(0, column), lagged_value(lag_months, column))

    return (
        monthly_totals.withColumn("age", explode(lit([0, 1, 12])))
        .groupBy(add_months("month", col("age")).alias("month"))
        .agg(
            _is_present(),
            lagged_value(0, "total_revenue").alias("total_revenue"),
            lagged_value(0, "roas").alias("roas"),
            growth_ratio(1, "total_revenue").alias("revenue_vs_month"),
            growth_ratio(1, "roas").alias("roas_vs_month"),
            growth_ratio(12, "total_revenue").alias("revenue_vs_year"),
            growth_ratio(12, "roas").alias("roas_vs_year"),
        )
        .transform(_filter_present_periods)
    )


def compute_rolling_ratios(
    report: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute ROAS and CPA over trailing calendar-day windows that include the current day."""
    measures = []
    for window_size in window_sizes:
        in_window = col("age") < window_size
        revenue, orders, spend = (
            F.sum(when(in_window, col(name)))
            for name in ("total_revenue", "total_orders", "total_spend")
        )
        measures += [
            count_if(in_window).cast("int").alias(f"days_{window_size}"),
            safe_divide(revenue, spend).alias(f"roas_{window_size}"),
            safe_divide(spend, orders).alias(f"cpa_{window_size}"),
        ]
    return compute_trailing_aggregates(report, max(window_sizes) - 1, *measures)


def flag_roas_anomalies(
    report: DataFrame,
    history_days: int = 28,
    min_history: int = 14,
    tolerance: float = 5.0,
) -> DataFrame:
    """Flag ROAS outliers using the median absolute deviation (MAD).

    A day is flagged if its ROAS is more than ``tolerance`` MADs from the median of the preceding
    ``history_days`` days. Medians prevent one spike, such as a sale, from masking the next. The
    flag is null for days with fewer than ``min_history`` prior observations in the window.
    """
    is_current_day = col("age") == 0
    with_history = compute_trailing_aggregates(
        report.filter(is_finite(col("roas"))),
        history_days,
        F.max(when(is_current_day, col("roas"))).alias("roas"),
        collect_list(when(~is_current_day, col("roas"))).alias("history"),
    )
    history = col("history")
    baseline = col("baseline")
    return (
        with_history.withColumn(
            "baseline", when(size(history) >= min_history, array_median(history))
        )
        .withColumn(
            "spread", array_median(transform(history, lambda x: F.abs(x - baseline)))
        )
        .withColumn(
            "is_anomaly", F.abs(col("roas") - baseline) > tolerance * col("spread")
        )
        .drop("history")
    )


def spend_lag_correlation(
    orders: DataFrame, marketing: DataFrame, max_lag: int = 14
) -> DataFrame:
    """Compute the correlation between daily spend and revenue 0 to ``max_lag`` days later."""
    revenue = daily_sales(orders).filter(is_finite(col("total_revenue")))
    shifted_spend = (
        daily_marketing(marketing)
        .filter(is_finite(col("total_spend")))
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("date", date_add("date", col("lag_days")))
    )
    correlations = (
        shifted_spend.join(revenue, "date")
        .groupBy("lag_days")
        .agg(
            count("*").alias("pairs"),
            correlation(col("total_spend"), col("total_revenue")).alias("correlation"),
        )
    )
    lags = orders.sparkSession.range(max_lag + 1).select(
        col("id").cast("int").alias("lag_days")
    )
    return lags.join(correlations, "lag_days", "left").fillna({"pairs": 0})


def compute_trailing_aggregates(
    df: DataFrame, max_age: int, *aggregates: Column
) -> DataFrame:
    """For each ``date`` in ``df``, aggregate that day and the preceding ``max_age`` days.

    Aggregates can reference the ``age`` column: a row's offset in days from the window's end date.
    """
    exploded = df.withColumn("age", explode(sequence(lit(0), lit(max_age))))
    windows = exploded.groupBy(date_add("date", col("age")).alias("date"))
    return _filter_present_periods(windows.agg(_is_present(), *aggregates))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _is_present() -> Column:
    """Return an aggregate that checks the period has its own input row, not just lagged rows."""
    return (F.min("age") == 0).alias("present")


def _filter_present_periods(periods: DataFrame) -> DataFrame:
    return periods.filter("present").drop("present")
