"""Forecast daily revenue as the product of a level, a weekday effect and a seasonal factor.

All three are medians, so they are robust to outliers such as sale days or very large orders. The
seasonal factor is last year's ratio of the days around the target date to the level. One year is
little data, so the factor is damped by taking its square root. Orders are first aggregated by day,
and each forecast origin uses only the history available at that date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import array_median, is_finite
from tillmark.scratch import materialize

# Exactly 52 weeks, so that weekdays align from year to year.
_YEAR_DAYS = 364
_LEVEL_DAYS, _SEASON_REACH = 91, 7


def monthly_forecasts(orders: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast ``horizon`` days from each month's last order date that has a year of history.

    Each row also has ``actual_revenue`` (null after the last order date) and the baseline
    ``naive_revenue``, taken from the same weekday in the week ending at the origin. Days without
    orders have a revenue of 0.
    """
    if not 0 < horizon <= _YEAR_DAYS - _SEASON_REACH:
        raise ValueError("the horizon must be positive and shorter than a year")
    amount = when(is_finite(col("amount")), col("amount")).otherwise(0.0)
    by_day = orders.groupBy(col("transaction_date").alias("date"))
    daily = materialize(
        by_day.agg(F.sum(amount).alias("revenue")).filter(isnotnull("date"))
    )
    date_range = daily.agg(F.min(unix_date("date")), F.max(unix_date("date"))).first()
    min_date, max_date = (
        date_from_unix_date(lit(day).cast("int")) for day in date_range
    )
    days_ahead = col("days_ahead")
    targets = _fit_seasonal_components(_build_histories(daily, min_date)).withColumn(
        "days_ahead", explode(sequence(lit(1), lit(horizon)))
    )
    targets = targets.withColumn("date", date_add("origin", days_ahead)).join(
        daily, "date", "left"
    )

    weekday_lag = pmod(-days_ahead, lit(7))
    season_window = _lags(
        "plain", _YEAR_DAYS - _SEASON_REACH - days_ahead, 2 * _SEASON_REACH + 1
    )
    seasonal_factor = _safe_ratio(array_median(season_window), col("former_level"))
    forecast = col("level") * get("weekdays", weekday_lag) * sqrt(seasonal_factor)
    return targets.select(
        "origin",
        "days_ahead",
        when(col("date") <= max_date, coalesce("revenue", lit(0.0))).alias(
            "actual_revenue"
        ),
        get("past", weekday_lag).alias("naive_revenue"),
        when(is_finite(forecast), forecast).otherwise(0.0).alias("forecast_revenue"),
    )


def _build_histories(daily: DataFrame, min_date: Column) -> DataFrame:
    """Return each ``origin`` with ``past``, its daily revenue indexed by lag (0 is the origin)."""
    origins = daily.groupBy(month_start(col("date"))).agg(F.max("date").alias("origin"))
    history_days = datediff("origin", min_date)
    lags = sequence(lit(0), least(history_days, lit(_YEAR_DAYS + _LEVEL_DAYS)))
    grid = origins.filter(history_days >= _YEAR_DAYS).select(
        "origin", explode(lags).alias("lag")
    )
    joined = grid.withColumn("date", date_sub("origin", "lag")).join(
        daily, "date", "left"
    )
    history = sort_array(collect_list(struct("lag", "revenue")))["revenue"]
    return joined.fillna({"revenue": 0.0}).groupBy("origin").agg(history.alias("past"))


def _fit_seasonal_components(histories: DataFrame) -> DataFrame:
    """Add weekday medians (``weekdays``), the weekday-adjusted history (``plain``) and levels."""

    def weekday_median(weekday: Column) -> Column:
        return array_median(
            F.filter(_lags("past", 0, _YEAR_DAYS), lambda _, lag: lag % 7 == weekday)
        )

    adjusted = transform(
        "past", lambda revenue, lag: _safe_ratio(revenue, get("weekdays", lag % 7))
    )
    # With just over a year of history, the prior-year level is taken from the first two weeks.
    prior_year_lag = least(lit(_YEAR_DAYS), size("plain") - 2 * _SEASON_REACH)
    return (
        histories.withColumn(
            "weekdays", transform(sequence(lit(0), lit(6)), weekday_median)
        )
        .withColumn("plain", adjusted)
        .withColumn("level", array_median(_lags("plain", 0, _LEVEL_DAYS)))
        .withColumn(
            "former_level", array_median(_lags("plain", prior_year_lag, _LEVEL_DAYS))
        )
    )


def _lags(series: str, start_lag: Column | int, count: int) -> Column:
    return F.slice(series, lit(start_lag) + 1, count)


def _safe_ratio(value: Column, baseline: Column) -> Column:
    """Return ``value / baseline``, or a neutral 1 if the baseline is zero or an input is null."""
    return coalesce(try_divide(value, baseline), lit(1.0))
