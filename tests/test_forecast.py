"""Tests for the revenue forecast: parity with a SQL reference, accuracy and data leakage."""

import math
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    INF,
    ORDERS_SCHEMA,
    assert_rows_equal,
    day,
    collect_rows,
    run_sql,
    table,
)
from tillmark.models.forecast import monthly_forecasts
from tillmark.queries.plain_sql import with_shared_tables
from tillmark.queries.predictions import revenue_forecast

DAILY_REVENUE_SQL = "SELECT day, coalesce(sum(amount) FILTER (isfinite(amount)), 0) FROM dated GROUP BY 1"


def test_forecast_covers_four_weeks_per_origin_and_beats_seasonal_naive(spark, extract):
    revenue = dict(run_sql(with_shared_tables(DAILY_REVENUE_SQL), extract)[1])
    month_ends = {(date.year, date.month): date for date in sorted(revenue)}.values()

    def get_revenue(origin, offset_days):
        date = origin + timedelta(offset_days)
        return revenue.get(date, 0.0) if date <= max(revenue) else None

    expected = [
        (
            origin,
            horizon,
            get_revenue(origin, horizon),
            get_revenue(origin, horizon - 7 * math.ceil(horizon / 7)),
        )
        for origin in month_ends
        if (origin - min(revenue)).days >= 364
        for horizon in range(1, 29)
    ]
    forecast_rows = collect_rows(revenue_forecast(spark, extract))
    assert_rows_equal([row[:-1] for row in forecast_rows], expected)
    assert forecast_rows and all(0 <= row[-1] < INF for row in forecast_rows)
    actual, naive, forecast = np.array(
        [row[2:] for row in forecast_rows if row[2] is not None]
    ).T
    assert (
        len(actual) < 300
        or np.abs(forecast - actual).sum() < 0.8 * np.abs(naive - actual).sum()
    )


def test_forecast_follows_weekly_seasonality_and_ignores_future_data(spark):
    def get_seasonal_revenue(day_number):
        return 10.0 * (day_number % 7)

    rows = [
        (str(n), "a@x", get_seasonal_revenue(n), day(n))
        for n in range(1, 366)
        if get_seasonal_revenue(n)
    ]
    rows += [("sale", "a@x", 1e9, day(360)), ("typo", "a@x", INF, day(361))]
    rows += [("undated", "a@x", 5.0, None)]
    rows += [(f"later{n}", "a@x", 1e6, day(n)) for n in range(366, 380)]
    forecast_df = monthly_forecasts(table(spark, rows, ORDERS_SCHEMA)).filter(
        "origin = '2026-12-31'"
    )
    forecasts = dict(collect_rows(forecast_df.select("days_ahead", "forecast_revenue")))
    assert forecasts == pytest.approx(
        {horizon: get_seasonal_revenue(365 + horizon) for horizon in range(1, 29)}
    )
