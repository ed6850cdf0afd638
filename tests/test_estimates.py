"""Test that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, concat, date_add, floor, lit

from tests.support import day, collect_rows, run_sql, transactions
from tillmark.analytics import audience, order_values, profiling
from tillmark.queries import customers, orders, quality
from tillmark.queries.plain_sql import load_sql_queries

COLUMNS = ["order_id", "customer_email", "transaction_date"]


@pytest.fixture(scope="module")
def many_orders(spark):
    """Return orders with high enough cardinality that no sketch can be exact."""
    row_id = col("id")
    return spark.range(600_000, numPartitions=8).select(
        row_id.cast("string").alias("order_id"),
        concat(floor(row_id / 2), lit("@x")).alias("customer_email"),
        (row_id + 1.0).alias("amount"),
        date_add(lit(day(1)), (row_id % 3).cast("int")).alias("transaction_date"),
    )


def get_cleaned_values_by_day(extract, column_index):
    values_by_day = defaultdict(list)
    for row in run_sql(load_sql_queries()["clean_transactions"], extract)[1]:
        values_by_day[row[3]].append(row[column_index])
    return values_by_day


def assert_heavy_keys(actual, rows):
    estimates = {(column, value): count for column, value, count in actual}
    exact_counts = Counter(
        (c, v) for row in rows for c, v in zip(COLUMNS, row) if v is not None
    )
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.0025 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.00125 * len(rows)


def test_active_customer_estimates_are_close_to_exact_counts(spark, extract):
    emails_by_day = get_cleaned_values_by_day(extract, 1)
    actual = collect_rows(customers.approx_active_customers(spark, extract))
    assert sorted(row[0] for row in actual) == sorted(filter(None, emails_by_day))
    for date, total_orders, daily_active, monthly_active in actual:
        window_emails = {
            email
            for lag in range(30)
            for email in emails_by_day.get(date - timedelta(lag), [])
        }
        assert total_orders == len(emails_by_day[date])
        assert daily_active == pytest.approx(
            len(set(emails_by_day[date])), rel=0.05, abs=2
        )
        assert monthly_active == pytest.approx(len(window_emails), rel=0.05, abs=2)


def test_daily_sketches_are_compact_and_support_date_range_queries(many_orders):
    sketches = audience.build_daily_sketches(many_orders)
    assert max(len(row.customers) for row in sketches.collect()) < 17_000
    assert audience.estimate_customers_between(
        sketches, day(1), day(1)
    ) == pytest.approx(200_000, rel=0.03)
    assert audience.estimate_customers_between(
        sketches, day(2), day(9)
    ) == pytest.approx(300_000, rel=0.03)
    assert audience.estimate_customers_between(sketches, day(8), day(9)) == 0


def test_quantiles_are_observed_amounts_within_rank_error(spark, extract):
    amounts_by_day = get_cleaned_values_by_day(extract, 2)
    groups = {
        ("day", date): sorted(amounts)
        for date, amounts in amounts_by_day.items()
        if date
    }
    groups["all", None] = sorted(
        amount for amounts in amounts_by_day.values() for amount in amounts
    )
    actual = collect_rows(orders.approx_order_value_quantiles(spark, extract))
    assert Counter(row[:2] for row in actual) == Counter(list(groups))
    for scope, date, total_orders, *estimates in actual:
        amounts = groups[scope, date]
        assert total_orders == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) / len(amounts) <= quantile + 0.001
            assert bisect_right(amounts, estimate) / len(amounts) >= quantile - 0.001


def test_quantiles_are_within_tolerance_for_large_groups(many_orders):
    for *_, p50, p90, p99 in collect_rows(order_values.estimate_quantiles(many_orders)):
        assert (p50, p90, p99) == pytest.approx((300_000, 540_000, 594_000), abs=600)


def test_heavy_hitters_in_extracts_are_within_error_bounds(spark, extract):
    rows = run_sql(f"SELECT {', '.join(COLUMNS)} FROM raw_transactions", extract)[1]
    assert_heavy_keys(collect_rows(quality.approx_heavy_keys(spark, extract)), rows)


def test_heavy_hitters_at_thresholds_among_many_rare_values(spark):
    boundary_rows = [("just in", "", None)] * 500 + [("just out", "A", "a")] * 249
    rows = boundary_rows + [
        (f"o{n}", f"e{n % 200}", f"d{n % 401}")
        for n in range(len(boundary_rows), 100_000)
    ]
    raw_df = transactions(
        spark,
        *((order_id, email, None, date_str) for order_id, email, date_str in rows),
    )
    assert_heavy_keys(
        collect_rows(profiling.find_heavy_hitters(raw_df.repartition(6), COLUMNS)), rows
    )
