"""Tests for the cleaning rules and the daily report, using small handwritten datasets."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.support import (
    INF,
    NAN,
    ORDERS_SCHEMA,
    assert_rows_equal,
    campaign_rows,
    day,
    collect_rows,
    table,
    transactions,
)
from tillmark.analytics import cleaning, roi
from tillmark.functions.dates import try_parse_date
from tillmark.functions.numbers import safe_divide

RAW_ORDER_ROWS = [
    ("lower-cased", "Ana@Example.COM", 100.0, "2026-01-01"),
    ("copied", "bo@example.com", 50.0, "2026-01-01"),
    ("copied", "bo@example.com", 50.0, "2026-01-01"),
    ("revised", "cy@example.com", 10.0, "2026-01-01"),
    ("revised", "cy@example.com", 30.0, "2026-01-02"),
    ("refunded", "di@example.com", 70.0, "2026-01-01"),
    ("refunded", "di@example.com", -5.0, "2026-01-02"),
    ("no email", None, 20.0, "2026-01-02"),
    ("no at sign", "nobody.example", 20.0, "2026-01-02"),
    ("free", "ed@example.com", 0.0, "2026-01-02"),
    ("no amount", "fy@example.com", None, "2026-01-02"),
    ("not a number", "fy@example.com", NAN, "2026-01-02"),
    ("bare at sign", "@", 40.0, "2026-01-03"),
    ("undated", "gi@example.com", 60.0, None),
    ("dated later", "hu@example.com", 15.0, None),
    ("dated later", "hu@example.com", 25.0, "2026-1-3"),
    ("unadvertised", "io@example.com", 80.0, "2026-01-04"),
]
RAW_CAMPAIGN_ROWS = [
    ("a", 20.0, 30, 3, "2026-01-01"),
    ("a", 20.0, 30, 3, "2026-01-01"),
    ("b", 35.0, 45, None, "2026-1-1"),
    ("a", 0.0, 0, 0, "2026-01-02"),
    ("c", None, 10, 1, "2026-01-03"),
    ("d", 90.0, 100, 5, "2026-01-05"),
    ("e", 5.0, 5, 1, None),
]


def test_cleaning_keeps_the_latest_version_if_it_is_valid(spark):
    assert_rows_equal(
        cleaning.clean_orders(transactions(spark, *RAW_ORDER_ROWS), strict=True),
        [
            ("lower-cased", "ana@example.com", 100.0, day(1)),
            ("copied", "bo@example.com", 50.0, day(1)),
            ("revised", "cy@example.com", 30.0, day(2)),
            ("bare at sign", "@", 40.0, day(3)),
            ("undated", "gi@example.com", 60.0, None),
            ("dated later", "hu@example.com", 25.0, day(3)),
            ("unadvertised", "io@example.com", 80.0, day(4)),
        ],
    )


def test_report_joins_on_date_and_sorts_newest_first(spark):
    orders = cleaning.clean_orders(transactions(spark, *RAW_ORDER_ROWS))
    marketing = cleaning.parse_marketing_dates(campaign_rows(spark, *RAW_CAMPAIGN_ROWS))
    assert collect_rows(roi.sort_newest_first(roi.daily_report(orders, marketing))) == [
        (day(3), 65.0, 2, None, 10, 1, None, None),
        (day(2), 30.0, 1, 0.0, 0, 0, None, 0.0),
        (day(1), 150.0, 2, 75.0, 105, 6, 2.0, 37.5),
    ]


def test_versions_rank_by_date_string_then_amount_then_email(spark):
    latest_first = [
        ("o", "a@x", 1.0, "2026-3-1"),
        ("o", "a@x", INF, "2026-10-01"),
        ("o", "b@x", 2.0, "2026-10-01"),
        ("o", "B@x", 2.0, "2026-10-01"),
        ("o", None, 2.0, "2026-10-01"),
        ("o", "a@x", -INF, "2026-10-01"),
        ("o", "a@x", NAN, "2026-10-01"),
        ("o", "z@x", None, "2026-10-01"),
        ("o", "z@x", 9.0, None),
    ]
    raw_df = transactions(spark, *reversed(latest_first))
    expected = [(*row, rank) for rank, row in enumerate(latest_first, 1)]
    assert_rows_equal(cleaning.rank_versions(raw_df), expected)
    assert_rows_equal(cleaning.get_latest_versions(raw_df), latest_first[:1])


def test_rejection_reasons_account_for_all_dropped_rows(spark):
    reason_counts = (
        cleaning.get_rejected_rows(transactions(spark, *RAW_ORDER_ROWS))
        .groupBy("reason")
        .count()
    )
    assert_rows_equal(
        reason_counts, [("superseded", 4), ("bad_amount", 4), ("bad_email", 2)]
    )


def test_invalid_date_fails_strict_cleaning_only_for_retained_orders(spark):
    rejected_df = transactions(spark, ("o", "a@x", -1.0, "2026-02-30"))
    retained_df = transactions(spark, ("o", "a@x", 1.0, "2026-02-30"))
    assert_rows_equal(cleaning.clean_orders(rejected_df, strict=True), [])
    assert_rows_equal(cleaning.clean_orders(retained_df), [("o", "a@x", 1.0, None)])
    with pytest.raises(PySparkException, match="unreadable date '2026-02-30'"):
        cleaning.clean_orders(retained_df, strict=True).collect()


def test_try_parse_date_accepts_only_year_month_day(spark):
    valid_dates = {
        "2024-2-29": date(2024, 2, 29),
        "0001-1-01": date.min,
        "9999-12-31": date.max,
    }
    invalid_dates = [
        "",
        "2025",
        "2025-03",
        "2025-02-29",
        "0000-01-01",
        "12025-01-01",
        "2025-001-01",
    ]
    invalid_dates += [
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T08:15",
        "+2025-01-01",
        "２０２５-1-1",
    ]
    input_df = table(
        spark, [(text,) for text in [*valid_dates, *invalid_dates, None]], "text string"
    )
    parsed_df = input_df.select(
        "text", try_parse_date(col("text")).alias("date")
    ).dropna()
    assert dict(collect_rows(parsed_df)) == valid_dates


def test_safe_divide_returns_null_instead_of_raising(spark):
    cases = [
        (1.0, 4.0, 0.25),
        (1.0, 0.0, None),
        (1.0, -0.0, None),
        (None, 1.0, None),
        (1.0, None, None),
        (1e300, 1e-300, None),
        (INF, 2.0, INF),
        (1.0, NAN, NAN),
    ]
    df = table(spark, cases, "a double, b double, expected double")
    assert_rows_equal(df.select("a", "b", safe_divide(col("a"), col("b"))), cases)


def test_distinct_count_deduplicates_order_ids(spark):
    duplicates_df = table(spark, [("o", "a@x", 2.0, day(1))] * 2, ORDERS_SCHEMA)
    assert_rows_equal(roi.daily_sales(duplicates_df), [(day(1), 4.0, 2)])
    assert_rows_equal(roi.daily_sales(duplicates_df, distinct=True), [(day(1), 4.0, 1)])


def test_required_column_raises_on_null(spark):
    df = transactions(spark, (None, "a@x", 1.0, None))
    with pytest.raises(PySparkException, match="order_id is required"):
        cleaning.require_non_null(df, "order_id").collect()
