"""Test that feed merges are idempotent and independent of batching and arrival order."""

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    INF,
    assert_rows_equal,
    campaign_rows,
    day,
    with_failing_task,
    make_ingestion_metadata,
    table,
    transactions,
)
from tillmark.plans import incremental, merges
from tillmark.schemas import MARKETING_FEED_SCHEMA, TRANSACTION_FEED_SCHEMA
from tillmark.sources.warehouse import CLEANED_ORDERS, ROI_DASHBOARD


def make_order_batch(spark, *rows, first_id=0):
    feed_rows = [
        (*make_ingestion_metadata(row_id), *row)
        for row_id, row in enumerate(rows, first_id)
    ]
    return table(spark, feed_rows, TRANSACTION_FEED_SCHEMA)


@pytest.fixture
def started(spark, warehouse):
    """Return a warehouse initialized with a four-day report: one order and a spend of 2 per day."""
    orders = [(f"o{n}", "a@x", 10.0 * n, f"2026-01-0{n}") for n in range(1, 5)]
    campaigns = [("c", 2.0, 1, 1, f"2026-01-0{n}") for n in range(1, 5)] + [
        ("c", 9.0, 1, 1, None)
    ]
    raw_tables = transactions(spark, *orders), campaign_rows(spark, *campaigns)
    incremental.initialize_report(warehouse, *raw_tables)
    return warehouse


def revenue(warehouse):
    return warehouse.read(ROI_DASHBOARD).select("date", "total_revenue")


def test_order_date_change_refreshes_only_old_and_new_dates(spark, started):
    updated_order = ("o1", "a@x", 11.0, "2026-01-02")
    stale_order = ("o3", "a@x", 99.0, "2026-01-01")
    incremental.merge_into_report(
        started,
        make_order_batch(spark, updated_order, stale_order),
        table(spark, [], MARKETING_FEED_SCHEMA),
    )
    assert_rows_equal(
        revenue(started), [(day(2), 31.0), (day(3), 30.0), (day(4), 40.0)]
    )
    orders_table = started.table(CLEANED_ORDERS)
    assert merges.days_touched(orders_table, 1, orders_table.current()) == [
        day(1),
        day(2),
    ]


@pytest.mark.parametrize("mistake", [1e18, INF])
def test_correcting_extreme_amount_leaves_no_floating_point_error(
    spark, started, mistake
):
    for amount, date_str in [(mistake, "2026-01-02"), (0.5, "2026-01-03")]:
        merges.merge_orders(
            started, make_order_batch(spark, ("typo", "a@x", amount, date_str))
        )
        incremental.refresh_report_days(started)
        expected_revenue = 20.0 + mistake if amount == mistake else 20.0
        assert dict(revenue(started).collect())[day(2)] == expected_revenue
    assert_rows_equal(
        revenue(started),
        [(day(1), 10.0), (day(2), 20.0), (day(3), 30.5), (day(4), 40.0)],
    )


def test_report_day_requires_orders_and_marketing_and_resets_after_deletion(
    spark, started
):
    empty_marketing = table(spark, [], MARKETING_FEED_SCHEMA)
    orders = [("early", "a@x", 7.0, "2026-01-05"), ("o1", "a@x", -1.0, "2026-01-02")]
    incremental.merge_into_report(
        started, make_order_batch(spark, *orders), empty_marketing
    )
    assert_rows_equal(
        revenue(started).select("date"), [(day(2),), (day(3),), (day(4),)]
    )

    marketing = table(
        spark,
        [(*make_ingestion_metadata(1), "c", None, None, None, "2026-01-05")],
        MARKETING_FEED_SCHEMA,
    )
    late_orders = make_order_batch(spark, ("late", "a@x", 0.1, "2026-01-01"))
    incremental.merge_into_report(started, late_orders, marketing)
    assert_rows_equal(
        started.read(ROI_DASHBOARD).filter("date IN ('2026-01-01', '2026-01-05')"),
        [
            (day(1), 0.1, 1, 2.0, 1, 1, 0.05, 2.0),
            (day(5), 7.0, 1, None, None, None, None, None),
        ],
    )


def test_merge_during_refresh_is_counted_exactly_once(spark, started, monkeypatch):
    original_days_touched = merges.days_touched

    def inject_concurrent_merge(source_table, *args):
        if source_table.name == CLEANED_ORDERS:
            merges.merge_orders(
                started, make_order_batch(spark, ("o5", "a@x", 5.0, "2026-01-01"))
            )
        return original_days_touched(source_table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(merges, "days_touched", inject_concurrent_merge)
        incremental.refresh_report_days(started)
    for _ in range(2):
        incremental.refresh_report_days(started)
    assert dict(revenue(started).collect())[day(1)] == 15.0


def test_refund_deletes_order_and_stale_version_does_not_restore_it(spark, started):
    merges.merge_orders(
        started, make_order_batch(spark, ("o1", "a@x", -10.0, "2026-01-03"))
    )
    merges.merge_orders(
        started, make_order_batch(spark, ("o1", "a@x", 10.0, "2026-01-02"))
    )
    assert_rows_equal(
        started.read(CLEANED_ORDERS).select("order_id"), [("o2",), ("o3",), ("o4",)]
    )
    # The report is two merges behind, as it could be after a crash. One refresh applies both.
    incremental.refresh_report_days(started)
    assert_rows_equal(
        revenue(started), [(day(2), 20.0), (day(3), 30.0), (day(4), 40.0)]
    )


def test_batch_replay_is_idempotent_and_quarantines_once(spark, started):
    orders = make_order_batch(
        spark, ("o5", "B@x", 5.0, "2026-1-4"), ("o2", "a@x", 1.0, "tomorrow")
    )
    marketing_updates = [
        (*make_ingestion_metadata(1), "c", 0.0, None, 3, "2026-1-4"),
        (*make_ingestion_metadata(2), "c", 1.0, 1, 1, ""),
    ]
    for _ in range(2):
        incremental.merge_into_report(
            started, orders, table(spark, marketing_updates, MARKETING_FEED_SCHEMA)
        )
    for name in (CLEANED_ORDERS, merges.CAMPAIGN_DAYS, ROI_DASHBOARD):
        assert started.table(name).current().number == 2
    last_day_df = started.read(ROI_DASHBOARD).filter("date = '2026-01-04'")
    assert_rows_equal(last_day_df, [(day(4), 45.0, 2, 0.0, None, 3, None, 0.0)])
    assert_rows_equal(
        started.read(merges.ORDER_FEED_QUARANTINE).select("order_id"), [("o2",)]
    )
    assert_rows_equal(
        started.read(merges.MARKETING_FEED_QUARANTINE).select("row_id"), [(2,)]
    )
    assert_rows_equal(
        started.read(merges.UNDATED_MARKETING).select("ad_spend"), [(9.0,)]
    )


def test_merge_accepts_batch_from_another_session(spark, started):
    merges.merge_orders(
        started, make_order_batch(spark.newSession(), ("o1", "a@x", 5.0, "2026-01-02"))
    )
    assert_rows_equal(
        started.read(CLEANED_ORDERS).select("amount"),
        [(5.0,), (20.0,), (30.0,), (40.0,)],
    )


def test_failed_merge_leaves_table_unchanged(spark, started):
    original_rows = started.read(CLEANED_ORDERS).collect()
    batch = make_order_batch(spark, ("o9", "a@x", 1.0, "2026-01-01"))
    with pytest.raises(PySparkException, match="simulated outage"):
        merges.merge_orders(started, with_failing_task(batch, "order_id"))
    assert_rows_equal(started.read(CLEANED_ORDERS), original_rows)


def test_merge_into_fully_rebuilt_table_raises(spark, started):
    started.table(CLEANED_ORDERS).replace(started.read(CLEANED_ORDERS))
    with pytest.raises(ValueError, match="start it again"):
        merges.merge_orders(started, make_order_batch(spark))


def test_arrival_batches_contain_each_row_once_in_time_order(spark):
    rows = [
        (*make_ingestion_metadata(hour, hour), "o", None, None, None)
        for hour in range(10)
    ]
    batches = merges.split_by_arrival_time(
        table(spark, rows, TRANSACTION_FEED_SCHEMA), 3
    )
    ids = [sorted(row.row_id for row in batch.collect()) for batch in batches]
    assert ids == [[0, 1, 2], [3, 4, 5], [6, 7, 8, 9]]
