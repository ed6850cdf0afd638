"""Tests for the daily landing-to-gold job: reruns, failures, retries and restarts."""

from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, day, with_failing_task, write_file
from tillmark.analytics.roi import daily_report, daily_roas
from tillmark.plans import predictions, refresh
from tillmark.plans.loads import LoadRefused, load_strictly
from tillmark.plans.refresh import control_totals, daily_refresh
from tillmark.sources.warehouse import CLEANED_ORDERS, ROI_DASHBOARD, Warehouse

ORDER_CSV_LINES = [
    "o1,A@x,10,2026-01-01",
    "o1,A@x,30,2026-1-2",
    "o2,b@x,20,2026-01-01",
    "o3,,5,bad date",
]
CAMPAIGN_CSV_LINES = ["c,4,8,1,2026-01-01", "c,10,5,2,2026-01-02", "c,1,1,1,2026-01-03"]
EXPECTED_REPORT = [
    (day(1), 20.0, 1, 4.0, 8, 1, 5.0, 4.0),
    (day(2), 30.0, 1, 10.0, 5, 2, 3.0, 10.0),
]


@pytest.fixture
def deliver(tmp_path_factory):
    def write_landing_files(orders=ORDER_CSV_LINES, campaigns=CAMPAIGN_CSV_LINES):
        return [
            write_file(
                tmp_path_factory.mktemp("landing") / "delivery.csv", "header", *lines
            )
            for lines in (orders, campaigns)
        ]

    return write_landing_files


def versions(warehouse):
    return {
        name: warehouse.table(name).current().number for name in warehouse.table_names()
    }


def make_failing_report(times):
    calls = []

    def build_report(orders, marketing):
        calls.append(None)
        report_df = daily_report(orders, marketing)
        return with_failing_task(report_df) if len(calls) <= times else report_df

    return build_report


def test_rerun_is_idempotent_and_overwrites_gold_table(warehouse, deliver):
    daily_refresh(warehouse, *deliver())
    assert_rows_equal(warehouse.read(ROI_DASHBOARD), EXPECTED_REPORT)
    daily_refresh(warehouse, *deliver(), report=daily_roas)
    assert_rows_equal(
        warehouse.read(ROI_DASHBOARD), [row[:-1] for row in EXPECTED_REPORT]
    )
    expected_orders = [("o1", "a@x", 30.0, day(2)), ("o2", "b@x", 20.0, day(1))]
    assert_rows_equal(warehouse.read(CLEANED_ORDERS), expected_orders)


@pytest.mark.parametrize(
    ("orders", "campaigns", "error", "replaced"),
    [
        ([",a@x,1,2026-01-01"], CAMPAIGN_CSV_LINES, LoadRefused, 1),
        (["o,a@x,1,2026-02-30"], CAMPAIGN_CSV_LINES, PySparkException, 2),
        (ORDER_CSV_LINES, ["c,1,1,1,2026-02-30"], PySparkException, 3),
    ],
    ids=["load", "staging", "gold"],
)
def test_failed_step_leaves_table_unchanged_and_skips_downstream_steps(
    warehouse, deliver, orders, campaigns, error, replaced
):
    daily_refresh(warehouse, *deliver())
    with pytest.raises(error):
        daily_refresh(warehouse, *deliver(orders, campaigns), retries=0)
    assert list(versions(warehouse).values()) == [2] * replaced + [1] * (4 - replaced)
    assert_rows_equal(warehouse.read(ROI_DASHBOARD), EXPECTED_REPORT)


def test_transient_step_failure_is_retried(warehouse, deliver):
    daily_refresh(warehouse, *deliver(), report=make_failing_report(times=1))
    assert_rows_equal(warehouse.read(ROI_DASHBOARD), EXPECTED_REPORT)
    assert set(versions(warehouse).values()) == {1}


@pytest.mark.parametrize("repaired", [False, True])
def test_rejected_load_is_retried_only_if_files_changed(
    warehouse, deliver, monkeypatch, repaired
):
    orders_dir, campaigns_dir = deliver(orders=["cut,off"])
    load_attempts = []

    def record_load(warehouse, source, landing_dir, tags):
        load_attempts.append(landing_dir)
        try:
            load_strictly(warehouse, source, landing_dir, tags)
        finally:
            if repaired and landing_dir == orders_dir:
                write_file(Path(orders_dir, "delivery.csv"), "header", *ORDER_CSV_LINES)

    monkeypatch.setattr(refresh, "load_strictly", record_load)
    with nullcontext() if repaired else pytest.raises(LoadRefused):
        daily_refresh(warehouse, orders_dir, campaigns_dir)
    assert load_attempts.count(orders_dir) == 1 + repaired


def test_registered_view_reflects_each_refresh_immediately(spark, warehouse, deliver):
    warehouse.register("daily_")
    for orders, revenue in [(ORDER_CSV_LINES, 50.0), (["o,a@x,99,2026-01-01"], 99.0)]:
        daily_refresh(Warehouse(spark, warehouse.folder.path), *deliver(orders))
        assert_rows_equal(
            spark.sql(f"SELECT sum(total_revenue) FROM daily_{ROI_DASHBOARD}"),
            [[revenue]],
        )


def test_restart_skips_completed_steps(spark, warehouse, deliver):
    landing_dirs = deliver()
    assert_rows_equal(control_totals(warehouse), [])
    with pytest.raises(PySparkException, match="simulated outage"):
        daily_refresh(
            warehouse,
            *landing_dirs,
            run_id="2026/01/03",
            report=make_failing_report(times=2),
        )
    assert ROI_DASHBOARD not in warehouse.table_names()

    restarted_warehouse = Warehouse(spark, warehouse.folder.path)
    for _ in range(2):
        daily_refresh(restarted_warehouse, *landing_dirs, run_id="2026/01/03")
    assert set(versions(restarted_warehouse).values()) == {1}
    assert_rows_equal(
        control_totals(restarted_warehouse),
        [
            ("transactions", 4, 65.0, 1),
            ("marketing", 3, 15.0, 1),
            ("staging", 2, 50.0, 1),
            ("gold", 2, 50.0, 2),
        ],
    )


def test_end_to_end_pipeline_stores_model_metrics_and_predictions(warehouse, deliver):
    orders = [*ORDER_CSV_LINES, "o4,c@x,7,2026-01-04"]
    campaigns = [*CAMPAIGN_CSV_LINES, "c,2,,1,2026-01-04"]
    predictions.landing_to_predictions(warehouse, *deliver(orders, campaigns))
    assert predictions.load_model(warehouse).training_days == 2
    assert_rows_equal(warehouse.read(predictions.MODEL_METRICS), [(2, 0.0, 0.0, 1.0)])
    assert_rows_equal(
        warehouse.read(predictions.DAILY_PREDICTIONS),
        [(day(1), 5.0, 5.0), (day(2), 3.0, 3.0), (day(4), 3.5, None)],
    )
