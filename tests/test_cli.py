"""End-to-end tests that run the CLI commands in the order an operator would."""

import pytest

from tests.support import (
    assert_rows_equal,
    day,
    make_ingestion_metadata,
    table,
    write_file,
)
from tillmark.cli import main
from tillmark.plans import predictions, star_schema
from tillmark.queries import get_all_queries
from tillmark.schemas import (
    MARKETING_FEED_SCHEMA,
    SPEND_PLANS_SCHEMA,
    TRANSACTION_FEED_SCHEMA,
)
from tillmark.sources.warehouse import CLEANED_ORDERS, RAW_TRANSACTIONS, ROI_DASHBOARD
from tillmark.streaming import feeds


@pytest.fixture
def run(spark, capsys):
    """Yield a function that runs a CLI command in the test session and returns its stdout."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    yield run_command
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_pipeline_from_mock_files_to_merged_report(spark, warehouse, tmp_path, run):
    root = warehouse.folder.path
    for num_orders in (30, 400):
        run(
            "mock",
            tmp_path / "mock",
            "--orders",
            num_orders,
            "--end-date",
            "2026-01-01",
        )
    landing_dirs = tmp_path / "mock" / "transactions", tmp_path / "mock" / "marketing"
    assert "transactions|      420" in run("refresh", root, *landing_dirs, "--predict")
    assert "roas_model" in run("tables", root)

    for name, rows, schema in [
        ("plans", [(1, day(9), 500.0, 700, 40)], SPEND_PLANS_SCHEMA),
        (
            "orders",
            [(*make_ingestion_metadata(1), "new", "a@x", 12.0, "2026-01-05")],
            TRANSACTION_FEED_SCHEMA,
        ),
        (
            "campaigns",
            [(*make_ingestion_metadata(1), "c", 4.0, 2, 1, "2026-01-05")],
            MARKETING_FEED_SCHEMA,
        ),
    ]:
        table(spark, rows, schema).write.parquet(str(tmp_path / name))
    run("score", root, tmp_path / "plans")
    assert warehouse.read(predictions.PLAN_PREDICTIONS).dropna().count() == 1

    run("merge", root, tmp_path / "orders", tmp_path / "campaigns", "--start-from-raw")
    new_day_df = warehouse.read(ROI_DASHBOARD).filter("date > '2026-01-01'")
    assert_rows_equal(new_day_df, [(day(5), 12.0, 1, 4.0, 2, 1, 3.0, 4.0)])
    assert "2026-01-05" in run("show", root, ROI_DASHBOARD, "--rows", 40)

    assert len(run("compact", root, CLEANED_ORDERS).split()) == 3
    run("merge", root, tmp_path / "orders", tmp_path / "campaigns")
    assert_rows_equal(
        warehouse.read(ROI_DASHBOARD).filter("date > '2026-01-01'"),
        new_day_df.collect(),
    )

    run("stream", root, "feed-quality", tmp_path / "orders")
    assert warehouse.read(feeds.FEED_QUALITY).count() == 1
    with pytest.raises(SystemExit, match="reads 2 inbox"):
        run("stream", root, "report", tmp_path / "orders")


def test_audit_and_salvage_handle_malformed_records(warehouse, tmp_path, run):
    orders_dir = write_file(
        tmp_path / "t" / "a.csv", "header", "o,a@x,2,2026-01-01", "o,a@x"
    )
    campaigns_dir = write_file(tmp_path / "m" / "a.csv", "header", "c,1,1,1,2026-01-01")
    with pytest.raises(SystemExit, match="1 faulty records"):
        run(
            "refresh",
            warehouse.folder.path,
            orders_dir,
            campaigns_dir,
            "--retry-delay",
            0,
        )
    assert "false" in run("audit", "transactions", orders_dir)
    assert "bad_shape" in run(
        "salvage", warehouse.folder.path, orders_dir, campaigns_dir
    )
    assert_rows_equal(warehouse.read(ROI_DASHBOARD).select("roas"), [(2.0,)])


def test_watch_appends_to_refreshed_warehouse(warehouse, tmp_path, run):
    orders_dir = write_file(tmp_path / "t" / "a.csv", "header", "o,a@x,2,2026-01-01")
    campaigns_dir = write_file(tmp_path / "m" / "a.csv", "header", "c,1,1,1,2026-01-01")
    watched_dir = write_file(
        tmp_path / "later" / "a.csv", "header", "p,a@x,3,2026-01-01", "o,a@x,9,soon"
    )
    run("refresh", warehouse.folder.path, orders_dir, campaigns_dir)
    run("watch", warehouse.folder.path, "transactions", watched_dir)
    run("rebuild", warehouse.folder.path)
    assert warehouse.read(RAW_TRANSACTIONS).count() == 3
    assert_rows_equal(warehouse.read(ROI_DASHBOARD).select("roas"), [(5.0,)])


def test_purged_orders_are_published_without_expired_emails(warehouse, tmp_path, run):
    lines = (
        "header",
        "o,Gone@x,2,2024-03-01",
        "p,here@x,3,2026-01-01",
        "q,HERE@x,4,2024-03-01",
    )
    orders_dir = write_file(tmp_path / "t" / "a.csv", *lines)
    campaigns_dir = write_file(tmp_path / "m" / "a.csv", "header", "c,1,1,1,2026-01-01")
    run("refresh", warehouse.folder.path, orders_dir, campaigns_dir)
    run("purge", warehouse.folder.path, "2025-01-01")
    run("star", warehouse.folder.path)
    expected = [("erased@erased.invalid", 1, 1, 2.0), ("here@x", 2, 2, 7.0)]
    assert_rows_equal(star_schema.customer_totals(warehouse), expected)
    assert "@" not in run("show", warehouse.folder.path, star_schema.ORDER_FACTS)


def test_queries_are_listed_and_exported(spark, data_dir, tmp_path, run):
    assert len(run("queries").splitlines()) > len(get_all_queries())
    assert "undated spend" in run("queries", "daily_marketing")
    export_dir = str(tmp_path / "out")
    assert export_dir in run(
        "query", "daily_marketing", data_dir / "sf0.001", "--export", export_dir
    )
    assert spark.read.csv(export_dir, header=True).columns[:2] == [
        "date",
        "total_spend",
    ]
