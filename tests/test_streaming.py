"""Tests for streaming jobs, with restarts between inputs and crashes between write and commit."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support import (
    INF,
    MODEL_DAYS_SCHEMA,
    NAN,
    assert_rows_equal,
    campaign_rows,
    day,
    make_ingestion_metadata,
    table,
    transactions,
    write_file,
)
from tillmark.plans import incremental, merges, predictions, winners
from tillmark.schemas import (
    FILE_LINES_SCHEMA,
    MARKETING_FEED_SCHEMA,
    SPEND_PLANS_SCHEMA,
    TRANSACTION_FEED_SCHEMA,
    TRANSACTIONS_SOURCE,
)
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import CLEANED_ORDERS, ROI_DASHBOARD
from tillmark.streaming import feeds, ingest, orders
from tillmark.streaming.runtime import read_parquet_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a per-schema directory and reads it as a stream."""

    def append_rows(schema, *rows):
        source_dir = str(tmp_path / "-".join(schema.names))
        table(spark, rows, schema).coalesce(1).write.parquet(source_dir, mode="append")
        return read_parquet_stream(spark, source_dir, schema)

    return append_rows


@pytest.fixture
def run_with_crash(monkeypatch):
    """Crash a job right after it publishes table ``at`` (default: any table), then rerun it."""

    def run(start_query, at=None):
        original_publish = Table._publish

        def publish_and_crash(self, version):
            original_publish(self, version)
            if at is None or self.name == at:
                raise RuntimeError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Table, "_publish", publish_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_orders_are_inserted_updated_and_deleted(warehouse, deliver, run_with_crash):
    first_batch = [
        (*make_ingestion_metadata(1), "a", "A@x", 5.0, "2026-01-02"),
        (*make_ingestion_metadata(2), "b", "b@x", 6.0, None),
    ]
    orders.maintain_orders(
        warehouse, deliver(TRANSACTION_FEED_SCHEMA, *first_batch)
    ).awaitTermination()
    expected_inserts = [("a", "a@x", 5.0, day(2)), ("b", "b@x", 6.0, None)]
    assert_rows_equal(warehouse.read(CLEANED_ORDERS), expected_inserts)

    stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(3), "a", "A@x", NAN, "2026-01-03"),
        (*make_ingestion_metadata(4), "b", "b@x", 7.0, "2026-01-01"),
        (*make_ingestion_metadata(5), "b", "b@x", 8.0, "never"),
    )
    run_with_crash(lambda: orders.maintain_orders(warehouse, stream))
    stale_stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(6, hour=-9000), "a", "A@x", 9.0, "2026-01-02"),
    )
    orders.maintain_orders(warehouse, stale_stream).awaitTermination()
    assert_rows_equal(warehouse.read(CLEANED_ORDERS), [("b", "b@x", 7.0, day(1))])
    assert_rows_equal(
        warehouse.read(merges.ORDER_FEED_QUARANTINE).select("row_id"), [(5,)]
    )


@pytest.mark.parametrize(
    "crash_at", [CLEANED_ORDERS, orders.DAILY_SALES, ROI_DASHBOARD]
)
def test_streaming_report_retracts_superseded_values(
    warehouse, deliver, run_with_crash, crash_at
):
    sales_stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(1), "a", "a@x", 8.0, "2026-01-01"),
    )
    spend_rows = [
        (*make_ingestion_metadata(n, hour=1), "c", 4.0, 1, 1, f"2026-01-0{n}")
        for n in (1, 2)
    ]
    orders.maintain_report(
        warehouse, sales_stream, deliver(MARKETING_FEED_SCHEMA, *spend_rows)
    ).awaitTermination()
    assert_rows_equal(
        warehouse.read(ROI_DASHBOARD), [(day(1), 8.0, 1, 4.0, 1, 1, 2.0, 4.0)]
    )

    sales_stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(2), "a", "a@x", 6.0, "2026-01-02"),
    )
    marketing_stream = deliver(
        MARKETING_FEED_SCHEMA,
        (*make_ingestion_metadata(3, hour=1), "c", 2.0, None, 5, "2026-1-2"),
        (*make_ingestion_metadata(4, hour=0), "c", 99.0, 9, 9, "2026-01-02"),
    )
    run_with_crash(
        lambda: orders.maintain_report(warehouse, sales_stream, marketing_stream),
        at=crash_at,
    )
    assert_rows_equal(
        warehouse.read(ROI_DASHBOARD), [(day(2), 6.0, 1, 2.0, None, 5, 3.0, 2.0)]
    )


def test_micro_batches_update_large_table_without_rescanning_it(
    spark, warehouse, deliver
):
    columns = [col("id").cast("string"), lit("a@x"), lit(0.25), lit("2026-01-01")]
    raw_df = (
        spark.range(50_000).select(*columns).toDF(*TRANSACTION_FEED_SCHEMA.names[2:])
    )
    merges.start_orders(warehouse, raw_df)
    marketing_stream = deliver(
        MARKETING_FEED_SCHEMA,
        (*make_ingestion_metadata(1), "c", 1.0, 1, 1, "2026-01-01"),
    )

    def ingest_and_get_revenue(*versions):
        sales_stream = deliver(
            TRANSACTION_FEED_SCHEMA,
            *((*make_ingestion_metadata(0), *version) for version in versions),
        )
        orders.maintain_report(
            warehouse, sales_stream, marketing_stream
        ).awaitTermination()
        return warehouse.read(ROI_DASHBOARD).first().total_revenue

    files = [
        Path(urlparse(uri).path) for uri in warehouse.read(CLEANED_ORDERS).inputFiles()
    ]
    assert (
        ingest_and_get_revenue(
            ("1", "a@x", 1e18, "2026-01-01"), ("2", "a@x", INF, "2026-01-01")
        )
        == INF
    )
    # Truncate the data files so that any scan of the stored orders fails.
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"")
    refunds = [(order_id, "a@x", -1.0, "2026-01-02") for order_id in "123"]
    assert (
        ingest_and_get_revenue(*refunds, ("4", "a@x", 9.0, "2025-12-31"))
        == 49_997 * 0.25
    )

    for file, content in original_contents.items():
        file.write_bytes(content)
    warehouse.register("live_")
    assert spark.table(f"live_{CLEANED_ORDERS}").count() == 49_997
    merges.merge_orders(
        warehouse,
        table(
            spark, [(*make_ingestion_metadata(9), *refunds[0])], TRANSACTION_FEED_SCHEMA
        ),
    )
    winners.compact_versions(warehouse.table(CLEANED_ORDERS))
    assert warehouse.table(CLEANED_ORDERS).read_stored().count() == 50_000


@pytest.mark.parametrize("n_stored", [0, 1_000], ids=["folding", "appending"])
def test_streaming_and_batch_merges_can_be_interleaved(
    spark, warehouse, deliver, n_stored
):
    existing_rows = [(f"old{n}", "a@x", 1.0, "2025-01-01") for n in range(n_stored)]
    raw_df = transactions(spark, *existing_rows)
    incremental.initialize_report(
        warehouse, raw_df, campaign_rows(spark, ("c", 1.0, 1, 1, "2026-01-01"))
    )
    empty_marketing_df = table(spark, [], MARKETING_FEED_SCHEMA)

    def run_stream(*rows):
        streams = deliver(TRANSACTION_FEED_SCHEMA, *rows), deliver(
            MARKETING_FEED_SCHEMA
        )
        orders.maintain_report(warehouse, *streams).awaitTermination()

    def run_merge(*rows):
        incremental.merge_into_report(
            warehouse, table(spark, rows, TRANSACTION_FEED_SCHEMA), empty_marketing_df
        )

    for apply_updates, amounts, expected_revenue in [
        (run_stream, {"a": 1.0}, 1.0),
        (run_merge, {"b": 10.0}, 11.0),
        (run_merge, {"a": 3.0}, 13.0),
        # This version of "a" is new to the streaming state, but the batch merge has superseded it.
        (run_stream, {"a": 2.0, "c": 100.0}, 113.0),
    ]:
        apply_updates(
            *(
                (*make_ingestion_metadata(0), order_id, "a@x", amount, "2026-01-01")
                for order_id, amount in amounts.items()
            )
        )
        staged_df = warehouse.read(CLEANED_ORDERS).filter(
            "transaction_date = '2026-01-01'"
        )
        assert warehouse.read(ROI_DASHBOARD).first().total_revenue == expected_revenue
        assert staged_df.agg(F.sum("amount")).first()[0] == expected_revenue

    merges.start_orders(warehouse, raw_df)
    with pytest.raises(ValueError, match="started afresh"):
        run_stream()


def test_intermediate_order_versions_are_compressed_with_only_required_columns(
    spark, warehouse, deliver, tmp_path
):
    merges.start_orders(
        warehouse, transactions(spark, ("stored", "a@x", 1.0, "2026-01-01"))
    )
    stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(1), "streamed", "b@x", 2.0, "2026-01-01"),
    )
    orders.maintain_orders(warehouse, stream).awaitTermination()
    files = list(
        (tmp_path / "warehouse" / "_streams" / "order_winners").glob("*.parquet")
    )
    assert {file.suffixes[-2] for file in files} == {".zstd"}
    required_columns = (
        "order_id",
        winners.RANK,
        winners.VALID,
        "transaction_date",
        "amount",
    )
    assert {tuple(pq.read_schema(file).names) for file in files} == {required_columns}
    assert sorted(pq.read_table(files)["order_id"].to_pylist()) == [
        "stored",
        "streamed",
    ]


def test_compaction_bounds_folder_count_in_long_running_stream(
    spark, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr(winners, "MAX_APPENDS", 2)
    existing_rows = [(f"old{n}", "a@x", 1.0, "2026-01-01") for n in range(45)]
    merges.start_orders(warehouse, transactions(spark, *existing_rows))
    orders_table = warehouse.table(CLEANED_ORDERS)
    folder_and_row_counts = []
    for amount in range(2, 8):
        stream = deliver(
            TRANSACTION_FEED_SCHEMA,
            (*make_ingestion_metadata(0), "old0", "a@x", float(amount), "2026-01-01"),
        )
        orders.maintain_orders(warehouse, stream).awaitTermination()
        assert tuple(orders_table.read().agg(count("*"), F.sum("amount")).first()) == (
            45,
            44 + amount,
        )
        folder_and_row_counts.append(
            (len(orders_table.current().folders), orders_table.read_stored().count())
        )
    assert folder_and_row_counts == [
        (2, 46),
        (3, 47),
        (3, 48),
        (3, 49),
        (1, 45),
        (2, 46),
    ]


def test_restatement_replaces_previous_values_in_monthly_totals(
    warehouse, deliver, run_with_crash
):
    dates = ["2025-12-31", "2026-01-01", "2026-01-02"]
    first_batch = [
        (*make_ingestion_metadata(n), "c", 10.0, 1, 1, date_str)
        for n, date_str in enumerate(dates)
    ]
    feeds.maintain_campaign_months(
        warehouse, deliver(MARKETING_FEED_SCHEMA, *first_batch)
    ).awaitTermination()
    restated_stream = deliver(
        MARKETING_FEED_SCHEMA,
        (*make_ingestion_metadata(7), "c", 3.0, None, 1, "2026-1-2"),
    )
    run_with_crash(lambda: feeds.maintain_campaign_months(warehouse, restated_stream))
    null_date_stream = deliver(
        MARKETING_FEED_SCHEMA, (*make_ingestion_metadata(8), "c", 3.0, 1, 1, None)
    )
    feeds.maintain_campaign_months(warehouse, null_date_stream).awaitTermination()
    assert_rows_equal(
        warehouse.read(incremental.CAMPAIGN_MONTHS),
        [("c", date(2025, 12, 1), 1, 10.0, 1, 1), ("c", day(1), 2, 13.0, 1, 2)],
    )


def test_resent_versions_are_deduplicated(spark, warehouse, deliver, run_with_crash):
    original_conf = spark.conf.getAll
    versions = [
        ("o", None, NAN, None),
        ("o", "a@x", 1.0, "soon"),
        ("o", "A@x", 1.0, "soon"),
    ]

    def send_versions(*indices):
        return deliver(
            TRANSACTION_FEED_SCHEMA,
            *((*make_ingestion_metadata(i), *versions[i]) for i in indices),
        )

    feeds.drop_resends(warehouse, send_versions(0, 0)).awaitTermination()
    assert_rows_equal(warehouse.read(feeds.DISTINCT_VERSIONS), versions[:1])
    stream = send_versions(0, 1, 1)
    run_with_crash(lambda: feeds.drop_resends(warehouse, stream))
    feeds.drop_resends(warehouse, send_versions(0, 1, 2)).awaitTermination()
    assert_rows_equal(warehouse.read(feeds.DISTINCT_VERSIONS), versions)
    assert spark.conf.getAll == original_conf


def test_late_rows_are_counted_in_their_original_hourly_window(
    warehouse, deliver, run_with_crash
):
    first_batch = [
        (*make_ingestion_metadata(1, 0.5), "o", None, 1.0, "2026-1-9"),
        (*make_ingestion_metadata(2, 900), "o", "@", 1.0, ""),
    ]
    feeds.watch_feed_quality(
        warehouse, deliver(TRANSACTION_FEED_SCHEMA, *first_batch)
    ).awaitTermination()
    late_stream = deliver(
        TRANSACTION_FEED_SCHEMA,
        (*make_ingestion_metadata(3, 0.9), "o", "@", NAN, "2026-01-08"),
    )
    run_with_crash(lambda: feeds.watch_feed_quality(warehouse, late_stream))
    assert_rows_equal(
        warehouse.read(feeds.FEED_QUALITY),
        [(day(10), 0, 2, 1, 1, 0, 1), (day(47), 12, 1, 0, 0, 1, 0)],
    )


def test_plans_are_scored_exactly_once_by_saved_model(
    spark, warehouse, deliver, run_with_crash
):
    history = [(day(n), 10.0 * n, 5, 5, 1.0 + n) for n in range(1, 4)]
    predictions.train_model(warehouse, table(spark, history, MODEL_DAYS_SCHEMA))
    feeds.score_plans(
        warehouse, deliver(SPEND_PLANS_SCHEMA, (1, None, 50.0, 5, 5))
    ).awaitTermination()
    plans_stream = deliver(
        SPEND_PLANS_SCHEMA, (2, None, NAN, 5, 5), (3, day(1), 0.0, 5, 5)
    )
    run_with_crash(lambda: feeds.score_plans(warehouse, plans_stream))
    expected = [(1, 6.0, 300.0), (2, None, None), (3, 1.0, 0.0)]
    assert_rows_equal(warehouse.read(feeds.SCORED_PLANS), expected)


def test_lines_are_appended_once_and_malformed_lines_quarantined(
    warehouse, deliver, run_with_crash
):
    # The unclosed quote is a synthetic test case.
    first_stream = deliver(
        FILE_LINES_SCHEMA,
        ("f", 1, "h,h,1,h"),
        ("f", 2, 'o,"cut off'),
        ("f", 3, "o,,1,"),
    )
    run_with_crash(
        lambda: ingest.ingest_lines(warehouse, first_stream, TRANSACTIONS_SOURCE)
    )
    second_stream = deliver(FILE_LINES_SCHEMA, ("f", 4, "o,,1,"), ("f", 5, ""))
    ingest.ingest_lines(
        warehouse, second_stream, TRANSACTIONS_SOURCE
    ).awaitTermination()
    loaded_df = ingest.read_with_provenance(warehouse, TRANSACTIONS_SOURCE)
    assert_rows_equal(loaded_df, [("f", n, "o", None, 1.0, None) for n in (3, 4)])
    quarantine_df = warehouse.read(
        ingest.get_quarantine_table_name(TRANSACTIONS_SOURCE)
    )
    assert_rows_equal(
        quarantine_df, [("transactions", "f", 2, 'o,"cut off', "bad_shape")]
    )


def test_landing_files_are_ingested_incrementally(warehouse, tmp_path, run_with_crash):
    landing_dir = write_file(
        tmp_path / "landing" / "a [1] 100%.csv", "header", "a,,1,", "", "b,,x,"
    )
    ingest.ingest_files(warehouse, landing_dir, TRANSACTIONS_SOURCE).awaitTermination()
    write_file(tmp_path / "landing" / "zero-bytes.csv")
    for name in ("c", "d"):
        write_file(
            tmp_path / "landing" / "later" / f"{name}.csv", "header", "", f"{name},,2,"
        )
    run_with_crash(
        lambda: ingest.ingest_files(
            warehouse, landing_dir, TRANSACTIONS_SOURCE, None, 1
        )
    )
    loaded_df = ingest.read_with_provenance(warehouse, TRANSACTIONS_SOURCE)
    assert_rows_equal(
        loaded_df.select("order_id", "line_no"), [("a", 2), ("c", 3), ("d", 3)]
    )
    quarantine_df = warehouse.read(
        ingest.get_quarantine_table_name(TRANSACTIONS_SOURCE)
    )
    assert_rows_equal(quarantine_df.select("line_no", "reason"), [(4, "bad_number")])
