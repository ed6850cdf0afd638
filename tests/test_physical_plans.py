"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_rows_equal, day, collect_rows
from tillmark.analytics import order_values
from tillmark.analytics.cleaning import clean_orders
from tillmark.analytics.customers import resolve_identities
from tillmark.functions.dates import is_in_dates
from tillmark.plans import merges, star_schema, winners
from tillmark.queries import get_all_queries, inputs
from tillmark.scratch import get_checkpoint_dir
from tillmark.session import clone_session
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import CLEANED_ORDERS, Warehouse

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    return clone_session(spark, conf)


def test_clean_orders_partially_aggregates_before_single_shuffle(
    spark, typical_extract, plan_of
):
    plan = plan_of(clean_orders(inputs.raw_transactions(spark, typical_extract)))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_max" in before_shuffle and "Filter" in after_shuffle


def test_report_prunes_campaign_id_and_joins_daily_aggregates(
    large, typical_extract, plan_of
):
    plan = plan_of(inputs.report(large, typical_extract))
    assert "campaign_id" not in plan
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))[1:] == [
        "order_id",
        "transaction_date",
    ]


@pytest.mark.parametrize("name", ["top_campaigns_monthly", "best_spend_plans"])
def test_top_n_queries_use_partial_window_group_limit(
    spark, typical_extract, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(QUERIES[name](spark, typical_extract))
    )


@pytest.mark.parametrize(
    "name",
    [
        "campaign_carryover",
        "cohort_payback",
        "landing_file_audit",
        "order_value_percentiles",
        "rank_order_versions",
        "repeat_order_gaps",
        "roas_anomaly_days",
        "roi_monthly_growth",
        "rolling_roas",
        "suspected_double_orders",
    ],
)
def test_no_single_partition_cross_join_or_python_udf(
    large, awkward_extract, plan_of, name
):
    plan = plan_of(QUERIES[name](large, awkward_extract))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|InPandas", plan)


def test_merged_orders_scan_has_pushdown_and_no_shuffle(
    large, tmp_path, typical_extract, plan_of
):
    warehouse = Warehouse(large, str(tmp_path))
    merges.start_orders(warehouse, inputs.raw_transactions(large, typical_extract))
    merges.merge_orders(
        warehouse, read_extract(large, typical_extract, "transaction_feed")
    )
    filtered_df = warehouse.read(CLEANED_ORDERS).where(
        is_in_dates("transaction_date", [day(1), day(2)])
    )
    plan = plan_of(filtered_df)
    assert "Exchange" not in plan and re.search(
        r"PushedFilters: [^]]*In\(transaction_date", plan
    )


@pytest.mark.parametrize(
    "filter_words", [1 << 21, 1], ids=["roomy filter", "overfull filter"]
)
def test_small_merge_is_append_only_and_reads_deduplicate_only_affected_orders(
    large, tmp_path, typical_extract, plan_of, monkeypatch, filter_words
):
    monkeypatch.setattr(winners, "_FILTER_WORDS", filter_words)
    warehouse = Warehouse(large, str(tmp_path))
    raw_df = inputs.raw_transactions(large, typical_extract)
    feed_df = read_extract(large, typical_extract, "transaction_feed")
    late_df = feed_df.where("transaction_date LIKE '2025-__-1_'")
    merges.start_orders(warehouse, raw_df)
    table = warehouse.table(CLEANED_ORDERS)
    folders_before = table.current().folders
    merges.merge_orders(warehouse, late_df)
    assert set(folders_before) < set(table.current().folders)
    expected = collect_rows(clean_orders(raw_df.union(late_df.select(*raw_df.columns))))
    assert_rows_equal(table.read(), expected)
    unaffected_plan = plan_of(table.read()).partition("SortAggregate")[0]
    assert re.search("BroadcastHashJoin.*LeftAnti", unaffected_plan)
    assert re.findall(r"Exchange hashpartitioning\((.*?)#", unaffected_plan) == [
        "_groupingexpression"
    ]
    winners.compact_versions(table)
    assert_rows_equal(table.read(), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, warehouse, monkeypatch
):
    # Five IDs per word matches the load of ten million appended orders on a full-size filter.
    monkeypatch.setattr(winners, "_FILTER_WORDS", 1_000)
    ids_df = spark.range(100_000).selectExpr(
        "string(id) AS order_id", f"id AS {winners.RANK}"
    )
    table = warehouse.table(CLEANED_ORDERS)
    table.replace(ids_df)
    matched_df = winners.lookup_current_versions(
        table, ids_df.where(f"{winners.RANK} < 5000")
    )
    ranks = {rank for _, rank in matched_df.collect()}
    assert ranks >= set(range(5_000)) and len(ranks) < 5_000 + 0.02 * 95_000


def test_order_and_fact_writes_add_no_extra_shuffle(
    large, tmp_path, typical_extract, plan_of, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, *args, **kwargs):
        writes.append((path, writer._df))
        original_write(writer, path, *args, **kwargs)

    def get_shuffle_keys(name):
        plans = (
            plan_of(df) for path, df in writes if f"/{name.replace('.', '/')}/" in path
        )
        return [
            set(re.findall(r"Exchange \w+partitioning\((\w+)", plan)) for plan in plans
        ]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    warehouse = Warehouse(large, str(tmp_path))
    merges.start_orders(warehouse, inputs.raw_transactions(large, typical_extract))
    merges.merge_orders(
        warehouse, read_extract(large, typical_extract, "transaction_feed")
    )
    star_schema.load_star_schema(warehouse)
    assert get_shuffle_keys(CLEANED_ORDERS) == [
        {"order_id"},
        {"order_id", "_groupingexpression"},
    ]
    assert get_shuffle_keys(star_schema.ORDER_FACTS) == [{"customer_email"}]

    for file in (tmp_path / "gold" / "order_facts").rglob("*.parquet"):
        dates = pq.read_table(file)["date"].drop_null().to_pylist()
        assert dates == sorted(dates)


def test_daily_sales_scans_and_shuffles_orders_once(large, typical_extract, plan_of):
    plan = plan_of(QUERIES["daily_sales"](large, typical_extract))
    assert (
        plan.count("FileScan") == plan.count("Exchange hashpartitioning(order_id") == 1
    )


def test_identity_resolution_scans_raw_table_once(large, typical_extract):
    raw_df = inputs.raw_transactions(large, typical_extract)
    rows_read = large.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    resolve_identities(raw_df.mapInArrow(count_rows, raw_df.schema)).collect()
    assert rows_read.value == raw_df.count()


def test_quantile_sketches_are_merged_in_stages(
    large, typical_extract, plan_of, monkeypatch
):
    monkeypatch.setattr(order_values, "materialize", lambda df: df)
    plan = plan_of(QUERIES["approx_order_value_quantiles"](large, typical_extract))
    assert "Expand" not in plan
    assert re.search(
        r"hashpartitioning\(date#\d+, \d+\)(.*\n)+.*hashpartitioning\(.*_group", plan
    )


def test_checkpoint_dir_is_resolved_from_session_config():
    def make_mock_session(master, **conf):
        context = Mock(master=master, **{"getCheckpointDir.return_value": None})
        return Mock(sparkContext=context, conf=conf)

    cluster_session = make_mock_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs://shared/scratch/"}
    )
    assert get_checkpoint_dir(cluster_session) == "hdfs://shared/scratch"
    assert Path(get_checkpoint_dir(make_mock_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="every executor can reach"):
        get_checkpoint_dir(make_mock_session("yarn"))
