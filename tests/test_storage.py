"""Tests for read consistency of tables, the warehouse and exports during and after writes."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, md5

from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    day,
    with_failing_task,
    table,
    transactions,
)
from tillmark.schemas import TRANSACTIONS_SCHEMA
from tillmark.session import clone_session
from tillmark.sources.exports import CsvExport
from tillmark.sources.tables import TableNotFound
from tillmark.sources.versions import VersionLog
from tillmark.sources.warehouse import Warehouse

KEY_VALUE_SCHEMA = "key int, value string"
DATED_SCHEMA = "key int, value string, date date"


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(spark, warehouse):
    target = warehouse.table("gold.numbers")
    target.replace(table(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    snapshot_df = target.read()
    target.replace(table(spark, [(2.5,)], "other double"))
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(target.read(), [(2.5,)])
    assert len(target.unused_folders()) == 1


@pytest.mark.parametrize("by_month", [None, "date"])
def test_failed_write_keeps_previous_version_and_leaves_no_orphan_files(
    spark, warehouse, by_month
):
    target = warehouse.table("gold.numbers")
    target.replace(table(spark, [(1, "old", None)], DATED_SCHEMA), by_month=by_month)
    failing_df = with_failing_task(table(spark, [(1, "new", day(1))], DATED_SCHEMA))
    for write in (target.replace, target.append, lambda df: target.merge(df, ["key"])):
        with pytest.raises(PySparkException, match="simulated outage"):
            write(failing_df)
    assert_rows_equal(target.read(), [(1, "old", None)])
    assert target.unused_folders() == []


@pytest.mark.parametrize("by_month", [None, "date"])
def test_merge_upserts_by_key(spark, warehouse, by_month):
    rng = random.Random(1)
    target = warehouse.table("staging.pairs")
    dates = [None, day(1), day(2), day(40), day(400)]
    expected = {key: (key, "first", rng.choice(dates)) for key in range(20)}
    target.replace(table(spark, expected.values(), DATED_SCHEMA), by_month=by_month)
    for batch in range(4):
        updates = {
            key: (key, f"v{batch}", rng.choice(dates))
            for key in rng.sample(range(25), 2)
        }
        affected_dates = {
            rows[key][2]
            for rows in (updates, expected)
            for key in updates
            if key in rows
        }
        target.merge(
            table(spark, updates.values(), DATED_SCHEMA), ["key"], days=affected_dates
        )
        expected |= updates
    assert_rows_equal(target.read(), expected.values())


def test_merge_rewrites_only_affected_month_partitions(spark, warehouse):
    target = warehouse.table("staging.pairs")
    target.replace(
        table(spark, [(1, "a", day(1)), (2, "b", day(40))], DATED_SCHEMA),
        by_month="date",
    )
    jan_partition, feb_partition = target.current().folders
    target.merge(
        table(spark, [(2, "c", day(41))], DATED_SCHEMA),
        ["key"],
        days=[day(40), day(41)],
    )
    assert (
        jan_partition in target.current().folders
        and feb_partition not in target.current().folders
    )
    assert [path.endswith(feb_partition) for path in target.unused_folders()] == [True]


def test_merge_parallelism_scales_with_table_size(spark, tmp_path):
    conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    }
    session = clone_session(spark, conf)
    target = Warehouse(session, str(tmp_path)).table("staging.pairs")
    file_counts = []
    target.replace(table(session, [(0, "a", day(1))], DATED_SCHEMA), by_month="date")
    for num_rows in (10, 200_000):
        key = col("id").cast("int").alias("key")
        value = md5(key.cast("string")).alias("value")
        date = lit(day(1)).alias("date")
        target.merge(
            session.range(num_rows, numPartitions=16).select(key, value, date), ["key"]
        )
        file_counts.append(len(target.read().inputFiles()))
    assert file_counts[0] == 1 and file_counts[1] >= 5


def test_append_keeps_all_rows_and_allows_metadata_columns_and_tags(spark, warehouse):
    target = warehouse.table("raw.pairs")
    df = table(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    target.append(df, tags={"run_id": "bulk"})
    target.append(df.withColumn("_origin", lit("stream")), tags={"batch": 1})
    with pytest.raises(ValueError, match="has the columns"):
        target.append(df.drop("value"))
    target.compact()
    assert len(target.current().folders) == 1 and target.tags() == {
        "run_id": "bulk",
        "batch": 1,
    }
    assert_rows_equal(target.read(), [(1, "a")] * 2)
    assert_rows_equal(target.read_stored(), [(1, "a", None), (1, "a", "stream")])


def test_version_log_finds_latest_version_and_rejects_overwrites(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path))
    for version in range(1, 12):
        assert log.latest_number() == version - 1
        log.publish(version, {"number": version})
    with pytest.raises(FileExistsError):
        log.publish(11, {})
    assert log.record(11) == {"number": 11}


def test_new_session_resolves_tables_by_zone_and_name(spark, warehouse):
    for _ in range(2):
        warehouse.create_zones()
        warehouse.table("raw.empty").replace(transactions(spark))
        warehouse.table("gold.pairs").replace(
            table(spark, [(1, "a")], KEY_VALUE_SCHEMA)
        )
    reopened_warehouse = Warehouse(spark.newSession(), warehouse.folder.path)
    assert_rows_equal(
        reopened_warehouse.listing(), [("raw", "empty", 4, 0), ("gold", "pairs", 2, 1)]
    )
    with pytest.raises(TableNotFound):
        reopened_warehouse.read("staging.pairs")
    for name in ("pairs", "silver.pairs", "gold.../raw"):
        with pytest.raises(ValueError, match="not zone.name"):
            reopened_warehouse.table(name)


def test_registered_views_reflect_all_write_operations(spark, warehouse, tmp_path):
    df = table(
        spark, [(1, "a", day(1)), (2, "b", day(40)), (3, "c", None)], DATED_SCHEMA
    )
    df.write.parquet(str(tmp_path / "outside"))
    warehouse.table("raw.created").create(TRANSACTIONS_SCHEMA)
    warehouse.table("raw.appended").attach(str(tmp_path / "outside"), df.schema)
    for _ in range(2):
        warehouse.register("shop_")

    reopened_warehouse = Warehouse(spark, warehouse.folder.path)
    for _ in range(2):
        reopened_warehouse.table("raw.appended").append(
            df.withColumn("_origin", lit("stream"))
        )
    odd_keys_sql = "SELECT * FROM {rows} WHERE key % 2 = 1"
    reopened_warehouse.table("staging.changed").replace(
        df, by_month="date", view=odd_keys_sql
    )
    reopened_warehouse.table("staging.changed").merge(
        table(spark, [(1, "y", day(2))], DATED_SCHEMA), ["key"]
    )
    reopened_warehouse.table("gold.empty").replace(df.limit(0), by_month="date")
    reopened_warehouse.table("gold.reshaped").replace(df)
    reopened_warehouse.table("gold.reshaped").replace(df.select("value"))
    with pytest.raises(PySparkException, match="simulated outage"):
        reopened_warehouse.table("gold.reshaped").replace(with_failing_task(df))

    assert_rows_equal(
        spark.table("shop_staging.changed"), [(1, "y", day(2)), (3, "c", None)]
    )
    assert_rows_equal(spark.table("shop_gold.reshaped"), zip("abc"))
    for name in warehouse.table_names():
        view_df = spark.table(f"shop_{name}")
        stored_df = warehouse.read(name)
        assert view_df.dtypes == stored_df.dtypes
        assert_rows_equal(view_df, stored_df.collect())


def test_csv_export_round_trips(spark, tmp_path):
    # Generate strings from tokens that CSV dialects handle inconsistently.
    rng = random.Random(5)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "é",
        "雲",
        "null",
        "\x00",
    ]
    amounts = [
        None,
        NAN,
        INF,
        -INF,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -123456789.125,
    ]

    def generate_text():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    rows = [
        (generate_text(), generate_text(), rng.choice(amounts), generate_text())
        for _ in range(3000)
    ]
    rows += [
        (None, None, None, None),
        ("order_id", "customer_email", 1.0, "transaction_date"),
    ]
    export = CsvExport(spark, str(tmp_path / "export"))
    export.replace(transactions(spark, ("earlier", None, None, None)))
    export_dir = Path(urlparse(export.replace(transactions(spark, *rows))).path)

    assert export_dir == tmp_path / "export"
    expected = [tuple(None if value == "" else value for value in row) for row in rows]
    assert_rows_equal(export.read(TRANSACTIONS_SCHEMA), expected)
    emails = []
    for path in export_dir.rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            emails += [record["customer_email"] for record in csv.DictReader(csv_file)]
    assert sorted(emails) == sorted(row[1] or "" for row in rows)


def test_failed_export_keeps_previous_data_and_empty_export_overwrites_it(
    spark, tmp_path
):
    export = CsvExport(spark, str(tmp_path / "export"))
    df = transactions(spark, ("o", "a@x", 1.0, None))
    export.replace(df)
    files_before = sorted(tmp_path.rglob("*.csv"))
    with pytest.raises(PySparkException, match="simulated outage"):
        export.replace(with_failing_task(df.union(df)))
    assert sorted(tmp_path.rglob("*.csv")) == files_before
    assert_rows_equal(export.read(TRANSACTIONS_SCHEMA), df.collect())
    export.replace(df.limit(0))
    assert_rows_equal(export.read(TRANSACTIONS_SCHEMA), [])


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="no export"):
        CsvExport(spark, str(tmp_path)).replace(transactions(spark))


@pytest.mark.parametrize("by_month", [None, "date"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, by_month
):
    gzip_session = clone_session(spark, {"spark.sql.parquet.compression.codec": "gzip"})
    for session, suffix in [(spark, ".zstd.parquet"), (gzip_session, ".gz.parquet")]:
        target = Warehouse(session, str(tmp_path)).table("staging.rows")
        target.replace(
            table(session, [(1, "a", day(1))], DATED_SCHEMA), by_month=by_month
        )
        assert [file.endswith(suffix) for file in target.read().inputFiles()] == [True]
