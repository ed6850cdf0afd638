"""Tests for parsing and loading landing files. All malformed lines are synthetic."""

import csv
import gzip
import random
import re

import pytest

from tests.support import NAN, assert_rows_equal, collect_rows, table, write_file
from tillmark.plans.loads import (
    QUARANTINE,
    LoadRefused,
    load_strictly,
    load_with_quarantine,
)
from tillmark.schemas import MARKETING_SOURCE, TRANSACTIONS_SOURCE
from tillmark.session import clone_session
from tillmark.sources.landing import (
    DeliveryMissing,
    parse_records,
    read_lines,
    read_records,
)
from tillmark.sources.warehouse import RAW_MARKETING, RAW_TRANSACTIONS

HEADER = "id,buyer,total,booked on"


def parse(spark, lines, source):
    return parse_records(
        table(spark, [(line,) for line in lines], "line string"), source
    )


def reference_split_fields(line):
    """Return a CSV line's fields, or ``None`` if they do not round-trip with the same quoting."""
    remaining = line + ","
    fields = next(csv.reader([line]), [""])
    for field in fields:
        is_quoted = remaining.startswith('"')
        serialized = '"' + field.replace('"', '""') + '",' if is_quoted else field + ","
        if not remaining.startswith(serialized) or ('"' in field and not is_quoted):
            return None
        remaining = remaining[len(serialized) :]
    return [field or None for field in fields]


def test_parser_matches_reference_on_random_lines(spark):
    rng = random.Random(3)
    tokens = ["a", "1", ",", ",", ",", '"', '""', '","', " ", "\\", "é"]
    lines = {
        "".join(rng.choices(tokens, k=rng.randrange(1, 11))) for _ in range(20_000)
    }
    valid_count = 0
    for line, *values, reason in collect_rows(parse(spark, lines, TRANSACTIONS_SOURCE)):
        fields = reference_split_fields(line)
        if fields is None or len(fields) != 4:
            assert reason == "bad_shape", line
        elif fields[0] is None:
            assert reason == "missing_id", line
        elif fields[2] and not re.fullmatch("1+", fields[2]):
            assert reason == "bad_number", line
        else:
            valid_count += 1
            fields[2] = fields[2] and float(fields[2])
            assert (values, reason) == (fields, None)
    assert valid_count > 50


def test_numbers_are_parsed_strictly(spark):
    spends = {
        "1": 1.0,
        "-.5": -0.5,
        "+2.": 2.0,
        "1E-2": 0.01,
        '"3.5"': 3.5,
        "NaN": NAN,
        '""': None,
    }
    counts = {"+7": 7, "007": 7, "-9223372036854775808": -(2**63)}
    valid_lines = [f"c,{text},,," for text in spends] + [
        f"c,,{text},," for text in counts
    ]
    invalid_lines = [
        f"c,{text},,,"
        for text in [".", "1e", " 1", "1f", "0x1", "nan", "Infinity", "１"]
    ]
    invalid_lines += [
        f"c,,,{text},"
        for text in ["1.0", "1e3", "9223372036854775808", "1 ", "NaN", "-"]
    ]
    parsed_df = parse(spark, valid_lines + invalid_lines, MARKETING_SOURCE)
    assert_rows_equal(
        parsed_df.filter("reason IS NULL").select("ad_spend", "clicks"),
        [(value, None) for value in spends.values()]
        + [(None, value) for value in counts.values()],
    )
    assert_rows_equal(
        parsed_df.filter("reason = 'bad_number'").select("line"),
        [(line,) for line in invalid_lines],
    )


def test_long_quoted_field_is_not_truncated(spark):
    email = 'x",' * 100_000
    line = 'o,"' + email.replace('"', '""') + '",1,'
    assert parse(spark, [line], TRANSACTIONS_SOURCE).first().customer_email == email


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    files = {
        f"part {n}.csv": [f"{n}-{i}" * (i % 7) for i in range(n * 300)]
        for n in range(4)
    }
    for name, lines in files.items():
        write_file(tmp_path / "nested" / name, *lines, line_end="\r\n")
    files["packed.csv.gz"] = ["header", "record"]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"header\nrecord"))
    small_split_session = clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": "1000"}
    )

    numbered_lines = collect_rows(read_lines(small_split_session, str(tmp_path)))
    assert_rows_equal(
        [
            (path.rpartition("/")[2].replace("%20", " "), *rest)
            for path, *rest in numbered_lines
        ],
        [
            (name, i, line)
            for name, lines in files.items()
            for i, line in enumerate(lines, 1)
        ],
    )
    records = [(line,) for lines in files.values() for line in lines[1:] if line]
    assert_rows_equal(
        read_records(small_split_session, str(tmp_path)).select("line"), records
    )


def test_load_skips_headers_and_compacts_small_files(spark, warehouse, tmp_path):
    line_endings, expected = ["\n", "\r\n", "\r"], []
    for file_index in range(400):
        order_ids = [f"o{file_index}-{i}" for i in range(file_index % 4)]
        lines = [f"{order_id},,," for order_id in ("first", *order_ids)]
        landing_dir = write_file(
            tmp_path / "in" / f"{file_index}.csv",
            *lines,
            line_end=line_endings[file_index % 3],
        )
        expected += order_ids
    load_strictly(warehouse, TRANSACTIONS_SOURCE, landing_dir)
    loaded_df = warehouse.read(RAW_TRANSACTIONS)
    assert_rows_equal(loaded_df.select("order_id"), zip(expected))
    assert len(loaded_df.inputFiles()) <= spark.sparkContext.defaultParallelism + 1


def test_load_skips_exactly_the_first_line_of_each_file(warehouse, tmp_path):
    record = ' o1,"a""b,c\\@d ",1.5,soon'
    write_file(tmp_path / "in" / "a.csv", record, record, "", record)
    write_file(tmp_path / "in" / "b.csv", "", 'o2,"",,')
    landing_dir = write_file(tmp_path / "in" / "c.csv", HEADER)
    for _ in range(2):
        load_strictly(warehouse, TRANSACTIONS_SOURCE, landing_dir)
    expected = [(" o1", 'a"b,c\\@d ', 1.5, "soon")] * 2 + [("o2", None, None, None)]
    assert_rows_equal(warehouse.read(RAW_TRANSACTIONS), expected)


@pytest.mark.parametrize(
    "line", [",a,1,x", "o,a,abc,x", "o,a,1", "o,a,1,x,y", 'o,"a,1,x', " "]
)
def test_malformed_record_fails_strict_load_and_leaves_table_unchanged(
    warehouse, tmp_path, line
):
    load_strictly(
        warehouse,
        TRANSACTIONS_SOURCE,
        write_file(tmp_path / "1" / "a", HEADER, "old,,,"),
    )
    malformed_dir = write_file(
        tmp_path / "2" / "culprit.csv", HEADER, "new,,,", line, line
    )
    with pytest.raises(LoadRefused, match="2 faulty records.*culprit.csv"):
        load_strictly(warehouse, TRANSACTIONS_SOURCE, malformed_dir)
    assert_rows_equal(warehouse.read(RAW_TRANSACTIONS), [("old", None, None, None)])
    assert warehouse.table(RAW_TRANSACTIONS).unused_folders() == []


def test_header_only_file_loads_empty_table(warehouse, tmp_path):
    load_strictly(
        warehouse, MARKETING_SOURCE, write_file(tmp_path / "in" / "a.csv", HEADER)
    )
    loaded_df = warehouse.read(RAW_MARKETING)
    assert loaded_df.schema == MARKETING_SOURCE.schema and loaded_df.isEmpty()


@pytest.mark.parametrize("name", ["_SUCCESS", "zero-bytes.csv"])
def test_empty_landing_folder_does_not_truncate_table(warehouse, tmp_path, name):
    load_strictly(
        warehouse,
        TRANSACTIONS_SOURCE,
        write_file(tmp_path / "1" / "a", HEADER, "old,,,"),
    )
    with pytest.raises(DeliveryMissing):
        load_strictly(warehouse, TRANSACTIONS_SOURCE, write_file(tmp_path / "2" / name))
    assert_rows_equal(warehouse.read(RAW_TRANSACTIONS), [("old", None, None, None)])


def test_load_with_quarantine_routes_each_record_to_exactly_one_table(
    spark, warehouse, tmp_path
):
    orders_dir = write_file(
        tmp_path / "t" / "a.csv", HEADER, "o,a@b,1,x", "", ",a@b,1,x", HEADER
    )
    campaigns_dir = write_file(
        tmp_path / "m" / "a.csv", HEADER, "c;1;2;3;x", "c,1,2,3,x"
    )
    lines_by_source = {
        TRANSACTIONS_SOURCE: read_lines(spark, orders_dir),
        MARKETING_SOURCE: read_lines(spark, campaigns_dir),
    }
    for _ in range(2):
        load_with_quarantine(warehouse, lines_by_source)
    assert_rows_equal(warehouse.read(RAW_TRANSACTIONS), [("o", "a@b", 1.0, "x")])
    assert_rows_equal(warehouse.read(RAW_MARKETING), [("c", 1.0, 2, 3, "x")])
    assert_rows_equal(
        warehouse.read(QUARANTINE).drop("file_name"),
        [
            ("transactions", 4, ",a@b,1,x", "missing_id"),
            ("transactions", 5, HEADER, "bad_number"),
            ("marketing", 2, "c;1;2;3;x", "bad_shape"),
        ],
    )
