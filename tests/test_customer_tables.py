"""Tests for the star schema and the email purge. All email addresses are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, day, with_failing_task, transactions
from tillmark.analytics.cleaning import clean_orders
from tillmark.plans import star_schema
from tillmark.plans.star_schema import (
    CUSTOMERS,
    ORDER_FACTS,
    customer_totals,
    load_star_schema,
)
from tillmark.sources.warehouse import CLEANED_ORDERS, RAW_TRANSACTIONS

CUTOFF = date(2026, 1, 1)
RAW_ORDER_ROWS = [
    # Erasing the email that wins the tie-break must not change which version is selected.
    ("tie", "zoe@x", 5.0, "2025-01-01"),
    ("tie", "no address", 5.0, "2025-01-01"),
    ("bad", "gone", 6.0, "2025-01-01"),
    *[("old", "Ann@x", 7.0, "2025-01-01")] * 2,
    ("new", "ann@x", -1.0, "2026-1-1"),
]


def write_cleaned_orders(warehouse, *rows):
    raw_df = transactions(warehouse.spark, *rows)
    warehouse.table(RAW_TRANSACTIONS).replace(raw_df)
    warehouse.table(CLEANED_ORDERS).replace(clean_orders(raw_df))


def read_stored_emails(folder):
    tables = (pq.read_table(file) for file in folder.rglob("*.parquet"))
    return {
        email
        for arrow_table in tables
        for email in arrow_table["customer_email"].to_pylist()
    }


def test_surrogate_keys_stay_consistent_across_failed_and_repeated_loads(
    warehouse, monkeypatch
):
    write_cleaned_orders(
        warehouse, ("1", "M@x", 2.0, "2026-01-01"), ("2", "z@x", 3.0, None)
    )
    load_star_schema(warehouse)
    write_cleaned_orders(
        warehouse, ("1", "m@x", 2.0, "2026-01-01"), ("3", "a@x", 4.0, None)
    )
    original_join = star_schema.salted_join
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="simulated outage"
    ):
        patch.setattr(
            star_schema,
            "salted_join",
            lambda *args: with_failing_task(original_join(*args), "order_id"),
        )
        load_star_schema(warehouse)
    assert_rows_equal(
        warehouse.read(ORDER_FACTS), [("1", 1, day(1), 2.0), ("2", 2, None, 3.0)]
    )

    for _ in range(2):
        load_star_schema(warehouse)
    assert [
        warehouse.table(name).current().number for name in (CUSTOMERS, ORDER_FACTS)
    ] == [3, 2]
    expected = [("m@x", 1, 1, 2.0), ("z@x", 2, 0, 0.0), ("a@x", 3, 1, 4.0)]
    assert_rows_equal(customer_totals(warehouse), expected)
