"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tillmark import schemas
from tillmark.session import create_small_dataframe
from tillmark.sources.extracts import SCHEMAS, get_extract_path

NAN, INF = math.nan, math.inf

ORDERS_SCHEMA = (
    "order_id string, customer_email string, amount double, transaction_date date"
)
DATED_MARKETING_SCHEMA = (
    "campaign_id string, ad_spend double, clicks long, conversions long, date date"
)
MODEL_DAYS_SCHEMA = "date date, total_spend double, total_clicks long, total_conversions long, roas double"


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, schema if isinstance(schema, str) else schema.toDDL()
    )


def transactions(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return table(spark, rows, schemas.TRANSACTIONS_SCHEMA)


def campaign_rows(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return table(spark, rows, schemas.MARKETING_SCHEMA)


def day(day_number: int) -> date:
    """Return the date for ``day_number``, where day 1 is 2026-01-01."""
    return date(2026, 1, 1) + timedelta(day_number - 1)


def make_ingestion_metadata(row_id: int, hour: float = 0) -> tuple[int, datetime]:
    return row_id, datetime(2026, 1, 10) + timedelta(hours=hour)


def write_file(path: Path, *lines: str, line_end: str = "\n") -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path.parent)


def with_failing_task(df: DataFrame, column: str | int = 0) -> DataFrame:
    """Add a partition whose task fails, simulating a disk failure while other partitions are written."""
    field = df.schema[column]
    failure = (
        raise_error(lit("simulated outage")).cast(field.dataType).alias(field.name)
    )
    failing_df = df.sparkSession.range(1, numPartitions=1).select(failure)
    return df.unionByName(failing_df, allowMissingColumns=True)


def collect_rows(df: DataFrame) -> list[tuple]:
    return _arrow_to_tuples(df.toArrow())


def run_sql(statement: str, extract: str) -> tuple[list[str], list[tuple]]:
    """Run ``statement`` against an extract in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_extract_path(extract, name)}'"
            )
        result = conn.sql(statement).to_arrow_table()
    return result.column_names, _arrow_to_tuples(result)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order. Floats are compared with a tolerance; NaN does not equal null."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def is_within_sampling_error(count: int, expected: float) -> bool:
    """Return whether a random count is within five standard deviations of its expected value."""
    return abs(count - expected) <= 5 * math.sqrt(expected) + 2


def _arrow_to_tuples(arrow_table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value + 0:.6g}" if isinstance(value, float) else str(value) for value in row
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-7, abs_tol=1e-9)
    return value == other
