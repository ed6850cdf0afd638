"""Test that Spark queries with a plain SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from tests.support import assert_rows_equal
from tillmark.llm import plain_sql, queries
from tillmark.sources.extracts import get_extract_path


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, plain_sql.BENCHMARK_OVERLAP),
        (queries.near_copy_groups, plain_sql.NEAR_COPY_GROUPS),
        (queries.repeated_line_removal, plain_sql.REPEATED_LINE_REMOVAL),
    ],
    ids=["benchmark_overlap", "near_copy_groups", "repeated_line_removal"],
)
def test_query_matches_sql(spark, typical_extract, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{get_extract_path(typical_extract, table_name)}'"
            )
        expected = conn.sql(statement)
        result = query(spark, typical_extract)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
