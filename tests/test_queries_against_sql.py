"""Check that every query with a plain SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.support import assert_rows_equal, run_sql
from tillmark.queries import get_all_queries
from tillmark.queries.plain_sql import load_sql_queries

QUERIES = get_all_queries()
STATEMENTS = load_sql_queries()

# These queries are random, approximate or need a solver, so they are tested separately.
QUERIES_WITHOUT_SQL = {
    "append_duplicates",
    "approx_active_customers",
    "approx_heavy_keys",
    "approx_order_value_quantiles",
    "budget_reallocation",
    "campaign_conversion_model",
    "customer_identity_groups",
    "customer_segments",
    "inject_amount_faults",
    "inject_email_faults",
    "repeat_purchase_model",
    "revenue_forecast",
    "roas_by_product_category",
    "roas_model_diagnostics",
    "roas_model_seasonal",
    "sample_fraction",
    "spend_plan_uncertainty",
    "synth_marketing",
    "synth_transactions",
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, name, extract):
    expected_columns, expected_rows = run_sql(STATEMENTS[name], extract)
    result_df = QUERIES[name](spark, extract)
    assert expected_rows, "the extract must give the query something to find"
    assert result_df.columns == expected_columns
    assert_rows_equal(result_df, expected_rows)
