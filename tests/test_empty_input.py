"""Test that every query returns the expected row count or raises ValueError on empty input."""

import pytest

from tests.awkward import write_extract
from tillmark.queries import get_all_queries

QUERIES_REQUIRING_TRAINING_DATA = {
    "best_spend_plans",
    "campaign_conversion_model",
    "roas_model_diagnostics",
    "roas_model_evaluate",
    "roas_model_predict",
    "roas_model_ridge_selection",
    "roas_model_train",
    "spend_plan_uncertainty",
}
FIXED_ROW_COUNTS = {
    "raw_column_profile": 9,
    "spend_lag_correlation": 15,
    "zone_catalog": 4,
}


@pytest.fixture(scope="module")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    ("name", "query"), get_all_queries().items(), ids=list(get_all_queries())
)
def test_query_on_empty_tables(spark, empty_extract, name, query):
    if name in QUERIES_REQUIRING_TRAINING_DATA:
        with pytest.raises(ValueError):
            query(spark, empty_extract)
    else:
        assert len(query(spark, empty_extract).collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
