"""Test the category-mix regression against NumPy, and the minimum support for association rules."""

import numpy as np
import pytest

from tests.support import (
    MODEL_DAYS_SCHEMA,
    assert_rows_equal,
    day,
    collect_rows,
    run_sql,
    table,
)
from tillmark.analytics.baskets import mine_association_rules
from tillmark.models.roas_studies import fit_category_effects
from tillmark.queries import categories
from tillmark.queries.plain_sql import load_sql_queries, with_shared_tables


def predict_least_squares(features, labels):
    centred = features - features.mean(axis=0)
    scaled = centred / np.where(centred.std(axis=0) > 0, centred.std(axis=0), 1)
    return (
        labels.mean()
        + scaled @ np.linalg.lstsq(scaled, labels - labels.mean(), rcond=1e-8)[0]
    )


def test_baseline_and_category_models_match_least_squares(spark, extract):
    daily_rows = sorted(
        run_sql(with_shared_tables("SELECT date, a, b, c, y FROM training"), extract)[1]
    )
    shares = {
        row[:2]: row[-1]
        for row in run_sql(load_sql_queries()["category_sales_report"], extract)[1]
    }
    category_names = sorted({name for _, name in shares})
    mix = np.array(
        [
            [shares.get((day, name), 0) for name in category_names]
            for day, *_ in daily_rows
        ]
    )
    values = np.array([row[1:] for row in daily_rows])
    features, labels = values[:, :-1], values[:, -1]

    actual = collect_rows(categories.roas_by_product_category(spark, extract))
    dates, roas, baseline_predictions, category_predictions = zip(*sorted(actual))
    assert list(dates) == [day for day, *_ in daily_rows] and roas == pytest.approx(
        labels
    )
    tolerance = {"rel": 1e-6, "abs": 1e-8 * labels.std()}
    assert baseline_predictions == pytest.approx(
        predict_least_squares(features, labels), **tolerance
    )
    assert category_predictions == pytest.approx(
        predict_least_squares(np.hstack([features, mix]), labels), **tolerance
    )


@pytest.mark.parametrize(("n_days", "n_categories"), [(730, 300), (40, 3_000), (1, 2)])
def test_fits_any_number_of_categories(spark, n_days, n_categories):
    rng = np.random.default_rng(0)
    features = rng.integers(1, 10**6, (n_days, 3))
    labels = rng.random(n_days)
    mix = rng.random((n_days, n_categories)) * (
        rng.random((n_days, n_categories)) < 0.9
    )
    mix /= mix.sum(axis=1, keepdims=True)
    daily_rows = [(day(n), *features[n].tolist(), labels[n]) for n in range(n_days)]
    shares = [
        (day(int(n)), f"c{category}", mix[n, category])
        for n, category in zip(*np.nonzero(mix))
    ]
    sales_df = table(
        spark, shares, "date date, product_category string, revenue_share double"
    )
    actual = sorted(
        collect_rows(
            fit_category_effects(table(spark, daily_rows, MODEL_DAYS_SCHEMA), sales_df)
        )
    )
    assert [row[-1] for row in actual] == pytest.approx(
        predict_least_squares(np.hstack([features, mix]), labels)
    )


def test_association_rule_min_support_is_exactly_one_in_a_thousand(spark):
    baskets = [["é", "a"]] * 7 + [["c", "d"]] * 6 + [["a"]] * 7 + [["z"]] * 6_980
    baskets_df = table(spark, zip(baskets), "items array<string>")
    expected = [(["a"], "é", 7, 0.5, 500.0), (["é"], "a", 7, 1.0, 500.0)]
    assert_rows_equal(mine_association_rules(baskets_df), expected)
    assert_rows_equal(
        mine_association_rules(
            baskets_df.union(table(spark, [[["z"]]], baskets_df.schema))
        ),
        [],
    )
