"""Tests for the return on ad spend (ROAS) regression against known fits, NumPy and MLlib."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from tests.support import (
    INF,
    MODEL_DAYS_SCHEMA,
    NAN,
    assert_rows_equal,
    day,
    collect_rows,
    run_sql,
    table,
)
from tillmark.models import roas_studies
from tillmark.models.roas import FEATURES, RoasModel, filter_complete_days
from tillmark.queries import inputs, predictions
from tillmark.queries.plain_sql import load_sql_queries
from tillmark.schemas import SPEND_PLANS_SCHEMA

POINTS = [
    (100, 100, 5),
    (200, 150, 4),
    (300, 600, 20),
    (400, 300, 25),
    (500, 1000, 10),
    (600, 450, 30),
]
INCOMPLETE_ROWS = [
    (day(100), None, 1, 1, 9.0),
    (day(101), NAN, 1, 1, 9.0),
    (day(102), INF, 1, 1, 0.0),
    (day(103), 1.0, None, 1, 9.0),
    (day(104), 0.0, 1, 1, None),
]


def days(spark, points, label_fn, extra_rows=()):
    rows = [
        (day(n), float(p[0]), p[1], p[2], float(label_fn(*p)))
        for n, p in enumerate(points, 1)
    ]
    return table(spark, [*rows, *extra_rows], MODEL_DAYS_SCHEMA)


def exact_label(spend, clicks, conversions):
    return 5 - 0.01 * spend + 0.02 * clicks + 0.1 * conversions


def predict_least_squares(feature_columns, labels):
    design_matrix = np.column_stack([np.ones(len(labels)), *feature_columns]).astype(
        float
    )
    design_matrix /= np.maximum(np.abs(design_matrix).max(axis=0), 1)
    return design_matrix @ np.linalg.lstsq(design_matrix, labels, rcond=None)[0]


def test_model_recovers_exact_coefficients_and_round_trips_through_storage(
    spark, warehouse
):
    report_df = days(spark, POINTS, exact_label, INCOMPLETE_ROWS)
    model = RoasModel.train(report_df)
    assert (model.fit.intercept, *model.fit.slopes) == pytest.approx(
        (5, -0.01, 0.02, 0.1)
    )
    assert_rows_equal(model.evaluate(report_df), [(6, 0.0, 0.0, 1.0)])
    model.save(warehouse.table("gold.model"))
    assert RoasModel.load(warehouse.table("gold.model")) == model


def test_evaluate_computes_metrics_on_given_dataset(spark):
    model = RoasModel.train(days(spark, POINTS, exact_label))
    constant_label_df = days(spark, POINTS[:2], lambda *_: 7.0)
    assert_rows_equal(model.evaluate(constant_label_df), [(2, 0.55, 0.305, None)])


def test_coefficients_and_standard_errors_match_mllib(spark, typical_extract):
    report_df = filter_complete_days(inputs.report(spark, typical_extract))
    features_df = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(report_df)
    mllib_model = LinearRegression(labelCol="roas", solver="normal").fit(features_df)
    *slope_errors, intercept_error = mllib_model.summary.coefficientStandardErrors
    correlations = np.corrcoef(np.array(collect_rows(report_df.select(*FEATURES))).T)

    diagnostics = collect_rows(
        predictions.roas_model_diagnostics(spark, typical_extract)
    )
    _, coefficients, standard_errors, vifs = zip(*diagnostics)
    assert coefficients == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients]
    )
    assert standard_errors == pytest.approx([intercept_error, *slope_errors])
    assert vifs[1:] == pytest.approx(np.diag(np.linalg.inv(correlations)))


def test_plan_uncertainty_increases_with_distance_from_training_data(spark):
    report_df = days(
        spark,
        POINTS,
        lambda *point: exact_label(*point) + point[2] % 3,
        INCOMPLETE_ROWS,
    )
    plan_features = {1: (350.0, 400, 15), 2: (100.0, 1000, 30), 3: (1e6, 10**6, 10**4)}
    plans = [(plan_id, None, *point) for plan_id, point in plan_features.items()] + [
        (4, None, NAN, 1, 1)
    ]

    rows = np.array(collect_rows(filter_complete_days(report_df).drop("date")))
    design_matrix = np.column_stack([np.ones(6), rows[:, :3]])
    coefficients, (squared_error,), *_ = np.linalg.lstsq(
        design_matrix, rows[:, 3], rcond=None
    )
    expected = [(4, None, None, None)]
    for plan_id, point in plan_features.items():
        x = np.array([1, *point])
        variance = (
            squared_error
            / 2
            * (1 + x @ np.linalg.inv(design_matrix.T @ design_matrix) @ x)
        )
        expected.append(
            (plan_id, float(x @ coefficients), float(np.sqrt(variance)), plan_id > 1)
        )
    assert_rows_equal(
        roas_studies.plan_uncertainty(
            report_df, table(spark, plans, SPEND_PLANS_SCHEMA)
        ),
        expected,
    )

    with pytest.raises(ValueError, match="rows to spare"):
        roas_studies.term_diagnostics(days(spark, POINTS[:4], exact_label))


def test_plan_uncertainty_predictions_match_sql(spark, awkward_extract):
    uncertainty_df = predictions.spend_plan_uncertainty(spark, awkward_extract)
    expected = run_sql(load_sql_queries()["roas_model_predict"], awkward_extract)[1]
    assert_rows_equal(
        uncertainty_df.select("plan_id", "predicted_roas"),
        [row[::2] for row in expected],
    )
    assert uncertainty_df.filter(
        "isnull(predicted_roas) != isnull(standard_error)"
    ).isEmpty()


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, clicks, 7) for clicks in range(9)],
        [(10 * n, 20 * n, n * n) for n in range(9)],
        [(1e9 + n, n % 3, 2 * (n % 3) + n) for n in range(9)],
        POINTS[:2],
        POINTS[:1],
    ],
    ids=["constant", "proportional", "far from zero", "two days", "one day"],
)
def test_finds_least_squares_fit_for_rank_deficient_data(spark, points):
    report_df = days(
        spark, points, lambda spend, clicks, conversions: (clicks + conversions) % 5
    )
    scored = np.array(
        collect_rows(
            RoasModel.train(report_df.repartition(3)).score(report_df).drop("date")
        )
    )
    features = scored[:, :3] - scored[0, :3]
    assert scored[:, 4] == pytest.approx(
        predict_least_squares(features.T, scored[:, 3]), abs=1e-6
    )


def test_training_fails_without_a_complete_day(spark):
    with pytest.raises(ValueError, match="to train on"):
        RoasModel.train(table(spark, INCOMPLETE_ROWS, MODEL_DAYS_SCHEMA))


def test_best_plans_allows_negative_profit_and_breaks_ties_by_id(spark):
    model = RoasModel.train(days(spark, POINTS, lambda *_: 0.5))
    spend_by_plan = {5: 10.0, 4: 10.0, 3: 20.0, 2: 30.0, 6: 0.0, 7: NAN}
    plans = [
        (plan_id, day(1), spend, 1, 1) for plan_id, spend in spend_by_plan.items()
    ] + [(8, None, 1.0, 1, 1)]
    best_plans_df = model.best_plans(table(spark, plans, SPEND_PLANS_SCHEMA)).drop(
        "plan_date", "predicted_roas"
    )
    assert_rows_equal(best_plans_df, [(1, 4, -5.0), (2, 5, -5.0), (3, 3, -10.0)])


def test_seasonal_predictions_match_dense_solver(spark, extract):
    report_df = filter_complete_days(inputs.report(spark, extract)).select(
        "date", *FEATURES, "roas"
    )
    dates, *features, labels = zip(*collect_rows(report_df))
    seasonal_dummies = [[date.weekday() == n for date in dates] for n in range(7)]
    seasonal_dummies += [[date.month == n for date in dates] for n in range(1, 13)]
    base_preds, seasonal_preds = (
        predict_least_squares(x, labels)
        for x in (features, features + seasonal_dummies)
    )
    expected = zip(dates, labels, base_preds.tolist(), seasonal_preds.tolist())
    assert_rows_equal(predictions.roas_model_seasonal(spark, extract), expected)


def test_ridge_selection_breaks_ties_by_largest_penalty_and_requires_five_days(spark):
    selection_df = roas_studies.select_ridge_penalty(
        days(spark, POINTS, lambda *_: 2.0)
    )
    assert_rows_equal(selection_df.filter("is_best"), [(1, 10.0, 0.0, True)])
    with pytest.raises(ValueError, match="at least 5"):
        roas_studies.select_ridge_penalty(
            days(spark, POINTS[:4], exact_label, INCOMPLETE_ROWS)
        )


def test_backtest_does_not_leak_test_month_into_training(spark):
    # January and February have 59 days, so April is the first month with enough history.
    history = [(day(n), 1.0, 1, 1, 2.0 if n <= 90 else 5.0) for n in range(1, 101)]
    metrics_df = roas_studies.backtest(table(spark, history, MODEL_DAYS_SCHEMA))
    assert_rows_equal(metrics_df, [(day(91), 90, 10, 3.0, 3.0)])
