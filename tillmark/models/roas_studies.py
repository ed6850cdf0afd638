"""Diagnostics and model comparisons for the return on ad spend (ROAS) regression.

Most studies need many fits, which are all solved from moments aggregated over a few groups of days.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
)

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import is_finite
from tillmark.models.roas import (
    FEATURES,
    INTERCEPT,
    LABEL,
    RoasModel,
    filter_complete_days,
    feature_columns,
    has_features,
    compute_training_moments,
)
from tillmark.operators.least_squares import Moments, compute_group_moments
from tillmark.operators.projection import fitted_values
from tillmark.operators.ranking import with_preceding_aggregates
from tillmark.scratch import materialize
from tillmark.session import create_small_dataframe

_WEEKDAYS = range(7)
_MONTHS = range(1, 13)


def fit_seasonal_effects(report: DataFrame) -> DataFrame:
    """Return each complete day's fitted ROAS with and without weekday and month effects."""
    days_df = materialize(filter_complete_days(report))
    weekday = F.weekday("date")
    month = F.month("date")
    group_moments = compute_group_moments(days_df, FEATURES, LABEL, [weekday, month])
    base_pred = seasonal_pred = lit(None).cast("double")
    if group_moments:
        base_pred = (
            _pool_moments(group_moments.values()).fit().predict(feature_columns())
        )
        seasonal_moments = _pool_moments(
            moments.with_constant_features(_seasonal_indicators(*key))
            for key, moments in group_moments.items()
        )
        indicators = [
            flag.cast("double") for flag in _seasonal_indicators(weekday, month)
        ]
        seasonal_pred = seasonal_moments.fit().predict(indicators + feature_columns())
    return days_df.select(
        "date",
        LABEL,
        base_pred.alias("base_prediction"),
        seasonal_pred.alias("seasonal_prediction"),
    )


def fit_category_effects(report: DataFrame, category_sales: DataFrame) -> DataFrame:
    """Return each complete day's fitted ROAS with and without category revenue share features.

    Supports any number of categories. With as many categories as days, the category fit is exact.
    """
    spark = report.sparkSession
    days_df = materialize(filter_complete_days(report))
    moments = compute_group_moments(days_df, FEATURES, LABEL).get(())
    labels = dict(days_df["date", LABEL].collect())
    base_pred = lit(None).cast("double")
    category_preds = []
    if moments:
        base_pred = moments.fit().predict(feature_columns())
        exploded_features = posexplode(array(*feature_columns())).alias(
            "number", "value"
        )
        shares_df = category_sales.withColumnRenamed("revenue_share", "value")
        date_index_df = create_small_dataframe(
            spark, enumerate(labels), "observation int, date date"
        )
        entries_df = (
            days_df.select("date", exploded_features)
            .unionByName(
                shares_df.filter(is_finite(col("value"))), allowMissingColumns=True
            )
            .join(broadcast(date_index_df), "date")
            .withColumn("feature", struct("number", "product_category"))
        )
        category_preds = fitted_values(entries_df, np.array(list(labels.values())))
    category_df = create_small_dataframe(
        spark, zip(labels, category_preds), "date date, category_prediction double"
    )
    return days_df.select("date", LABEL, base_pred.alias("base_prediction")).join(
        category_df, "date"
    )


def backtest(report: DataFrame, min_train_days: int = 60) -> DataFrame:
    """Run an expanding-window backtest and return the mean absolute error for each month.

    Each month's model is trained on all earlier days. ``baseline_error`` is the error of always
    predicting the training mean.
    """
    days_df = materialize(
        filter_complete_days(report).withColumn("month", month_start(col("date")))
    )
    fits, train_moments = [], None
    for (month,), moments in sorted(
        compute_group_moments(days_df, FEATURES, LABEL, [col("month")]).items()
    ):
        if train_moments is not None and train_moments.count >= min_train_days:
            fit = train_moments.fit()
            fits.append(
                (
                    month,
                    train_moments.count,
                    train_moments.label_mean,
                    fit.intercept,
                    list(fit.slopes),
                )
            )
        train_moments = moments if train_moments is None else train_moments + moments

    schema = "month date, train_days bigint, mean double, intercept double, slopes array<double>"
    monthly_fits_df = create_small_dataframe(days_df.sparkSession, fits, schema)
    terms = (col("slopes")[i] * feature for i, feature in enumerate(feature_columns()))
    prediction = sum(terms, col("intercept"))
    label = col(LABEL)
    # The fits are safe to broadcast: there is only one row per calendar month.
    return (
        days_df.join(broadcast(monthly_fits_df), "month")
        .groupBy("month", "train_days")
        .agg(
            count("*").alias("test_days"),
            avg(F.abs(label - prediction)).alias("model_error"),
            avg(F.abs(label - col("mean"))).alias("baseline_error"),
        )
    )


def select_ridge_penalty(
    report: DataFrame, exponents: Sequence[int] = range(-3, 2), num_folds: int = 5
) -> DataFrame:
    """Cross-validate a ridge penalty of ``10**exponent`` for each exponent and flag the best.

    Days are assigned to folds round-robin in date order. Ties go to the larger penalty.
    """
    days_df = with_preceding_aggregates(
        materialize(filter_complete_days(report).withColumn("series", lit(LABEL))),
        keys=["series"],
        order=[col("date")],
        sums={"earlier_days": lit(1)},
        maxima={},
    )
    fold_moments = compute_group_moments(
        days_df, FEATURES, LABEL, [col("earlier_days") % num_folds]
    )
    if len(fold_moments) < num_folds:
        raise ValueError(f"cross-validation needs at least {num_folds} complete days")

    def compute_cv_error(penalty: float) -> float:
        total_squared_error = 0.0
        for test_fold, test_moments in fold_moments.items():
            train_moments = _pool_moments(
                moments for fold, moments in fold_moments.items() if fold != test_fold
            )
            total_squared_error += test_moments.squared_error(
                train_moments.fit(penalty)
            )
        return total_squared_error / sum(
            moments.count for moments in fold_moments.values()
        )

    errors = {exponent: compute_cv_error(10.0**exponent) for exponent in exponents}
    best_exponent = min(errors, key=lambda exponent: (errors[exponent], -exponent))
    rows = [
        (exponent, 10.0**exponent, errors[exponent], exponent == best_exponent)
        for exponent in errors
    ]
    schema = "exponent int, penalty double, cv_error double, is_best boolean"
    return create_small_dataframe(report.sparkSession, rows, schema)


def term_diagnostics(report: DataFrame) -> DataFrame:
    """Return each term's coefficient, standard error and variance inflation factor (VIF).

    Standard errors assume independent days, so they are understated under positive autocorrelation.
    """
    moments = compute_training_moments(report)
    fit, feature_means, (variance, inv_scatter) = (
        moments.fit(),
        moments.means[:-1],
        moments.uncertainty(),
    )
    unscaled_variances = [
        1 / moments.count + feature_means @ inv_scatter @ feature_means,
        *np.diag(inv_scatter),
    ]
    vifs = np.diag(inv_scatter) * np.diag(moments.scatter)[:-1]
    terms = zip(
        (INTERCEPT, *FEATURES),
        (fit.intercept, *fit.slopes),
        np.sqrt(variance * np.array(unscaled_variances)).tolist(),
        (None, *vifs.tolist()),
    )
    schema = "term string, coefficient double, standard_error double, variance_inflation double"
    return create_small_dataframe(report.sparkSession, terms, schema)


def plan_uncertainty(report: DataFrame, plans: DataFrame) -> DataFrame:
    """Return each plan's predicted ROAS, its standard error and an extrapolation flag.

    A plan is an extrapolation if its Mahalanobis distance from the training mean exceeds that of
    every training day. This accounts for feature correlation, so high spend with few clicks can be
    flagged even when each value is within its usual range.
    """
    days_df = materialize(filter_complete_days(report))
    moments = compute_training_moments(days_df)
    variance, inv_scatter = moments.uncertainty()
    centered_features = [
        feature - mean
        for feature, mean in zip(feature_columns(), moments.means.tolist())
    ]
    distance = sum(
        weight * x_i * x_j
        for weights, x_i in zip(inv_scatter.tolist(), centered_features)
        for weight, x_j in zip(weights, centered_features)
    )
    max_train_distance = days_df.agg(F.max(distance)).first()[0]
    distance = when(has_features(), distance)
    return (
        RoasModel(moments.fit(), moments.count)
        .score(plans)
        .select(
            "plan_id",
            "predicted_roas",
            sqrt(variance * (1 + 1 / moments.count + distance)).alias("standard_error"),
            (distance > max_train_distance).alias("is_extrapolation"),
        )
    )


def _pool_moments(group_moments: Iterable[Moments]) -> Moments:
    return reduce(add, group_moments)


def _seasonal_indicators(weekday: int | Column, month: int | Column) -> list:
    """One-hot encode the weekday and month, as Python booleans or as columns."""
    return [weekday == d for d in _WEEKDAYS] + [month == m for m in _MONTHS]
