"""Repeat purchase prediction.

Each customer is assumed to order at a constant individual rate until they churn permanently, which
happens at a second such rate (Schmittlein et al., "Counting Your Customers", 1987). Both rates are
latent, so the model learns mixture weights over a fixed grid of rate pairs. A customer's exposure
is the number of days they were observed, so the same method works for two weeks or years of
history, and the rates scale to any horizon.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    expm1,
    log1p,
    unix_date,
    when,
)

from tillmark.analytics.customers import get_dated_orders
from tillmark.scratch import materialize
from tillmark.session import create_small_dataframe

# Grid of daily rates: order rates from once a day to once in eleven years, and churn rates for a
# mean lifetime of a year or a quarter.
_ORDERING, _STOPPING = np.array(
    list(product(0.5 ** np.arange(13), [1 / 365, 1 / 90]))
).T
_PASSES = 200
# Day counts are bucketed into this many steps per factor of e. They are bounded by the calendar
# range, so each has at most about a hundred distinct values regardless of the number of customers.
_LOG_SCALE_STEPS = 8
_HISTORY_COLUMNS = ["repeats", "active_days", "idle_days"]


def predict_repeat_purchase(orders: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Predict who reorders within the horizon, as of one horizon before the latest order.

    The model is trained on orders up to that cutoff. Later orders only set the ``reordered`` label,
    so ``probability`` can be evaluated against it without leakage.
    """
    order_days = materialize(
        get_dated_orders(orders)
        .select("customer_email", unix_date("date").alias("day"))
        .distinct()
    )
    cutoff = (order_days.agg(F.max("day")).first()[0] or 0) - horizon_days
    training_day = when(col("day") <= cutoff, col("day"))
    customers = materialize(
        order_days.groupBy("customer_email")
        .agg(
            _round_on_log_scale(count(training_day) - 1).alias("repeats"),
            _round_on_log_scale(F.max(training_day) - F.min(training_day)).alias(
                "active_days"
            ),
            _round_on_log_scale(cutoff - F.max(training_day)).alias("idle_days"),
            bool_or(col("day") > cutoff).alias("reordered"),
        )
        .dropna(subset="idle_days")
    )
    histories = sorted(customers.groupBy(*_HISTORY_COLUMNS).count().collect())
    probs = _estimate_order_probabilities(
        np.array(histories, float).reshape(-1, 4), horizon_days
    )
    lookup_df = create_small_dataframe(
        orders.sparkSession,
        [(*history[:-1], prob) for history, prob in zip(histories, probs.tolist())],
        "repeats long, active_days long, idle_days long, probability double",
    )
    scored = customers.join(broadcast(lookup_df), _HISTORY_COLUMNS)
    return scored.select("customer_email", "reordered", "probability")


def _round_on_log_scale(days: Column) -> Column:
    return F.round(
        expm1(F.round(log1p(days) * _LOG_SCALE_STEPS) / _LOG_SCALE_STEPS)
    ).cast("long")


def _estimate_order_probabilities(
    histories: np.ndarray, horizon_days: int
) -> np.ndarray:
    """Estimate the order probability within the horizon for each (history, customer count) row."""
    repeats, active_days, idle_days, counts = histories.T[:, :, None]
    total_rate = _ORDERING + _STOPPING
    # Since the last order, the customer has either stayed active without ordering or churned first.
    p_no_event = np.exp(-total_rate * idle_days)
    p_no_order = p_no_event + (1 - p_no_event) * _STOPPING / total_rate
    log_likelihoods = (
        repeats * np.log(_ORDERING) - total_rate * active_days + np.log(p_no_order)
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))

    # Expectation maximization, with a pseudocount of one customer spread over the grid as a prior.
    weights = np.full(len(total_rate), 1 / len(total_rate))
    for _ in range(_PASSES):
        expected_counts = weights * (
            likelihoods.T @ (counts[:, 0] / (likelihoods @ weights))
        )
        weights = (expected_counts + 1 / len(total_rate)) / (expected_counts.sum() + 1)
    p_reorder = (
        p_no_event
        / p_no_order
        * _ORDERING
        / total_rate
        * -np.expm1(-total_rate * horizon_days)
    )
    return (likelihoods * p_reorder) @ weights / (likelihoods @ weights)
