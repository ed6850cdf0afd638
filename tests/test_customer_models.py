"""Test segmentation against brute force and repeat-purchase predictions against actual outcomes."""

import random
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from tests.support import ORDERS_SCHEMA, assert_rows_equal, day, collect_rows, table
from tillmark.models import customers
from tillmark.models.repeat_orders import predict_repeat_purchase
from tillmark.queries import customers as customer_queries
from tillmark.queries import inputs


def collect_points_and_segments(segmented_df):
    rows = np.array(collect_rows(segmented_df.drop("customer_email")), dtype=float)
    points = np.log1p(rows[:, :3])
    scale = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (points - points.mean(axis=0)) / scale, rows[:, 3].astype(int)


def squared_distances_to_centroids(points, segments):
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def cost(points, segments):
    return squared_distances_to_centroids(points, segments)[
        np.arange(len(points)), segments
    ].sum()


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()[labels]
    positives = labels.sum()
    return (ranks.sum() - positives * (positives + 1) / 2) / positives / (~labels).sum()


@pytest.mark.parametrize("seed", range(3))
def test_segmentation_is_near_optimal_on_small_input(spark, seed):
    rng = random.Random(seed)
    rows = [
        (f"o{n}", f"{n}@x", rng.uniform(1, 900), day(rng.randrange(90)))
        for n in range(7)
    ]
    points, segments = collect_points_and_segments(
        customers.segment_customers(table(spark, rows, ORDERS_SCHEMA))
    )
    assignments = (np.array((0, *rest)) for rest in product(range(5), repeat=6))
    optimal_cost = min(
        cost(points, labels) for labels in assignments if len(set(labels)) == 5
    )
    assert set(segments) == set(range(5))
    assert cost(points, segments) <= 1.25 * optimal_cost


def test_segmentation_converges_near_reference_kmeans_cost(spark, typical_extract):
    segmented_df = customer_queries.customer_segments(spark, typical_extract)
    points, segments = collect_points_and_segments(segmented_df)
    assert (
        squared_distances_to_centroids(points, segments).argmin(axis=1) == segments
    ).mean() >= 0.98
    reference_costs = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        centroids = points[
            [np.flatnonzero(labels == segment)[0] for segment in range(5)]
        ]
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(50):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        reference_costs.append(cost(points, labels))
    assert cost(points, segments) <= 1.1 * min(reference_costs)


def test_all_segments_are_populated_when_most_customers_are_identical(spark):
    rows = [(f"o{n}", f"{n}@x", 5.0, day(1)) for n in range(500)] + [
        ("big", "big@x", 1e9, day(1))
    ]
    rows += [(f"near{n}", f"near{n}@x", 5.0 + n / 100, day(1)) for n in (1, 2, 3)]
    points, segments = collect_points_and_segments(
        customers.segment_customers(table(spark, rows, ORDERS_SCHEMA))
    )
    assert set(segments) == set(range(5)) and cost(points, segments) < 1e-12


def test_identical_customers_share_a_segment_and_null_dates_are_excluded(spark):
    rows = [(f"o{n}", f"{n}@x", 5.0, day(1)) for n in range(6)] + [
        ("u", "u@x", 5.0, None)
    ]
    segmented_df = customers.segment_customers(table(spark, rows, ORDERS_SCHEMA))
    assert_rows_equal(segmented_df, [(f"{n}@x", 0, 1, 5.0, 0) for n in range(6)])


def test_repeat_purchases_are_predicted_without_data_leakage(spark, typical_extract):
    orders = inputs.orders(spark, typical_extract).dropna()
    max_date = orders.agg(F.max("transaction_date")).first()[0]
    history_df = orders.where(col("transaction_date") <= max_date - timedelta(90))
    holdout_emails = {
        row.customer_email for row in orders.subtract(history_df).collect()
    }
    last_order_df = history_df.groupBy("customer_email").agg(
        F.max(unix_date("transaction_date"))
    )
    last_day_by_email = dict(collect_rows(last_order_df))

    predictions = collect_rows(
        customer_queries.repeat_purchase_model(spark, typical_extract)
    )
    emails, labels, probabilities = map(np.array, zip(*predictions))
    assert sorted(emails) == sorted(last_day_by_email)
    assert labels.tolist() == [email in holdout_emails for email in emails]
    recency_auc = area_under_curve(
        labels, [last_day_by_email[email] for email in emails]
    )
    assert area_under_curve(labels, probabilities) >= recency_auc
    assert np.mean((labels - probabilities) ** 2) < 0.9 * labels.var()

    # Different holdout orders with the same end date must not change the predictions.
    alt_holdout_df = table(spark, [("new", "new@x", 1.0, max_date)], ORDERS_SCHEMA)
    alt_predictions = dict(
        collect_rows(
            predict_repeat_purchase(history_df.union(alt_holdout_df)).drop("reordered")
        )
    )
    assert alt_predictions == pytest.approx(dict(zip(emails, probabilities)), abs=1e-4)


@pytest.mark.parametrize("history_days", [120, 175, 200])
def test_short_history_predictions_match_or_beat_baselines(
    spark, data_dir, history_days
):
    orders = inputs.orders(spark, str(data_dir / "sf0.1")).dropna()
    max_date = orders.agg(F.max("transaction_date")).first()[0]
    recent_df = orders.where(
        col("transaction_date") > max_date - timedelta(history_days)
    )
    history_df = recent_df.where(col("transaction_date") <= max_date - timedelta(90))
    last_order_df = history_df.groupBy("customer_email").agg(
        F.max(unix_date("transaction_date"))
    )
    predictions = collect_rows(
        predict_repeat_purchase(recent_df).join(last_order_df, "customer_email")
    )
    _, labels, probabilities, last_order_days = map(np.array, zip(*predictions))
    assert min(labels.sum(), (~labels).sum()) >= 300
    assert area_under_curve(labels, probabilities) >= area_under_curve(
        labels, last_order_days
    )
    assert np.mean((labels - probabilities) ** 2) <= labels.var()


def test_insufficient_history_still_scores_recent_buyers_higher(spark):
    purchases = [("old@x", 1), ("recent@x", 10), ("recent@x", 100), ("new@x", 11)]
    rows = [
        (f"o{n}", email, 1.0, day(day_number))
        for n, (email, day_number) in enumerate(purchases)
    ]
    old, recent = sorted(
        collect_rows(predict_repeat_purchase(table(spark, rows, ORDERS_SCHEMA)))
    )
    assert (old[:2], recent[:2]) == (("old@x", False), ("recent@x", True))
    assert 0 < old[2] < recent[2] < 1
