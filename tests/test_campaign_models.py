"""Test adstock, the conversion model and budget reallocation against brute force and MLlib."""

import heapq
import math
import random

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import log

from tests.support import (
    DATED_MARKETING_SCHEMA,
    INF,
    NAN,
    campaign_rows,
    day,
    collect_rows,
    table,
)
from tillmark.analytics.campaigns import compute_adstock
from tillmark.models import campaigns
from tillmark.queries import campaigns as campaign_queries
from tillmark.queries import inputs

INVALID_SPEND_ROWS = [
    ("c0", spend, 5, 1, None) for spend in (None, NAN, INF, 0.0, -1.0)
]
INVALID_SPEND_ROWS += [("c0", 5.0, clicks, 1, None) for clicks in (None, 0, -1)]


@pytest.mark.parametrize("decay", [0.7, 0.999])
def test_adstock_has_unbounded_lookback(spark, decay):
    rng = random.Random(6)
    spends = {day_number: 0.0 for day_number in rng.sample(range(1, 9000), 60)}
    spends |= {
        day_number: rng.uniform(1, 1e6) for day_number in [0, *range(3000, 3800, 3)]
    }
    rows = [("c", spend, 1, 1, day(day_number)) for day_number, spend in spends.items()]
    actual = collect_rows(
        compute_adstock(table(spark, rows, DATED_MARKETING_SCHEMA), decay)
    )
    expected = {
        day(today): sum(
            spend * decay ** (today - n) for n, spend in spends.items() if n <= today
        )
        for today in spends
    }
    assert {row[1]: row[3] for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=1e-290
    )


def test_conversion_model_matches_mllib(spark, extract):
    valid_df = inputs.raw_marketing(spark, extract).filter(
        "ad_spend > 0 AND ad_spend < double('inf') AND clicks > 0 AND conversions >= 0"
    )
    log_df = valid_df.withColumns({"a": log("clicks"), "b": log("ad_spend")})
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        log_df
    )
    expected = GeneralizedLinearRegression(
        family="poisson", labelCol="conversions"
    ).fit(features_df)
    coefficients_df = campaign_queries.campaign_conversion_model(spark, extract)
    terms, coefficients, counts = zip(*collect_rows(coefficients_df))
    assert terms == ("intercept", "log_clicks", "log_spend")
    assert coefficients == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-7
    )
    assert set(counts) == {valid_df.count()}


def test_conversion_model_converges_with_outlier(spark):
    points = [(float(1 + n % 7), 1 + n % 5, n % 2) for n in range(200)] + [
        (50.0, 40, 100_000)
    ]
    marketing_df = campaign_rows(
        spark, *(("c", *point, None) for point in points), *INVALID_SPEND_ROWS
    )
    weights = np.array(
        [row[1] for row in collect_rows(campaigns.fit_conversion_model(marketing_df))]
    )
    design_matrix = np.array(
        [(1, math.log(clicks), math.log(spend)) for spend, clicks, _ in points]
    )
    residuals = np.array([point[2] for point in points]) - np.exp(
        design_matrix @ weights
    )
    assert residuals @ design_matrix == pytest.approx(0, abs=1e-5)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(2.0 * n, n, n % 3) for n in range(1, 9)],
        [(float(1 + n % 3), n, 0) for n in range(1, 9)],
        [(float(1 + n % 3), 1 + n // 3, int(n >= 6)) for n in range(9)],
    ],
    ids=["no rows", "spend follows clicks", "no conversions", "separable"],
)
def test_conversion_model_raises_without_unique_finite_fit(spark, points):
    marketing_df = campaign_rows(
        spark, *(("c", *point, None) for point in points), *INVALID_SPEND_ROWS
    )
    with pytest.raises(ValueError, match="no (unique|finite) fit"):
        campaigns.fit_conversion_model(marketing_df)


def greedy_conversions(curves, budget, steps=200_000):
    """Return total conversions from greedy allocation in equal steps, starting each campaign at half its spend."""
    spends = [spend / 2 for spend, _, _ in curves]
    step = budget / 2 / steps

    def predict_conversions(index, spend):
        current_spend, conversions, elasticity = curves[index]
        return conversions * (spend / current_spend) ** elasticity

    def make_heap_entry(index):
        return (
            predict_conversions(index, spends[index])
            - predict_conversions(index, spends[index] + step),
            index,
        )

    heap = sorted(map(make_heap_entry, range(len(curves))))
    for _ in range(steps):
        _, index = heapq.heappop(heap)
        spends[index] += step
        if spends[index] + step <= 2 * curves[index][0]:
            heapq.heappush(heap, make_heap_entry(index))
    return sum(predict_conversions(index, spend) for index, spend in enumerate(spends))


@pytest.mark.parametrize("count", [1, 2, 30])
def test_budget_reallocation_is_no_worse_than_greedy(spark, count):
    rng = random.Random(count)
    rows = [*INVALID_SPEND_ROWS]
    curves = {}
    for index in range(count):
        scale, conversion_rate = rng.uniform(5, 500), rng.uniform(0.01, 0.2)
        elasticity = rng.uniform(0.05, 0.95)
        spends = [scale * rng.uniform(0.5, 2) for _ in range(12)]
        clicks = [int(1000 * spend**elasticity) for spend in spends]
        conversions = [int(conversion_rate * n_clicks) for n_clicks in clicks]
        rows += [(f"c{index}", *row, None) for row in zip(spends, clicks, conversions)]
        slope, intercept = np.polyfit(np.log(spends), np.log(clicks), 1)
        current_conversions = (
            sum(conversions)
            / sum(clicks)
            * math.exp(intercept)
            * np.mean(spends) ** slope
        )
        curves[f"c{index}"] = (np.mean(spends), current_conversions, slope)
    rows += [("too steep", float(n), n * n, 1, None) for n in range(1, 13)]
    rows += [("never converts", float(n * n), n, 0, None) for n in range(1, 13)]

    allocation = collect_rows(campaigns.reallocate_budget(campaign_rows(spark, *rows)))
    assert sorted(row[0] for row in allocation) == sorted(curves)
    for campaign, spend, conversions, new_spend, new_conversions in allocation:
        assert (spend, conversions) == pytest.approx(curves[campaign][:2])
        assert spend / 2 <= new_spend <= 2 * spend
        growth = (new_spend / spend) ** curves[campaign][2]
        assert new_conversions == pytest.approx(conversions * growth)
    budget = sum(row[1] for row in allocation)
    assert sum(row[3] for row in allocation) == pytest.approx(budget, rel=1e-9)
    greedy_baseline = greedy_conversions(list(curves.values()), budget)
    assert sum(row[4] for row in allocation) >= (1 - 1e-7) * greedy_baseline


def test_budget_reallocation_is_no_worse_than_greedy_on_extracts(spark, extract):
    curves_df = campaign_queries.campaign_response_curves(spark, extract)
    allocation_df = campaign_queries.budget_reallocation(spark, extract).join(
        curves_df, "campaign_id"
    )
    curves = collect_rows(
        allocation_df.select("current_spend", "current_conversions", "elasticity")
    )
    budget, allocated_spend, conversions = allocation_df.agg(
        F.sum("current_spend"), F.sum("new_spend"), F.sum("new_conversions")
    ).first()
    assert len(curves) > 20
    assert allocated_spend == pytest.approx(budget, rel=1e-9)
    assert conversions >= (1 - 1e-7) * greedy_conversions(curves, budget)
