"""Click and conversion response models, and budget allocation based on them."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    log,
    posexplode,
    try_divide,
    var_pop,
)

from tillmark.functions.numbers import correlation, is_finite, has_multiple_values
from tillmark.operators.poisson import fit_poisson
from tillmark.scratch import materialize
from tillmark.session import create_small_dataframe

_MIN_CURVE_ROWS = 10
# Outside this range, a curve is too flat or too linear for its marginal return to be reliable.
_MIN_ELASTICITY, _MAX_ELASTICITY = 0.01, 0.99
# Each grid search pass evaluates this many shadow prices at once, then narrows to one interval.
_PRICES_PER_PASS, _SEARCH_PASSES = 65, 3


def fit_response_curves(marketing: DataFrame) -> DataFrame:
    """Fit ``clicks = base_clicks * spend ** elasticity`` per campaign by log-log regression."""
    curves = _fit_curves(marketing).filter("clicks_vary")
    return curves.select(
        "campaign_id",
        "training_rows",
        "elasticity",
        exp("log_base_clicks").alias("base_clicks"),
        "r2",
    )


def fit_conversion_model(marketing: DataFrame) -> DataFrame:
    """Return the Poisson regression coefficients of conversions on log clicks and log spend."""
    features = ["log_clicks", "log_spend"]
    training_df = _prepare_log_features(marketing).filter(col("conversions") >= 0)
    fit, row_count = fit_poisson(training_df, features, "conversions")
    terms = zip(["intercept", *features], [fit.intercept, *fit.slopes], strict=True)
    return create_small_dataframe(
        marketing.sparkSession,
        [(term, coefficient, row_count) for term, coefficient in terms],
        "term string, coefficient double, training_rows bigint",
    )


def reallocate_budget(
    marketing: DataFrame, min_factor: float = 0.5, max_factor: float = 2.0
) -> DataFrame:
    """Reallocate daily spend across campaigns to maximize expected conversions at the same total.

    Each campaign gets between ``min_factor`` and ``max_factor`` times its current spend. The curves
    are concave, so at the optimum all campaigns not at a bound have the same marginal return. This
    shadow price is found by a grid search that takes only a few aggregations over the campaigns.
    """
    spend = col("current_spend")
    elasticity = col("elasticity")
    conversions = col("rate") * exp(col("log_base_clicks") + elasticity * log(spend))
    is_reliable = (elasticity > _MIN_ELASTICITY) & (elasticity < _MAX_ELASTICITY)
    campaigns = materialize(
        _fit_curves(marketing)
        .filter(is_reliable & (col("rate") > 0))
        .select(
            "campaign_id", spend, elasticity, conversions.alias("current_conversions")
        )
    )
    log_marginal_return = log(elasticity * col("current_conversions") / spend)

    def clamp(factor: Column) -> Column:
        return least(greatest(factor, lit(min_factor)), lit(max_factor))

    def factor_at(log_price: Column | float) -> Column:
        return clamp(exp((log_marginal_return - log_price) / (1 - elasticity)))

    budget, low, high = campaigns.agg(
        F.sum(spend), F.min(log_marginal_return), F.max(log_marginal_return)
    ).first()
    factor = lit(1.0)
    if budget is not None:
        for _ in range(_SEARCH_PASSES):
            prices = np.linspace(low, high, _PRICES_PER_PASS).tolist()
            grid = campaigns.select(
                "*", posexplode(lit(prices)).alias("step", "log_price")
            )
            demand = grid.groupBy("step").agg(
                F.sum(spend * factor_at(col("log_price")))
            )
            totals = [total for _, total in sorted(demand.collect())]
            step = max(sum(total >= budget for total in totals[:-1]) - 1, 0)
            (low, high), (max_total, min_total) = (
                prices[step : step + 2],
                totals[step : step + 2],
            )
        # Interpolate between the two bracketing allocations to match the budget exactly.
        weight = (
            (budget - min_total) / (max_total - min_total)
            if max_total > min_total
            else 0.0
        )
        factor = clamp(weight * factor_at(low) + (1 - weight) * factor_at(high))

    return campaigns.select(
        "campaign_id",
        "current_spend",
        "current_conversions",
        (spend * factor).alias("new_spend"),
        (col("current_conversions") * F.pow(factor, elasticity)).alias(
            "new_conversions"
        ),
    )


def _prepare_log_features(marketing: DataFrame) -> DataFrame:
    """Filter to rows with finite, positive spend and positive clicks, and add their logarithms."""
    spend, clicks = col("ad_spend"), col("clicks")
    valid_df = marketing.filter(is_finite(spend) & (spend > 0) & (clicks > 0))
    return valid_df.withColumns({"log_spend": log(spend), "log_clicks": log(clicks)})


def _fit_curves(marketing: DataFrame) -> DataFrame:
    """Fit least squares per campaign with built-in aggregates, to avoid collecting its rows."""
    x, y = col("log_spend"), col("log_clicks")
    slope = try_divide(covar_pop(x, y), var_pop(x))
    by_campaign = _prepare_log_features(marketing).groupBy("campaign_id")
    curves = by_campaign.agg(
        count("*").alias("training_rows"),
        has_multiple_values(col("ad_spend")).alias("spend_varies"),
        has_multiple_values(col("clicks")).alias("clicks_vary"),
        slope.alias("elasticity"),
        (avg(y) - slope * avg(x)).alias("log_base_clicks"),
        (correlation(x, y) ** 2).alias("r2"),
        avg("ad_spend").alias("current_spend"),
        (F.sum(greatest("conversions", lit(0))) / F.sum("clicks")).alias("rate"),
    )
    return curves.filter(
        (col("training_rows") >= _MIN_CURVE_ROWS) & col("spend_varies")
    )
