"""Campaign-level metrics. Campaign ids are case- and whitespace-sensitive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    floor,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    unix_date,
    when,
)

from tillmark.analytics.roi import daily_sales, marketing_totals
from tillmark.functions.dates import month_start
from tillmark.functions.numbers import is_finite, safe_divide
from tillmark.scratch import materialize

# Keep the decay rescaling factor well below the maximum double, about 1e308.
_MAX_RESCALE_DIGITS = 60


def build_scorecard(marketing: DataFrame) -> DataFrame:
    """Return the active date range, totals and cost efficiency metrics for each campaign."""
    totals = marketing.groupBy("campaign_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_distinct("date").alias("active_days"),
        *marketing_totals(),
    )
    spend, clicks, conversions = map(
        col, ("total_spend", "total_clicks", "total_conversions")
    )
    return totals.withColumns(
        {
            "cost_per_click": safe_divide(spend, clicks),
            "conversion_rate": safe_divide(conversions, clicks),
            "cost_per_conversion": safe_divide(spend, conversions),
        }
    )


def attribute_revenue(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Attribute daily revenue to campaigns in proportion to their conversions."""
    converted = col("conversions") > 0
    daily = (
        marketing.filter(converted)
        .groupBy("date")
        .agg(F.sum("conversions").alias("claimed"))
    )
    daily_rates = daily.join(daily_sales(orders), "date").select(
        "date", (col("total_revenue") / col("claimed")).alias("revenue_per_conversion")
    )
    attributed_revenue = when(
        converted, col("conversions") * col("revenue_per_conversion")
    )
    # The rates have one row per calendar day, so they are small enough to broadcast.
    totals = (
        marketing.join(broadcast(daily_rates), "date", "left")
        .groupBy("campaign_id")
        .agg(
            coalesce(F.sum(attributed_revenue), lit(0.0)).alias("attributed_revenue"),
            F.sum("ad_spend").alias("total_spend"),
        )
    )
    return totals.withColumn(
        "roas", safe_divide(col("attributed_revenue"), col("total_spend"))
    )


def rank_top_campaigns_by_month(marketing: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` campaigns by conversions, with their share of its total."""
    candidates = materialize(
        marketing.filter(col("date").isNotNull())
        .groupBy(month_start(col("date")).alias("month"), "campaign_id")
        .agg(*marketing_totals())
        .drop("total_clicks")
        .filter(col("total_conversions") > 0)
    )
    totals = candidates.groupBy("month").agg(
        F.sum("total_conversions").alias("month_conversions")
    )
    # Filtering on the rank lets each task shuffle only its local top N rows per month.
    rank_window = Window.partitionBy("month").orderBy(
        desc("total_conversions"), "campaign_id"
    )
    top_campaigns = candidates.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    return top_campaigns.join(totals, "month").select(
        "month",
        "place",
        "campaign_id",
        "total_conversions",
        "total_spend",
        (col("total_conversions") / col("month_conversions")).alias("conversion_share"),
    )


def compute_adstock(marketing: DataFrame, decay: float = 0.7) -> DataFrame:
    """Compute geometric adstock per campaign and date, applying ``decay`` per calendar day.

    Rescaling spend to a common start date turns the decayed sum into a running sum. The scale
    factor would overflow over several years, so it resets in fixed-length blocks (a few hundred
    days by default). The final values of earlier blocks are then decayed and added.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_days = max(1, int(_MAX_RESCALE_DIGITS / -math.log10(decay)))
    valid_spend = when(
        is_finite(col("ad_spend")) & (col("ad_spend") > 0), col("ad_spend")
    )
    daily_spend = (
        marketing.filter(col("date").isNotNull())
        .groupBy("campaign_id", "date")
        .agg(coalesce(F.sum(valid_spend), lit(0.0)).alias("spend"))
        # Each campaign now has at most one row per day, and both windows reuse this shuffle.
        .repartition("campaign_id")
        .withColumn("day", unix_date("date"))
    )
    day = col("day")
    scale = F.pow(lit(decay), pmod(day, lit(block_days)))
    window = Window.partitionBy("campaign_id", floor(day / block_days)).orderBy("day")
    rescaled = F.sum(col("spend") / scale).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    block_adstock = daily_spend.withColumns(
        {
            "within_era": col("spend") + coalesce(rescaled * scale, lit(0.0)),
            "closes_era": lead("day").over(window).isNull(),
        }
    )
    preceding_window = (
        Window.partitionBy("campaign_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_ends = collect_list(when(col("closes_era"), struct("day", "within_era")))
    adstock = aggregate(
        block_ends.over(preceding_window),
        col("within_era"),
        lambda acc, block: acc + block.within_era * F.pow(lit(decay), day - block.day),
    )
    return block_adstock.select(
        "campaign_id", "date", "spend", adstock.alias("carried_spend")
    )
