"""Campaign queries: performance, revenue attribution and budget optimization."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import campaigns
from tillmark.models import campaigns as campaign_models
from tillmark.queries import inputs


def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals, active dates and cost efficiency metrics for each campaign.

    Includes duplicates, credits and undated rows. A ratio is null if its denominator is zero or
    null.
    """
    return campaigns.build_scorecard(inputs.marketing(spark, folder))


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ROAS per campaign, attributing daily revenue in proportion to conversions.

    Orders have no campaign id, so the conversions reported by the ad platform are used as weights.
    Revenue on days without conversions is left unattributed.
    """
    return campaigns.attribute_revenue(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def top_campaigns_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten campaigns by conversions for each month.

    Ties are broken by ascending id. The share is relative to all campaigns with conversions that
    month, not just the top ten.
    """
    return campaigns.rank_top_campaigns_by_month(inputs.marketing(spark, folder))


def campaign_carryover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's adstock: past spend carried forward with daily decay.

    Advertising has a lagged effect, so adstock is a better model feature than same-day spend alone.
    It decays by 30% per calendar day, including while a campaign is paused.
    """
    return campaigns.compute_adstock(inputs.marketing(spark, folder))


def campaign_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a response curve of clicks against spend for each campaign.

    An ``elasticity`` below 1 indicates diminishing returns. A campaign needs at least ten rows with
    positive spend and clicks, and both must have non-zero variance.
    """
    return campaign_models.fit_response_curves(inputs.raw_marketing(spark, folder))


def campaign_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficients of a model that predicts conversions from clicks and spend.

    The model is a Poisson regression on log clicks and log spend across all campaigns, and provides
    a baseline for individual campaigns. The query fails if the fit has no unique solution.
    """
    return campaign_models.fit_conversion_model(inputs.raw_marketing(spark, folder))


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate the existing daily budget to maximize expected conversions.

    Uses the response curves and bounds each campaign between half and twice its mean spend, since
    the curves extrapolate poorly. Campaigns without a usable curve are excluded.
    """
    return campaign_models.reallocate_budget(inputs.raw_marketing(spark, folder))
