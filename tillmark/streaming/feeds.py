"""Streaming jobs for order versions, campaign metrics and spending plans.

See ``orders`` for the jobs that maintain the cleaned orders and the daily report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tillmark.analytics.profiling import compute_hourly_feed_quality
from tillmark.plans import incremental, merges
from tillmark.plans.predictions import load_model
from tillmark.schemas import TRANSACTIONS_SCHEMA
from tillmark.scratch import materialize
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runtime import (
    LARGE_STATE_CONFIG,
    SMALL_STATE_CONFIG,
    append_once,
    get_batch_idempotency_key,
    start_streaming_query,
)

DISTINCT_VERSIONS = "staging.order_versions"
FEED_QUALITY = "gold.feed_quality"
SCORED_PLANS = "gold.scored_plans"


def maintain_campaign_months(
    warehouse: Warehouse, marketing: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain month-to-date totals per campaign. Restated metrics replace the earlier values."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merges.merge_campaign_days(warehouse, batch_df)
        incremental.refresh_campaign_months(warehouse)

    return start_streaming_query(
        warehouse, "campaign_months", marketing, merge_batch, interval
    )


def drop_resends(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate order versions, appending each in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate from a stuck retry loop to one task, whereas an
    aggregation combines them map-side. ``current_timestamp()`` is constant within a micro-batch, so
    a version is new if its first-seen and last-seen timestamps are equal.
    """
    distinct_versions = (
        transactions.withColumn("seen", current_timestamp())
        .groupBy(*TRANSACTIONS_SCHEMA.names)
        .agg((F.min("seen") == F.max("seen")).alias("is_new"))
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_versions = batch_df.filter("is_new").drop("is_new")
        append_once(
            warehouse.table(DISTINCT_VERSIONS),
            new_versions,
            get_batch_idempotency_key(batch_df, batch_id),
        )

    return start_streaming_query(
        warehouse,
        "resends",
        distinct_versions,
        append_batch,
        interval,
        LARGE_STATE_CONFIG,
    )


def watch_feed_quality(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of invalid, undated and late rows. The state is one row per hour."""

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        warehouse.table(FEED_QUALITY).merge(
            materialize(batch_df), ["received_date", "received_hour"]
        )

    hourly_counts = compute_hourly_feed_quality(transactions)
    return start_streaming_query(
        warehouse,
        "feed_quality",
        hourly_counts,
        merge_batch,
        interval,
        SMALL_STATE_CONFIG,
    )


def score_plans(
    warehouse: Warehouse, plans: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a prediction for each submitted plan, using the model loaded when the job starts."""
    revenue = col("predicted_roas") * col("total_spend")
    scored_plans = load_model(warehouse).score(plans)
    predictions = scored_plans.select(
        "plan_id", "predicted_roas", revenue.alias("predicted_revenue")
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(
            warehouse.table(SCORED_PLANS),
            batch_df,
            get_batch_idempotency_key(batch_df, batch_id),
        )

    return start_streaming_query(
        warehouse, "plan_scores", predictions, append_batch, interval
    )
