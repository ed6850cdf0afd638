"""Customer queries: lifetime value, acquisition cost and retention."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import audience, customers
from tillmark.models import customers as customer_models
from tillmark.models.repeat_orders import predict_repeat_purchase
from tillmark.queries import inputs
from tillmark.sources.warehouse import Warehouse


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order count, revenue and active period of each customer.

    Customers are identified by lowercased email, so a shared address such as the guest checkout
    appears as one very large customer.
    """
    return customers.compute_lifetime_value(inputs.orders(spark, folder))


def new_customer_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily new and returning customer counts, and the ad spend per new customer.

    The report's cost per acquisition divides by all orders. This divides by first-time buyers only,
    giving the customer acquisition cost (CAC).
    """
    return customers.compute_acquisition_cost(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and ad spend payback for each monthly acquisition cohort.

    Returns one row per cohort and month with orders. ``payback`` reaches 1 when the cohort's
    cumulative revenue equals the ad spend of its acquisition month.
    """
    return customers.cohort_payback(
        inputs.orders(spark, folder), inputs.marketing(spark, folder)
    )


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the customer's quintile, with 5 the best. Ties share a score, so bucket sizes can
    be uneven.
    """
    return customers.compute_rfm_scores(inputs.orders(spark, folder))


def repeat_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's sequence number, days since the previous order and cumulative revenue.

    All are computed per customer, and the gaps show when a customer is overdue to reorder. Same-day
    orders are sorted by id, and undated orders are excluded.
    """
    return customers.build_order_sequences(inputs.orders(spark, folder))


def suspected_double_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate orders submitted under different order ids.

    Cleaning cannot catch these, so they inflate revenue. Orders are flagged if customer, date and
    amount match. The smallest id is treated as the original and is not returned.
    """
    return customers.find_duplicate_orders(inputs.orders(spark, folder))


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve customer identities by linking emails that appear on versions of the same order.

    Without this, a changed email looks like a new customer. Returns one row per email, with the
    smallest email in its group as ``group_email``.
    """
    return customers.resolve_identities(inputs.raw_transactions(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and 30-day distinct customers using only stored daily sketches.

    Daily distinct counts are not additive, but sketches can be merged. The estimates are
    typically within 1%, and the order counts are exact.
    """
    sketch_table = Warehouse.scratch(spark).table("gold.customer_sketches")
    sketch_table.replace(audience.build_daily_sketches(inputs.orders(spark, folder)))
    return audience.active_customers(sketch_table.read())


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value.

    Intended for targeting. Segment numbers are arbitrary labels, so interpret each segment using
    the three metrics returned with it.
    """
    return customer_models.segment_customers(inputs.orders(spark, folder))


def repeat_purchase_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's probability of reordering within 90 days, with the actual outcome.

    The prediction cutoff is 90 days before the latest order. Later orders are excluded from
    training, so ``reordered`` can be used for evaluation.
    """
    return predict_repeat_purchase(inputs.orders(spark, folder))
