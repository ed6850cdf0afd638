"""Customer-level metrics, keyed by lowercased email address.

The guest checkout address is a hot key that can account for a large share of all orders. To limit
skew, orders are pre-aggregated by customer and day or month, leaving at most one row per customer
per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lit,
    lower,
    months_between,
    unix_date,
    when,
)

from tillmark.functions.dates import month_start
from tillmark.functions.numbers import safe_divide
from tillmark.functions.orders import has_valid_email
from tillmark.operators.components import find_connected_components
from tillmark.operators.ranking import (
    value_at,
    value_positions,
    with_preceding_aggregates,
)
from tillmark.operators.skew import with_group_aggregates
from tillmark.scratch import materialize, materialize_to_scratch

_SCORE_BANDS = 5


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Rename ``transaction_date`` to ``date`` and drop orders where it is null."""
    return orders.withColumnRenamed("transaction_date", "date").filter(
        col("date").isNotNull()
    )


def compute_lifetime_value(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and active date range per customer, including undated orders."""
    return orders.groupBy("customer_email").agg(
        count("*").alias("total_orders"),
        F.sum("amount").alias("total_revenue"),
        (F.sum("amount") / count("*")).alias("average_order"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        count_distinct("transaction_date").alias("active_days"),
    )


def compute_acquisition_cost(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Return daily new and returning customer counts and revenue, and spend per new customer."""
    activity = (
        get_dated_orders(orders).groupBy("customer_email", "date").agg(_revenue())
    )
    activity = activity.withColumn("is_new", col("date") == _first("date"))
    is_new = col("is_new")
    revenue = col("revenue")
    daily_totals = activity.groupBy("date").agg(
        count_if(is_new).alias("new_customers"),
        count_if(~is_new).alias("returning_customers"),
        F.sum(when(is_new, revenue).otherwise(0.0)).alias("new_revenue"),
        F.sum(when(~is_new, revenue).otherwise(0.0)).alias("returning_revenue"),
    )
    daily_spend = marketing.groupBy("date").agg(F.sum("ad_spend").alias("total_spend"))
    return daily_totals.join(daily_spend, "date", "left").withColumn(
        "cost_per_new_customer", safe_divide(col("total_spend"), col("new_customers"))
    )


def cohort_payback(orders: DataFrame, marketing: DataFrame) -> DataFrame:
    """Compute each monthly cohort's retention and payback on its acquisition month's ad spend."""
    month = month_start(col("date"))
    activity = (
        get_dated_orders(orders)
        .groupBy("customer_email", month.alias("month"))
        .agg(_revenue())
        .withColumn("cohort_month", _first("month"))
        .groupBy(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    spend = marketing.groupBy(month.alias("cohort_month")).agg(
        F.sum("ad_spend").alias("spend")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return activity.join(spend, "cohort_month", "left").select(
        "cohort_month",
        "months_since",
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, col("spend")).alias("payback"),
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Return each customer's recency (as of the dataset's latest date), order count and revenue."""
    customers = materialize(
        get_dated_orders(orders)
        .groupBy("customer_email")
        .agg(
            F.max("date").alias("last_date"),
            count("*").alias("total_orders"),
            _revenue(),
        )
    )
    latest_day = customers.agg(F.max(unix_date("last_date"))).first()[0]
    return customers.select(
        "customer_email",
        (lit(latest_day).cast("int") - unix_date("last_date")).alias("recency_days"),
        "total_orders",
        col("revenue").alias("total_revenue"),
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value by quintile, from 1 (worst) to 5 (best).

    Scores use four exact cut points per metric instead of a customer ranking, so tied values get
    the same score.
    """
    rfm = compute_rfm_metrics(orders).withColumn(
        "total_revenue", F.round("total_revenue", 2)
    )
    score_inputs = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("total_orders").cast("double"),
        "money_score": col("total_revenue"),
    }
    values = rfm.select(*(value.alias(score) for score, value in score_inputs.items()))
    positions = value_positions(
        values.unpivot([], None, "score", "value"), ["score"], "value"
    )
    ranks = [
        ceil(col("group_size") * band / _SCORE_BANDS) for band in range(1, _SCORE_BANDS)
    ]
    cut_points = dict(
        positions.groupBy("score")
        .agg(array(*(value_at("value", r) for r in ranks)))
        .collect()
    )
    scores = {
        score: sum(
            ((value > cut).cast("int") for cut in cut_points.get(score, [])), lit(1)
        )
        for score, value in score_inputs.items()
    }
    return rfm.withColumns(scores)


def build_order_sequences(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders, with days since the previous one and running revenue."""
    sequenced = with_preceding_aggregates(
        materialize(get_dated_orders(orders)),
        keys=["customer_email"],
        order=[col("date"), col("order_id")],
        sums={"earlier_orders": lit(1), "earlier_revenue": col("amount")},
        maxima={"previous_date": col("date")},
    )
    return sequenced.select(
        "order_id",
        "customer_email",
        "date",
        (col("earlier_orders") + 1).alias("order_number"),
        datediff("date", "previous_date").alias("days_since_previous"),
        (col("earlier_revenue") + col("amount")).alias("running_revenue"),
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Find duplicates by customer, date and amount, treating the lowest id as the original."""
    dedup_keys = ["customer_email", "date", "amount"]
    grouped = with_group_aggregates(
        materialize(get_dated_orders(orders)),
        dedup_keys,
        {"original_order_id": F.min("order_id"), "group_size": count("*")},
    )
    duplicates = grouped.filter(col("order_id") != col("original_order_id"))
    return duplicates.select("order_id", "original_order_id", *dedup_keys, "group_size")


def resolve_identities(raw_orders: DataFrame) -> DataFrame:
    """Group email addresses that are transitively linked by versions of the same order.

    Linking each address to its order's minimum address gives the same connected components as
    linking all pairs. The raw table is scanned once, and only the few orders with multiple
    addresses enter the graph.
    """
    node = lower("customer_email").alias("node")
    order_emails = materialize_to_scratch(
        raw_orders.filter(has_valid_email()).select("order_id", node).distinct()
    )
    min_max_aggs = F.min("node").alias("smallest"), F.max("node").alias("greatest")
    orders = order_emails.groupBy("order_id").agg(*min_max_aggs)
    multi_email = materialize_to_scratch(
        orders.filter(col("smallest") < col("greatest"))
    )
    members = find_connected_components(
        order_emails.join(multi_email, "order_id").select("node", "smallest")
    )
    roots = members.select(col("root").alias("node"), "root").distinct()
    components = with_group_aggregates(
        members.union(roots), ["root"], {"size": count("*")}
    )

    emails = order_emails.select("node").distinct()
    return emails.join(components, "node", "left").select(
        col("node").alias("customer_email"),
        coalesce("root", "node").alias("group_email"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _revenue() -> Column:
    return F.sum("amount").alias("revenue")


def _first(period_col: str) -> Column:
    """Return the customer's earliest ``period_col``. Expects one row per customer and period."""
    return F.min(period_col).over(Window.partitionBy("customer_email"))
