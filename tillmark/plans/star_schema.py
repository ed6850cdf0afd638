"""Publish the cleaned orders as a star schema, so that analysts never see email addresses.

The customer dimension is append-only and is published before the facts that reference its new keys.
Referential integrity therefore always holds, even after a failed load, and surrogate keys are stable.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillmark.operators.ranking import with_preceding_aggregates
from tillmark.operators.skew import salted_join
from tillmark.scratch import materialize_to_scratch
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import CLEANED_ORDERS, Warehouse

CUSTOMERS = "gold.customers"
ORDER_FACTS = "gold.order_facts"

_CUSTOMER_SCHEMA = "customer_key bigint, customer_email string"


def load_star_schema(warehouse: Warehouse) -> None:
    """Assign surrogate keys to new customers in the cleaned orders and overwrite the fact table.

    The fact table is tagged with its source table version, so a repeated load is a no-op.
    """
    staging, dim_table, fact_table = map(
        warehouse.table, (CLEANED_ORDERS, CUSTOMERS, ORDER_FACTS)
    )
    version = staging.current()
    if fact_table.tags().get("orders_version") == version.number:
        return
    orders_df = staging.read(version)
    _add_customers(dim_table, orders_df.select("customer_email").distinct())
    # Salt the join to handle skew: the guest checkout email has a large share of all orders.
    joined_df = salted_join(orders_df, dim_table.read(), ["customer_email"])
    facts_df = joined_df.selectExpr(
        "order_id", "customer_key", "transaction_date AS date", "amount"
    )
    # Sorting within partitions lets date filters skip Parquet pages and needs no shuffle.
    fact_table.replace(
        facts_df.sortWithinPartitions("date"), tags={"orders_version": version.number}
    )


def customer_totals(warehouse: Warehouse) -> DataFrame:
    """Return order count and revenue per customer, with zeros for customers without orders."""
    aggregates = count("*").alias("total_orders"), F.sum("amount").alias(
        "total_revenue"
    )
    aggregated_df = warehouse.read(ORDER_FACTS).groupBy("customer_key").agg(*aggregates)
    totals_df = (
        warehouse.read(CUSTOMERS).join(aggregated_df, "customer_key", "left").fillna(0)
    )
    return totals_df.select(
        "customer_email", "customer_key", "total_orders", "total_revenue"
    )


def _add_customers(dim_table: Table, emails_df: DataFrame) -> None:
    """Append new customers, assigning the next consecutive surrogate keys in email order."""
    dim_table.create(StructType.fromDDL(_CUSTOMER_SCHEMA))
    new_df = emails_df.join(dim_table.read(), "customer_email", "anti")
    new_df = materialize_to_scratch(
        new_df.withColumn("known", lit(dim_table.read().count()))
    )
    if not new_df.isEmpty():
        order_by = [col("customer_email")]
        ranked_df = with_preceding_aggregates(
            new_df, ["known"], order_by, {"earlier": lit(1)}, {}
        )
        surrogate_key = (col("earlier") + col("known") + 1).alias("customer_key")
        dim_table.append(ranked_df.select(surrogate_key, "customer_email"))
