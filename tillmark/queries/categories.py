"""Product category queries based on order lines."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.analytics import baskets, categories
from tillmark.analytics.roi import daily_report
from tillmark.models import roas_studies
from tillmark.queries import inputs
from tillmark.scratch import materialize_to_scratch
from tillmark.sources.extracts import read_extract
from tillmark.sources.warehouse import Warehouse


def category_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the gold table of revenue and orders per day and product category.

    Each order's amount is allocated pro rata to its priced lines, so category totals sum to daily
    revenue. Undated orders are grouped under a null date.
    """
    table = Warehouse.scratch(spark).table("gold.category_sales")
    lines_df = _lines(spark, folder)
    table.replace(categories.category_sales(inputs.orders(spark, folder), lines_df))
    return table.read()


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders that do not reconcile with their lines, with the first matching finding.

    The findings are ``unknown_order``, ``dropped_order``, ``no_lines``, ``unpriced_line`` and
    ``amount_differs``. They indicate how reliable the revenue by category is.
    """
    return categories.reconcile_order_lines(
        inputs.raw_transactions(spark, folder), _lines(spark, folder)
    )


def roas_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted ROAS for each training day, with and without category mix features.

    The difference between the two fits shows how much ROAS depends on the category mix.
    """
    orders_df = materialize_to_scratch(
        inputs.orders(spark, folder).drop("customer_email")
    )
    report_df = daily_report(orders_df, inputs.marketing(spark, folder))
    category_sales_df = categories.category_sales(orders_df, _lines(spark, folder))
    return roas_studies.fit_category_effects(report_df, category_sales_df)


def category_basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between product categories, with confidence and lift.

    Minimum support is five baskets and 0.1%. A lift above 1 indicates a cross-sell opportunity.
    """
    baskets_df = baskets.build_category_baskets(
        inputs.orders(spark, folder), _lines(spark, folder)
    )
    return baskets.mine_association_rules(baskets_df)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_extract(spark, folder, "order_lines")
