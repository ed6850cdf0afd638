"""Market basket analysis: association rules between product categories for cross-selling."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_set,
    explode,
    lower,
    size,
    sort_array,
    trim,
)

from tillmark.functions.numbers import is_finite
from tillmark.operators.skew import salted_join
from tillmark.scratch import materialize_to_scratch


def build_category_baskets(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return the distinct categories of each order's priced, categorized lines as ``items``.

    ``collect_set`` deduplicates map-side, so an order with many lines does not become a hot key.
    """
    amount = col("amount")
    category = lower(trim("product_category"))
    valid_lines = order_lines.filter(
        is_finite(amount) & (amount > 0) & (category != "")
    )
    baskets = valid_lines.groupBy("order_id").agg(collect_set(category).alias("items"))
    return baskets.join(orders, "order_id", "semi").select("items")


def mine_association_rules(
    baskets: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1_000)
) -> DataFrame:
    """Mine association rules that meet both support thresholds, using MLlib's FP-growth.

    ``confidence`` is the fraction of baskets containing the ``antecedent`` that also contain the
    ``consequent``. ``lift`` is the confidence divided by the consequent's support.
    """
    baskets = materialize_to_scratch(baskets)
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    # MLlib rounds minSupport up to a count, so subtracting 0.5 yields exactly min_count.
    model = FPGrowth(minSupport=(min_count - 0.5) / max(basket_count, min_count)).fit(
        baskets
    )
    itemsets = model.freqItemsets.filter(col("freq") >= min_count)
    itemsets = materialize_to_scratch(
        itemsets.select(sort_array("items").alias("items"), "freq")
    )

    rules = itemsets.toDF("items", "baskets").withColumn("consequent", explode("items"))
    rules = rules.withColumn("antecedent", array_remove("items", col("consequent")))
    item_counts = itemsets.filter(size("items") == 1).select(col("items")[0], "freq")
    joined = salted_join(
        rules, item_counts.toDF("consequent", "with_consequent"), ["consequent"]
    )
    confidence = col("baskets") / col("with_antecedent")
    return joined.join(
        itemsets.toDF("antecedent", "with_antecedent"), "antecedent"
    ).select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence * basket_count / col("with_consequent")).alias("lift"),
    )
