"""Linear regression of daily return on ad spend (ROAS) on spend, clicks and conversions.

Spend is both a feature and the label's denominator, so a good fit alone does not show that
advertising is effective.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    isnotnull,
    row_number,
    try_divide,
    var_pop,
    when,
)

from tillmark.functions.numbers import is_finite, has_multiple_values
from tillmark.operators.least_squares import LinearFit, Moments, compute_group_moments
from tillmark.session import create_small_dataframe
from tillmark.sources.tables import Table

FEATURES = ("total_spend", "total_clicks", "total_conversions")
LABEL = "roas"
INTERCEPT = "intercept"


def feature_columns() -> list[Column]:
    """Return the feature columns in the same order as the fitted slopes."""
    return [col(name) for name in FEATURES]


def has_features() -> Column:
    """Check that all features are non-null and finite."""
    return reduce(and_, map(is_finite, feature_columns()))


def filter_complete_days(report: DataFrame) -> DataFrame:
    """Filter to days with finite features and label, for training or evaluation."""
    return report.filter(has_features() & is_finite(col(LABEL)))


def compute_training_moments(report: DataFrame) -> Moments:
    """Compute the sufficient statistics for a fit over the complete days of ``report``."""
    moments = compute_group_moments(filter_complete_days(report), FEATURES, LABEL).get(
        ()
    )
    if moments is None:
        raise ValueError(
            "no day has finite spend, clicks, conversions and ROAS to train on"
        )
    return moments


@dataclass(frozen=True)
class RoasModel:
    """An ordinary least squares model with an intercept, persisted as a table of coefficients."""

    fit: LinearFit
    training_days: int

    @classmethod
    def train(cls, report: DataFrame) -> "RoasModel":
        """Fit on all complete days of ``report``, equally weighted."""
        moments = compute_training_moments(report)
        return cls(moments.fit(), moments.count)

    @classmethod
    def load(cls, table: Table) -> "RoasModel":
        """Load a model written to ``table`` by :meth:`save`."""
        terms = {row.term: row for row in table.read().collect()}
        slopes = tuple(terms[name].coefficient for name in FEATURES)
        intercept = terms[INTERCEPT]
        return cls(LinearFit(intercept.coefficient, slopes), intercept.training_days)

    def save(self, table: Table) -> None:
        """Overwrite ``table`` with one row per term. Coefficients are in original feature units."""
        terms = zip(
            (INTERCEPT, *FEATURES), (self.fit.intercept, *self.fit.slopes), strict=True
        )
        rows = [(term, coefficient, self.training_days) for term, coefficient in terms]
        schema = "term string, coefficient double, training_days bigint"
        table.replace(create_small_dataframe(table.spark, rows, schema).coalesce(1))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_roas`` to batch or streaming data; null where a feature is not finite."""
        prediction = when(has_features(), self.fit.predict(feature_columns()))
        return df.withColumn("predicted_roas", prediction)

    def evaluate(self, report: DataFrame) -> DataFrame:
        """Return one row of metrics over the complete days; ``r2`` is null for a constant label."""
        label = col(LABEL)
        error = label - col("predicted_roas")
        mse = avg(error * error)
        return self.score(filter_complete_days(report)).agg(
            count("*").alias("days"),
            avg(F.abs(error)).alias("mean_absolute_error"),
            mse.alias("mean_squared_error"),
            when(has_multiple_values(label), 1 - try_divide(mse, var_pop(label))).alias(
                "r2"
            ),
        )

    def best_plans(self, plans: DataFrame, top_n: int = 3) -> DataFrame:
        """Return the ``top_n`` plans for each date by predicted gain (revenue minus spend)."""
        spend = col("total_spend")
        valid_plans = plans.filter(
            isnotnull("plan_date") & has_features() & (spend > 0)
        )
        gains = self.score(valid_plans).select(
            "plan_date",
            "plan_id",
            "predicted_roas",
            ((col("predicted_roas") - 1) * spend).alias("predicted_gain"),
        )
        # The rank filter is pushed down, so each task shuffles only its local top plans.
        window = Window.partitionBy("plan_date").orderBy(
            desc("predicted_gain"), "plan_id"
        )
        rank = row_number().over(window).alias("place")
        ranked = gains.select("plan_date", rank, *gains.columns[1:])
        return ranked.filter(col("place") <= top_n)
