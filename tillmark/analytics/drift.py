"""Distribution drift between a feed and its historical baseline.

Drift is measured by the Kolmogorov-Smirnov (KS) statistic: the maximum difference between the two
empirical CDFs. A week's CDF is constant between its observed values, so the maximum occurs at or
just below one of them. The history is therefore ranked once, regardless of the number of weeks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    trunc,
    try_divide,
    when,
)

from tillmark.functions.numbers import is_finite
from tillmark.operators.ranking import with_preceding_aggregates
from tillmark.operators.skew import look_up
from tillmark.scratch import materialize_to_scratch

_WEEKLY_GROUP_KEYS = ["measure", "week"]


def value_counts(
    history: DataFrame, feed: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return the row count ``n`` per ``measure``, ingestion ``week`` and ``value``.

    Historical rows have a null week. Anything other than a finite number is counted as null.
    """

    def unpivot_measures(df: DataFrame, week: Column) -> DataFrame:
        numeric_cols = [F.col(name).cast("double") for name in measures]
        values = array(*(when(is_finite(col), col) for col in numeric_cols))
        exploded = explode(map_from_arrays(lit(list(measures)), values))
        return df.select(week.alias("week"), exploded.alias("measure", "value"))

    week_start = trunc(F.col("received_at").cast("date"), "week")
    combined = unpivot_measures(history, lit(None).cast("date")).union(
        unpivot_measures(feed, week_start)
    )
    return combined.groupBy(*_WEEKLY_GROUP_KEYS, "value").agg(count("*").alias("n"))


def compute_weekly_drift(counts: DataFrame) -> DataFrame:
    """Compute the exact KS ``distance`` per measure and week from :func:`value_counts` output."""
    counts = materialize_to_scratch(counts)
    n = F.col("n")
    sort_cols = [F.col("value")]
    non_null = counts.filter(isnotnull("value"))
    is_history = isnull("week")
    feed_counts = counts.filter(~is_history)
    weekly_totals = feed_counts.groupBy(*_WEEKLY_GROUP_KEYS).agg(
        F.sum(when(isnotnull("value"), n).otherwise(0)).alias("feed_values"),
        F.sum(when(isnull("value"), n).otherwise(0)).alias("feed_missing"),
    )
    history_totals = (
        non_null.filter(is_history)
        .groupBy("measure")
        .agg(F.sum(n).alias("history_values"))
    )
    sample_sizes = materialize_to_scratch(
        look_up(weekly_totals, history_totals, ["measure"]).fillna(
            {"history_values": 0}
        )
    )

    # Values that appear only in the feed are ranked too, with a historical count of zero.
    history_count = F.sum(when(is_history, n).otherwise(0)).alias("held")
    values = materialize_to_scratch(
        non_null.groupBy("measure", "value").agg(history_count)
    )
    history = with_preceding_aggregates(
        values, ["measure"], sort_cols, {"held_below": F.col("held")}, {}
    )
    feed = with_preceding_aggregates(
        non_null.filter(~is_history), _WEEKLY_GROUP_KEYS, sort_cols, {"below": n}, {}
    )
    cdf_points = look_up(
        feed.join(history, ["measure", "value"]), sample_sizes, _WEEKLY_GROUP_KEYS
    )

    def cdf_diff(history_rank: Column, feed_rank: Column) -> Column:
        return F.abs(
            try_divide(history_rank, "history_values")
            - feed_rank / F.col("feed_values")
        )

    feed_below = F.col("below")
    history_below = F.col("held_below")
    max_diff = greatest(
        cdf_diff(history_below, feed_below),
        cdf_diff(history_below + F.col("held"), feed_below + n),
    )
    distances = cdf_points.groupBy(*_WEEKLY_GROUP_KEYS).agg(
        F.max(max_diff).alias("distance")
    )
    return sample_sizes.join(distances, _WEEKLY_GROUP_KEYS, "left").select(
        *_WEEKLY_GROUP_KEYS, "history_values", "feed_values", "feed_missing", "distance"
    )
