"""Source data profiling: column statistics, key skew, volume and arrival delays."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    spark_partition_id,
    weekday,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tillmark.functions.dates import try_parse_date
from tillmark.functions.numbers import array_median, nan_to_null
from tillmark.functions.orders import has_valid_amount, has_valid_email
from tillmark.scratch import materialize

# A frequent-items sketch that tracks m values overcounts by at most 3.5 / m of all rows.
_SKETCH_ERROR = 3.5
_MERGE_GROUPS = 256


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's null count, exact distinct count, top frequency, range and max length.

    Each column is scanned separately, which reads no more of a columnar table than one full scan.
    """
    profiles = (
        _profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    )
    return reduce(DataFrame.unionByName, profiles)


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str],
    upper_share: float = 0.005,
    lower_share: float = 0.0025,
) -> DataFrame:
    """Find frequent values in string columns using sketches, without shuffling the input rows.

    Values in at least ``upper_share`` of the rows are always reported, and those below
    ``lower_share`` never are. The error in ``estimated_rows``, as a fraction of all rows, is less
    than half the difference between the two thresholds.
    """
    max_error = (upper_share - lower_share) / 2
    sketch_size = math.ceil(_SKETCH_ERROR / max_error)
    top_k = math.ceil(1 / lower_share) + 1

    def build_sketch_aggs(func_name: str) -> list[Column]:
        return [
            call_function(func_name, col(c), lit(sketch_size)).alias(c) for c in columns
        ]

    # Merge in two stages so that no single task receives the sketches of every scan task. The final
    # stage groups by a constant key because Spark cannot combine an empty set of sketches.
    merged_sketches = (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *build_sketch_aggs("approx_top_k_accumulate"))
        .groupBy(lit("all").alias("_group"))
        .agg(F.sum("_rows").alias("_rows"), *build_sketch_aggs("approx_top_k_combine"))
    )
    estimates = merged_sketches.select(
        "_rows",
        *(
            call_function("approx_top_k_estimate", col(c), lit(top_k)).alias(c)
            for c in columns
        ),
    )
    candidates = estimates.unpivot("_rows", None, "column_name", "top").select(
        "*", inline("top")
    )
    is_frequent = col("count") >= (lower_share + max_error) * col("_rows")
    return candidates.filter(isnotnull("item") & is_frequent).select(
        "column_name",
        col("item").alias("key_value"),
        col("count").alias("estimated_rows"),
    )


def detect_volume_drops(
    raw_orders: DataFrame,
    raw_marketing: DataFrame,
    weeks: int = 4,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Compare each feed's daily row count with the same-weekday median of the previous ``weeks``.

    A day below ``min_ratio`` of that baseline is probably missing a batch. The report would not
    flag this: the day would just show lower revenue or spend, or be absent.
    """
    dates = _union_feed_dates(raw_orders, raw_marketing).filter(isnotnull("date"))
    counts = materialize(
        dates.groupBy("feed", "date").agg(F.count("*").alias("row_count"))
    )
    date_spine = (
        counts.groupBy("feed")
        .agg(sequence(F.min("date"), F.max("date")).alias("dates"))
        .select("feed", explode("dates").alias("date"))
    )
    daily_counts = date_spine.join(counts, ["feed", "date"], "left").fillna(
        {"row_count": 0}
    )
    window = (
        Window.partitionBy("feed", weekday("date"))
        .orderBy("date")
        .rowsBetween(-weeks, -1)
    )
    prior_counts = col("earlier")
    return (
        daily_counts.withColumn("earlier", collect_list("row_count").over(window))
        .withColumn(
            "usual_rows", when(size(prior_counts) == weeks, array_median(prior_counts))
        )
        .withColumn("is_drop", col("row_count") < min_ratio * col("usual_rows"))
        .drop("earlier")
    )


def compute_arrival_delays(
    transaction_feed: DataFrame, marketing_feed: DataFrame
) -> DataFrame:
    """Count rows by feed and arrival delay in days, with the cumulative share of dated rows."""
    delay = datediff(col("received_at").cast("date"), "date")
    counts = (
        _union_feed_dates(transaction_feed, marketing_feed, "received_at")
        .groupBy("feed", delay.alias("delay_days"))
        .agg(F.count("*").alias("row_count"))
    )
    dated_count = F.sum(when(isnotnull("delay_days"), col("row_count")))
    feed_window = Window.partitionBy("feed")
    share = dated_count.over(feed_window.orderBy("delay_days")) / dated_count.over(
        feed_window
    )
    return counts.withColumn("cumulative_share", share)


def compute_hourly_feed_quality(feed: DataFrame) -> DataFrame:
    """Count invalid, undated and late order rows per ingestion hour, in batch or streaming mode."""
    received_date = col("received_at").cast("date")
    delay = datediff(received_date, col("date"))
    return (
        feed.withColumn("date", try_parse_date(col("transaction_date")))
        .groupBy(
            received_date.alias("received_date"),
            hour("received_at").alias("received_hour"),
        )
        .agg(
            F.count("*").alias("row_count"),
            count_if(~has_valid_amount()).alias("bad_amounts"),
            count_if(~has_valid_email()).alias("bad_emails"),
            count_if(isnull("date")).alias("undated_rows"),
            count_if(delay > 1).alias("late_rows"),
        )
    )


def _union_feed_dates(
    transactions: DataFrame, marketing: DataFrame, *shared_cols: str
) -> DataFrame:
    """Union both feeds, selecting the ``feed`` name, the parsed ``date`` and ``shared_cols``."""

    def select_dates(df: DataFrame, feed_name: str, date_col: str) -> DataFrame:
        return df.select(
            lit(feed_name).alias("feed"),
            try_parse_date(col(date_col)).alias("date"),
            *shared_cols,
        )

    order_dates = select_dates(transactions, "transactions", "transaction_date")
    return order_dates.unionByName(select_dates(marketing, "marketing", "date"))


def _profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
    value = col("value")
    count = col("count")
    null = lit(None)
    is_numeric = isinstance(field.dataType, NumericType)
    numeric_value = (
        nan_to_null(value.cast("double")) if is_numeric else null.cast("double")
    )
    length = null.cast("int") if is_numeric else F.length(value)
    frequencies = df.groupBy(col(field.name).alias("value")).count()
    profile = frequencies.agg(
        lit(table_name).alias("table_name"),
        lit(field.name).alias("column_name"),
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count)).alias("null_count"),
        F.count(value).alias("distinct_values"),
        F.max(when(value.isNotNull(), count)).alias("top_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.max(length).alias("max_length"),
    )
    return profile.fillna(0, ["row_count", "null_count", "top_count"])
