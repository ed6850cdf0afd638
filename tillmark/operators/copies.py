"""Count and number exact duplicate rows without shuffling them all to one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from tillmark.session import get_shuffle_partitions

COPY_COUNT_COL = "_copies"
COPY_NUMBER_COL = "_copy_no"

_COPY_CHUNK_THRESHOLD = 1_000


def count_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in :data:`COPY_COUNT_COL`."""
    # groupBy normalizes -0.0 to 0.0, so also group zeros as strings to preserve their sign.
    zero_cols = {
        name: f"_zero_{name}" for name, data_type in df.dtypes if data_type == "double"
    }
    zero_strings = (
        when(col(c) == 0, col(c).cast("string")).alias(zero_cols[c]) for c in zero_cols
    )
    counts_df = df.groupBy(*df.columns, *zero_strings).agg(
        count("*").alias(COPY_COUNT_COL)
    )
    signed_values = {
        name: coalesce(col(zero_col).cast("double"), name)
        for name, zero_col in zero_cols.items()
    }
    return counts_df.withColumns(signed_values).drop(*zero_cols.values())


def restore_copies(df: DataFrame) -> DataFrame:
    """Invert :func:`count_copies`, numbering each row's copies from 1 in :data:`COPY_NUMBER_COL`.

    Heavily duplicated rows are split into chunks, which are repartitioned before being exploded.
    Chunk size scales with the square root of the count, so neither explode builds a huge array.
    """
    copy_count = col(COPY_COUNT_COL)
    chunk_start = col("_first")
    chunk_size = greatest(ceil(sqrt(copy_count)), lit(_COPY_CHUNK_THRESHOLD))
    unchunked_df = df.filter(copy_count <= _COPY_CHUNK_THRESHOLD).withColumn(
        "_first", lit(1).cast("long")
    )
    chunked_df = (
        df.filter(copy_count > _COPY_CHUNK_THRESHOLD)
        .withColumn("_first", explode(sequence(lit(1), copy_count, chunk_size)))
        .repartition(get_shuffle_partitions(df.sparkSession), "_first", *df.columns)
    )
    copy_numbers = sequence(
        chunk_start, least(copy_count, chunk_start + chunk_size - 1)
    )
    return (
        unchunked_df.unionByName(chunked_df)
        .withColumn(COPY_NUMBER_COL, explode(copy_numbers))
        .drop(COPY_COUNT_COL, "_first")
    )
