"""Deterministic, exact-size random sampling."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillmark.functions.draws import RowRandomGenerator
from tillmark.operators.copies import COPY_NUMBER_COL, count_copies, restore_copies
from tillmark.scratch import materialize

_DRAW_COL = "_draw"
_MARGIN_STDDEVS = 6


def sample_size(fraction: float, row_count: int) -> int:
    """Return ``fraction * row_count`` rounded to the nearest integer, with ties to even."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return round(Fraction(str(fraction)) * row_count)


def exact_sample(
    df: DataFrame, fraction: float, seed: int, distinct: bool = False
) -> DataFrame:
    """Sample exactly :func:`sample_size` rows without replacement, counting duplicates separately.

    The same seed and data give the same sample regardless of row order or partitioning. Set
    ``distinct`` if the rows are known to be unique, to skip the shuffle that numbers duplicates.

    Each row gets a uniform random value, and the rows with the lowest values are selected. The
    cutoff is therefore close to ``fraction``, so only a band around it needs sorting. The band's
    row count is a small multiple of the square root of the sample size.
    """
    row_count = df.count()
    target_size = sample_size(fraction, row_count)
    if target_size == 0:
        return df.limit(0)
    unique_df = df if distinct else restore_copies(count_copies(df))
    draws_df = unique_df.withColumn(
        _DRAW_COL, RowRandomGenerator(seed, unique_df.columns).uniform("sample")
    )

    margin = _MARGIN_STDDEVS * (math.sqrt(target_size) + 1) / row_count
    while True:
        candidates_df = materialize(draws_df.filter(col(_DRAW_COL) < fraction + margin))
        is_below_band = col(_DRAW_COL) < fraction - margin
        num_accepted, num_candidates = candidates_df.agg(
            count_if(is_below_band), count("*")
        ).first()
        if num_accepted <= target_size <= num_candidates:
            break
        margin *= 2

    band_sample_df = (
        candidates_df.filter(~is_below_band)
        .orderBy(_DRAW_COL, *unique_df.columns)
        .limit(target_size - num_accepted)
    )
    return (
        candidates_df.filter(is_below_band)
        .unionByName(band_sample_df)
        .drop(_DRAW_COL, COPY_NUMBER_COL)
    )
