"""Numeric expressions that safely handle null, NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    get,
    isnan,
    lit,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark sorts NaN above all numbers and propagates it through sums."""
    return when(~isnan(number), number)


def is_finite(number: Column) -> Column:
    """Return whether ``number`` is finite. Null, NaN and infinity yield false, never null."""
    return number.isNotNull() & (F.abs(number.cast("double")) < math.inf)


def is_positive(number: Column) -> Column:
    """Return whether ``number`` is greater than zero. Null and NaN yield false, never null."""
    return number.isNotNull() & (number > 0) & ~isnan(number)


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide, returning null if an operand is null, the divisor is zero or the result overflows."""
    quotient = try_divide(dividend, divisor)
    return when(~(is_finite(dividend) & (F.abs(quotient) == math.inf)), quotient)


def sum_or_zero(number: Column) -> Column:
    """Sum a group's values, ignoring nulls and NaN. Return 0 if no values remain."""
    return coalesce(F.sum(nan_to_null(number)), lit(0.0))


def has_multiple_values(number: Column) -> Column:
    """Return whether a group contains at least two distinct non-null values."""
    return F.min(number) < F.max(number)


def correlation(x: Column, y: Column) -> Column:
    """Return a group's Pearson correlation, or null where ``corr`` would divide by zero."""
    denominator = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), denominator),
    )


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the middle two values for even lengths."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower, upper = (size - 1) / 2, size / 2
    return (
        get(sorted_values, lower.cast("int")) + get(sorted_values, upper.cast("int"))
    ) / 2
