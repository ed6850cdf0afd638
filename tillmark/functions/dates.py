"""Date parsing and filtering helpers.

A valid date string is a calendar date in the years 1 to 9999, formatted as year-month-day with
optional zero padding of the month and day and no surrounding characters. A table with one row per
day therefore has at most 3,652,059 rows regardless of data volume, so it is safe to broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, expr, lit, raise_error, trunc, when

# Stricter than Spark's cast, which also accepts a bare year, whitespace and a trailing time.
_YEAR_MONTH_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def try_parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is null or invalid."""
    return when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date"))


def parse_date(text: Column) -> Column:
    """Like :func:`try_parse_date`, but fail the job on invalid input instead of returning null."""
    error_message = concat(lit("unreadable date '"), text, lit("'"))
    return coalesce(
        try_parse_date(text), when(text.isNotNull(), raise_error(error_message))
    )


def is_invalid_date(text: Column) -> Column:
    """Return whether ``text`` is non-null but cannot be parsed as a date."""
    return text.isNotNull() & try_parse_date(text).isNull()


def month_start(date_col: Column) -> Column:
    """Truncate ``date_col`` to the first day of the month."""
    return trunc(date_col, "month")


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct non-null ``date`` values to the driver.

    The result size is bounded by the number of calendar days, regardless of row count.
    """
    return [row.date for row in df.select("date").dropna().distinct().collect()]


def is_in_dates(column: str, dates: Sequence[date]) -> Column:
    """Build the equivalent of ``isin`` with a single JVM call instead of one per date."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({literals})") if dates else lit(False)
