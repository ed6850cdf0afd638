"""Inject data quality faults into a transactions table at known rates to exercise cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillmark.functions.draws import RowRandomGenerator
from tillmark.operators.sampling import exact_sample

INVALID_EMAIL = "no-at-sign.example"
# Range for resampled amounts, which includes negative values.
_REDRAWN_AMOUNT_RANGE = (-50, 500)


def inject_email_faults(rows: DataFrame, seed: int, rate: float = 0.10) -> DataFrame:
    """Add ``new_email``, null or invalid at ``rate / 2`` each, and the fault type as ``fault``."""
    draw = RowRandomGenerator(seed, rows.columns).uniform("email fault")
    fault = (
        when(draw < rate / 2, "missing").when(draw < rate, "invalid").otherwise("none")
    )
    new_email = when(col("fault") == "invalid", INVALID_EMAIL).when(
        col("fault") == "none", col("customer_email")
    )
    return rows.withColumn("fault", fault).withColumn("new_email", new_email)


def inject_amount_faults(rows: DataFrame, seed: int, rate: float = 0.05) -> DataFrame:
    """Add ``new_amount``, resampled at ``rate`` (possibly negative), and a ``redrawn`` flag."""
    rng = RowRandomGenerator(seed, rows.columns)
    new_amount = when(
        col("redrawn"), rng.money("redrawn amount", *_REDRAWN_AMOUNT_RANGE)
    )
    flagged = rows.withColumn("redrawn", rng.uniform("amount fault") < rate)
    return flagged.withColumn("new_amount", new_amount.otherwise(col("amount")))


def append_duplicates(
    rows: DataFrame, seed: int, fraction: float = 0.05, distinct: bool = False
) -> DataFrame:
    """Return all rows plus one duplicate each of an exact ``fraction`` of them."""
    return rows.unionByName(exact_sample(rows, fraction, seed, distinct))
