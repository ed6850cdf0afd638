"""Sampling, fault injection and synthetic source data for testing the jobs."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.mockdata import faults, generators
from tillmark.operators.sampling import exact_sample
from tillmark.queries import inputs
from tillmark.scratch import new_scratch_path
from tillmark.sources.exports import CsvExport

_SEED = 1
_END_DATE = date(2026, 1, 1)
_MARKETING_DAYS = 30


def sample_fraction(spark: SparkSession, folder: str, seed: int = _SEED) -> DataFrame:
    """Return a reproducible random sample of exactly 5% of the raw transactions.

    Duplicate rows are sampled individually. The same seed gives the same sample regardless of row
    order or partitioning.
    """
    return exact_sample(inputs.raw_transactions(spark, folder), 0.05, seed)


def append_duplicates(spark: SparkSession, folder: str, seed: int = _SEED) -> DataFrame:
    """Return the raw transactions with a random 5% of the rows duplicated.

    Cleaning must produce the same orders with and without the duplicates.
    """
    return faults.append_duplicates(inputs.raw_transactions(spark, folder), seed)


def inject_email_faults(
    spark: SparkSession, folder: str, seed: int = _SEED
) -> DataFrame:
    """Inject missing or invalid emails into 10% of the raw transactions.

    The original columns are preserved, so a test can compare ``new_email`` and ``fault`` with the
    validation results.
    """
    return faults.inject_email_faults(inputs.raw_transactions(spark, folder), seed)


def inject_amount_faults(
    spark: SparkSession, folder: str, seed: int = _SEED
) -> DataFrame:
    """Resample 5% of the raw transaction amounts from a range that includes refunds.

    Adds ``new_amount`` to the original columns. About one in eleven resampled amounts is negative.
    """
    return faults.inject_amount_faults(inputs.raw_transactions(spark, folder), seed)


def synth_transactions(
    spark: SparkSession, folder: str, seed: int = _SEED
) -> DataFrame:
    """Generate and read back dirty synthetic transaction files, with one order per raw row.

    Intended for production-scale load tests without customer data. The files contain invalid
    emails, negative amounts and exact duplicates, and they pass the strict load.
    """
    order_count = inputs.raw_transactions(spark, folder).count()
    return _round_trip_landing_files(
        generators.mock_transactions(spark, order_count, _END_DATE, seed)
    )


def synth_marketing(spark: SparkSession, folder: str, seed: int = _SEED) -> DataFrame:
    """Generate and read back 30 days of synthetic campaign files, sized to the raw marketing table.

    Spend drives clicks and clicks drive conversions, so the model features are realistically
    correlated.
    """
    rows_per_day = math.ceil(
        inputs.raw_marketing(spark, folder).count() / _MARKETING_DAYS
    )
    marketing_df = generators.mock_marketing(
        spark, rows_per_day, _END_DATE, seed, _MARKETING_DAYS
    )
    return _round_trip_landing_files(marketing_df)


def _round_trip_landing_files(df: DataFrame) -> DataFrame:
    export = CsvExport(df.sparkSession, new_scratch_path(df.sparkSession, "landing"))
    export.replace(df)
    return export.read(df.schema)
