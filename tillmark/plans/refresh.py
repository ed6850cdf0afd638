"""The daily batch job: ingest both sources, then rebuild the staging and gold tables."""

import logging
import time
import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tillmark.analytics.cleaning import clean_orders, parse_marketing_dates
from tillmark.analytics.roi import daily_report
from tillmark.functions.dates import is_invalid_date
from tillmark.functions.numbers import sum_or_zero
from tillmark.plans.loads import LoadRefused, load_strictly
from tillmark.schemas import MARKETING_SOURCE, TRANSACTIONS_SOURCE, CsvSource
from tillmark.session import run_concurrently, create_small_dataframe
from tillmark.sources.landing import hash_file_listing
from tillmark.sources.versions import VersionLog
from tillmark.sources.warehouse import (
    CLEANED_ORDERS,
    RAW_MARKETING,
    RAW_TRANSACTIONS,
    ROI_DASHBOARD,
    Warehouse,
)

ReportBuilder = Callable[[DataFrame, DataFrame], DataFrame]

# Maps each step to its output table and the amount column used for control totals.
_STEPS = {
    "transactions": (RAW_TRANSACTIONS, "amount"),
    "marketing": (RAW_MARKETING, "ad_spend"),
    "staging": (CLEANED_ORDERS, "amount"),
    "gold": (ROI_DASHBOARD, "total_revenue"),
}

_logger = logging.getLogger(__name__)


def rebuild_staging(
    warehouse: Warehouse, tags: Mapping | None = None, strict: bool = True
) -> None:
    """Overwrite the cleaned orders. If ``strict``, fail when any has an unparseable date."""
    orders_df = clean_orders(warehouse.read(RAW_TRANSACTIONS), strict)
    warehouse.table(CLEANED_ORDERS).replace(orders_df, tags=tags)


def rebuild_staging_from_dated(warehouse: Warehouse) -> None:
    """Like :func:`rebuild_staging`, but drop rows with unparseable dates before deduplicating.

    Use this for a raw table fed by streams, where such a row must not supersede a valid version.
    """
    raw_df = warehouse.read(RAW_TRANSACTIONS)
    filtered_df = raw_df.filter(~is_invalid_date(col("transaction_date")))
    warehouse.table(CLEANED_ORDERS).replace(clean_orders(filtered_df))


def rebuild_gold(
    warehouse: Warehouse,
    tags: Mapping | None = None,
    strict: bool = True,
    report: ReportBuilder = daily_report,
) -> None:
    """Overwrite the gold table, including its schema, with ``report(orders, marketing)``."""
    marketing_df = parse_marketing_dates(warehouse.read(RAW_MARKETING), strict)
    report_df = report(warehouse.read(CLEANED_ORDERS), marketing_df)
    warehouse.table(ROI_DASHBOARD).replace(report_df, tags=tags)


def rebuild_from(
    warehouse: Warehouse, raw_transactions: DataFrame, raw_marketing: DataFrame
) -> None:
    """Rebuild all four tables from already typed DataFrames. Unparseable dates become null."""
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(RAW_TRANSACTIONS).replace, raw_transactions),
        partial(warehouse.table(RAW_MARKETING).replace, raw_marketing),
    )
    rebuild_staging(warehouse, strict=False)
    rebuild_gold(warehouse, strict=False)


def daily_refresh(
    warehouse: Warehouse,
    transactions_landing: str,
    marketing_landing: str,
    *,
    run_id: str | None = None,
    report: ReportBuilder = daily_report,
    retries: int = 1,
    retry_delay: float = 0.0,
) -> None:
    """Rebuild the four tables from the two landing folders.

    A failed step is retried up to ``retries`` times, ``retry_delay`` seconds apart. If it still
    fails, the previous table version stays published and downstream steps do not run. A rejected
    load is retried only if its files changed during the read.

    Each table is tagged with the ``run_id`` that wrote it. Calling again with the same id resumes
    the run: completed steps are skipped and the rest are executed. Without an id, every call starts
    a new run.
    """
    spark, run_id = warehouse.spark, run_id or uuid.uuid4().hex
    tags = {"run_id": run_id, "attempt": _start_attempt(warehouse, run_id)}

    def run_step(
        step: str, write: Callable[..., None], landing_path: str | None = None
    ) -> None:
        table = warehouse.table(_STEPS[step][0])
        for retries_left in range(retries, -1, -1):
            if table.tags().get("run_id") == run_id:
                _logger.info("run %s has already finished step %s", run_id, step)
                warehouse.serve(table)
                return
            listing_hash = None
            try:
                if landing_path and retries_left:
                    listing_hash = hash_file_listing(spark, landing_path)
                write(tags=tags)
                return
            except Exception as error:
                is_rejected = isinstance(error, LoadRefused)
                if (
                    not retries_left
                    or is_rejected
                    and listing_hash == hash_file_listing(spark, landing_path)
                ):
                    raise
                cause = str(error).strip().partition("\n")[0]
                _logger.warning(
                    "retrying step %s in %g seconds: %s", step, retry_delay, cause
                )
                time.sleep(retry_delay)

    def load_source(source: CsvSource, landing_path: str) -> None:
        run_step(
            source.feed,
            partial(load_strictly, warehouse, source, landing_path),
            landing_path,
        )

    run_concurrently(
        spark,
        partial(load_source, TRANSACTIONS_SOURCE, transactions_landing),
        partial(load_source, MARKETING_SOURCE, marketing_landing),
    )
    run_step("staging", partial(rebuild_staging, warehouse))
    run_step("gold", partial(rebuild_gold, warehouse, report=report))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total amount of each step's table, and the attempt that wrote it."""
    totals = (
        warehouse.read(table_name).agg(
            lit(step).alias("step"),
            count("*").alias("row_count"),
            sum_or_zero(col(amount_col)).alias("money"),
            lit(warehouse.table(table_name).tags().get("attempt"))
            .cast("int")
            .alias("attempt"),
        )
        for step, (table_name, amount_col) in _STEPS.items()
        if warehouse.table(table_name).exists()
    )
    schema = "step string, row_count bigint, money double, attempt int"
    return reduce(
        DataFrame.unionByName,
        totals,
        create_small_dataframe(warehouse.spark, [], schema),
    )


def _start_attempt(warehouse: Warehouse, run_id: str) -> int:
    """Record a new attempt for the run and return its attempt number."""
    attempt_log = VersionLog(
        warehouse.spark, warehouse.folder.path_of(f"_runs/id={quote(run_id, '')}")
    )
    attempt = attempt_log.latest_number() + 1
    attempt_log.publish(attempt, {"started_at": time.time()})
    return attempt
