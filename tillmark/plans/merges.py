"""Incremental merges of feed batches into the staging tables.

Each stored row carries its version rank and is replaced only by a higher-ranked row, so the result
is independent of batch boundaries, arrival order and replays. A merge uses a join to find the
changed rows. Campaign updates cover recent dates, so their monthly partitions are overwritten. A
batch of orders spans most months, so its upserts are appended, as in the streaming jobs.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillmark.analytics.cleaning import (
    parse_marketing_dates,
    get_latest_versions,
    staging_columns,
)
from tillmark.functions.dates import (
    collect_distinct_dates,
    is_in_dates,
    is_invalid_date,
    try_parse_date,
)
from tillmark.functions.orders import is_valid_order, version
from tillmark.plans import winners
from tillmark.plans.winners import RANK, VALID
from tillmark.schemas import MEASURE_COLUMNS
from tillmark.scratch import materialize
from tillmark.session import run_concurrently
from tillmark.sources.tables import Table, TableVersion
from tillmark.sources.warehouse import CLEANED_ORDERS, Warehouse

CAMPAIGN_DAYS = "staging.campaign_days"
ORDER_FEED_QUARANTINE = "raw.transaction_feed_quarantine"
MARKETING_FEED_QUARANTINE = "raw.marketing_feed_quarantine"
UNDATED_MARKETING = "raw.undated_marketing"

# Tag on the cleaned orders: the first table version written by a merge since the last stream write.
FIRST_MERGE = "first_merge"

_CAMPAIGN_DAY_KEYS = ["campaign_id", "date"]


def start_orders(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the cleaned orders from ``raw``, with the rank metadata that merges require."""
    winners.start(
        warehouse.table(CLEANED_ORDERS), rank_orders(get_latest_versions(raw))
    )


def merge_orders(warehouse: Warehouse, batch: DataFrame) -> None:
    """Insert, update and delete cleaned orders; quarantine rows with unparseable dates.

    The stored ids and ranks are scanned once. Only those that pass a Bloom filter of the batch's
    ids are shuffled.
    """
    table = warehouse.table(CLEANED_ORDERS)
    has_invalid_date = is_invalid_date(col("transaction_date"))

    def merge() -> None:
        source_df = rank_orders(get_latest_versions(batch.filter(~has_invalid_date)))
        if not has_ranks(table):
            winners.start(table, source_df)
            return
        source_df = materialize(source_df)
        target_df = winners.lookup_current_versions(table, source_df)
        upserts_df, days = _select_upserts(
            source_df, target_df, ["order_id"], "transaction_date"
        )
        if days:
            first_merge = table.tags().get(FIRST_MERGE) or table.current().number + 1
            winners.add(
                table, upserts_df, _touched_days_tags(days) | {FIRST_MERGE: first_merge}
            )

    quarantine_invalid = partial(
        quarantine,
        warehouse.table(ORDER_FEED_QUARANTINE),
        batch.filter(has_invalid_date),
    )
    run_concurrently(warehouse.spark, merge, quarantine_invalid)


def start_campaign_days(warehouse: Warehouse, raw_marketing: DataFrame) -> None:
    """Overwrite the daily campaign totals from ``raw_marketing``; store undated rows separately."""
    lowest_rank = lit(None).cast("struct<received_at: timestamp_ntz, row_id: bigint>")
    daily_df = (
        parse_marketing_dates(raw_marketing)
        .filter(isnotnull("date"))
        .groupBy(*_CAMPAIGN_DAY_KEYS)
        .agg(*(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
        .withColumns({"source": lit("raw"), RANK: lowest_rank})
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.table(CAMPAIGN_DAYS).replace, daily_df, by_month="date"),
        partial(
            warehouse.table(UNDATED_MARKETING).replace,
            raw_marketing.filter(_is_undated()),
        ),
    )


def merge_campaign_days(warehouse: Warehouse, batch: DataFrame) -> None:
    """Upsert the most recently received row per campaign and date; quarantine undated rows."""
    table = warehouse.table(CAMPAIGN_DAYS)
    rank = struct("received_at", "row_id").alias(RANK)
    latest_df = (
        parse_marketing_dates(batch)
        .filter(isnotnull("date"))
        .groupBy(*_CAMPAIGN_DAY_KEYS)
        .agg(F.max(struct(rank, *MEASURE_COLUMNS)).alias("latest"))
        .select(*_CAMPAIGN_DAY_KEYS, "latest.*", lit("feed").alias("source"))
    )

    def merge() -> None:
        if not has_ranks(table):
            table.replace(latest_df, by_month="date")
            return
        target_df = table.read_stored().filter(
            is_in_dates("date", collect_distinct_dates(parse_marketing_dates(batch)))
        )
        upserts_df, days = _select_upserts(
            latest_df, target_df, _CAMPAIGN_DAY_KEYS, "date"
        )
        if days:
            table.merge(
                upserts_df, _CAMPAIGN_DAY_KEYS, days=days, tags=_touched_days_tags(days)
            )

    undated_df = batch.filter(_is_undated())
    quarantine_undated = partial(
        quarantine, warehouse.table(MARKETING_FEED_QUARANTINE), undated_df
    )
    run_concurrently(warehouse.spark, merge, quarantine_undated)


def days_touched(table: Table, since: int, until: TableVersion) -> list[date] | None:
    """Return the dates merged in versions ``(since, until]``, or ``None`` after any other write."""
    days = set()
    for version_number in range(until.number, since, -1):
        touched_dates = table.version(version_number).tags.get("touched")
        if touched_dates is None:
            return None
        days.update(map(date.fromisoformat, touched_dates))
    return sorted(days)


def quarantine(table: Table, rows: DataFrame) -> None:
    """Append feed rows to the quarantine ``table``, skipping any ``row_id`` already present."""
    if not table.exists():
        table.replace(rows)
    elif not rows.isEmpty():
        table.append(rows.join(table.read(), "row_id", "anti"))


def split_by_arrival_time(feed: DataFrame, count: int) -> list[DataFrame]:
    """Split a feed backlog into ``count`` batches covering equal ``received_at`` intervals."""
    min_ts, max_ts = feed.agg(F.min("received_at"), F.max("received_at")).first()
    if min_ts is None:
        return [feed] * count
    cutoffs = (min_ts + (max_ts - min_ts) * i / count for i in range(1, count))
    received_before = [
        col("received_at") < lit(str(ts)).cast("timestamp_ntz") for ts in cutoffs
    ]
    bounds = pairwise([lit(False), *received_before, lit(True)])
    return [
        feed.filter(~before_start & before_end) for before_start, before_end in bounds
    ]


def rank_orders(latest_df: DataFrame) -> DataFrame:
    """Normalize each order's latest version and add its version rank and validity flag."""
    return latest_df.withColumns(
        staging_columns() | {RANK: version(), VALID: is_valid_order()}
    )


def has_ranks(table: Table) -> bool:
    """Return whether the table exists; raise ``ValueError`` if it exists without a rank column."""
    if table.exists() and RANK not in table.current().struct.names:
        raise ValueError(
            f"{table.name} was rebuilt in full; start it again before merging"
        )
    return table.exists()


def _is_undated() -> Column:
    return try_parse_date(col("date")).isNull()


def _select_upserts(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], day: str
) -> tuple[DataFrame, list[date | None]]:
    """Return the source rows that are new or outrank their target row, and the affected dates."""
    existing_df = target_df.select(*keys, struct(RANK, day).alias("rival"))
    is_upsert = col(f"rival.{RANK}").isNull() | (col(RANK) > col(f"rival.{RANK}"))
    upserts_df = materialize(
        source_df.join(existing_df, list(keys), "left").filter(is_upsert)
    )
    previous_date = when(isnull("rival"), col(day)).otherwise(col("rival")[day])
    days = upserts_df.select(explode(array(day, previous_date))).distinct().collect()
    return upserts_df.drop("rival"), [row[0] for row in days]


def _touched_days_tags(days: Sequence[date | None]) -> dict:
    return {"touched": [day.isoformat() for day in days if day]}
