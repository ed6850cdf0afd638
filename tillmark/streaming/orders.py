"""Streaming jobs that maintain the cleaned orders and the daily report.

Each order's highest-ranked version is kept in Spark's state store, so a micro-batch's cost scales
with its own size and it needs no lookup in the staging table it updates. Micro-batches use the same
write path as batch merges, and the streams pick up those merges, so the two modes can alternate.
"""

import dataclasses
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    current_timestamp,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.functions.dates import is_invalid_date
from tillmark.functions.numbers import is_finite
from tillmark.functions.orders import version, version_fields
from tillmark.plans import incremental, merges, winners
from tillmark.plans.winners import ORIGIN, RANK, VALID
from tillmark.schemas import MARKETING_FEED_SCHEMA
from tillmark.scratch import materialize
from tillmark.session import run_concurrently, create_small_dataframe
from tillmark.sources.tables import create_compressed_writer
from tillmark.sources.warehouse import CLEANED_ORDERS, Warehouse
from tillmark.streaming.runtime import (
    LARGE_STATE_CONFIG,
    get_batch_idempotency_key,
    read_parquet_stream,
    start_streaming_query,
)

DAILY_SALES = "staging.daily_sales"

# The orders stream writes each new highest-ranked version here for the report stream to consume.
_OUTBOX_PATH = "_streams/order_winners"
# The only columns of an order version that the report needs.
_ORDER_STATE_COLUMNS = RANK, VALID, "transaction_date", "amount"
# Holds a marker folder ``<origin>/<number>`` for each table version copied to the outbox.
_COPIED_VERSIONS_PATH = "_streams/order_versions_copied"
# Sales are summed in power-of-two buckets by amount, so retracting an incorrect amount of any size
# leaves no floating-point error in the other buckets.
_DAILY_SALES_SCHEMA = (
    "date date, total_revenue double, total_orders bigint, _magnitude bigint"
)
_DAILY_SALES_SQL = (
    "SELECT date, sum(total_revenue) AS total_revenue, sum(total_orders) AS total_orders "
    "FROM {rows} GROUP BY date"
)


def maintain_orders(
    warehouse: Warehouse, transactions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned orders, handling late, duplicate and out-of-order versions.

    The job can start from scratch or take over from ``merges.start_orders``. It can also be stopped
    for ``merges.merge_orders`` and then resumed. It compacts the table automatically. If the table
    is reinitialized, the job's state becomes invalid and resuming raises ``ValueError``.
    """
    table = warehouse.table(CLEANED_ORDERS)
    if not merges.has_ranks(table):
        winners.start(
            table,
            create_small_dataframe(
                warehouse.spark, [], _get_ranked_order_schema(transactions).toDDL()
            ),
        )
    _copy_external_writes_to_outbox(warehouse)

    # The timestamp is constant within a micro-batch. A later duplicate ranks below the original.
    has_invalid_date = is_invalid_date(col("transaction_date"))
    sort_key = struct(version().alias("version"), (-col("seen")).alias("earliness"))
    order_updates = (
        transactions.filter(~has_invalid_date)
        .withColumn("seen", _current_timestamp_micros())
        .groupBy("order_id")
        .agg(F.max(sort_key).alias("best"))
        .withColumn("is_new", col("best.earliness") == -_current_timestamp_micros())
        .select("order_id", *version_fields("best.version"), "is_new")
    )
    quarantine_stream = transactions.filter(has_invalid_date).select(
        struct("*").alias("row")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = materialize(batch_df)
        new_versions = merges.rank_orders(
            batch_df.filter("is_new").drop("is_new", "row")
        )
        invalid_df = batch_df.filter(isnotnull("row")).select("row.*")
        _copy_external_writes_to_outbox(warehouse)
        run_concurrently(
            warehouse.spark,
            lambda: winners.add(
                table, new_versions, {"touched": None, merges.FIRST_MERGE: None}
            ),
            lambda: merges.quarantine(
                warehouse.table(merges.ORDER_FEED_QUARANTINE), invalid_df
            ),
        )
        _append_to_outbox(warehouse, new_versions)

    combined_stream = order_updates.unionByName(
        quarantine_stream, allowMissingColumns=True
    )
    return start_streaming_query(
        warehouse,
        "orders",
        combined_stream,
        process_batch,
        interval,
        LARGE_STATE_CONFIG,
    )


def maintain_report(
    warehouse: Warehouse,
    transactions: DataFrame,
    marketing: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain both staging tables and the daily report.

    Starts :func:`maintain_orders` and a second query that consumes its outbox. The second query
    keeps each order's history of highest-ranked versions, at most one per batch, so it knows which
    values to retract when a new version arrives. It also processes the campaign rows, so the report
    has a single writer. With an ``interval``, both queries keep running; wait for them with
    ``spark.streams.awaitAnyTermination()``.
    """
    orders_query = maintain_orders(warehouse, transactions, interval)
    if interval is None:
        orders_query.awaitTermination()
    outbox_path = warehouse.folder.path_of(_OUTBOX_PATH)
    outbox_stream = read_parquet_stream(
        warehouse.spark, outbox_path, _get_ranked_order_schema(transactions)
    )
    history_entry = struct(*_ORDER_STATE_COLUMNS, "seen")
    by_order = outbox_stream.withColumn("seen", _current_timestamp_micros()).groupBy(
        "order_id"
    )
    histories = by_order.agg(collect_list(history_entry).alias("history"))
    previous_versions = F.filter(
        "history", lambda entry: entry["seen"] < _current_timestamp_micros()
    )
    order_changes = histories.select(
        array_max(previous_versions).alias("old"), array_max("history").alias("new")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key, batch_df = get_batch_idempotency_key(
            batch_df, batch_id
        ), materialize(batch_df)
        campaign_rows = batch_df.filter(isnull("new")).select(
            *MARKETING_FEED_SCHEMA.names
        )
        run_concurrently(
            warehouse.spark,
            lambda: _apply_sales_deltas(warehouse, batch_df, idempotency_key),
            lambda: merges.merge_campaign_days(warehouse, campaign_rows),
        )
        incremental.refresh_report_days(warehouse, sales_by_day=DAILY_SALES)

    combined_stream = order_changes.unionByName(marketing, allowMissingColumns=True)
    return start_streaming_query(
        warehouse,
        "report",
        combined_stream,
        process_batch,
        interval,
        LARGE_STATE_CONFIG,
    )


def _append_to_outbox(warehouse: Warehouse, orders: DataFrame) -> None:
    """Append ranked ``orders`` to the outbox. On a stream's first run, this is the whole table."""
    outbox_df = orders.select("order_id", *_ORDER_STATE_COLUMNS)
    create_compressed_writer(outbox_df).parquet(
        warehouse.folder.path_of(_OUTBOX_PATH), mode="append"
    )


def _copy_external_writes_to_outbox(warehouse: Warehouse) -> None:
    """Copy rows written outside the stream (the initial load and batch merges) to the outbox.

    Rows may be copied again after a crash. This is harmless, because only a higher rank changes
    the report.
    """
    table = warehouse.table(CLEANED_ORDERS)
    folder = warehouse.folder
    current = table.current()
    origin = str(current.tags.get(ORIGIN))
    first_merge = current.tags.get(merges.FIRST_MERGE)
    if set(folder.names_in(_COPIED_VERSIONS_PATH)) - {origin}:
        raise ValueError(
            f"{table.name} was started afresh; begin with an empty _streams folder"
        )
    last_copied = max(
        map(int, folder.names_in(f"{_COPIED_VERSIONS_PATH}/{origin}")), default=0
    )
    if last_copied == current.number or last_copied and first_merge is None:
        return
    synced_folders = (
        table.version(max(last_copied, first_merge - 1)).folders if last_copied else ()
    )
    pending_folders = [name for name in current.folders if name not in synced_folders]
    _append_to_outbox(
        warehouse,
        table.read_stored(dataclasses.replace(current, folders=pending_folders)),
    )
    folder.make(f"{_COPIED_VERSIONS_PATH}/{origin}/{current.number}")


def _apply_sales_deltas(
    warehouse: Warehouse, order_changes: DataFrame, idempotency_key: str
) -> None:
    """Idempotently update daily sales by adding ``new`` versions and retracting ``old`` ones."""
    table = warehouse.table(DAILY_SALES)
    last_batch_key = table.tags().get("batch", "")
    if last_batch_key == idempotency_key:
        return
    # Discard totals from a different checkpoint, since this query has no state for their orders.
    is_same_query = (
        last_batch_key.partition("/")[0] == idempotency_key.partition("/")[0]
    )
    existing_df = (
        table.read_stored()
        if is_same_query
        else create_small_dataframe(warehouse.spark, [], _DAILY_SALES_SCHEMA)
    )

    changed_df = order_changes.filter(
        ~col(f"old.{RANK}").eqNullSafe(col(f"new.{RANK}"))
    )

    def compute_deltas(side: str, sign: int) -> DataFrame:
        amount = col(f"{side}.amount")
        magnitude = when(is_finite(amount), floor(log2(amount)))
        valid_df = changed_df.filter(
            col(f"{side}.{VALID}") & isnotnull(f"{side}.transaction_date")
        )
        return valid_df.select(
            f"{side}.transaction_date", sign * amount, lit(sign), magnitude
        )

    revenue = when(isnull("_magnitude"), math.inf).otherwise(F.sum("total_revenue"))
    buckets = (
        existing_df.union(compute_deltas("new", 1))
        .union(compute_deltas("old", -1))
        .groupBy("date", "_magnitude")
    )
    totals = buckets.agg(
        revenue.alias("total_revenue"), F.sum("total_orders").alias("total_orders")
    )
    daily_sales = totals.filter(col("total_orders") > 0).select(*existing_df.columns)
    table.replace(daily_sales, view=_DAILY_SALES_SQL, tags={"batch": idempotency_key})


def _get_ranked_order_schema(transactions: DataFrame) -> StructType:
    return merges.rank_orders(transactions.drop("row_id", "received_at")).schema


def _current_timestamp_micros() -> Column:
    return unix_micros(current_timestamp())
