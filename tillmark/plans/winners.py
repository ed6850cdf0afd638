"""Merge-on-read storage for the cleaned orders, shared by batch merges and streams.

New order versions are appended without removing old ones, so write cost scales with batch size.
Readers deduplicate only the orders that may have an appended row and scan the rest directly. A
bounded-size Bloom filter separates the two; a false positive only causes redundant deduplication.
Once appended rows exceed 10% of the base table, compaction drops the superseded versions, which
amortizes to ten rewritten rows per appended row. Until then, append folders are periodically
combined to limit their number.

Each task writes its own rows sorted by date, so date filters can skip Parquet pages. Partitioning
the table by month would require a full shuffle on every rewrite.
"""

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillmark.sources.tables import Table

RANK = "_rank"
VALID = "_valid"
_APPENDED = "_appended"
# Tag that changes when the table is reinitialized, the only way an order's rank can decrease.
ORIGIN = "origin"

MAX_APPENDS = 16
_COMPACTION_THRESHOLD = 0.1
# The Bloom filter is broadcast as one 16-byte row per non-zero word, 32 MB at most.
_FILTER_WORDS = 1 << 21
_ROWS_PER_APPENDED_FILE = 500_000

_HIGHEST_RANK_SQL = (
    f"SELECT inline(array(max_by(struct(*), {RANK}))) FROM {{rows}} GROUP BY order_id"
)
# Invalid orders are kept as hidden tombstones, so that a stale version cannot restore them.
_VALID_ORDERS_SQL = f"SELECT * FROM {{rows}} WHERE {VALID}"


def start(table: Table, orders: DataFrame, tags: Mapping | None = None) -> None:
    """Overwrite the table with ranked ``orders``, which must have one row per order."""
    _replace(table, orders.sortWithinPartitions("transaction_date"), tags)


def add(table: Table, orders: DataFrame, tags: Mapping) -> None:
    """Upsert ``orders`` by version rank. Duplicate and stale rows do not affect the result.

    ``orders`` is read twice and should be materialized. Existing rows are read only for compaction.
    """
    if not table.exists():
        start(table, orders, tags)
        return
    version = table.current()
    row_count = orders.count()
    if not row_count:
        return
    append_state = version.tags.get("pile") or {
        "room": _COMPACTION_THRESHOLD
        * table.read_stored().count()
        * (_APPENDED in version.struct.names),
        "base_folders": len(version.folders),
        "appends": 0,
    }
    if row_count > append_state["room"]:
        compact_versions(table, orders, tags)
        return
    if append_state["appends"] >= MAX_APPENDS:
        append_state["appends"] = 1
        table.compact(
            skip=append_state["base_folders"],
            tags={"pile": append_state, "touched": []},
        )
    append_state = append_state | {
        "room": append_state["room"] - row_count,
        "appends": append_state["appends"] + 1,
    }
    view_sql = _VALID_ORDERS_SQL.format(rows=f"({_current_versions_sql()})")
    coalesced_df = orders.coalesce(math.ceil(row_count / _ROWS_PER_APPENDED_FILE))
    append_df = coalesced_df.sortWithinPartitions("transaction_date").withColumn(
        _APPENDED, lit(True)
    )
    table.append(append_df, view=view_sql, tags={**tags, "pile": append_state})


def compact_versions(
    table: Table, orders: DataFrame | None = None, tags: Mapping | None = None
) -> None:
    """Rewrite the table without superseded versions, merging in ``orders`` if given."""
    df = table.read_stored()
    if _APPENDED not in df.columns:
        df = df.withColumn(_APPENDED, lit(True))
    if orders is not None:
        df = df.unionByName(orders.withColumn(_APPENDED, lit(True)))
    tags = table.tags() | dict(tags or {"touched": []})
    # Rows that bypass deduplication keep their stored sort order.
    _replace(
        table,
        table.spark.sql(_current_versions_sql("SORT BY transaction_date"), rows=df),
        tags,
    )


def lookup_current_versions(table: Table, orders: DataFrame) -> DataFrame:
    """Return the current stored version, valid or not, of each order id in ``orders``.

    Bloom filter false positives may add other orders to the result.
    """
    stored_df = table.read_stored()
    candidates_sql = _bloom_filter_join_sql("SEMI", by="{ids}")
    # A micro-batch belongs to a different SparkSession; the union binds it to the table's session.
    ids_df = stored_df.select("order_id").limit(0).union(orders.select("order_id"))
    return table.spark.sql(
        _HIGHEST_RANK_SQL.format(rows=f"({candidates_sql})"), rows=stored_df, ids=ids_df
    )


def _replace(table: Table, orders: DataFrame, tags: Mapping | None) -> None:
    tags = {ORIGIN: uuid.uuid4().hex, **(tags or {}), "pile": None}
    table.replace(
        orders.withColumn(_APPENDED, lit(False)), view=_VALID_ORDERS_SQL, tags=tags
    )


def _current_versions_sql(sort_clause: str = "") -> str:
    """Build SQL that selects the current version of each order in ``{rows}``.

    Only orders that may have an appended version are shuffled and sorted.
    """
    appended_sql = f"{{rows}} WHERE {_APPENDED}"
    dedup_sql = _HIGHEST_RANK_SQL.format(
        rows=f"({_bloom_filter_join_sql('SEMI', by=appended_sql)})"
    )
    return f"{_bloom_filter_join_sql('ANTI', by=appended_sql)} UNION ALL (SELECT * FROM ({dedup_sql}) {sort_clause})"


def _bloom_filter_join_sql(join_type: str, *, by: str) -> str:
    """Build SQL to semi or anti join ``{rows}`` with a Bloom filter of the order ids in ``by``.

    An id's hash selects one filter word and three bits in it. Spark takes shift distances modulo 64.
    """
    word_index = f"pmod(xxhash64(order_id), {_FILTER_WORDS})"
    bit_positions = (
        f"int(shiftright(xxhash64(order_id), {offset}))" for offset in (40, 48, 56)
    )
    bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    filter_sql = f"SELECT {word_index} AS word, bit_or({bitmask}) AS bits FROM {by} GROUP BY {word_index}"
    return (
        f"SELECT /*+ BROADCAST(sieve) */ * FROM {{rows}} {join_type} JOIN ({filter_sql}) sieve "
        f"ON {word_index} = sieve.word AND (({bitmask}) & ~sieve.bits) = 0"
    )
