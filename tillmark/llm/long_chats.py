"""Repair conversations of any length without loading a whole conversation into one task's memory.

Turns are numbered with a skew-aware sort, encoded as a role code and a fault code, and split into
segments of bounded length. For each segment, we compute the minimum-cost edits between every pair
of states in the role state machine. The best chain of segment repairs for a conversation is then
selected from those costs alone, and the selected edits are applied to each segment.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    left,
    length,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_count,
    right,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from tillmark.llm import turn_columns, turn_edits
from tillmark.llm.batches import map_batches
from tillmark.llm.groups import stored
from tillmark.llm.turn_columns import FAULTS, WRITTEN_TURNS, make_cached_udf
from tillmark.llm.turn_edits import FINAL_EDITS, START_STATE
from tillmark.operators.ranking import number_rows
from tillmark.operators.skew import with_group_aggregates

_SEGMENT_KEYS = ["chat", "segment"]


class LongChatRepairer:
    """Repair materialized ``rows`` (``chat``, ``turn``, ``role``, ``text``) segment by segment."""

    def __init__(self, rows: DataFrame, segment_turns: int):
        self._rows = rows
        self._size = segment_turns
        self._facts = stored(_facts(rows))
        self._chosen = stored(
            _chosen(stored(_build_segments(self._facts, segment_turns)))
        )

    def report(self) -> DataFrame:
        return _build_report(self._chosen, self._facts)

    def report_with_digests(self) -> DataFrame:
        """Return the report with a ``digest`` column, which is null if no turns remain."""
        return self.report().join(
            _hash_transcripts(self.turns()).hint("merge"), "chat", "left"
        )

    def turns(self) -> DataFrame:
        return _apply_repairs(self._chosen, self._facts, self._rows, self._size)


def _facts(rows: DataFrame) -> DataFrame:
    """Return the per-turn metadata needed by the repair search, with a 1-based ``place``."""
    order_cols = [col(name) for name in ("turn", "role", "text")]
    return number_rows(rows, ["chat"], order_cols, "place").select(
        "chat",
        "place",
        "turn",
        _content_hash().alias("content"),
        turn_columns.initial_of(col("role")).alias("initial"),
        turn_columns.classify_text_fault(col("text")).alias("flaw"),
    )


def _build_segments(turn_metadata: DataFrame, size: int) -> DataFrame:
    """Group turns into segments with their ``initials``, ``faults`` and candidate ``repairs``."""
    turns = with_group_aggregates(
        turn_metadata, ["chat", "content"], {"first_place": F.min("place")}
    )
    is_duplicate = col("place") > col("first_place")
    fault = turn_columns.classify_turn_fault(col("flaw"), is_duplicate).alias("fault")
    segment_index = call_function("div", col("place") - 1, lit(size)).alias("segment")
    sorted_turns = sort_array(collect_list(struct("place", "initial", fault))).alias(
        "turns"
    )
    segments = turns.groupBy("chat", segment_index).agg(sorted_turns)
    segments = segments.select(
        *_SEGMENT_KEYS,
        array_join("turns.initial", "").alias("initials"),
        array_join("turns.fault", "").alias("faults"),
    )

    def find_repairs(initials: str, faults: str, is_first: bool) -> list:
        return turn_edits.find_segment_repairs(
            initials, faults, [START_STATE] if is_first else FINAL_EDITS
        )

    repairs_udf = make_cached_udf(
        find_repairs, "array<struct<entry:string,exit:string,cost:long,audit:string>>"
    )
    return segments.withColumn(
        "repairs", repairs_udf("initials", "faults", col("segment") == 0)
    )


def _chosen(segments: DataFrame) -> DataFrame:
    """Select each segment's ``entry`` state and ``audit``, and add its conversation's ``cost``."""

    def find_best_chain(encoded_runs: str) -> tuple:
        transitions = (
            [(t[0], t[1], int(t[2:])) for t in run.split(",")]
            for run in encoded_runs.split(";")
        )
        return turn_edits.find_best_repair_chain(transitions)

    costs = transform("repairs", lambda r: concat_ws("", r.entry, r.exit, r.cost))
    runs = sort_array(
        collect_list(struct("segment", array_join(costs, ",").alias("run")))
    )
    chats = segments.groupBy("chat").agg(array_join(runs["run"], ";").alias("runs"))
    best_chain = make_cached_udf(find_best_chain, "struct<cost:long,picks:array<int>>")(
        "runs"
    )
    selections = chats.withColumn("best", best_chain).select(
        "chat",
        "best.cost",
        (F.size("best.picks") - 1).alias("last_segment"),
        posexplode_outer("best.picks").alias("segment", "pick"),
    )
    repair = get("repairs", "pick")
    edits_by_state = map_from_arrays(
        lit(list(FINAL_EDITS)), lit(list(FINAL_EDITS.values()))
    )
    final_edits = when(
        col("segment") == col("last_segment"), edits_by_state[repair["exit"]]
    )
    return segments.join(selections.hint("merge"), _SEGMENT_KEYS).select(
        *_SEGMENT_KEYS,
        "initials",
        "faults",
        "cost",
        repair["entry"].alias("entry"),
        concat_ws("", repair["audit"], final_edits).alias("audit"),
    )


def _build_report(repairs: DataFrame, turn_metadata: DataFrame) -> DataFrame:
    initials = col("initials")
    boundary_roles = concat_ws(
        "|", left(initials, lit(1)), right(initials, lit(1))
    ).alias("ends")
    totals = repairs.groupBy("chat", "cost").agg(
        *(
            F.sum(regexp_count("faults", lit(code))).alias(name)
            for name, code in FAULTS.items()
        ),
        F.sum(length(initials) - turn_columns.count_valid_transitions(initials)).alias(
            "unpaired"
        ),
        sort_array(collect_list(struct("segment", boundary_roles))).alias("borders"),
        sort_array(collect_list(struct("segment", "audit"))).alias("parts"),
    )
    valid_boundary_count = turn_columns.count_valid_transitions(
        array_join("borders.ends", "")
    )
    gaps = turn_columns.count_missing_turns(
        F.min("turn"), F.max("turn"), count_distinct("turn")
    )
    return totals.join(
        turn_metadata.groupBy("chat").agg(gaps.alias("gaps")).hint("merge"), "chat"
    ).select(
        "chat",
        "gaps",
        *FAULTS,
        (col("unpaired") - 1 - valid_boundary_count).alias("illegal"),
        "cost",
        array_join("parts.audit", "").alias("audit"),
    )


def _apply_repairs(
    repairs: DataFrame, turn_metadata: DataFrame, rows: DataFrame, size: int
) -> DataFrame:
    """Apply the edits, joining text back by content hash (unique among a chat's retained turns)."""
    turns_udf = make_cached_udf(turn_edits.written_turns, WRITTEN_TURNS)
    exploded = repairs.select(
        *_SEGMENT_KEYS, posexplode(turns_udf("audit", "initials", "entry"))
    )
    # There are at most two insertions per turn, plus two at the end of the conversation.
    position = col("segment") * (3 * size + 2) + col("pos")
    edits = exploded.select(
        "chat",
        position.alias("position"),
        "col.edit",
        (col("segment") * size + col("col.number") + 1).alias("place"),
        turn_columns.role_for_state(col("col.state")).alias("speaker"),
    )
    # Insertions have no source turn. Give each a unique, non-matching join key to avoid null skew.
    edits = edits.withColumn("place", coalesce("place", -col("position")))
    turn_lookup = turn_metadata.select("chat", "place", "turn", "content").hint("merge")
    edits = edits.join(turn_lookup, ["chat", "place"], "left")
    edits = edits.withColumn("content", coalesce("content", unhex(F.hex("place"))))
    texts = rows.select("chat", "role", "text", _content_hash().alias("content"))
    texts = texts.dropDuplicates(["chat", "content"]).hint("merge")
    return edits.join(texts, ["chat", "content"], "left").select(
        "chat",
        "position",
        "edit",
        "turn",
        when(col("edit") == "K", col("role")).otherwise(col("speaker")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _hash_transcripts(repaired: DataFrame) -> DataFrame:
    """Hash each transcript by streaming its batches through one task, as SHA-256 is sequential."""
    line = concat_ws(":", "role", "text").cast("binary").alias("line")
    lines = repaired.select("chat.conv_id", "position", line).repartition("conv_id")
    sorted_lines = lines.sortWithinPartitions("conv_id", "position").drop("position")

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        current_id, hasher = None, None
        for batch in batches:
            completed = []
            for conv_id, text in zip(*(values.to_pylist() for values in batch.columns)):
                if hasher and conv_id == current_id:
                    hasher.update(b"\n" + text)
                    continue
                if hasher:
                    completed.append((current_id, hasher.hexdigest()))
                current_id, hasher = conv_id, hashlib.sha256(text)
            if completed:
                yield list(zip(*completed))
        if hasher:
            yield [[current_id], [hasher.hexdigest()]]

    id_ddl = f"conv_id {sorted_lines.schema['conv_id'].dataType.simpleString()}"
    digests = map_batches(sorted_lines, f"{id_ddl}, digest string", hash_partition)
    return digests.select(struct("conv_id").alias("chat"), "digest")


def _content_hash() -> Column:
    return unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
