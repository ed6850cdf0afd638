"""Repair conversations of bounded size in one shuffle by aggregating each into a single row.

Message text stays in the JVM. The search UDF receives only two characters per turn (a role initial
and a fault code) and returns the edits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    inline,
    length,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillmark.llm import turn_columns, turn_edits
from tillmark.llm.turn_columns import FAULTS, WRITTEN_TURNS


class ShortChatRepairer:
    """Repairs short chats, given ``rows`` with ``chat``, ``turn``, ``role`` and ``text``."""

    def __init__(self, rows: DataFrame):
        ddl = f"struct<cost:long,audit:string,written:{WRITTEN_TURNS}>"
        best_repair = turn_columns.make_cached_udf(_find_repair, ddl)(
            "initials", "faults"
        )
        self._chats = _collect_turns(rows).withColumn("best", best_repair)

    def report(self) -> DataFrame:
        return self._chats.select(*_report_columns())

    def report_with_digests(self) -> DataFrame:
        lines = transform(
            _repaired_turns_column(),
            lambda turn: concat_ws(":", turn["role"], turn["text"]),
        )
        digest = sha2(array_join(lines, "\n"), 256)
        return self._chats.select(*_report_columns(), digest.alias("digest"))

    def turns(self) -> DataFrame:
        return self._chats.select("chat", inline(_repaired_turns_column()))


def _collect_turns(rows: DataFrame) -> DataFrame:
    """Return one row per chat with its sorted ``turns`` and their ``initials`` and ``faults``."""

    def classify_fault(message: Column, index: Column) -> Column:
        is_duplicate = array_position("said", message) <= index
        return turn_columns.classify_turn_fault(
            turn_columns.classify_text_fault(message["text"]), is_duplicate
        )

    turns = sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    chats = rows.groupBy("chat").agg(turns)
    chats = chats.withColumn(
        "said", transform("turns", lambda turn: turn.dropFields("turn"))
    )
    return chats.select(
        "chat",
        "turns",
        array_join(transform("turns.role", turn_columns.initial_of), "").alias(
            "initials"
        ),
        array_join(transform("said", classify_fault), "").alias("faults"),
    )


def _find_repair(initials: str, faults: str) -> tuple:
    cost, audit = turn_edits.find_best_repair(initials, faults)
    return (
        cost,
        audit,
        turn_edits.written_turns(audit, initials, turn_edits.START_STATE),
    )


def _report_columns() -> list[Column]:
    turn_numbers = array_compact("turns.turn")
    initials = col("initials")
    n_distinct = size(array_distinct(turn_numbers))
    metrics = {
        "gaps": turn_columns.count_missing_turns(
            array_min(turn_numbers), array_max(turn_numbers), n_distinct
        ),
        **{name: regexp_count("faults", lit(code)) for name, code in FAULTS.items()},
        "illegal": length(initials)
        - 1
        - turn_columns.count_valid_transitions(initials),
        "cost": col("best.cost"),
    }
    metric_columns = (
        metric.cast("long").alias(name) for name, metric in metrics.items()
    )
    return [col("chat"), *metric_columns, col("best.audit")]


def _repaired_turns_column() -> Column:
    def build_turn(output_turn: Column, position: Column) -> Column:
        source_turn = get("turns", output_turn["number"])
        new_role = turn_columns.role_for_state(output_turn.state)
        return struct(
            position.cast("long").alias("position"),
            output_turn["edit"].alias("edit"),
            source_turn["turn"].alias("turn"),
            when(output_turn["edit"] == "K", source_turn["role"])
            .otherwise(new_role)
            .alias("role"),
            coalesce(source_turn["text"], lit("")).alias("text"),
        )

    return transform("best.written", build_turn)
