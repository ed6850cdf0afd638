"""Test conversation repair against a reference implementation. All chat turns are synthetic."""

import hashlib
import random
import re
import time
from itertools import product

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from tests.llm.plain_repair import build_audit_row, find_min_cost_repair
from tests.llm.support import with_conflicting_columns, get_query_plan
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm import edit_prefixes, groups
from tillmark.llm.edit_prefixes import Prefix
from tillmark.llm.repair import audit_repairs, repair_conversations
from tillmark.llm.turn_edits import (
    FINAL_EDITS,
    find_best_repair_chain,
    find_best_repair,
    find_segment_repairs,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FAULTS = {"-": "", "b": "blank", "t": "truncated"}
WITH_COLLISIONS = pytest.mark.parametrize("modulus", [(1 << 61) - 1, 5, 1])


def repair_in_chunks(role_codes, faults, size):
    starts = range(0, len(role_codes), size)
    segment_repairs = [
        find_segment_repairs(
            role_codes[n : n + size], faults[n : n + size], FINAL_EDITS
        )
        for n in starts
    ]
    cost, indices = find_best_repair_chain(
        [repair[:3] for repair in repairs] for repairs in segment_repairs
    )
    selected = [repairs[index] for repairs, index in zip(segment_repairs, indices)]
    return cost, "".join(audit for *_, audit in selected) + FINAL_EDITS[selected[-1][1]]


@WITH_COLLISIONS
def test_prefix_ordering_matches_list_ordering(modulus, monkeypatch):
    monkeypatch.setattr(edit_prefixes, "_MODULUS", modulus)
    rng, prefixes = random.Random(0), [(Prefix(), [])]
    for _ in range(150):
        prefix, symbols = rng.choice(prefixes[-9:])
        suffix = rng.choices((0, 1), k=rng.randint(0, 4))
        prefixes.append((prefix.extended(suffix), symbols + suffix))
    for (left, left_symbols), (right, right_symbols) in product(prefixes, repeat=2):
        assert (left < right) == (left_symbols < right_symbols)


@WITH_COLLISIONS
def test_short_conversations_match_reference_for_any_segment_size(modulus, monkeypatch):
    monkeypatch.setattr(edit_prefixes, "_MODULUS", modulus)
    rng = random.Random(0)
    turn_types = list(product("suax", FAULTS))
    cases = [turns for size in (1, 2, 3) for turns in product(turn_types, repeat=size)]
    for turns in cases + [
        rng.choices(turn_types, k=rng.randint(4, 25)) for _ in range(150)
    ]:
        role_codes, faults = map("".join, zip(*turns))
        expected = find_min_cost_repair(turns, [FAULTS[fault] for fault in faults])[:2]
        assert {repair_in_chunks(role_codes, faults, size) for size in (1, 3, 99)} == {
            expected
        }
        assert find_best_repair(role_codes, faults) == expected


def test_tie_breaking_is_fast_for_long_audits():
    # Identical roles produce candidate repairs that diverge at the first turn and tie at every later one.
    start_time = time.process_time()
    for role_code in "ux":
        assert (
            len(find_segment_repairs(role_code * 30_000, "-" * 30_000, "^")[0][-1])
            >= 30_000
        )
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(
    ("whole_turns", "segment_turns"), [(0, 3), (0, 10_000), (256, 10_000)]
)
def test_edge_case_rows_match_reference(spark, whole_turns, segment_turns):
    rng = random.Random(segment_turns)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usher", "User", "", None]
    texts = [
        None,
        "",
        " \t\n",
        "\xa0",
        "Hi.",
        "Hi. \r\n",
        "Cut off",
        "Wie geht’s?",
        "雲!",
        "a:b.",
    ]
    texts += [f"Turn {i}." for i in range(15)]
    chats = {
        conv_id: [
            (rng.choice([None, *range(-2, 14)]), rng.choice(roles), rng.choice(texts))
            for _ in range(rng.randint(1, 12))
        ]
        for conv_id in [None, *range(120)]
    }
    chats[200] = [(0, "user", "Long. " * 400_000), *[(1, "assistant", "Again.")] * 3]
    chats[201] = [(None, None, None)]
    chats[202] = []
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    turns_df = with_conflicting_columns(
        table(spark, rows, TURNS_SCHEMA).repartition(3), "chat", "place", "audit"
    )
    known_ids_df = table(spark, [(202,), (202,), (5,), (None,)], "conv_id long")
    audit_df = audit_repairs(
        turns_df, known_ids_df, whole_turns=whole_turns, segment_turns=segment_turns
    )
    assert_rows_equal(audit_df, [build_audit_row(*chat) for chat in chats.items()])


@pytest.mark.parametrize("whole_turns", [4, 5])
def test_repaired_turns_include_edit_operation(spark, whole_turns):
    raw_turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why?"),
        ("user", "Why?"),
    ]
    raw_turns += [("user", "Because.")]
    rows = [("c", i, *turn) for i, turn in enumerate(raw_turns)]
    turns_df = table(spark, rows, TURNS_SCHEMA.replace("long", "string", 1))
    report_df, repaired_df = repair_conversations(turns_df, whole_turns=whole_turns)
    assert_rows_equal(report_df, [("c", 0, 0, 1, 0, 3, 10, "KIKKDR")])
    assert collect_rows(
        repaired_df.orderBy("position").drop("conv_id", "position")
    ) == [
        ("K", 0, "system", "Be brief."),
        ("I", None, "user", ""),
        ("K", 1, "assistant", "Hello."),
        ("K", 2, "user", "Why?"),
        ("R", 4, "assistant", "Because."),
    ]


def test_skewed_conversation_is_split_into_segments(spark):
    turn_index = col("id")
    role = when(turn_index % 2 == 0, "user").otherwise("assistant")
    text = when(turn_index < 20_000, format_string("Turn %d.", turn_index)).otherwise(
        "Stuck."
    )
    turns_df = spark.range(30_001).select(lit(1), turn_index, role, text)
    actual = audit_repairs(
        turns_df.toDF("conv_id", "turn", "role", "text"), segment_turns=999
    ).first()
    lines = [f"{('user', 'assistant')[n % 2]}:Turn {n}." for n in range(20_000)]
    transcript = "\n".join([*lines, "user:Stuck.", "assistant:Stuck."])
    assert actual[:7] == (1, 0, 0, 9_999, 0, 0, 4 * 9_999)
    assert re.fullmatch("K{20002}D{9999}", actual.audit)
    assert actual.repaired_sha256 == hashlib.sha256(transcript.encode()).hexdigest()


def test_small_conversations_use_one_shuffle_and_one_udf_pass(spark):
    turns_df = table(
        spark, [(n // 2, n, "user", "Hi.") for n in range(8)], TURNS_SCHEMA
    )
    plan = get_query_plan(audit_repairs(turns_df))
    assert plan.count("Exchange hashpartitioning") == plan.count("ArrowEvalPython") == 1


def test_long_conversations_match_reference_above_broadcast_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", 0)
    turn_counts = {None: 9, 1: 7, 2: 3, 3: 1}
    chats = {
        key: [(n, "user", f"Turn {n % 5}.") for n in range(turn_counts[key])]
        for key in turn_counts
    }
    turns_df = table(
        spark, [(key, *turn) for key in chats for turn in chats[key]], TURNS_SCHEMA
    )
    assert_rows_equal(
        audit_repairs(turns_df, whole_turns=3),
        [build_audit_row(*chat) for chat in chats.items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(audit_repairs(table(spark, [], TURNS_SCHEMA)), [])
