"""Data skew tests on synthetic tables where one group holds a third of the rows, with broadcasts disabled.

This exercises the code path the operators use when their lookup tables are too large to broadcast.
"""

import pytest

import corpus_pipeline as pipeline
from tests.llm.support import documents, random_text
from tests.llm.test_embeddings import VECTORS_SCHEMA
from tests.llm.test_tool_calls import MESSAGES_SCHEMA, calls
from tests.support import assert_rows_equal, table
from tillmark.llm import groups
from tillmark.llm.embeddings import find_near_duplicate_vectors
from tillmark.llm.jaccard import cluster_similar_documents
from tillmark.llm.lines import drop_repeated_lines
from tillmark.llm.tool_calls import format_tool_chats
from tillmark.session import temporary_settings

HOT_GROUP_SIZE = 1_500
UNRELATED_TEXTS = [random_text(n, 30) for n in range(10, 10 + HOT_GROUP_SIZE)]


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(groups, "BROADCAST_BYTES", -1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_clusters_large_groups_of_exact_and_near_duplicates(spark):
    near_duplicates = [f"{random_text(2, 60)} ending{n}" for n in range(HOT_GROUP_SIZE)]
    docs = documents(
        spark,
        [*[random_text(1, 60)] * HOT_GROUP_SIZE, *near_duplicates, *UNRELATED_TEXTS],
    ).repartition(4)
    expected = [
        (n, n if n >= 2 * HOT_GROUP_SIZE else n - n % HOT_GROUP_SIZE)
        for n in range(3 * HOT_GROUP_SIZE)
    ]
    assert_rows_equal(cluster_similar_documents(docs).drop("n_shingles"), expected)


def test_line_dedup_handles_hot_key_without_cache(spark):
    docs = documents(
        spark, [*["Menu\n"] * HOT_GROUP_SIZE, *UNRELATED_TEXTS]
    ).repartition(4)
    result = drop_repeated_lines(docs, cache_bytes=-1).select("doc_id", "kept_text")
    assert_rows_equal(
        result, list(enumerate([*[""] * HOT_GROUP_SIZE, *UNRELATED_TEXTS]))
    )


def test_decontamination_drops_all_duplicates_of_benchmark_item(spark, tmp_path):
    benchmark_df = table(spark, [(1, random_text(1, 12))], "item_id long, text string")
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(
        spark, [*UNRELATED_TEXTS, *[random_text(1, 12)] * HOT_GROUP_SIZE]
    ).repartition(4)
    assert_rows_equal(
        pipeline.drop_contaminated(spark, docs, str(tmp_path)),
        list(enumerate(UNRELATED_TEXTS)),
    )


def test_clusters_large_group_of_duplicate_vectors(spark):
    rows = [
        (0, [1.0, 0.1], 1),
        (1, [0.0, 1.0], 1),
        *((n, [1.0, 0.0], 1) for n in range(2, HOT_GROUP_SIZE)),
    ]
    result = find_near_duplicate_vectors(
        table(spark, rows, VECTORS_SCHEMA).repartition(4)
    )
    expected = [
        (n, 0, 1) if n == 1 else (n, HOT_GROUP_SIZE - 2, 0)
        for n in range(HOT_GROUP_SIZE)
    ]
    assert_rows_equal(result.select("vec_id", "n_links", "component_id"), expected)


def test_reused_call_id_is_valid_only_for_first_call_and_response(spark):
    rows = [calls(1, 2 * n, ("same", "any", "{}")) for n in range(HOT_GROUP_SIZE)]
    rows += [
        (1, 2 * n + 1, "tool", "done", "same", None) for n in range(HOT_GROUP_SIZE)
    ]
    tools = table(spark, [("any", None)], "name string, parameters string")
    formatted = format_tool_chats(
        table(spark, rows, MESSAGES_SCHEMA).repartition(4), tools
    )
    assert_rows_equal(
        formatted.select("turn", "valid"),
        [(n, n < 2) for n in range(2 * HOT_GROUP_SIZE)],
    )
