"""Test line deduplication against a brute-force reference, with and without per-task shard caching."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, concat_ws, floor, format_string, sequence

from tests.llm.support import (
    DOCS_SCHEMA,
    ascii_lower,
    with_conflicting_columns,
    documents,
    get_query_plan,
    random_text,
)
from tests.support import assert_rows_equal, table
from tillmark.llm import lines, shared_arrays
from tillmark.llm.groups import BROADCAST_BYTES
from tillmark.llm.lines import build_line_index, drop_repeated_lines
from tillmark.llm.perfect_hash import CountTable, PerfectHash

WITH_AND_WITHOUT_CACHE = pytest.mark.parametrize(
    "cache_bytes", [1 << 20, -1], ids=["kept", "fetched_again"]
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    split_docs = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_counts = Counter(
        key
        for _, doc_lines in split_docs
        for key in set(map(normalize, doc_lines))
        if key
    )
    for doc_id, doc_lines in split_docs:
        kept_lines = [
            line for line in doc_lines if doc_counts[normalize(line)] < min_documents
        ]
        yield doc_id, len(doc_lines), len(doc_lines) - len(kept_lines), "\n".join(
            kept_lines
        )


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_perfect_and_unknown_keys_have_zero_count(size):
    keys, unknown_keys = np.random.default_rng(size).integers(
        2**64, size=(2, size, 2), dtype=np.uint64
    )
    index = PerfectHash.build(keys)
    assert sorted(index.slots(keys)) == list(range(size))
    assert 64 * len(index.words) <= 3.5 * size + 256
    counts = CountTable.from_bytes(
        CountTable.build(keys, np.arange(size) + 1).to_bytes()
    )
    assert counts.look_up(keys).tolist() == list(range(1, size + 1))
    assert not counts.look_up(unknown_keys).any()


@WITH_AND_WITHOUT_CACHE
def test_edge_case_rows_match_brute_force(spark, cache_bytes):
    rng = random.Random(0)
    line_pool = [
        "",
        " \t",
        "Menu",
        " mENU\r",
        "É",
        "é",
        "\xa0menu",
        *(random_text(n, 3) for n in range(90)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(80)]
    long_text = "\n".join(random_text(n, 12) for n in range(70_000)) + "\nmenu"
    rows = [*enumerate([*texts, None, "", "\n", "again\n" * 9, long_text])]
    rows += [(None, "menu\nunnamed"), *[(500, "copied\nMENU")] * 4]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA).repartition(3), "n_lines", "kept_text"
    )
    result = drop_repeated_lines(
        docs,
        keep=["doc_id", "n_lines"],
        min_documents=4,
        index=build_line_index(docs, keys_per_shard=10),
        cache_bytes=cache_bytes,
    )
    assert_rows_equal(result, brute_force_line_dedup(rows, 4))


def test_min_documents_is_inclusive_and_min_chars_preserves_short_lines(spark):
    docs = documents(spark, ["ten\nnine\néé"] * 9 + ["ten\néé"])
    assert {row.kept_text for row in drop_repeated_lines(docs).collect()} == {
        "nine",
        "",
    }
    result = drop_repeated_lines(docs, index=build_line_index(docs, min_chars=3))
    assert {row.kept_text for row in result.collect()} == {"nine\néé", "éé"}


@WITH_AND_WITHOUT_CACHE
def test_handles_empty_input_and_input_without_duplicates(spark, cache_bytes):
    for texts, expected in [([], []), (["one"], [(0, 1, 0, "one")])]:
        docs = documents(spark, texts)
        assert_rows_equal(drop_repeated_lines(docs, cache_bytes=cache_bytes), expected)


def test_index_too_large_to_broadcast_is_probed_without_shuffle(spark):
    # Each pair of documents shares 10,000 lines, and each document has one unique line.
    first_line = floor(col("id") / 2) * 10_000
    shared_lines = sequence(first_line, first_line + 9_999).cast("array<string>")
    text = concat_ws("\n", shared_lines, format_string("own %d", "id"))
    docs = spark.range(560).select(col("id").alias("doc_id"), text.alias("text"))
    index = build_line_index(docs)
    result = drop_repeated_lines(docs, min_documents=2, index=index)
    assert index.n_bytes > BROADCAST_BYTES and not re.search(
        "Exchange|Join", get_query_plan(result)
    )
    assert_rows_equal(result, [(n, 10_001, 10_000, f"own {n}") for n in range(560)])


def test_remote_shards_are_cached_up_to_size_limit(spark, monkeypatch):
    keys = [f"line {number}" for number in range(400)]
    index = build_line_index(
        documents(spark, ["\n".join(keys)] * 3), keys_per_shard=100
    )
    with pytest.raises(ValueError, match="that of the index"):
        drop_repeated_lines(documents(spark, []), min_documents=1, index=index)
    fetched_uris = []

    def resolve_as_remote(uri):
        fetched_uris.append(uri)
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), uri.removeprefix(
            "file:/"
        )

    monkeypatch.setattr(shared_arrays, "_located", resolve_as_remote)
    shard_cache = lines._ShardCache(index, cache_bytes=index.n_bytes * 5 // 8)
    for _ in range(3):
        assert set(
            shard_cache.look_up(lines._hash_keys([key.encode() for key in keys]))
        ) == {3}
    assert sorted(Counter(fetched_uris).values()) == [1, 1, 3, 3]
