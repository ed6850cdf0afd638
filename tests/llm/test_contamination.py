"""Test phrase and proximity search against a brute-force scan of every position."""

import random
import re
from pathlib import Path

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    ascii_lower,
    with_conflicting_columns,
    documents,
    get_query_plan,
    random_text,
)
from tests.support import assert_rows_equal, table
from tillmark.llm.contamination import PositionalIndex, find_contamination
from tillmark.session import temporary_settings

BENCHMARK_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_contamination(rows, items, window, slop):
    for doc_id, text in rows:
        words, hit_positions, matched_items = split_words(text), set(), set()
        for item_id, item in items:
            item_words = split_words(item)
            width = min(window, len(item_words))
            for phrase in (
                item_words[pos : pos + width]
                for pos in range(len(item_words) - width + 1)
                if item_words
            ):
                for start in (
                    pos for pos, word in enumerate(words) if word == phrase[0]
                ):
                    lookahead = iter(
                        enumerate(words[start : start + width + slop], start)
                    )
                    positions = [
                        next((pos for pos, w in lookahead if w == word), None)
                        for word in phrase
                    ]
                    if None not in positions:
                        hit_positions.update(range(start, positions[-1] + 1))
                        matched_items.add("" if item_id is None else str(item_id))
        yield doc_id, len(words), len(hit_positions), sorted(matched_items), bool(
            hit_positions
        )


@pytest.mark.parametrize(
    ("slop", "block_bytes"), [(0, 1 << 20), (0, 150), (2, 1 << 20)]
)
def test_edge_cases_match_brute_force(spark, slop, block_bytes):
    rng = random.Random(slop)
    vocabulary = ["a", "A,", "b", "c_d", "É", "é!", "7", "(e)", "f\x00"]

    def generate_text(n_words):
        return " ".join(rng.choices(vocabulary, k=n_words))

    rows = [
        *enumerate(
            [*(generate_text(rng.randrange(60)) for _ in range(60)), None, "", "?!"]
        )
    ]
    rows += [(None, generate_text(50)), rows[0], rows[0]]
    items = [
        *((n, generate_text(rng.randrange(3, 9))) for n in range(25)),
        (25, None),
        (26, "--"),
    ]
    items += [(None, generate_text(4)), (3, generate_text(5)), items[0]]
    result = find_contamination(
        with_conflicting_columns(
            table(spark, rows, DOCS_SCHEMA).repartition(3), "term", "n_words"
        ),
        with_conflicting_columns(table(spark, items, BENCHMARK_SCHEMA), "item"),
        window=4,
        slop=slop,
        block_bytes=block_bytes,
    )
    assert_rows_equal(
        result.drop("spans"), brute_force_contamination(rows, items, 4, slop)
    )


def test_persisted_index_matches_end_of_long_text_but_not_across_documents(
    spark, tmp_path
):
    item = random_text(1, 12, "xyz").split()
    texts = [
        " ".join(item[:6]),
        " ".join(item[6:]),
        f"{random_text(0, 900_000)} {' '.join(item)}",
        "end",
    ]
    docs = documents(spark, texts).coalesce(1)
    index_dir = str(tmp_path / "index")
    PositionalIndex.build(docs, index_dir)
    items = table(spark, [(4, " ".join(item))], BENCHMARK_SCHEMA)
    result = find_contamination(
        docs, items, index=PositionalIndex.load(spark, index_dir)
    )
    contaminated = result.filter("contaminated").selectExpr(
        "doc_id", "n_hit", "inline(spans)"
    )
    assert_rows_equal(contaminated, [(2, 12, 900_000, 900_012, "4")])


def test_blocks_share_one_scan_and_skip_unrelated_parquet_pages(spark, tmp_path):
    words = [f"w{i:05}" for i in range(60_000)]
    docs = documents(spark, [" ".join(reversed(words))])
    index_dir = str(tmp_path / "index")
    with temporary_settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        PositionalIndex.build(docs, index_dir)
    # Corrupt one page in a copy of the index, so that any scan that reads it fails.
    content = max(
        (file.read_bytes() for file in Path(index_dir).glob("*.parquet")), key=len
    )
    corrupt_path = tmp_path / "damaged.parquet"
    corrupt_path.write_bytes(
        content.replace(b"\6\0\0\0w30500", b"\xff\xff\xff\x7fw30500")
    )
    index = PositionalIndex.load(spark, str(corrupt_path))

    def search(*starts):
        items = [(start, " ".join(words[start : start - 3 : -1])) for start in starts]
        return index.search(
            table(spark, items, BENCHMARK_SCHEMA), block_bytes=20
        ).select("item", "start")

    starts = [10, 9_000, 20_000, 41_000, 50_000, 59_999]
    matches = search(*starts)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*positions", get_query_plan(matches)))
        == 1
    )
    assert_rows_equal(matches, [(str(start), 59_999 - start) for start in starts])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        search(30_501).collect()


def test_empty_tables(spark):
    assert_rows_equal(
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
        ),
        [],
    )
    result = find_contamination(
        documents(spark, ["a b", None]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert_rows_equal(result, [(0, 2, 0, [], [], False), (1, 0, 0, [], [], False)])
