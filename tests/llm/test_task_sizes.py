"""Test that work split into many bounded groups uses more shuffle partitions than the session default."""

import re
from fractions import Fraction

from tests.llm.support import documents, get_query_plan
from tests.support import assert_rows_equal, table
from tillmark.llm import loners
from tillmark.llm.contamination import PositionalIndex
from tillmark.session import get_shuffle_partitions

TEXTS = [" ".join(f"t{text}w{word}" for word in range(40)) for text in range(60)]


def get_shuffle_partition_counts(df, key):
    partition_counts = re.findall(
        rf"Exchange hashpartitioning\({key}#[^)]*, (\d+)\)", get_query_plan(df)
    )
    return list(map(int, partition_counts))


def test_partition_count_scales_with_shingle_fragments(spark, monkeypatch):
    monkeypatch.setattr(loners, "_SHINGLES_PER_FRAGMENT", 20)
    rows = enumerate(text.encode() for text in [*TEXTS, TEXTS[0] + " again"])
    texts_df = table(spark, rows, "node long, text binary")
    result_df = loners.find_low_overlap_texts(
        texts_df, 5, Fraction(4, 5), n_shingles=2_200
    )
    assert (
        get_shuffle_partition_counts(result_df, "fragment")
        == get_shuffle_partition_counts(result_df, "block")
        == [27]
    )
    assert_rows_equal(result_df, zip(range(1, len(TEXTS))))


def test_partition_count_scales_with_benchmark_search_blocks(spark):
    items_df = table(spark, enumerate(TEXTS), "item_id long, text string")
    matches_df = PositionalIndex.build(documents(spark, TEXTS[:9])).search(
        items_df, block_bytes=600
    )
    posting_partitions, item_partitions = get_shuffle_partition_counts(
        matches_df, "block"
    )
    assert posting_partitions == item_partitions > get_shuffle_partitions(spark)
    assert_rows_equal(
        matches_df.select("item", "start", "stop"), [(str(n), 0, 40) for n in range(9)]
    )
