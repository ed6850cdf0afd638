"""Test that the Feistel shuffle is bijective, well mixed, invertible and independent of partitioning."""

import zlib
from collections import Counter
from itertools import count

import numpy as np
import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.support import DOCS_SCHEMA, with_conflicting_columns, documents
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm import queries
from tillmark.llm.queries import read_table, shuffled_shards
from tillmark.llm.shards import FeistelPermutation, assign_shards, write_shards


def reference_shuffle_position(index, size, seed=0):
    """Compute the shuffled position in pure Python, using eight Feistel rounds with cycle walking."""

    def split_mix(value):
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    radix = next(2**bits for bits in count(1) if 4**bits >= size)
    while True:
        left, right = divmod(index, radix)
        for round_number in range(1, 9):
            round_key = split_mix((split_mix(seed) + round_number) % 2**64)
            left, right = right, left ^ split_mix(right ^ round_key) % radix
        if (index := right * radix + left) < size:
            return index


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 4_097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.forward(np.arange(size))
    assert (
        sorted(positions)
        == permutation.backward(positions).tolist()
        == list(range(size))
    )
    with pytest.raises(ValueError):
        permutation.forward([size])


def test_permutations_are_uncorrelated_and_scale_to_large_domains():
    indices = np.arange(20_000)
    first, second = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef([indices, first, second, np.roll(first, 1)]) - np.eye(4)
    assert np.abs(correlations).max() < 0.03
    large_permutation = FeistelPermutation(10**15)
    assert large_permutation.backward(
        large_permutation.forward([0, 10**15 - 1])
    ).tolist() == [0, 10**15 - 1]


def test_edge_case_rows_get_balanced_gapless_shards_for_any_partitioning(spark):
    rows = [
        *((n, "same") for n in range(50)),
        (None, "a"),
        (None, None),
        (3, ""),
        (4, "x" * 10**6),
    ]
    rows += [(7, "repeated")] * 30
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "Shard", "position", "part"
    )
    docs_df = docs_df.withColumn("tags", create_map(lit("a"), lit(1)))
    sharded_df = assign_shards(docs_df, 8)
    assert sharded_df.columns == [
        *docs_df.drop("Shard").columns,
        "row_number",
        "shard",
        "slot",
    ]
    columns = "doc_id", "text", "row_number", "shard", "slot"
    actual = sorted(collect_rows(sharded_df.select(*columns)), key=lambda row: row[2])
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert [row[0] for row in actual] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    positions = [
        reference_shuffle_position(index, len(rows)) for index in range(len(rows))
    ]
    assert [slot * 8 + shard for *_, shard, slot in actual] == positions
    assert_rows_equal(assign_shards(docs_df.repartition(7), 8).select(*columns), actual)
    assert_rows_equal(assign_shards(documents(spark, []), 8), [])


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["a"] * 90), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots == list(range(30))


def test_manifest_covers_all_documents(spark, typical_extract):
    docs = collect_rows(
        read_table(spark, typical_extract, "documents").select("doc_id", "text")
    )
    manifest_df = shuffled_shards(spark, typical_extract)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert_rows_equal(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    assert_rows_equal(
        manifest_df.select("slot", "shard"), [divmod(n, 16) for n in range(len(docs))]
    )


def test_checksums_are_computed_from_sharded_text(spark, typical_extract, monkeypatch):
    def assign_shards_with_marker(df, n_shards):
        assert "text" in df.columns
        return assign_shards(df, n_shards).withColumn("text", lit("marked"))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_with_marker)
    checksums_df = (
        shuffled_shards(spark, typical_extract).select("size", "text_crc32").distinct()
    )
    assert_rows_equal(checksums_df, [(len("marked") + 1, zlib.crc32(b"marked"))])
