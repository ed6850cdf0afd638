"""Test spelling variant grouping against a brute-force reference. All misspellings are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.plain_spelling import extract_words, reference_spelling_variants
from tests.llm.support import DOCS_SCHEMA, with_conflicting_columns, documents
from tests.support import assert_rows_equal, collect_rows, table
from tillmark.llm import spelling
from tillmark.llm.queries import read_table
from tillmark.llm.spelling import (
    group_spelling_variants,
    find_one_edit_pairs,
    word_occurrences,
)


def uses(spark, counts):
    words = [word for word, n in counts.items() for _ in range(n)]
    return words, table(spark, zip(words), "word string")


def test_tokenizer_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉTÉ d'Août×2 naïve_Ÿes 雲x"),
        (2, None),
        (3, ""),
        *[(None, "Twice")] * 2,
    ]
    docs_df = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "word")
    expected = [(1, word) for word in ["ÉtÉ", "d", "août×", "naïve", "es", "x"]]
    assert_rows_equal(
        word_occurrences(docs_df, keep=["doc_id", "word"]),
        expected + [(None, "twice")] * 2,
    )
    assert word_occurrences(documents(spark, ["ab " * 1_000_000])).count() == 1_000_000


@pytest.mark.parametrize("bucket_words", [2, 10_000])
def test_dense_vocabulary_matches_brute_force(spark, bucket_words):
    rng = random.Random(0)
    spellings = (
        "".join(rng.choices("aé😀", k=rng.randint(1, 8))) for _ in range(1_200)
    )
    words, words_df = uses(
        spark, {word: rng.choice([1, 2, 2, 4, 9, 20]) for word in spellings}
    )
    thresholds = {"min_length": 2, "min_count": 2, "min_ratio": 2}
    variants_df = group_spelling_variants(
        with_conflicting_columns(words_df, "n"), bucket_words=bucket_words, **thresholds
    )
    assert_rows_equal(variants_df, reference_spelling_variants(words, **thresholds))


def test_handles_thresholds_ties_chains_and_edge_case_words(spark):
    long_word = "".join(random.Random(0).choices("ab", k=1_000))
    counts = {"receive": 3_125, "recieve": 5, "receve": 625, "recove": 125}
    counts |= {"recovs": 25, "lecovs": 5}
    counts |= {"colour": 5, "colouz": 25, "colouÀ": 25, "marginal": 24, "marginel": 5}
    counts |= {"short": 99, "rarely": 4, None: 9, "": 9}
    counts |= {long_word: 25, long_word[:700] + long_word[701:]: 5}
    words, words_df = uses(spark, counts)
    actual = collect_rows(group_spelling_variants(words_df))
    assert_rows_equal(actual, reference_spelling_variants(words))
    assert ("lecovs", "recovs", "receive", 5, 1, 25) in actual
    assert ("colour", "colouz", "colouz", 5, 2, 25) in actual
    assert ("marginel", None, "marginel", 5, 1, None) in actual


def test_bucket_size_is_bounded_for_words_with_common_prefix(spark, monkeypatch):
    words = [
        "internationali" + "".join(suffix) for suffix in product("abcdefgh", repeat=4)
    ]
    original_verified = spelling._verified
    max_bucket_sizes = []

    def spy_verified(buckets_df):
        sizes_df = buckets_df.groupBy("shared", "start", "size").count()
        max_bucket_sizes.append(sizes_df.agg(F.max("count")).first()[0] or 0)
        return original_verified(buckets_df)

    monkeypatch.setattr(spelling, "_verified", spy_verified)
    pairs_df = find_one_edit_pairs(
        table(spark, [(word, 1) for word in words], "word string, n long"), 100
    )
    assert pairs_df.count() == pairs_df.distinct().count() == len(words) * 4 * 7 // 2
    assert max(max_bucket_sizes) <= 100


def test_documents_table_matches_brute_force(spark, data_dir):
    docs_df = read_table(spark, str(data_dir / "sf0.001"), "documents")
    words = [
        word
        for (text,) in collect_rows(docs_df.select("text"))
        for word in extract_words(text)
    ]
    assert_rows_equal(
        group_spelling_variants(word_occurrences(docs_df)),
        reference_spelling_variants(words),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        group_spelling_variants(word_occurrences(documents(spark, []))), []
    )
