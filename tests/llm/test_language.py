"""Test language identification: filter false positive rates, held-out accuracy and edge cases."""

from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa

from tests.llm.support import (
    DOCS_SCHEMA,
    with_conflicting_columns,
    documents,
    random_text,
)
from tests.support import assert_rows_equal, table
from tillmark.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)
from tillmark.llm.queries import document_languages, read_table

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages with disjoint alphabets. Ten languages require a second byte in each slot.
ALPHABETS = dict(
    zip("abcdefghij", "abc def ghi jkl mno pqr stu vwx αβγ 雲雨雪".split())
)


def test_filters_contain_inserted_ngrams_and_estimate_false_positive_rate():
    small_hashes, large_hashes, unseen_hashes = np.split(
        np.random.default_rng(0).integers(2**64, size=120_000, dtype=np.uint64),
        [500, 20_000],
    )
    filters = LanguageFilters.of(
        {"small": small_hashes, "large": large_hashes}, 1 << 15
    )
    assert (filters.masks(small_hashes, 0) & 1).all() and (
        filters.masks(large_hashes, 0) & 2
    ).all()
    observed_rates = [
        (filters.masks(unseen_hashes, 0) >> bit & 1).mean() for bit in (0, 1)
    ]
    assert (
        np.allclose(observed_rates, filters.false_rates, atol=0.01)
        and observed_rates[1] > 0.5
    )
    # Without false positive correction, the overloaded filter would match over half of any text's n-grams.
    assert filters.predict(pa.array([random_text(0, 500).encode()]))[1][0] < 0.1


def test_handles_edge_case_rows(spark):
    rows = [
        (random_text(n, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(3)
    ]
    rows += [
        (None, "a"),
        ("abc", None),
        (random_text(0, 300, "abc"), "twin"),
        *rows[:3],
    ]
    filters = train_language_filters(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA), "gram")
    )
    assert filters.languages == [*ALPHABETS, "twin"]

    mixed_text = f"{random_text(5, 1_000, 'def')} {random_text(6, 900_000, 'ghi')}"
    cases = {
        None: "und",
        "": "und",
        "12 ?! €½": "und",
        "ΑΒΓ, ΓΒΑ!": "i",
        "雲雨雪雲": "j",
        mixed_text: "c",
    }
    rows = [*enumerate(cases), (None, "def fed"), (None, "def fed"), (9, "ж")]
    docs = with_conflicting_columns(table(spark, rows, DOCS_SCHEMA), "score")
    predictions = identify_language(docs, filters, keep=["doc_id", "score"]).collect()
    assert [row.lang_pred for row in predictions[:-1]] == [*cases.values(), "b", "b"]
    assert predictions[-1].lang_pred in filters.languages
    assert [row.score > 0.9 for row in predictions] == [False] * 3 + [True] * 5 + [
        False
    ]


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    filters = train_language_filters(
        table(spark, [("abc", "z"), ("abc", "y")], LABELLED_SCHEMA)
    )
    assert (
        identify_language(documents(spark, ["abc"]), filters).first().lang_pred == "y"
    )
    assert_rows_equal(identify_language(documents(spark, []), filters), [])
    untrained_filters = train_language_filters(table(spark, [], LABELLED_SCHEMA))
    predictions = identify_language(documents(spark, ["abc"]), untrained_filters)
    assert_rows_equal(predictions.drop("n_grams"), [(0, "und", 0.0)])


def test_held_out_accuracy(spark, typical_extract):
    labels = read_table(spark, typical_extract, "documents").select("doc_id", "lang")
    held_out_df = (
        document_languages(spark, typical_extract)
        .join(labels, "doc_id")
        .filter("held_out")
    )
    assert np.mean([row.lang == row.lang_pred for row in held_out_df.collect()]) >= 0.98


def reference_ngrams(text):
    """Return the character 1- to 4-grams of each lowercased, space-padded word, excluding lone spaces."""
    words = (
        f" {''.join(chars)} "
        for is_word, chars in groupby(text.lower(), str.isalpha)
        if is_word
    )
    ngrams = (
        word[i : i + n]
        for word in words
        for n in (1, 2, 3, 4)
        for i in range(len(word) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_filter_predictions_match_exact_ngram_sets(spark):
    alphabets = {"one": "aabcdeé", "two": "cdeéffg", "three": "abfghhß"}
    rows = [
        (random_text(n, 200, letters), lang)
        for lang, letters in alphabets.items()
        for n in range(4)
    ]
    ngram_freqs = defaultdict(Counter)
    for lang in alphabets:
        counts = Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in reference_ngrams(text)
        )
        for ngram, n in counts.items():
            ngram_freqs[ngram][lang] = n / counts.total()

    def predict(text):
        ngrams, hits = reference_ngrams(text), Counter()
        for lang_freqs in (ngram_freqs[ngram] for ngram in ngrams):
            hits.update(
                lang
                for lang in lang_freqs
                if lang_freqs[lang] >= 0.25 * max(lang_freqs.values())
            )
        best_lang = max(sorted(alphabets), key=hits.__getitem__)
        return best_lang, hits[best_lang] / len(ngrams), len(ngrams)

    texts = [random_text(n, 12, "abcdeéfghßÉ1,"[n % 7 :]) for n in range(50, 90)]
    filters = train_language_filters(
        table(spark, rows, LABELLED_SCHEMA), n_slots=1 << 25
    )
    predictions = identify_language(documents(spark, texts), filters)
    assert_rows_equal(
        predictions, [(n, *predict(text)) for n, text in enumerate(texts)]
    )


def test_learns_language_from_heavily_duplicated_texts(spark):
    rows = [(random_text(n, 200, "abc"), "repeated") for n in range(5)] * 2_000
    rows += [(random_text(n, 200, "xyz"), "varied") for n in range(50)]
    filters = train_language_filters(
        table(spark, rows, LABELLED_SCHEMA), documents_per_language=1
    )
    languages, scores, _ = filters.predict(
        pa.array([rows[0][0].encode(), rows[-1][0].encode()])
    )
    assert list(languages) == ["repeated", "varied"] and min(scores) > 0.9


def test_identifies_600_languages_with_bounded_model_size(spark):
    alphabets = {
        f"l{n:03}": [chr(0x4E00 + 3 * n + k) for k in range(3)] for n in range(600)
    }
    rows = [(random_text(0, 150, letters), lang) for lang, letters in alphabets.items()]
    filters = train_language_filters(table(spark, rows, LABELLED_SCHEMA))
    unseen_docs = documents(
        spark, [random_text(1, 20, letters) for letters in alphabets.values()]
    )
    predictions = identify_language(unseen_docs, filters).select("doc_id", "lang_pred")
    assert filters.slices.nbytes <= 32 << 20
    assert_rows_equal(predictions, enumerate(alphabets))
