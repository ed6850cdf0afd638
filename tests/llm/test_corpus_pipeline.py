"""Test each stage on synthetic documents with known outcomes, and the pipeline end to end."""

import pytest
from pyspark.sql.functions import col, explode, length, lit, sequence, size

import corpus_pipeline as pipeline
from tests.llm.support import with_conflicting_columns, random_text
from tests.support import assert_rows_equal, collect_rows, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = random_text(0, 14)
CONFLICTING_COLUMNS = (
    "score",
    "kept_text",
    "identity",
    "stays",
    "_column_1",
    "n_tokens",
    "decoded",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    items = table(spark, [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string")
    items.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def corpus(spark, *rows, lang="en"):
    return table(
        spark, [(*row, lang, None, len(row[1] or "")) for row in rows], DOCUMENTS_SCHEMA
    )


def kept(spark, stage, folder, docs):
    """Run a stage with conflicting columns, assert they are preserved, and return ids and texts."""
    docs = with_conflicting_columns(docs, *CONFLICTING_COLUMNS)
    result = stage(spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert result.filter(col("_column_1") != "clutter").isEmpty()
    assert result.filter(col("n_chars") != length("text")).isEmpty()
    return result.select("doc_id", "text")


def test_drops_documents_in_unknown_languages(spark, folder):
    valid = [
        *((n, random_text(n, 400)) for n in range(9)),
        (None, random_text(9, 200_000)),
        (0, random_text(0, 400)),
    ]
    letterless = [(20, None), (21, ""), (22, "1 2 3")]
    foreign = (23, random_text(1, 50, "αβγδ"))
    docs = corpus(spark, *valid, *letterless).union(corpus(spark, foreign, lang=None))
    docs = docs.union(
        corpus(spark, (24, random_text(2, 50, "abcdefghijklmn")), lang=None)
    )
    assert_rows_equal(kept(spark, pipeline.keep_known_languages, folder, docs), valid)
    unlabelled = corpus(spark, foreign, *letterless, lang=None)
    assert_rows_equal(
        kept(spark, pipeline.keep_known_languages, folder, unlabelled), [foreign]
    )


def test_keeps_heavily_duplicated_language_and_scores_at_threshold(
    spark, folder, monkeypatch
):
    duplicates = corpus(
        spark, *((n, random_text(n, 9, "xyz")) for n in range(5)), lang="de"
    )
    duplicates = duplicates.withColumn("doc_id", explode(sequence(lit(1), lit(60_000))))
    docs = duplicates.union(corpus(spark, *((n, random_text(n, 9)) for n in range(50))))
    # Each text has only n-grams of its own language, and so scores exactly 1.
    monkeypatch.setattr(pipeline, "MIN_LANGUAGE_SCORE", 1.0)
    language_counts = (
        pipeline.keep_known_languages(spark, docs, folder).groupBy("lang").count()
    )
    assert_rows_equal(language_counts, [("de", 300_000), ("en", 50)])


def test_removes_repeated_lines_and_drops_blank_documents(spark, folder):
    expected = [
        *((n, random_text(n, 9)) for n in range(6)),
        (None, random_text(9, 200_000)),
        *[(7, "twice")] * 2,
    ]
    rows = [(n, f"Subscribe\n{text}") for n, text in expected] + [
        (20, "SUBSCRIBE\n "),
        (21, None),
    ]
    assert_rows_equal(
        kept(spark, pipeline.strip_repeated_lines, folder, corpus(spark, *rows)),
        expected,
    )


def test_keeps_one_document_per_duplicate_cluster(spark, folder):
    text = random_text(1, 100)
    long_text = random_text(2, 200_000)
    expected = [
        (3, text),
        (4, long_text),
        (5, None),
        (6, None),
        (None, "unnamed"),
        (5, "same id"),
    ]
    duplicates = [
        (7, text),
        (None, text),
        (8, f"{text} and more"),
        (9, long_text.upper()),
        *expected[:3],
    ]
    docs = corpus(spark, *duplicates, *expected)
    assert_rows_equal(
        kept(spark, pipeline.keep_one_of_each_copy, folder, docs), expected
    )


def test_drops_contaminated_documents(spark, folder):
    nine_words = " ".join(BENCHMARK_TEXT.split()[:9])
    clean = [(1, nine_words), (1, nine_words), (2, None), (3, ""), (None, "unnamed")]
    contaminated = [
        (1, BENCHMARK_TEXT.upper()),
        (None, f"{random_text(1, 200_000)} {BENCHMARK_TEXT}"),
    ]
    assert_rows_equal(
        kept(
            spark,
            pipeline.drop_contaminated,
            folder,
            corpus(spark, *clean, *contaminated),
        ),
        clean,
    )


def test_tokenizes_every_row(spark, folder):
    rows = [(1, None), (None, "the"), (2, "▁"), (3, ""), (3, ""), (4, "the " * 200_000)]
    tokens = pipeline.tokenize(
        spark,
        with_conflicting_columns(corpus(spark, *rows), *CONFLICTING_COLUMNS),
        folder,
    )
    token_counts = [(1, 2), (None, 3), (2, 3), (3, 2), (3, 2), (4, 200_003)]
    expected = [(*row, row[1], row[0] != 2, "clutter") for row in token_counts]
    columns = "doc_id", "n_tokens", size("token_ids"), "round_trip", "decoded"
    assert_rows_equal(tokens.select(*columns), expected)


@pytest.mark.parametrize("stage", dict(pipeline.STAGES))
def test_empty_table(spark, folder, stage):
    assert_rows_equal(dict(pipeline.STAGES)[stage](spark, corpus(spark), folder), [])


def test_each_stage_consumes_previous_stage_output(spark, folder):
    # Documents 0 and 1 only become duplicates after the line shared by ten documents is removed.
    boilerplate = random_text(50, 60)
    text = random_text(1, 80)
    rows = [
        (0, text),
        (1, f"{boilerplate}\n{text}"),
        (2, f"{random_text(2, 50)} {BENCHMARK_TEXT}"),
        (3, "?!"),
    ]
    rows += [(n, f"{random_text(n, 80)}\n{boilerplate}") for n in range(4, 13)]
    corpus(spark, *rows).write.parquet(f"{folder}/documents.parquet")
    result = collect_rows(pipeline.run(spark, folder).select("doc_id", "round_trip"))
    assert sorted(result) == [(n, True) for n in (0, *range(4, 13))]
