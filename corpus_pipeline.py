"""Convert raw documents to token ids in five stages, each consuming the previous stage's output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder contains ``documents.parquet`` and ``benchmark.parquet``. Every stage except the
last preserves its input schema, including any extra columns. All stages accept nulls in any
column, texts of any length and empty input.
"""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct, xxhash64

from tillmark.llm.batches import column
from tillmark.llm.contamination import find_contamination
from tillmark.llm.groups import join_by_size, stored
from tillmark.llm.jaccard import cluster_similar_documents
from tillmark.llm.language import identify_language, train_language_filters
from tillmark.llm.lines import drop_repeated_lines
from tillmark.llm.pieces import encode_documents
from tillmark.llm.queries import read_table
from tillmark.session import build_session

# Minimum fraction of typical n-grams for a text to match a corpus language. An unknown language in
# the same script still shares its letters and many bigrams, and scores about 0.5.
MIN_LANGUAGE_SCORE = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in any of the languages that appear in the ``lang`` column.

    Null, empty and letterless texts are dropped. A document's own ``lang`` does not determine the
    outcome and is left unchanged. The score threshold is inclusive. Duplicate rows count once in
    training and are kept or dropped together. If no row has a language label, every text that
    contains a letter is kept.
    """
    filters = train_language_filters(docs)
    scored = identify_language(
        _rename_columns_by_position(docs),
        filters,
        text=_text(docs),
        keep=_positional_column_names(docs),
    )
    is_known = col("score") >= (MIN_LANGUAGE_SCORE if filters.languages else 0)
    return _restore_column_names(scored.filter((col("n_grams") > 0) & is_known), docs)


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update ``n_chars``.

    Documents left with no text, or only whitespace, are dropped. Duplicate rows count as
    separate documents.
    """
    passthrough_cols = [
        name for name in _positional_column_names(docs) if name != _text(docs)
    ]
    cleaned = drop_repeated_lines(
        _rename_columns_by_position(docs),
        text=_text(docs),
        keep=passthrough_cols,
        min_documents=10,
    )
    non_blank = cleaned.filter(col("kept_text").rlike(r"\S"))
    result = _restore_column_names(
        non_blank.withColumnRenamed("kept_text", _text(docs)), docs
    )
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    reduced to one. Texts without words are not near duplicates of each other. Null ids sort last,
    and ties on id are broken by a hash of the text.
    """
    keyed = docs.select(_identity().alias("identity"), "text")
    clusters = cluster_similar_documents(
        keyed, id_column="identity", width=5, threshold=0.8
    )
    key_counts = clusters.groupBy(
        xxhash64("identity").alias("_row"),
        (col("identity") == col("component_id")).alias("stays"),
    ).count()
    duplicate_keys = stored(key_counts.filter(~col("stays") | (col("count") > 1)))
    rows = _rename_columns_by_position(docs, xxhash64(_identity()).alias("_row"))
    unique = join_by_size(rows, duplicate_keys.select("_row"), "_row", "anti")
    keys_to_deduplicate = duplicate_keys.filter("stays").select("_row")
    if keys_to_deduplicate.isEmpty():
        return _restore_column_names(unique, docs)
    deduplicated = join_by_size(
        rows, keys_to_deduplicate, "_row", "semi"
    ).dropDuplicates(["_row"])
    return _restore_column_names(unique.unionByName(deduplicated), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Matching uses only the text, so ids may be null or duplicated. Null and empty texts are kept.
    """
    join_key = xxhash64("text").alias("_row")
    benchmark = read_table(spark, sf_dir, "benchmark")
    contamination = find_contamination(
        docs.select(join_key, "text"), benchmark, id_column="_row", window=10
    )
    contaminated_keys = stored(
        contamination.filter("contaminated").select("_row").distinct()
    )
    return _restore_column_names(
        join_by_size(
            _rename_columns_by_position(docs, join_key),
            contaminated_keys,
            "_row",
            "anti",
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``, including the BOS and EOS ids.

    ``round_trip`` indicates whether the ids decode to the original text. Null text is encoded as an
    empty string, no rows are dropped, and input columns with these three names are overwritten.
    """
    original_names = [name for name in docs.columns if name != "text"]
    text_hash = xxhash64(coalesce("text", lit(""))).alias("_row")
    positional_names = [
        positional_name
        for positional_name in _positional_column_names(docs)
        if positional_name != _text(docs)
    ]
    encoded = encode_documents(
        _rename_columns_by_position(docs, text_hash),
        text=_text(docs),
        keep=[*positional_names, "_row"],
    )
    token_cols = {
        "n_tokens": col("n_tokens"),
        "token_ids": col("token_ids"),
        "round_trip": xxhash64("decoded") == col("_row"),
    }
    passthrough_cols = {
        name: col(positional_name)
        for positional_name, name in zip(positional_names, original_names)
        if name.lower() not in token_cols
    }
    return encoded.select(
        *(value.alias(name) for name, value in (passthrough_cols | token_cols).items())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_repeated_lines),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _identity() -> Column:
    """Build a sortable key that distinguishes documents even when ids are null or duplicated."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )


def _positional_column_names(docs: DataFrame) -> list[str]:
    return [f"_column_{index}" for index in range(len(docs.columns))]


def _text(docs: DataFrame) -> str:
    return _positional_column_names(docs)[docs.columns.index("text")]


def _rename_columns_by_position(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Rename columns by position to avoid collisions with a stage's internal columns."""
    renamed = (
        column(name).alias(positional_name)
        for name, positional_name in zip(docs.columns, _positional_column_names(docs))
    )
    return docs.select(*renamed, *extra_cols)


def _restore_column_names(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo :func:`_rename_columns_by_position`."""
    return rows.select(*_positional_column_names(docs)).toDF(*docs.columns)


if __name__ == "__main__":
    input_folder, output_folder = sys.argv[1:]
    run(build_session(), input_folder).write.parquet(output_folder)
