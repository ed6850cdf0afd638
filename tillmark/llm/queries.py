"""Predefined queries over a folder of tables such as ``documents``, ``pages`` and ``embeddings``.

Each is a function ``(spark, folder) -> DataFrame`` that applies one operator to a whole table.
When the operator returns texts or ids, the query reports their digests for easier auditing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from tillmark.llm.batches import text_bytes
from tillmark.llm.contamination import find_contamination
from tillmark.llm.embeddings import find_near_duplicate_vectors
from tillmark.llm.jaccard import cluster_similar_documents
from tillmark.llm.language import identify_language, train_language_filters
from tillmark.llm.lines import drop_repeated_lines
from tillmark.llm.main_text import extract_main_text
from tillmark.llm.packing import pack_documents
from tillmark.llm.pieces import encode_documents
from tillmark.llm.quality import score_quality, train_quality_model
from tillmark.llm.shards import assign_shards
from tillmark.sources.extracts import get_extract_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(get_extract_path(folder, name))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_documents(read_table(spark, folder, "documents"), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each vector's same-label matches (cosine threshold 0.93) and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and report the matching items."""
    docs, items = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = train_quality_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out, "score", predicted)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines shared by ten or more documents; report line counts and a cleaned-text digest."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents"), min_documents=10
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predicted = identify_language(docs, train_language_filters(docs.filter(~held_out)))
    return predicted.select("doc_id", held_out, "lang_pred", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over four-word shingles."""
    return cluster_similar_documents(
        read_table(spark, folder, "documents"), width=4, threshold=0.85
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 shuffled shards, balanced by row count."""
    text = text_bytes("text")
    return assign_shards(read_table(spark, folder, "documents"), 16).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"), capacity=4096, end_id=1
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold).alias("held_out")
