"""Group rare spelling variants under a frequent word at edit distance 1.

Candidate pairs come from the asymmetric signatures of Qin et al., "Efficient Exact Edit Similarity
Query Processing with the Asymmetric Signature Scheme" (2011). One word of a pair contributes two
disjoint *chunks* (its halves), and the other its positional *grams* of the same lengths. An edit
affects only one half, so the other half matches a gram shifted by at most one position. The shorter
word supplies the chunks, so only grams at shifts 0 and 1 need to be emitted.

Buckets can be skewed when many words share a half, such as the suffix "ation". An oversized bucket
is split instead of joined: the edit must be in the other half, which is recursively divided into
chunks and grams. This keeps every joined and verified bucket small, however similar the words are,
without missing any pairs.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    substr,
    when,
)

from tillmark.llm.batches import column, map_texts
from tillmark.llm.groups import join_by_size, stored
from tillmark.operators.skew import with_group_aggregates

# Matches runs of ASCII letters and Latin-1 characters from U+00C0 to U+00FF.
LATIN_RUN = r"[A-Za-zÀ-ÿ]+"

# Words in a bucket differ only in ``rest``, the substring removed from ``shared`` at ``start``.
# ``rest`` has ``size`` code points on the chunk side and ``size + shift`` on the gram side.
_BUCKET_KEYS = ["shared", "start", "size"]
# Verification time is quadratic in this length.
_MAX_VERIFIED_SIZE = 256


def word_occurrences(
    docs: DataFrame,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    pattern: str = LATIN_RUN,
) -> DataFrame:
    """Return one row per ``pattern`` match, with the ``keep`` columns and the lowercased ``word``.

    Only A-Z are lowercased. Null or empty texts produce no rows, and long texts are not truncated.
    Duplicate rows are processed separately. Other columns are ignored, and a ``keep`` column named
    ``word`` is replaced.
    """
    keep_columns = [name for name in keep if name.lower() != "word"]

    def lowercase_batch(texts: pa.BinaryArray) -> list:
        return [[value.lower() for value in texts.to_pylist()]]

    texts = map_texts(docs, text, keep_columns, "word binary", lowercase_batch)
    words = regexp_extract_all(col("word").cast("string"), lit(pattern), 0)
    return texts.select(*map(column, keep_columns), explode(words).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    word: str = "word",
    min_length: int = 6,
    min_count: int = 5,
    min_ratio: float = 5,
    bucket_words: int = 48,
) -> DataFrame:
    """Map each word to a much more frequent word at edit distance 1.

    ``occurrences`` has one row per word occurrence, as returned by :func:`word_occurrences`. Only
    words with at least ``min_length`` code points and ``min_count`` occurrences are considered. Two
    words are neighbours if they differ by one inserted, deleted or replaced code point.
    ``bucket_words`` limits the bucket size for pairwise comparison and does not affect the result.

    Returns one row per word: ``word``; ``form``, its most frequent neighbour if that occurs at
    least ``min_ratio`` times as often, otherwise null; ``root``, the end of the ``form`` chain;
    ``n``, its occurrence count; ``n_near``, its neighbour count; and ``form_n``, the occurrence
    count of ``form``. Ties between neighbours are broken by code point order. Nulls are ignored,
    long words are compared in full, and duplicate rows are all counted. Empty input produces no
    rows, and other columns are ignored.
    """
    if min_length < 2 or min_ratio <= 1:
        raise ValueError("min_length must be at least 2, and min_ratio above 1")
    tokens = occurrences.select(column(word).cast("string").alias("word"))
    counts = (
        tokens.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = stored(counts.filter(col("n") >= min_count))

    def build_edge(src_prefix: str, dst_prefix: str) -> Column:
        neighbour = struct(
            (-col(f"{dst_prefix}n")).alias("rank"),
            col(f"{dst_prefix}word").alias("word"),
        )
        src_columns = (col(src_prefix + name).alias(name) for name in ("word", "n"))
        return struct(*src_columns, neighbour.alias("near"))

    pairs = find_one_edit_pairs(words, bucket_words)
    edges = pairs.select(
        inline(array(build_edge("", "other_"), build_edge("other_", "")))
    )
    grouped = edges.unionByName(words, allowMissingColumns=True).groupBy("word", "n")
    best_neighbours = grouped.agg(
        count("near").alias("n_near"), F.min("near").alias("best")
    )
    meets_ratio = -col("best.rank") >= col("n") * min_ratio
    word_forms = stored(
        best_neighbours.select(
            "word",
            when(meets_ratio, col("best.word")).alias("form"),
            "n",
            "n_near",
            when(meets_ratio, -col("best.rank")).alias("form_n"),
        )
    )
    with_roots = word_forms.join(
        _resolve_roots(word_forms).hint("merge"), "word", "left"
    )
    root = coalesce("root", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def find_one_edit_pairs(words: DataFrame, bucket_words: int = 48) -> DataFrame:
    """Return each ``word``, ``other_word`` pair at edit distance 1 once, with both counts.

    ``words`` must be distinct and at least two code points long.
    """
    shift = explode(lit([0, 1])).alias("shift")
    pending = words.select(col("word").alias("rest"), "n", shift).withColumns(
        {"shared": lit(""), "start": lit(0), "size": length("rest") - col("shift")}
    )
    count_aggs = {"chunks": count_if(col("shift") == 0), "grams": count("*")}
    is_large = (col("grams") > bucket_words) | (col("size") > _MAX_VERIFIED_SIZE)
    is_large &= col("size") > 1
    pairs = None
    while pairs is None or not pending.isEmpty():
        with_counts = with_group_aggregates(
            _split_buckets(pending), _BUCKET_KEYS, count_aggs
        )
        candidates = with_counts.filter((col("chunks") > 0) & (col("grams") > 1))
        buckets = stored(candidates.withColumn("is_large", is_large).drop(*count_aggs))
        new_pairs = stored(_verified(buckets.filter(~col("is_large")).drop("is_large")))
        pairs = new_pairs if pairs is None else pairs.union(new_pairs)
        pending = buckets.filter("is_large")
    return pairs


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Assign each entry to two sub-buckets, one keyed on each half of ``rest``."""
    rest = col("rest")
    start = col("start")
    size = col("size")
    half = shiftright(size, 1)
    shifted_half = half + col("shift")

    def build_entry(
        gram: Column, remainder: Column, new_start: Column, new_size: Column
    ) -> Column:
        return struct(
            _insert_into_shared(gram).alias("shared"),
            new_start.alias("start"),
            new_size.alias("size"),
            remainder.alias("rest"),
        )

    prefix_entry = build_entry(
        left(rest, half), substr(rest, half + 1), start + half, size - half
    )
    suffix_entry = build_entry(
        substr(rest, shifted_half + 1), left(rest, shifted_half), start, half
    )
    return entries.select("n", "shift", inline(array(prefix_entry, suffix_entry)))


def _verified(buckets: DataFrame) -> DataFrame:
    """Join chunks to grams and keep the pairs at edit distance 1.

    A pair may share several buckets. To avoid duplicates, it is emitted only from the bucket whose
    ``rest`` contains the first difference.
    """
    grams = buckets.withColumnsRenamed({"rest": "other_rest", "n": "other_n"})
    candidates = (
        buckets.filter(col("shift") == 0)
        .drop("shift")
        .join(grams.hint("merge"), _BUCKET_KEYS)
    )
    rest = col("rest")
    other_rest = col("other_rest")
    is_suffix = col("start") == length("shared")
    should_emit = when(col("shift") == 0, rest < other_rest).otherwise(
        ~other_rest.startswith(rest) | is_suffix
    )
    return candidates.filter(
        should_emit & (levenshtein(rest, other_rest, 1) == 1)
    ).select(
        _insert_into_shared(rest).alias("word"),
        "n",
        _insert_into_shared(other_rest).alias("other_word"),
        "other_n",
    )


def _insert_into_shared(part: Column) -> Column:
    """Insert ``part`` into ``shared`` at offset ``start``."""
    return concat(left("shared", "start"), part, substr("shared", col("start") + 1))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a ``form``, doubling the hops followed on each pass."""
    roots = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_hops = roots.toDF("root", "onward")
        row_bytes = octet_length(concat("root", "onward")) + 32
        joined = stored(
            join_by_size(roots, next_hops, "root", "left", row_bytes=row_bytes)
        )
        roots = joined.select("word", coalesce("onward", "root").alias("root"))
        if joined.filter(isnotnull("onward")).isEmpty():
            return roots
