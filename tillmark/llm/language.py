"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
each slot stores one bit per language, so the AND of an n-gram's slots is a bitmask of all languages
that contain it. Hits are counted per text and language. Denser filters give more false positives,
so each count is corrected for the false positive rate before the top language is selected.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from tillmark.llm.arrays import mix64, lengths_to_offsets, run_sums
from tillmark.llm.batches import (
    column,
    map_batches,
    map_texts,
    text_bytes,
    iter_text_slices,
)
from tillmark.llm.groups import BROADCAST_BYTES, join_by_size, stored
from tillmark.llm.words import PUNCTUATION_SPLIT_TABLE, split_words

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 4
_NUM_HASHES = 3
_MIN_SLOTS = 64


class LanguageFilters(NamedTuple):
    """Bloom filters and their false positive rates. ``slices[slot]`` has one bit per language."""

    languages: list[str]
    slices: np.ndarray
    false_rates: np.ndarray

    @classmethod
    def of(cls, ngram_hashes: dict[str, np.ndarray], n_slots: int) -> "LanguageFilters":
        """Build the filters from each language's n-gram hashes."""
        filters = {
            name: _build_bloom_filter(hashes, n_slots)
            for name, hashes in ngram_hashes.items()
        }
        return cls.side_by_side(filters, n_slots)

    @classmethod
    def side_by_side(cls, filters: dict[str, bytes], n_slots: int) -> "LanguageFilters":
        """Combine bit-packed per-language filters into the bit-sliced layout."""
        slices = np.zeros((n_slots, -(-len(filters) // 8)), np.uint8, order="F")
        fp_rates = []
        for lang_index, packed in enumerate(filters.values()):
            bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_slots)
            slices[:, lang_index // 8] |= bits << lang_index % 8
            fp_rates.append(bits.mean() ** _NUM_HASHES)
        return cls(list(filters), slices, np.array(fp_rates))

    def masks(self, hashes: np.ndarray, byte_index: int) -> np.ndarray:
        """Return a bitmask per n-gram of possible matches in a group of eight languages."""
        plane = self.slices[:, byte_index]
        return np.bitwise_and.reduce(
            [plane[slots] for slots in _iter_bit_positions(hashes, len(plane))]
        )

    def predict(self, texts: pa.BinaryArray) -> list:
        """Return the predicted language, score and n-gram count for each text."""
        vocabulary, codes, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        hashes, ngram_offsets = _hash_word_ngrams(vocabulary)
        n_grams = run_sums(np.diff(ngram_offsets)[codes], offsets)
        best_indices = np.zeros(len(texts), np.int64)
        best_scores = np.full(len(texts), -np.inf)
        for lang_index, fp_rate in enumerate(self.false_rates):
            if lang_index % 8 == 0:
                masks = self.masks(hashes, lang_index // 8)
            hits = run_sums(
                run_sums(masks >> lang_index % 8 & 1, ngram_offsets)[codes], offsets
            )
            scores = (hits / np.maximum(n_grams, 1) - fp_rate) / max(1 - fp_rate, 1e-9)
            best_indices[scores > best_scores] = lang_index + 1
            best_scores = np.maximum(best_scores, scores)
        labels = np.array([UNDETERMINED, *self.languages], object)
        return [
            labels[best_indices * (n_grams > 0)],
            np.clip(best_scores, 0, 1),
            n_grams,
        ]


def train_language_filters(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    documents_per_language: int = 10_000,
    min_frequency: float = 2e-6,
    min_ratio: float = 0.25,
    n_slots: int = 1 << 21,
    max_bytes: int = BROADCAST_BYTES,
) -> LanguageFilters:
    """Train the filters on rows that have a language label.

    Texts are deduplicated per language, and null or empty texts are dropped. Languages with more
    than ``documents_per_language`` texts are sampled by hash to about that many whole texts, and
    at least one. A filter includes n-grams with a relative frequency of at least ``min_frequency``,
    which bounds their number, unless another language uses them over ``1 / min_ratio`` times as
    often. This excludes noise from quotations and mislabeled rows. Both thresholds are inclusive.

    Any number of languages is supported. The filters share ``max_bytes``, so beyond 128 languages
    each has fewer than ``n_slots`` slots and more false positives, which scoring corrects for. With
    no usable rows, the result contains no languages. Other columns are ignored.
    """
    labeled_df = docs.select(column(language).cast("string"), text_bytes(text)).toDF(
        "lang", "text"
    )
    sample_df = _sample_distinct_texts(
        labeled_df.dropna().filter(length("text") > 0), documents_per_language
    )
    partial_counts_df = map_batches(
        sample_df, "lang string, gram long, n long", _count_ngrams
    )
    counts_df = stored(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals_df = stored(counts_df.groupBy("lang").agg(F.sum("n").alias("total")))
    bytes_per_slot = max(1, -(-totals_df.count() // 8))
    n_slots = min(n_slots, max(_MIN_SLOTS, max_bytes // bytes_per_slot))

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for languages, ngram_lists in (batch.columns for batch in batches):
            hash_arrays = (
                ngrams.values.to_numpy().view(np.uint64) for ngrams in ngram_lists
            )
            yield [
                languages,
                [_build_bloom_filter(hashes, n_slots) for hashes in hash_arrays],
            ]

    frequency = col("n") / col("total")
    typical_ngrams_df = (
        _join_language_stats(counts_df, totals_df, counts_df)
        .filter(frequency >= min_frequency)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
        .filter(frequency >= min_ratio * col("highest"))
        .groupBy("lang")
        .agg(collect_list("gram"))
    )
    filters = map_batches(
        typical_ngrams_df, "lang string, bits binary", build_filters
    ).collect()
    return LanguageFilters.side_by_side(dict(sorted(filters)), n_slots)


def identify_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each document from its text alone.

    Returns one row per input row: ``keep``, ``lang_pred``, ``score`` and ``n_grams``. The score,
    from 0 to 1, is the fraction of the text's n-grams that are typical of that language, corrected
    for false positives. Null texts and texts without letters have no n-grams and get ``und`` with
    score 0, as do all texts if the filters contain no languages. Texts are never truncated. Ties
    are broken by language name. Duplicate rows get identical results, and empty input returns no
    rows. Other columns are ignored, and result columns replace ``keep`` columns of the same name.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(tuple(filters))
    ddl = "lang_pred string, score double, n_grams long"
    return map_texts(
        docs,
        text,
        keep,
        ddl,
        lambda texts: LanguageFilters(*broadcast_filters.value).predict(texts),
    )


def _sample_distinct_texts(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct texts per language. Only sampled texts are shuffled."""
    df = df.withColumn("lot", shiftrightunsigned(xxhash64("text"), 1))
    hashes_df = stored(df.select("lang", "lot").distinct())
    hash_threshold = greatest(
        F.min("lot").cast("double"), lit(size * 2.0**63) / count("*")
    )
    thresholds_df = stored(
        hashes_df.groupBy("lang").agg(hash_threshold.alias("last_lot"))
    )
    sample_df = _join_language_stats(df, thresholds_df, hashes_df).filter(
        col("lot") <= col("last_lot")
    )
    return sample_df.select("lang", "text").distinct()


def _join_language_stats(
    df: DataFrame, stats_df: DataFrame, counted_df: DataFrame
) -> DataFrame:
    row_bytes = octet_length("lang") + 16
    return join_by_size(
        df, stats_df, "lang", "inner", row_bytes=row_bytes, counted=counted_df
    )


def _build_bloom_filter(hashes: np.ndarray, n_slots: int) -> bytes:
    """Build a bit-packed Bloom filter from n-gram hashes."""
    bits = np.zeros(n_slots, bool)
    bits[np.concatenate(list(_iter_bit_positions(hashes, n_slots)))] = True
    return np.packbits(bits).tobytes()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for (languages,), texts in iter_text_slices(batches):
        labels = np.array(languages.to_pylist(), object)
        for language in set(labels):
            vocabulary, codes, _ = split_words(
                texts.filter(labels == language), PUNCTUATION_SPLIT_TABLE
            )
            hashes, offsets = _hash_word_ngrams(vocabulary)
            weights = np.repeat(
                np.bincount(codes, minlength=len(vocabulary)), np.diff(offsets)
            )
            ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
            counts = np.bincount(ngrams.indices.to_numpy(), weights).astype(np.int64)
            yield [pa.repeat(language, len(counts)), ngrams.dictionary, counts]


def _hash_word_ngrams(vocabulary: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes of all words and the offsets for each word.

    Non-letter characters are treated as boundaries, allowed only at the start or end of an n-gram.
    """
    padded = b" ".join([b"", *vocabulary.to_pylist(), b" " * _MAX_NGRAM_ORDER]).decode(
        errors="replace"
    )
    code_points = np.frombuffer(padded.lower().encode("utf-32-le"), "<u4")
    word_starts = np.flatnonzero(code_points == ord(" "))[: len(vocabulary) + 1]
    alphabet = np.flatnonzero(np.bincount(code_points))
    letter_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    letter_lookup[alphabet] = [
        code_point * chr(code_point).isalpha() for code_point in alphabet.tolist()
    ]
    letters = letter_lookup[code_points]
    is_letter, size = letters > 0, word_starts[-1]

    hashes = np.empty((size, _MAX_NGRAM_ORDER), np.uint64)
    is_valid = np.empty((size, _MAX_NGRAM_ORDER), bool)
    running_hash = np.ones(size, np.uint64)
    is_contiguous = np.ones(size, bool)
    for last in range(_MAX_NGRAM_ORDER):
        running_hash = (
            running_hash * np.uint64(0x9E3779B97F4A7C15) + letters[last : last + size]
        )
        if last >= 2:
            is_contiguous &= is_letter[last - 1 : last - 1 + size]
        hashes[:, last] = running_hash
        is_valid[:, last] = is_contiguous & (
            is_letter[:size] | (last > 0) & is_letter[1 : 1 + size]
        )
    return (
        mix64(hashes[is_valid]),
        lengths_to_offsets(is_valid.ravel())[word_starts * _MAX_NGRAM_ORDER],
    )


def _iter_bit_positions(hashes: np.ndarray, n_slots: int) -> Iterator[np.ndarray]:
    """Yield the Bloom filter bit positions of each n-gram, using double hashing."""
    position = hashes.astype(np.uint32)
    step = (hashes >> np.uint64(32)).astype(np.uint32)
    for _ in range(_NUM_HASHES):
        yield position % np.uint32(n_slots)
        position = position + step
