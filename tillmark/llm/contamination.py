"""Benchmark contamination detection in training documents using a positional inverted index.

The index is partitioned by document: each segment covers a few megabytes of text and stores its
posting lists sorted by term. No posting list grows with the corpus, even for a common term such as
"the", and a persisted index can be reused for any number of benchmarks.

A search scans the postings once, regardless of benchmark size. Term range predicates are pushed
down to the scan, so searching for a few phrases skips most pages. A large benchmark has terms on
nearly every page; an index built specifically for it avoids storing unrelated posting lists.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
)

from tillmark.llm import groups
from tillmark.llm.arrays import lengths_to_offsets, is_run_start
from tillmark.llm.batches import (
    column,
    map_batches,
    pack_runs,
    text_bytes,
    iter_text_slices,
    unpack_runs,
)
from tillmark.llm.groups import grouped, join_by_size, stored
from tillmark.llm.phrases import PostingLists, merge_overlapping_spans, sliding_windows
from tillmark.llm.words import PUNCTUATION_SPLIT_TABLE, split_words
from tillmark.scratch import new_scratch_path
from tillmark.session import get_shuffle_partitions

_DOCUMENT_KEYS = ["segment", "ordinal"]
_SPANS_SCHEMA = "segment long, ordinal int, item string, start long, stop long"
_SEGMENT_BYTES = 4 << 20
# Sentinel term that stores a segment's document offsets. Words have no spaces, so it can't collide.
_BOUNDARY_TERM = b" "
# Approximate number of segments that a task matches against one block of items.
_SEGMENTS_PER_LANE = 8
_MAX_TERM_RANGES = 64
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "1000",
}


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index of word positions in a corpus.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    entries: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        id_column: str = "doc_id",
        text: str = "text",
        only_for: DataFrame | None = None,
    ) -> "PositionalIndex":
        """Index ``docs`` into the new directory ``path``, by default in shared scratch storage.

        If ``only_for`` is given, terms absent from its ``text`` column may be omitted, so the
        index must not be used to search for other items.
        """
        spark = docs.sparkSession
        path = path or new_scratch_path(spark, "postings")
        terms = None
        if only_for is not None:
            terms = _listed(
                _extract_block_terms(only_for.select(lit(0), text_bytes("text")))
            )
        input_df = docs.select(column(id_column).alias("id"), text_bytes(text))
        id_ddl = f"id {input_df.schema['id'].dataType.simpleString()}"
        ddl = f"segment long, term binary, positions binary, ordinal int, {id_ddl}, n_words long"
        indexer = partial(_index_segments, wanted=spark.sparkContext.broadcast(terms))
        map_batches(input_df, ddl, indexer).write.options(**_PARQUET_OPTIONS).parquet(
            path
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The ``id`` and ``n_words`` of each indexed row, keyed by ``segment`` and ``ordinal``."""
        return self.entries.filter(col("ordinal").isNotNull()).select(
            *_DOCUMENT_KEYS, "id", "n_words"
        )

    def search(
        self,
        items: DataFrame,
        *,
        item_id: str = "item_id",
        text: str = "text",
        window: int = 10,
        slop: int = 0,
        block_bytes: int = 4 << 20,
    ) -> DataFrame:
        """Return matching spans as ``segment``, ``ordinal``, ``item``, ``start`` and ``stop``.

        A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
        matches where a document contains its words in order with at most ``slop`` intervening words
        in total, so 0 requires an exact phrase. Overlapping matches of an item are merged into one
        span of word positions, ``[start, stop)``. ``item`` is the id as a string, empty for null.
        Items are partitioned into blocks of about ``block_bytes``. Each posting list is joined to
        the blocks that contain its term, and all blocks are matched in parallel.
        """
        if window < 1 or slop < 0:
            raise ValueError("window must be positive and slop must not be negative")
        item_key = coalesce(column(item_id).cast("string"), lit(""))
        items = stored(
            items.select(
                item_key.alias("item"), text_bytes(text).alias("text")
            ).distinct()
        )
        total_bytes = items.agg(F.sum(length("item") + length("text"))).first()[0] or 0
        n_blocks = max(1, math.ceil(total_bytes / block_bytes))
        items = items.withColumn("block", pmod(F.hash("item", "text"), lit(n_blocks)))
        terms = _extract_block_terms(items.select("block", "text"))

        term_filter = _build_term_range_filter(_listed(terms))
        postings = self.entries.filter(term_filter).select(
            "segment", "term", "positions"
        )
        # A term has at most one posting list per segment, so hot key detection is unnecessary.
        join_options = {"row_bytes": length("term") + 16, "counted": terms.limit(0)}
        matched_postings = join_by_size(
            postings, terms, "term", "inner", **join_options
        )
        n_segments = self.documents.filter(col("ordinal") == 0).count()
        n_lanes = min(n_segments, get_shuffle_partitions(items.sparkSession))
        n_lanes = max(1, n_lanes, n_segments // _SEGMENTS_PER_LANE)
        bucketed_postings = matched_postings.withColumn(
            "lane", pmod(F.hash("segment"), lit(n_lanes))
        )
        replicated_items = items.withColumn(
            "lane", explode(sequence(lit(0), lit(n_lanes - 1)))
        )
        group_by_block_lane = partial(
            grouped, keys=["block", "lane"], n_groups=n_blocks * n_lanes
        )
        cogrouped = group_by_block_lane(bucketed_postings).cogroup(
            group_by_block_lane(replicated_items)
        )
        return cogrouped.applyInArrow(
            lambda lane, block: _find_matching_spans(lane, block, window, slop),
            _SPANS_SCHEMA,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    index: PositionalIndex | None = None,
    **search_options,
) -> DataFrame:
    """Find the word spans in each document that match a benchmark window.

    ``index`` is an optional persisted index of ``docs``. If omitted, a benchmark-specific one is
    built. ``search_options`` are passed to :meth:`PositionalIndex.search`, which defaults to exact
    matches of ten-word windows.

    Returns one row per input row: ``id_column``, ``n_words``, ``n_hit``, ``items`` (distinct,
    sorted ids as strings), ``spans`` (start, stop and item) and ``contaminated``. A null or empty
    text has no words, and such an item has no windows. Texts are never truncated. Duplicate rows
    and rows with a null id are reported individually. Items that share an id count as one, and a
    word covered by several spans counts once. Empty ``docs`` produce no rows, and an empty
    benchmark produces no hits. Other columns are ignored.
    """
    index = index or PositionalIndex.build(
        docs, id_column=id_column, text=text, only_for=benchmark
    )
    spans = sort_array(collect_set(struct("start", "stop", "item"))).alias("spans")
    matches = (
        index.search(benchmark, **search_options).groupBy(*_DOCUMENT_KEYS).agg(spans)
    )
    docs_with_spans = index.documents.join(matches, _DOCUMENT_KEYS, "left")
    docs_with_spans = docs_with_spans.withColumn("spans", coalesce("spans", array()))
    return docs_with_spans.select(
        col("id").alias(id_column),
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        sort_array(array_distinct("spans.item")).alias("items"),
        "spans",
        (size("spans") > 0).alias("contaminated"),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the sorted ``spans``."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reach"], span["stop"])
        n_added = max_stop - greatest(acc["reach"], span["start"])
        return struct((acc["total"] + n_added).alias("total"), max_stop.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("total"), zero.alias("reach")), add_span)[
        "total"
    ]


def _extract_block_terms(blocks: DataFrame) -> DataFrame:
    """Tokenize ``(block, text)`` rows into distinct ``(block, term)`` rows, plus boundary terms."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for (block_ids,), texts in iter_text_slices(batches):
            vocabulary, codes, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
            yield [
                np.repeat(block_ids.to_numpy(), np.diff(offsets)),
                vocabulary.take(codes),
            ]
            yield [block_ids, pa.repeat(_BOUNDARY_TERM, len(block_ids))]

    return stored(map_batches(blocks, "block int, term binary", tokenize).distinct())


def _listed(terms: DataFrame) -> pa.BinaryArray | None:
    """Collect the sorted terms, or return None if too large to broadcast. Used only for pruning."""
    if (terms.agg(F.sum(length("term") + 16)).first()[0] or 0) > groups.BROADCAST_BYTES:
        return None
    return terms.toArrow()["term"].unique().cast(pa.binary()).sort()


def _build_term_range_filter(terms: pa.BinaryArray | None) -> Column:
    """Build a predicate that accepts all ``terms`` and can be pushed down to skip Parquet pages."""

    def build_predicate(ranges: Sequence[tuple[bytes, bytes]]) -> Column:
        in_range = col("term").between(lit(ranges[0][0]), lit(ranges[-1][1]))
        mid = len(ranges) // 2
        return (
            in_range & (build_predicate(ranges[:mid]) | build_predicate(ranges[mid:]))
            if mid
            else in_range
        )

    if not terms:
        return col("term").isNotNull()
    parts = np.array_split(np.arange(len(terms)), min(len(terms), _MAX_TERM_RANGES))
    return build_predicate(
        [(terms[part[0]].as_py(), terms[part[-1]].as_py()) for part in parts]
    )


def _find_matching_spans(
    postings: pa.Table, items: pa.Table, window: int, slop: int
) -> pa.Table:
    """Find the spans that match a block of items in one lane (a hash bucket of segments)."""
    vocabulary, words, offsets = split_words(
        items["text"].combine_chunks().cast(pa.binary()), PUNCTUATION_SPLIT_TABLE
    )
    windows = list(sliding_windows(words, offsets, window))
    # The boundary term has a null code, so it sorts last within each segment.
    postings = postings.append_column(
        "code", pc.index_in(postings["term"].cast(pa.binary()), vocabulary)
    )
    postings = postings.sort_by([("segment", "ascending"), ("code", "ascending")])
    segments = postings["segment"].to_numpy()
    matches = [np.empty((0, 5), np.int64)]
    for row_start, row_stop in pairwise(
        [*np.flatnonzero(is_run_start(segments)), len(postings)]
    ):
        positions, term_offsets = unpack_runs(
            postings["positions"][row_start:row_stop], "<u4"
        )
        terms = postings["code"][row_start : row_stop - 1].to_numpy()
        doc_offsets = positions[term_offsets[-2] :]
        posting_lists = PostingLists(
            terms,
            positions[: term_offsets[-2]],
            term_offsets[:-1],
            len(vocabulary),
            doc_offsets,
        )
        spans = [np.empty((0, 3), np.int64)]
        for item_indices, phrases in windows:
            for phrase, start, stop in posting_lists.occurrences(phrases, slop):
                spans.append(
                    merge_overlapping_spans(
                        np.column_stack([item_indices[phrase], start, stop])
                    )
                )
        item, start, stop = merge_overlapping_spans(np.concatenate(spans)).T
        ordinal = np.searchsorted(doc_offsets, start, side="right") - 1
        doc_spans = start - doc_offsets[ordinal], stop - doc_offsets[ordinal]
        matches.append(
            np.column_stack(
                [np.full(len(item), segments[row_start]), ordinal, item, *doc_spans]
            )
        )
    segment, ordinal, item, start, stop = np.concatenate(matches).T
    columns = [segment, ordinal.astype(np.int32), items["item"].take(item), start, stop]
    return pa.table(columns, names=[*_DOCUMENT_KEYS, "item", "start", "stop"])


def _index_segments(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[list]:
    """Yield a row per document and per term of each segment, so both are written in one pass."""
    for slice_index, ((ids,), texts) in enumerate(
        iter_text_slices(batches, _SEGMENT_BYTES)
    ):
        segment = TaskContext.get().partitionId() << 32 | slice_index
        vocabulary, codes, offsets = split_words(texts, PUNCTUATION_SPLIT_TABLE)
        postings = codes.astype(np.int64) << 32 | np.arange(len(codes))
        postings.sort()
        term_offsets = lengths_to_offsets(np.bincount(codes, minlength=len(vocabulary)))
        positions = pack_runs(postings.astype("<u4"), term_offsets)
        posting_lists = pa.record_batch({"term": vocabulary, "positions": positions})
        if wanted.value is not None:
            posting_lists = posting_lists.filter(pc.is_in(vocabulary, wanted.value))
        nulls = pa.nulls(len(ids))
        yield [
            np.full(len(ids), segment),
            nulls,
            nulls,
            np.arange(len(ids)),
            ids,
            np.diff(offsets),
        ]
        yield [
            [segment],
            [_BOUNDARY_TERM],
            [offsets.astype("<u4").tobytes()],
            [None],
            [None],
            [None],
        ]
        nulls = pa.nulls(len(posting_lists))
        yield [
            np.full(len(posting_lists), segment),
            *posting_lists.sort_by("term").columns,
            nulls,
            nulls,
            nulls,
        ]
