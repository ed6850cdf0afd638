"""Removal of boilerplate lines repeated across documents, like menus, notices and licence headers.

Lines are counted once, by 128-bit hash. Counts of frequent lines are stored in a sharded minimal
perfect hash table with fingerprint and count arrays, at about 12.5 bytes per line. Each shard is a
file in the shared folder, probed directly by the tasks that process the documents. Regardless of
index size, no text is shuffled or joined, and no shard passes through the Spark driver.
"""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from xxhash import xxh3_128_digest

from tillmark.llm.arrays import lengths_to_offsets, is_run_start
from tillmark.llm.batches import (
    map_batches,
    map_text_blocks,
    text_bytes,
    iter_text_slices,
)
from tillmark.llm.groups import stored
from tillmark.llm.perfect_hash import CountTable
from tillmark.llm.shared_arrays import read_arrays, write_arrays
from tillmark.scratch import new_scratch_path
from tillmark.sources.folders import HadoopFolder


@dataclass(frozen=True)
class LineIndex:
    """Document frequencies of the line keys that occur in at least ``min_documents`` documents.

    ``files`` maps each non-empty shard, out of ``n_shards``, to its path. Rarer keys, the vast
    majority, are not stored: their fingerprints match no entry.
    """

    files: Mapping[int, str]
    n_shards: int
    n_bytes: int
    min_documents: int


def build_line_index(
    docs: DataFrame,
    *,
    text: str = "text",
    min_documents: int = 2,
    min_chars: int = 1,
    keys_per_shard: int = 1_000_000,
) -> LineIndex:
    """Build a document frequency index of line keys with at least ``min_chars`` code points."""
    index_dir = HadoopFolder(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "line-index")
    ).path

    def count_line_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for _, texts in iter_text_slices(batches):
            doc_counts = Counter()
            for document in texts.to_pylist():
                doc_counts.update(
                    {
                        key
                        for key in _line_keys(document)
                        if _meets_min_length(key, min_chars)
                    }
                )
            yield [
                *_hash_keys(list(doc_counts)).view(np.int64).T,
                list(doc_counts.values()),
            ]

    def write_shard(key: tuple, lines: pa.Table) -> pa.Table:
        # Each task attempt writes to a unique path; only a successful attempt's path is recorded.
        path = f"{index_dir}/{key[0]}-{uuid.uuid4().hex}.arrow"
        arrays = CountTable.build(
            _extract_hashes(lines), lines["n"].to_numpy()
        ).to_bytes()
        write_arrays(path, arrays)
        size = sum(map(len, arrays))
        return pa.table({"shard": [key[0].as_py()], "file": [path], "size": [size]})

    partial_counts_df = map_batches(
        docs.select(text_bytes(text)), "high long, low long, n long", count_line_keys
    )
    counts_df = partial_counts_df.groupBy("high", "low").agg(F.sum("n").alias("n"))
    frequent_df = stored(counts_df.filter(col("n") >= min_documents))
    n_shards = max(1, math.ceil(frequent_df.count() / keys_per_shard))
    by_shard = frequent_df.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    shards = by_shard.applyInArrow(
        write_shard, "shard long, file string, size long"
    ).collect()
    files = {shard: path for shard, path, _ in shards}
    return LineIndex(files, n_shards, sum(size for *_, size in shards), min_documents)


def drop_repeated_lines(
    docs: DataFrame,
    *,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    min_documents: int = 10,
    index: LineIndex | None = None,
    cache_bytes: int = 256 << 20,
) -> DataFrame:
    """Drop all occurrences of lines whose key appears in at least ``min_documents`` documents.

    Texts are split on ``\\n``. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. By default, ``index`` is built from ``docs`` and excludes blank lines. If the shared
    folder is mounted, tasks memory-map the shards and read only the pages they probe. On HDFS or
    an object store, tasks cache up to ``cache_bytes`` of shards and refetch the rest for each block
    of documents. A block is at most a quarter of that size.

    Returns one row per input row: ``keep``, ``n_lines``, ``n_dropped`` and ``kept_text``, the
    remaining lines joined by ``\\n``. Null or empty text counts as one empty line. Texts are never
    truncated. The threshold is inclusive. Every row counts as a document, including duplicates and
    rows without an id, and a line repeated within a document counts once. Empty input returns no
    rows. Other columns are ignored, and result columns replace ``keep`` columns of the same name.
    """
    if min_documents < max(2, index.min_documents if index else 0):
        raise ValueError(
            "min_documents must be at least 2, and at least that of the index"
        )
    index = index or build_line_index(docs, text=text, min_documents=min_documents)
    shard_cache = _ShardCache(index, cache_bytes)

    def filter_lines(block: list[pa.BinaryArray]) -> Iterator[list]:
        return _rewrite_block(
            block, lambda hashes: shard_cache.look_up(hashes) >= min_documents
        )

    ddl = "n_lines long, n_dropped long, kept_text binary"
    result_df = map_text_blocks(
        docs, text, keep, ddl, filter_lines, min(index.n_bytes, cache_bytes) // 4
    )
    return result_df.withColumn("kept_text", col("kept_text").cast("string"))


class _ShardCache:
    """Size-limited, per-task shard cache. It never evicts, since every block needs all shards."""

    def __init__(self, index: LineIndex, cache_bytes: int):
        self._index = index
        self._room = cache_bytes
        self._kept = {}

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        shard_ids = hashes[:, 0].view(np.int64) % self._index.n_shards
        order = np.argsort(shard_ids)
        counts = np.zeros(len(hashes), np.int64)
        for indices in np.split(order, np.flatnonzero(is_run_start(shard_ids[order])))[
            1:
        ]:
            if (shard := int(shard_ids[indices[0]])) in self._index.files:
                counts[indices] = self._table(shard).look_up(hashes[indices])
        return counts

    def _table(self, shard: int) -> CountTable:
        if shard in self._kept:
            return self._kept[shard]
        arrays, n_bytes = read_arrays(self._index.files[shard])
        table = CountTable.from_bytes(arrays)
        if n_bytes <= self._room:
            self._kept[shard], self._room = table, self._room - n_bytes
        return table


def _rewrite_block(
    block: list[pa.BinaryArray], is_repeated: Callable[[np.ndarray], np.ndarray]
) -> Iterator[list]:
    """Look up all lines of the block in one batch, then drop the repeated ones slice by slice."""
    hashes = [
        _hash_keys(_line_keys(document))
        for texts in block
        for document in texts.to_pylist()
    ]
    keep_mask = ~is_repeated(np.concatenate(hashes))
    offsets = lengths_to_offsets(list(map(len, hashes)))
    masks = (keep_mask[start:stop].tolist() for start, stop in pairwise(offsets))
    for texts in block:
        documents, slice_masks = zip(*zip(texts.to_pylist(), masks))
        filtered_texts = [
            b"\n".join(compress(text.split(b"\n"), mask))
            for text, mask in zip(documents, slice_masks)
        ]
        yield [
            [len(mask) for mask in slice_masks],
            [mask.count(False) for mask in slice_masks],
            filtered_texts,
        ]


def _line_keys(document: bytes) -> list[bytes]:
    return [line.strip() for line in document.lower().split(b"\n")]


def _meets_min_length(key: bytes, min_chars: int) -> bool:
    return len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars


def _hash_keys(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


def _extract_hashes(lines: pa.Table) -> np.ndarray:
    return np.column_stack([lines["high"].to_numpy(), lines["low"].to_numpy()]).view(
        np.uint64
    )
