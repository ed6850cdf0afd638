"""Helpers for applying NumPy code to a text column in size-bounded Arrow batches.

Python workers run outside the JVM heap and are reused across jobs, so batches are kept small and
worker memory is released between tasks.
"""

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Soft limits: a slice ends with the text that crosses either one. Texts are never split.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def column(name: str) -> Column:
    """Return the column ``name``, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def value_offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset in the data buffer, followed by the final end offset."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def concat_bytes(values: pa.BinaryArray) -> bytes:
    """Concatenate all values into a single byte string."""
    offsets = value_offsets(values)
    return values.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()


def pack_runs(numbers: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run ``numbers[offsets[i]:offsets[i + 1]]`` into one binary value."""
    byte_offsets = pa.py_buffer((offsets * numbers.itemsize).astype(np.int32))
    data = pa.py_buffer(np.ascontiguousarray(numbers))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def unpack_runs(values: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into ``(numbers, offsets)``. The inverse of :func:`pack_runs`."""
    combined = values.combine_chunks().cast(pa.binary())
    numbers = np.frombuffer(concat_bytes(combined), dtype)
    offsets = value_offsets(combined)
    return numbers, (offsets - offsets[0]).astype(np.int64) // numbers.itemsize


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[list[pa.Array], pa.Array]]:
    """Yield ``(other columns, texts)`` slices. The last column must be :func:`text_bytes`."""
    for batch in filter(len, batches):
        *other_cols, texts = batch.columns
        texts = texts.cast(pa.binary())
        slice_ids = (
            value_offsets(texts)[:-1] // slice_bytes
            + np.arange(len(texts)) // SLICE_ROWS
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        ):
            yield [col[start:stop] for col in other_cols], texts[start:stop]


def map_batches(
    df: DataFrame,
    ddl: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields plain lists of columns."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return _map_with_batch_limit(df, map_partition, schema)


def map_texts(
    df: DataFrame,
    text_column: str,
    keep_columns: Sequence[str],
    ddl: str,
    func: Callable[[pa.BinaryArray], Sequence],
) -> DataFrame:
    """Return ``keep_columns`` plus the ``ddl`` columns that ``func`` computes from each text.

    Null texts are passed as empty. A new column replaces a kept column of the same name. Each task
    gets its own copy of ``func``, so it can safely hold a cache.
    """
    return map_text_blocks(
        df, text_column, keep_columns, ddl, lambda block: map(func, block), 0
    )


def map_text_blocks(
    df: DataFrame,
    text_column: str,
    keep_columns: Sequence[str],
    ddl: str,
    func: Callable[[list[pa.BinaryArray]], Iterable[Sequence]],
    block_bytes: int,
) -> DataFrame:
    """Like :func:`map_texts`, but ``func`` receives about ``block_bytes`` of slices per call."""
    added_schema = StructType.fromDDL(ddl)
    added_names = {name.lower() for name in added_schema.names}
    passthrough = [name for name in keep_columns if name.lower() not in added_names]
    input_df = df.select(
        *(column(name).alias(f"_{i}") for i, name in enumerate(passthrough)),
        text_bytes(text_column).alias("_text"),
    )
    schema = StructType([*input_df.schema.fields[:-1], *added_schema.fields])
    types = to_arrow_schema(added_schema).types

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(iter_text_slices(batches), block_bytes):
            for (other_cols, _), columns in zip(
                block, func([texts for _, texts in block])
            ):
                added_cols = [
                    pa.array(values, dtype) for values, dtype in zip(columns, types)
                ]
                yield pa.record_batch([*other_cols, *added_cols], names=schema.names)

    return _map_with_batch_limit(input_df, map_partition, schema).toDF(
        *passthrough, *added_schema.names
    )


def _blocks(
    slices: Iterable[tuple[list[pa.Array], pa.Array]], block_bytes: int
) -> Iterator[list]:
    block, size = [], 0
    for other_cols, texts in slices:
        block.append((other_cols, texts))
        size += max(SLICE_BYTES, sum(values.nbytes for values in [*other_cols, texts]))
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _map_with_batch_limit(
    df: DataFrame, func: Callable, schema: StructType
) -> DataFrame:
    """Call ``mapInArrow``, lowering the session's Arrow batch size limit unless the user set it."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def release_and_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from func(batches)

    return df.mapInArrow(release_and_run, schema)


def _release_memory() -> None:
    """Release unused memory from the worker's previous task to the operating system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
