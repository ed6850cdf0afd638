"""Streaming CSV ingestion. Invalid records are quarantined without affecting valid ones."""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillmark.plans.loads import split_valid_and_invalid
from tillmark.schemas import CsvSource
from tillmark.session import run_concurrently
from tillmark.sources.landing import read_lines
from tillmark.sources.warehouse import Warehouse
from tillmark.streaming.runtime import (
    append_once,
    get_batch_idempotency_key,
    start_streaming_query,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def get_quarantine_table_name(delivery: CsvSource) -> str:
    """Return the name of the table that stores invalid records from a source's stream."""
    return f"raw.{delivery.feed}_quarantine"


def read_with_provenance(warehouse: Warehouse, delivery: CsvSource) -> DataFrame:
    """Read a raw table with ``file_name`` and ``line_no``, which are null for bulk-loaded rows."""
    stored_df = warehouse.table(delivery.table).read_stored()
    null_columns = lit(None).cast("string"), lit(None).cast("long")
    provenance = (
        ("_file_name", "_line_no")
        if "_file_name" in stored_df.columns
        else null_columns
    )
    return stored_df.select(*provenance, *delivery.schema.names).toDF(
        "file_name", "line_no", *delivery.schema.names
    )


def ingest_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    delivery: CsvSource,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid records from a stream of numbered lines to the source's raw table."""
    append_batch = partial(_append_records, warehouse, delivery)
    return start_streaming_query(
        warehouse, f"{delivery.feed}_lines", lines, append_batch, interval
    )


def ingest_files(
    warehouse: Warehouse,
    landing_path: str,
    delivery: CsvSource,
    interval: str | None = None,
    files_per_batch: int = 1_000,
) -> StreamingQuery:
    """Ingest CSV files arriving under ``landing_path``, in the same way as :func:`ingest_lines`.

    A streaming read cannot number lines, so the stream carries only the paths of new files. Each
    micro-batch then reads those files in splits with the batch reader.
    """
    reader = warehouse.spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_reader = reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )

    def append_batch(files: DataFrame, batch_id: int) -> None:
        # The reader treats paths as glob patterns, so escape any metacharacters.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in files.collect()
        ]
        if paths:
            lines = read_lines(warehouse.spark, paths, missing_ok=True)
            _append_records(warehouse, delivery, lines, batch_id)

    stream = file_reader.load(landing_path).select("path")
    return start_streaming_query(
        warehouse, f"{delivery.feed}_files", stream, append_batch, interval
    )


def _append_records(
    warehouse: Warehouse, delivery: CsvSource, lines: DataFrame, batch_id: int
) -> None:
    valid_df, invalid_df = split_valid_and_invalid(lines, delivery)
    # Store provenance in internal columns to stay compatible with bulk-loaded tables that lack it.
    valid_df = valid_df.withColumnsRenamed(
        {"file_name": "_file_name", "line_no": "_line_no"}
    )
    idempotency_key = get_batch_idempotency_key(lines, batch_id)
    run_concurrently(
        warehouse.spark,
        partial(
            append_once, warehouse.table(delivery.table), valid_df, idempotency_key
        ),
        partial(
            append_once,
            warehouse.table(get_quarantine_table_name(delivery)),
            invalid_df,
            idempotency_key,
        ),
    )
