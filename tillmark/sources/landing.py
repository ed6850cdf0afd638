"""Read landing files and parse their lines into typed, validated records.

Each record is one line. Small files are read whole, many per task. Large files are read in splits,
so a file of any size is distributed across tasks.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_xor,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from tillmark.functions.csv_fields import unquote_field, split_fields, try_cast_strict
from tillmark.schemas import CsvSource
from tillmark.session import clone_session

REJECT_REASON_COLUMN = "reason"

# Maximum size of a file that is read as a single value, and the open cost used for such files.
_SMALL_FILE_BYTES = 4 << 20
_OPENING_BYTES = 64 << 10
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


class DeliveryMissing(FileNotFoundError):
    """Raised when a landing folder contains no lines, since loading it would empty the tables."""


def read_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read ``file_name`` and ``line`` for each non-empty, non-header line in a single pass."""
    small_files, large_file_lines = _scan_text_files(spark, paths)
    is_header = (col("split_start") == 0) & (col("line_in_split") == 1)
    lines = _scan_whole_files(small_files).unionByName(_scan_splits(large_file_lines))
    return lines.filter(~is_header & (col("line") != "")).select("file_name", "line")


def read_lines(
    spark: SparkSession, paths: str | list[str], missing_ok: bool = False
) -> DataFrame:
    """Read ``file_name``, ``line_no`` and ``line`` for all lines, including headers and empty ones.

    Files that span multiple splits are read twice, to compute each split's line offset.
    """
    small_files, large_file_lines = _scan_text_files(spark, paths, missing_ok)
    split_keys = ["file_name", "split_start"]
    preceding_splits = (
        Window.partitionBy("file_name")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        _scan_splits(
            large_file_lines.filter(
                col("_metadata.file_size") > _get_max_partition_bytes(spark)
            )
        )
        .groupBy(*split_keys)
        .count()
        .select(
            *split_keys, F.sum("count").over(preceding_splits).alias("lines_before")
        )
    )
    # The offsets are safe to broadcast: one row per scan task, which the scheduler already tracks.
    lines = _scan_whole_files(small_files).unionByName(_scan_splits(large_file_lines))
    lines = lines.join(broadcast(offsets), split_keys, "left")
    line_no = coalesce("lines_before", lit(0)) + col("line_in_split")
    return lines.select("file_name", line_no.alias("line_no"), "line")


def hash_file_listing(spark: SparkSession, paths: str) -> int | None:
    """Hash file metadata only, to detect files added, removed or modified under ``paths``."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


def is_record() -> Column:
    """Return a predicate that excludes headers and empty lines from :func:`read_lines` output."""
    return (col("line_no") > 1) & (col("line") != "")


def parse_records(records: DataFrame, source: CsvSource) -> DataFrame:
    """Parse ``line`` into typed columns and add :data:`REJECT_REASON_COLUMN`.

    The reject reason is the first that applies of ``bad_shape`` (invalid quoting or wrong field
    count), ``missing_id`` and ``bad_number``, or null for a valid record. Values are not trimmed,
    and dates remain unvalidated strings.
    """
    columns = source.schema.fields
    # Using a generator prevents downstream filters from re-evaluating the split for each field.
    split_df = records.withColumn("_fields", explode(array(split_fields(col("line")))))
    unquoted_df = split_df.withColumns(
        {
            f"_{c.name}": unquote_field(get("_fields", index))
            for index, c in enumerate(columns)
        }
    )
    typed_df = unquoted_df.withColumns(
        {c.name: try_cast_strict(col(f"_{c.name}"), c.dataType) for c in columns}
    )

    cast_failures = [
        isnotnull(f"_{c.name}") & isnull(c.name)
        for c in columns
        if c.dataType != StringType()
    ]
    reject_reason = (
        when(~array_size("_fields").eqNullSafe(len(columns)), "bad_shape")
        .when(isnull(source.id_column), "missing_id")
        .when(reduce(or_, cast_failures), "bad_number")
    )
    return typed_df.select(
        *records.columns,
        *source.schema.names,
        reject_reason.alias(REJECT_REASON_COLUMN),
    )


def _scan_text_files(
    spark: SparkSession, paths: str | list[str], missing_ok: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Scan ``paths`` as small files (one row per file) and large files (one row per line).

    Spark's text reader does not number lines, and it packs multiple splits into one task. Setting
    the open cost to the split size disables packing, so a row's index in its task is also its
    index in its split.
    """
    split_bytes = _get_max_partition_bytes(spark)
    is_small = col("_metadata.file_size") <= min(_SMALL_FILE_BYTES, split_bytes)
    split_session = clone_session(
        spark, {"spark.sql.files.openCostInBytes": str(split_bytes)}
    )
    split_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines = split_session.read.text(paths, recursiveFileLookup=True)
    if not missing_ok and lines.isEmpty():
        raise DeliveryMissing(f"nothing has been delivered to {paths}")
    packing_session = clone_session(
        spark, {"spark.sql.files.openCostInBytes": str(_OPENING_BYTES)}
    )
    whole_files = packing_session.read.text(
        paths, wholetext=True, recursiveFileLookup=True
    )
    return whole_files.filter(is_small), lines.filter(~is_small)


def _get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _scan_whole_files(files: DataFrame) -> DataFrame:
    """Explode whole-file rows into lines, with the same schema as :func:`_scan_splits`."""
    text = regexp_replace("value", r"\A\uFEFF|(\r\n|\r|\n)\z", "")
    lines = files.filter(col("value") != "").select(
        col("_metadata.file_path").alias("file_name"),
        posexplode(split(text, r"\r\n|\r|\n")),
    )
    return lines.select(
        "file_name",
        lit(0).cast("long").alias("split_start"),
        (col("pos") + 1).cast("long").alias("line_in_split"),
        col("col").alias("line"),
    )


def _scan_splits(lines: DataFrame) -> DataFrame:
    return lines.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        (monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1).alias(
            "line_in_split"
        ),
        col("value").alias("line"),
    )
