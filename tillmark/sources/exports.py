"""CSV exports published at a fixed path for consumers outside Spark."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillmark.sources.folders import HadoopFolder

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without charToEscapeQuoteEscaping, the reader drops NUL characters from quoted fields.
_CSV_READ_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
}
# Fields may contain line breaks, so files are not splittable on read and their size must be capped.
_ROWS_PER_FILE = 2_000_000
_EXPORT_FILE_PATTERN = re.compile(r"_SUCCESS|part-.*\.csv")


class CsvExport:
    """A directory containing the latest complete export as UTF-8 CSV files, each with a header.

    Each export is written to a temporary directory and then renamed into place. The previous export
    is archived in the hidden sibling directory ``.<name>.history`` for a retention job to expire.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, location)
        parent, _, name = self._folder.path.rpartition("/")
        self._history = HadoopFolder(spark, f"{parent}/.{name}.history")

    def replace(self, rows: DataFrame) -> str:
        """Replace the current export with ``rows`` and return the directory path.

        Nulls and empty strings are both written as empty fields. The previous export is preserved
        on failure. Raises ``FileExistsError`` if the directory contains anything but export files.
        """
        path = self._folder.path
        if not all(map(_EXPORT_FILE_PATTERN.fullmatch, self._folder.names_in(path))):
            raise FileExistsError(f"{path} holds files that are no export")
        temp_dir, backup_dir = (
            f"{prefix}-{uuid.uuid4().hex}" for prefix in ("draft", "former")
        )
        try:
            writer = rows.write.options(
                **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
            )
            writer.csv(self._history.path_of(temp_dir))
            if self._folder.contains(path):
                self._history.move(path, backup_dir)
            self._history.move(temp_dir, path)
        except Exception:
            if self._history.contains(backup_dir):
                self._history.move(backup_dir, path)
            self._history.discard(temp_dir)
            raise
        return path

    def read(self, schema: StructType) -> DataFrame:
        """Read the directory recursively. The DataFrame is only valid until the next export."""
        reader = self._spark.read.schema(schema).options(
            **_CSV_OPTIONS, **_CSV_READ_OPTIONS
        )
        return reader.csv(self._folder.path, recursiveFileLookup=True)
