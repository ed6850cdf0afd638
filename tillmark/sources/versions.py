"""Atomic commits through a version log.

Spark's ``overwrite`` mode deletes the old files before writing the new ones, so a failed job loses
the data. Here each write goes to its own folder and becomes visible to readers only once a numbered
commit record references it. Published data is immutable, and only the run that wrote it can delete
it. Each location supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillmark.sources.folders import HadoopFolder

DATA_DIR = "data"
_VERSIONS_DIR = "versions"


class VersionLog:
    """The commit records at a location, numbered from 1, and the data folders they reference."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = HadoopFolder(spark, location)
        self._written = set()

    def latest_number(self) -> int:
        """Return the latest version number, or 0 if the log is empty.

        Version numbers are contiguous, so an exponential search avoids listing a long history.
        """
        low, high = 0, 1
        while self.folder.contains(self._file(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self.folder.contains(self._file(mid)):
                low = mid
            else:
                high = mid
        return low

    def record(self, number: int) -> dict:
        """Read the commit record for version ``number``."""
        return json.loads(self.folder.read_text(self._file(number)))

    def publish(self, number: int, record: dict) -> None:
        """Write a commit record. Raises ``FileExistsError`` if another writer used ``number``."""
        self.folder.create_text(self._file(number), json.dumps(record))

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the name of a new data folder, and delete the folder if the write fails."""
        name = f"{DATA_DIR}/{uuid.uuid4().hex}"
        try:
            yield name
        except Exception:
            self.folder.discard(name)
            raise
        self._written.add(name)

    def discard_own(self, keep: Iterable[str]) -> None:
        """Delete folders written by this instance, except those containing a path in ``keep``."""
        used = {"/".join(path.split("/")[:2]) for path in keep}
        for name in self._written - used:
            self.folder.discard(name)
        self._written &= used

    @staticmethod
    def _file(number: int) -> str:
        return f"{_VERSIONS_DIR}/{number:010d}.json"
