"""File system operations not provided by Spark's readers and writers."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on any Spark-supported file system, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._files = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(location).toString()

    def path_of(self, name: str) -> str:
        """Resolve ``name`` against this directory. Fully qualified paths are returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def contains(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._entry(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.contains(name):
            return []
        statuses = self._files.listStatus(self._entry(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        if self.contains(name):
            raise FileExistsError(self.path_of(name))
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(self.path_of(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        if self.contains(target) or not self._files.rename(
            self._entry(source), self._entry(target)
        ):
            raise OSError(
                f"cannot move {self.path_of(source)} to {self.path_of(target)}"
            )

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller has just created."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.path_of(name))
