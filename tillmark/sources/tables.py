"""Versioned Parquet tables with atomic replace, append and merge operations.

A table version is a list of folders, read with a plain Parquet scan. Columns prefixed with an
underscore are internal and hidden from readers.
"""

import dataclasses
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, date_format, lit
from pyspark.sql.types import StructType

from tillmark.sources.folders import HadoopFolder
from tillmark.sources.versions import DATA_DIR, VersionLog

_MONTH_PARTITION_COLUMN = "_month"
_NULL_DATE_PARTITION = "none"


class TableNotFound(LookupError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table.

    ``by_month`` is the date column used for monthly partitioning. ``view`` is an optional query
    over ``{rows}`` that readers see instead of the stored rows.
    """

    number: int
    schema: dict
    folders: Sequence[str]
    by_month: str | None = None
    view: str | None = None
    tags: dict = dataclasses.field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        """The stored schema, including internal columns."""
        return StructType.fromJson(self.schema)

    @property
    def query(self) -> str:
        """The SQL template over ``{rows}`` that applies any view and selects the public columns."""
        columns = ", ".join(
            f"`{name}`" for name in _get_public_column_types(self.struct)
        )
        return f"SELECT {columns} FROM " + (f"({self.view})" if self.view else "{rows}")


class Table:
    """A versioned table at a storage location. A failed write leaves the current version intact.

    Writes accept ``tags``, small metadata values such as the run that wrote the rows. Tags are
    committed atomically with the rows, so the two stay consistent after a crash.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        log: VersionLog,
        on_publish: Callable[["Table"], None],
    ):
        self.spark = spark
        self.name = name
        self._log = log
        self._on_publish = on_publish

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._log.latest_number() > 0

    def current(self) -> TableVersion:
        """Return the latest published version."""
        number = self._log.latest_number()
        if number == 0:
            raise TableNotFound(
                f"table {self.name} does not exist at {self._log.folder.path}"
            )
        return self.version(number)

    def version(self, number: int) -> TableVersion:
        """Return the version with the given number."""
        return TableVersion(**self._log.record(number))

    def tags(self) -> dict:
        """Return the current version's tags, or an empty dict if the table does not exist."""
        return self.current().tags if self.exists() else {}

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot at ``version`` (default: current). Later writes do not affect it."""
        version = version or self.current()
        return self.spark.sql(version.query, rows=self.read_stored(version))

    def read_stored(self, version: TableVersion | None = None) -> DataFrame:
        """Read the rows as stored, including internal columns."""
        version = version or self.current()
        return self.spark.read.schema(version.struct).parquet(
            *self._paths(version.folders)
        )

    def as_sql(self) -> str:
        """Return SQL equivalent to :meth:`read` on the current version, for Spark's catalog."""
        version = self.current()
        names_by_parent = defaultdict(list)
        for path in self._paths(version.folders):
            parent, separator, name = path.rpartition(f"/{DATA_DIR}/")
            names_by_parent[parent + separator].append(name)
        patterns = [
            parent + (f"{{{','.join(names)}}}" if parent else names[0])
            for parent, names in names_by_parent.items()
        ]
        column_names = (
            version.struct.names
            if version.view
            else _get_public_column_types(version.struct)
        )
        columns = ", ".join(f"`{name}`" for name in column_names)
        scans = [f"SELECT {columns} FROM parquet.`{pattern}`" for pattern in patterns]
        nulls = (
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in version.struct
        )
        scan_sql = " UNION ALL ".join(scans) or f"SELECT {', '.join(nulls)} WHERE false"
        return version.query.format(rows=f"({scan_sql})")

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(TableVersion(1, schema.jsonValue(), folders=[]))

    def attach(self, path: str, schema: StructType) -> None:
        """Point the table at external Parquet files without copying them."""
        number = self._log.latest_number() + 1
        folders = [HadoopFolder(self.spark, path).path]
        self._publish(TableVersion(number, schema.jsonValue(), folders))

    def replace(
        self,
        rows: DataFrame,
        *,
        by_month: str | None = None,
        view: str | None = None,
        tags: Mapping | None = None,
        check: Callable[[], None] | None = None,
    ) -> None:
        """Overwrite the table's rows and schema.

        ``check`` runs after the rows are written and may raise to abort the commit.
        """
        number = self._log.latest_number() + 1
        folders = self._write(rows, by_month, check)
        schema = rows.schema.jsonValue()
        self._publish(
            TableVersion(number, schema, folders, by_month, view, dict(tags or {}))
        )

    def append(
        self, rows: DataFrame, *, view: str | None = None, tags: Mapping | None = None
    ) -> None:
        """Append rows and add tags, creating the table if needed.

        Missing internal columns are read as null.
        """
        if not self.exists():
            self.replace(rows, view=view, tags=tags)
            return
        version = self._current_that_fits(rows)
        new_columns = [
            column for column in rows.schema if column.name not in version.struct.names
        ]
        self._publish_after(
            version,
            version.tags | dict(tags or {}),
            schema=StructType([*version.struct, *new_columns]).jsonValue(),
            folders=[*version.folders, *self._write(rows, version.by_month)],
            view=view or version.view,
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        *,
        days: Collection[date | None] | None = None,
        tags: Mapping | None = None,
    ) -> None:
        """Upsert ``rows`` on ``keys``, creating the table if needed.

        If the table is partitioned by month, only the partitions containing ``days`` are rewritten.
        These must cover both the new rows and the rows they replace.
        """
        if not self.exists():
            self.replace(rows, tags=tags)
            return
        version = self._current_that_fits(rows)
        unchanged_folders = []
        if version.by_month and days is not None:
            months = {
                day.isoformat()[:7] if day else _NULL_DATE_PARTITION for day in days
            }
            unchanged_folders = [
                name
                for name in version.folders
                if name.rpartition("=")[2] not in months
            ]
        affected_folders = [
            name for name in version.folders if name not in unchanged_folders
        ]
        existing_df = self.read_stored(
            dataclasses.replace(version, folders=affected_folders)
        )
        merged_df = existing_df.join(
            rows.select(*keys), list(keys), "anti"
        ).unionByName(rows)
        self._publish_after(
            version,
            tags,
            folders=[*unchanged_folders, *self._write(merged_df, version.by_month)],
        )

    def compact(self, *, skip: int = 0, tags: Mapping | None = None) -> None:
        """Compact all but the first ``skip`` data folders into one, and add ``tags``."""
        version = self.current()
        rows = self.read_stored(
            dataclasses.replace(version, folders=version.folders[skip:])
        )
        folders = [*version.folders[:skip], *self._write(rows, version.by_month)]
        self._publish_after(version, version.tags | dict(tags or {}), folders=folders)

    def discard_superseded(self) -> None:
        """Delete only the data that this run wrote and the current version no longer references."""
        self._log.discard_own(keep=self.current().folders)

    def unused_folders(self) -> list[str]:
        """List data folders the current version does not reference, for a retention job to expire.

        In-progress writes or reads may still need recent folders, so expire them by age.
        """
        used, unused = set(self.current().folders), []
        for folder in (
            f"{DATA_DIR}/{name}" for name in self._log.folder.names_in(DATA_DIR)
        ):
            partitions = self._months_in(folder)
            candidates = partitions if used.intersection(partitions) else [folder]
            unused += [candidate for candidate in candidates if candidate not in used]
        return self._paths(unused)

    def _current_that_fits(self, rows: DataFrame) -> TableVersion:
        version = self.current()
        expected = _get_public_column_types(version.struct)
        actual = _get_public_column_types(rows.schema)
        if expected != actual:
            raise ValueError(f"{self.name} has the columns {expected}, not {actual}")
        return version

    def _write(
        self,
        rows: DataFrame,
        by_month: str | None,
        check: Callable[[], None] | None = None,
    ) -> list[str]:
        with self._log.draft() as folder:
            path = self._log.folder.path_of(folder)
            if by_month:
                month = coalesce(
                    date_format(by_month, "yyyy-MM"), lit(_NULL_DATE_PARTITION)
                )
                # Rebalance to size tasks by data volume and split skewed month partitions.
                rebalanced_df = rows.withColumn(_MONTH_PARTITION_COLUMN, month).hint(
                    "rebalance", _MONTH_PARTITION_COLUMN
                )
                sorted_df = rebalanced_df.sortWithinPartitions(
                    _MONTH_PARTITION_COLUMN, by_month
                )
                create_compressed_writer(sorted_df).parquet(
                    path, None, _MONTH_PARTITION_COLUMN
                )
            else:
                create_compressed_writer(rows).parquet(path)
            if check:
                check()
        return self._months_in(folder) if by_month else [folder]

    def _months_in(self, folder: str) -> list[str]:
        names = self._log.folder.names_in(folder)
        return [
            f"{folder}/{name}"
            for name in names
            if name.startswith(f"{_MONTH_PARTITION_COLUMN}=")
        ]

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [self._log.folder.path_of(name) for name in folders]

    def _publish_after(
        self, previous: TableVersion, tags: Mapping | None, **changes
    ) -> None:
        number = previous.number + 1
        tags = dict(tags or {})
        self._publish(
            dataclasses.replace(previous, number=number, tags=tags, **changes)
        )

    def _publish(self, version: TableVersion) -> None:
        self._log.publish(version.number, dataclasses.asdict(version))
        self._on_publish(self)


def create_compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that uses Zstandard compression unless the session configures a codec.

    IDs and addresses make up most of a table, and Spark's default codec compresses them poorly.
    """
    codec = rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")
    return rows.write.option("compression", codec)


def _get_public_column_types(schema: StructType) -> dict[str, str]:
    return {
        c.name: c.dataType.simpleString() for c in schema if not c.name.startswith("_")
    }
