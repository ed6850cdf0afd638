"""A warehouse of named tables in raw, staging and gold zones under one root folder."""

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillmark.schemas import MARKETING_SOURCE, TRANSACTIONS_SOURCE
from tillmark.scratch import new_scratch_path
from tillmark.session import create_small_dataframe
from tillmark.sources.folders import HadoopFolder
from tillmark.sources.tables import Table
from tillmark.sources.versions import VersionLog

ZONES = ("raw", "staging", "gold")

RAW_TRANSACTIONS = TRANSACTIONS_SOURCE.table
RAW_MARKETING = MARKETING_SOURCE.table
CLEANED_ORDERS = "staging.cleaned_transactions"
ROI_DASHBOARD = "gold.marketing_roi_dashboard"

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_CATALOG_DIR = "_catalog"
_REGISTRATION_MARKER_PREFIX = "prefix="


class Warehouse:
    """Resolves tables by ``zone.name``. All state is stored in files and persists across runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = HadoopFolder(spark, root)
        self._logs = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch folder for a one-off run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def create_zones(self) -> None:
        """Create any missing zone folders. Writing a table also creates its zone."""
        for zone in ZONES:
            self.folder.make(zone)

    def table(self, name: str) -> Table:
        """Return a handle to the table ``zone.name``, whether or not it exists yet."""
        zone, _, table = name.partition(".")
        if zone not in ZONES or not _IDENTIFIER_PATTERN.fullmatch(table):
            raise ValueError(
                f"'{name}' is not zone.name with a zone out of {', '.join(ZONES)}"
            )
        if name not in self._logs:
            self._logs[name] = VersionLog(
                self.spark, self.folder.path_of(f"{zone}/{table}")
            )
        return Table(self.spark, name, self._logs[name], self.serve)

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table ``zone.name``."""
        return self.table(name).read()

    def table_names(self) -> list[str]:
        """List the names of all published tables."""
        return [
            f"{zone}.{table}"
            for zone in ZONES
            for table in self.folder.names_in(zone)
            if _IDENTIFIER_PATTERN.fullmatch(table)
            and self.table(f"{zone}.{table}").exists()
        ]

    def listing(self) -> DataFrame:
        """Return one row per table with its zone, name, column count and row count."""
        return _build_table_listing(self.spark, self.table_names(), self.read)

    def register(self, prefix: str = "") -> None:
        """Register the tables in Spark's catalog as views named ``<prefix><zone>.<name>``.

        The registration is persisted. Every subsequent write, including those of later runs,
        finishes by updating the table's view to the new data and schema.
        """
        if not _IDENTIFIER_PATTERN.fullmatch(f"{prefix}raw"):
            raise ValueError(f"'{prefix}' cannot start the name of a database")
        self.folder.make(f"{_CATALOG_DIR}/{_REGISTRATION_MARKER_PREFIX}{prefix}")
        for zone in ZONES:
            self._create_database(f"{prefix}{zone}")
        for name in self.table_names():
            self.serve(self.table(name))

    def serve(self, table: Table) -> None:
        """Point the registered views of ``table`` at its current version."""
        for entry in self.folder.names_in(_CATALOG_DIR):
            if entry.startswith(_REGISTRATION_MARKER_PREFIX):
                view_name = entry.removeprefix(_REGISTRATION_MARKER_PREFIX) + table.name
                self._create_database(view_name.partition(".")[0])
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view_name} AS {table.as_sql()}"
                )

    def _create_database(self, name: str) -> None:
        # Use a separate location so that dropping the database cannot delete the zone's data.
        location = re.sub(
            r"[\\']", r"\\\g<0>", self.folder.path_of(f"{_CATALOG_DIR}/{name}")
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def list_catalog_tables(spark: SparkSession, prefix: str = "") -> DataFrame:
    """List tables like :meth:`Warehouse.listing`, using only the views in Spark's catalog."""
    names = [
        f"{zone}.{view.viewName}"
        for zone in ZONES
        for view in spark.sql(f"SHOW VIEWS IN {prefix}{zone}").collect()
        if not view.isTemporary
    ]
    return _build_table_listing(spark, names, lambda name: spark.table(prefix + name))


def _build_table_listing(
    spark: SparkSession, names: list[str], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    schema = "zone string, table_name string, column_count int, row_count bigint"
    entries = [create_small_dataframe(spark, [], schema)]
    for name in names:
        df = read_table(name)
        name_columns = [lit(part) for part in name.split(".")]
        entries.append(df.select(*name_columns, lit(len(df.columns)), count("*")))
    return reduce(DataFrame.union, entries)
