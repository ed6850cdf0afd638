"""Load CSV deliveries into the raw zone, either all-or-nothing or quarantining invalid records."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, isnotnull, isnull, lit, when

from tillmark.schemas import FILE_LINES_SCHEMA, CsvSource
from tillmark.session import run_concurrently
from tillmark.sources.landing import (
    REJECT_REASON_COLUMN,
    is_record,
    parse_records,
    read_records,
)
from tillmark.sources.warehouse import Warehouse

QUARANTINE = "raw.quarantine"


class LoadRefused(ValueError):
    """Raised when an entire delivery is rejected because it contains invalid records."""

    def __init__(self, delivery: CsvSource, invalid_count: int, example: Sequence[str]):
        file_name, reason = example
        super().__init__(
            f"{delivery.table} keeps its rows: the delivery has {invalid_count} faulty records, "
            f"for example {reason} in {file_name}"
        )
        self.faulty_records = invalid_count


def load_strictly(
    warehouse: Warehouse, delivery: CsvSource, landing: str, tags: Mapping | None = None
) -> None:
    """Overwrite a raw table with the CSV files under ``landing`` if all records are valid.

    The files are scanned once: invalid records are counted during the write, which is committed
    only if there are none. Otherwise, raises :class:`LoadRefused`.
    """
    observation = Observation()
    records_df = parse_records(
        read_records(warehouse.spark, landing), delivery
    ).observe(
        observation,
        count(REJECT_REASON_COLUMN).alias("count"),
        F.min(
            when(
                isnotnull(REJECT_REASON_COLUMN),
                array("file_name", REJECT_REASON_COLUMN),
            )
        ).alias("example"),
    )

    def raise_if_invalid() -> None:
        metrics = observation.get
        if metrics.get("count"):
            raise LoadRefused(delivery, metrics["count"], metrics["example"])

    output_df = records_df.select(*delivery.schema.names)
    warehouse.table(delivery.table).replace(
        output_df, tags=tags, check=raise_if_invalid
    )


def load_with_quarantine(
    warehouse: Warehouse, lines_by_delivery: Mapping[CsvSource, DataFrame]
) -> None:
    """Overwrite the raw tables with valid records and :data:`QUARANTINE` with invalid ones.

    ``lines_by_delivery`` maps each delivery to its lines, as returned by ``landing.read_lines``.
    """
    writes, invalid_dfs = [], []
    for delivery, lines_df in lines_by_delivery.items():
        valid_df, invalid_df = split_valid_and_invalid(lines_df, delivery)
        output_df = valid_df.select(*delivery.schema.names)
        writes.append(partial(warehouse.table(delivery.table).replace, output_df))
        invalid_dfs.append(invalid_df)
    quarantine_df = reduce(DataFrame.unionByName, invalid_dfs)
    run_concurrently(
        warehouse.spark,
        *writes,
        partial(warehouse.table(QUARANTINE).replace, quarantine_df),
    )


def split_valid_and_invalid(
    lines: DataFrame, delivery: CsvSource
) -> tuple[DataFrame, DataFrame]:
    """Return typed valid records and raw invalid records, both with file name and line number."""
    records_df = parse_records(lines.filter(is_record()), delivery)
    valid_df = records_df.filter(isnull(REJECT_REASON_COLUMN)).select(
        "file_name", "line_no", *delivery.schema.names
    )
    feed = lit(delivery.feed).alias("feed")
    return valid_df, records_df.filter(isnotnull(REJECT_REASON_COLUMN)).select(
        feed, *FILE_LINES_SCHEMA.names, REJECT_REASON_COLUMN
    )
