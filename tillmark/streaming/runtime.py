"""Shared streaming helpers for reading sources, starting queries and appending exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillmark.session import temporary_settings
from tillmark.sources.tables import Table
from tillmark.sources.warehouse import Warehouse

# Use few partitions for small state, since each state store writes a file per micro-batch.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}
# Keep large state in RocksDB on executor disks, and checkpoint only each micro-batch's changes.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = 100 << 30,
) -> DataFrame:
    """Read Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder)


def start_streaming_query(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    state_config: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that sends new or updated rows to ``handle_batch``, which must be idempotent."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder.path_of(f"_streams/{name}"))
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(handle_batch)
    )
    # A query copies the session's configuration when it starts.
    with temporary_settings(stream.sparkSession, state_config or {}):
        return writer.start()


def get_batch_idempotency_key(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch key that is stable across replays but changes with a new checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return f"{query_id}/{batch_id}"


def append_once(table: Table, rows: DataFrame, identity: str) -> None:
    """Append a micro-batch idempotently, skipping a replay of one committed just before a crash."""
    if table.tags().get("batch") == identity:
        # Spark commits a micro-batch's state only if all its rows are consumed.
        rows.write.format("noop").mode("append").save()
    else:
        table.append(rows, tags={"batch": identity})
