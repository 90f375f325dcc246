"""Shared helpers for reading file streams and starting streaming queries."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linecycle.sources.schemas import TABLES

# Streaming state grows with the number of lines and ports seen, so keep it off-heap in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a warehouse table's Parquet files from ``path`` using its declared schema."""
    reader = spark.readStream.schema(TABLES[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out: str,
    name: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch to ``write_batch`` and checkpoints under ``out``.

    The query runs in its own session, so its config does not affect other queries in the caller's session.
    """
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    query_session = spark.newSession()
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    for key, value in (
        STATE_SETTINGS | spark.conf.getAll | shuffle_conf
    ).items() - query_session.conf.getAll.items():
        query_session.conf.set(key, value)
    # Use a global temp view to share the DataFrame across sessions.
    stream_df.createGlobalTempView(view_name)
    writer = query_session.table(
        f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
    ).writeStream
    spark.catalog.dropGlobalTempView(view_name)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{out}/checkpoints/{name}").start()
