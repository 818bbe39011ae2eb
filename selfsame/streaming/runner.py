"""Helpers for reading feeds as streams and writing streams to tables, with checkpoints to recover from restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from selfsame.session import temporary_settings
from selfsame.sources.schemas import SCHEMAS
from selfsame.sources.versioned import VersionedTable
from selfsame.sources.warehouse import FolderWarehouse, open_folder

# Files can arrive arbitrarily late, so there is no watermark to expire state. RocksDB keeps the state off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: The maximum number of files per feed in one micro-batch. Defaults to all available files.
        interval: A processing-time trigger interval, such as ``"5 minutes"``, which keeps the query running.
            By default the query stops after processing all available data.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def read_stream(
    spark: SparkSession, source: str, table: str, trigger: Pace
) -> DataFrame:
    """Read a raw table's Parquet files as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    # The file source requires a folder or a glob pattern. A glob also supports tables stored as a single file.
    return reader.parquet(open_folder(spark, source).path(f"{{{table}}}"))


def append_to_table(
    stream_df: DataFrame, folder: FolderWarehouse, table: str, trigger: Pace
) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics, and return the table."""
    _run_query(
        stream_df.writeStream.format("parquet").option("path", folder.path(table)),
        folder,
        table,
        trigger,
    )
    return folder.read(table, stream_df.schema.toDDL())


def upsert_into_table(
    stream_df: DataFrame, table: VersionedTable, trigger: Pace
) -> DataFrame:
    """Upsert a streaming aggregate into a table, and return the table. A replayed batch overwrites its own version."""
    for_each_batch(
        stream_df,
        lambda batch_df, batch_id: table.write(batch_id, batch_df),
        table.folder,
        table.name,
        trigger,
    )
    return table.read()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    folder: FolderWarehouse,
    checkpoint_name: str,
    trigger: Pace,
) -> None:
    """Pass each micro-batch's new or updated rows to ``process_batch``, which must tolerate a replay of the last batch."""
    _run_query(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
        checkpoint_name,
        trigger,
    )


def _run_query(
    writer: DataStreamWriter,
    folder: FolderWarehouse,
    checkpoint_name: str,
    trigger: Pace,
) -> None:
    spark = folder.spark
    writer = (
        writer.trigger(processingTime=trigger.interval)
        if trigger.interval
        else writer.trigger(availableNow=True)
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in STATE_STORE_SETTINGS.items()
    }
    with temporary_settings(spark, settings):
        query = writer.option(
            "checkpointLocation", f"{folder.name}/checkpoints/{checkpoint_name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
