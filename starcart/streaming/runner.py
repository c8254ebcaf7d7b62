"""Read incoming Parquet files as a stream and process each micro-batch exactly once."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from starcart.sources.files import Location
from starcart.sources.scratch import scratch_scope
from starcart.sources.store import TableStore

_LAST_BATCH = "last_micro_batch"


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving Parquet files in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so match the single file with a glob.
        directory, filename = posixpath.split(path)
        path = posixpath.join(directory, f"{{{filename}}}")
    return reader.parquet(path)


def create_store_writer(
    stream: DataFrame, root: str, apply_batch: Callable[[TableStore, DataFrame], None]
) -> DataStreamWriter:
    """Create a writer that calls `apply_batch` on each micro-batch and commits its writes to the store at `root`.

    The batch id is recorded in the commit to make writes idempotent. If the query stops between the
    store commit and Spark's checkpoint commit, the replayed batch is detected and skipped.
    """
    cached_store: TableStore | None = None

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reuse the store across batches, but reopen it after a partial failure.
        nonlocal cached_store
        store, cached_store = (
            cached_store or TableStore(batch_df.sparkSession, root),
            None,
        )
        if batch_id <= store.notes.get(_LAST_BATCH, -1):
            # Upstream stateful operators only save their state once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            apply_batch(store, batch_df)
        store.compact()
        store.notes[_LAST_BATCH] = batch_id
        store.commit()
        cached_store = store

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path(root)
    )


def checkpoint_path(root: str) -> str:
    """Return the checkpoint location for the stream that writes to `root`, alongside its output tables."""
    return f"{root}/_checkpoint"


def run(writer: DataStreamWriter, trigger_interval: str | None = None) -> None:
    """Process all available data and stop, or keep running if given a `trigger_interval` such as "1 minute"."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    writer.start().awaitTermination()
