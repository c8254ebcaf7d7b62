"""Streaming writers for flattened and deduplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from starcart.ingest.flatten import flatten
from starcart.ingest.json_lines import QUARANTINE_TABLE, with_parsed_event
from starcart.ingest.late_events import append_new_events
from starcart.operators.joins import drop_nulls
from starcart.schemas import EVENT_KEY, FLAT_EVENT, RAW_EVENT
from starcart.session import run_concurrently
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.streaming.runner import checkpoint_path, create_store_writer


def flat_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Append the flattened events to `<root>/events_flat`. Spark's file sink makes it exactly once."""
    options = {
        "path": f"{root}/events_flat",
        "checkpointLocation": checkpoint_path(root),
    }
    return flatten(raw).writeStream.format("parquet").options(**options)


def read_committed_flat(spark: SparkSession, root: str) -> DataFrame:
    """Read the rows committed by `flat_writer`."""
    return spark.read.schema(FLAT_EVENT).parquet(f"{root}/events_flat")


def summarize_flat_events(flat: DataFrame) -> DataFrame:
    """Count events, distinct users, and non-null sources and browsers per day and event name."""
    return flat.groupBy("event_date", "event_name").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("user_pseudo_id").alias("user_count"),
        F.count("source").alias("with_source"),
        F.count("device_web_info_browser").alias("with_browser"),
    )


def unique_writer(lines: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that deduplicates JSON lines by event key with no time limit and quarantines keyless lines."""
    key_schema = StructType([RAW_EVENT[name] for name in EVENT_KEY])
    return create_store_writer(
        with_parsed_event(lines, key_schema).select(*lines.columns, "event.*"),
        root,
        _ingest_lines,
    )


def _ingest_lines(store: TableStore, lines: DataFrame) -> None:
    lines = materialize(lines)
    invalid_lines = lines.filter(F.greatest(*map(F.isnull, EVENT_KEY))).drop(*EVENT_KEY)
    run_concurrently(
        store.spark,
        lambda: append_new_events(store, drop_nulls(lines, EVENT_KEY)),
        lambda: store.append(QUARANTINE_TABLE, invalid_lines.hint("rebalance")),
    )
