"""Deduplicate exported events on the event key (user, timestamp, name)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import lowest
from starcart.operators.joins import lookup_join, drop_nulls
from starcart.schemas import EVENT_KEY
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore

UNIQUE_EVENTS_TABLE = "unique_events"
DUPLICATES_TABLE = "set_aside"


def repeated_keys(events: DataFrame) -> DataFrame:
    """Return the duplicate keys with their row count (`_copies`) and the location of the row to keep (`_best`).

    The row from the earliest upload is kept, with ties broken by export order. As in a unique index,
    null user IDs never compare equal, so anonymous rows are never duplicates.

    `events` must be read directly from Parquet, optionally filtered, because identical rows are
    distinguished by file and row index. This way only keys are aggregated, only duplicate keys are
    joined back, and no window has to buffer all copies of an event.
    """
    earliest_row = lowest("event_bundle_sequence_id", "event_date", "_file", "_row")
    return materialize(
        drop_nulls(_with_file_position(events), EVENT_KEY)
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("_copies"), earliest_row.alias("_best"))
        .filter(F.col("_copies") > 1)
    )


def flag_duplicates(
    events: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Add `copies`, the row count for the event's key, and `kept`, which is true for the row to retain.

    If `events` is a subset of a larger table, pass that table's `repeated_keys` as `duplicate_keys`.
    """
    is_earliest = (F.col("_file") == F.col("_best._file")) & (
        F.col("_row") == F.col("_best._row")
    )
    return (
        lookup_join(
            _with_file_position(events),
            repeated_keys(events) if duplicate_keys is None else duplicate_keys,
            EVENT_KEY,
        )
        .withColumns(
            {
                "copies": F.coalesce("_copies", F.lit(1)),
                "kept": F.isnull("_best") | is_earliest,
            }
        )
        .drop("_file", "_row", "_copies", "_best")
    )


def write_deduplicated(events: DataFrame, root: str) -> TableStore:
    """Write the deduplicated events and their duplicates to two tables in the store at `root`, overwriting both."""
    store = TableStore(events.sparkSession, root)
    store.replace_both(
        flag_duplicates(events), "kept", UNIQUE_EVENTS_TABLE, DUPLICATES_TABLE
    )
    store.commit()
    return store


def _with_file_position(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "_file": F.xxhash64("_metadata.file_path"),
            "_row": F.col("_metadata.row_index"),
        }
    )
