"""Merge late-arriving and redelivered events into an append-only table partitioned by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.functions.clock import parse_day, utc_day
from starcart.operators.frames import collect_distinct_values, union_all
from starcart.operators.joins import lookup_join
from starcart.schemas import EVENT_KEY
from starcart.sources.store import TableStore

EVENTS_BY_DAY_TABLE = "events_by_day"


def event_day() -> Column:
    """Return the UTC date of the event timestamp, which may differ from the export date."""
    return utc_day(F.col("event_timestamp"))


def is_on_time() -> Column:
    """Return whether an event was exported on the day it occurred."""
    return parse_day(F.col("event_date")).eqNullSafe(event_day())


def append_new_events(
    store: TableStore, events: DataFrame, table: str = EVENTS_BY_DAY_TABLE
) -> None:
    """Deduplicate events and append those whose key is not in the table; null user IDs compare equal.

    The key determines the partition, so only the key columns of the days in `events` are read, and only
    partitions with new rows get a new file.
    """
    new_events = events.dropDuplicates(EVENT_KEY)
    if table in store:
        existing_keys = store.read(
            table, collect_distinct_values(events, event_day())
        ).select(*EVENT_KEY)
        new_events = lookup_join(
            new_events, existing_keys, EVENT_KEY, "left_anti", nulls_match=True
        )
    store.append(table, new_events, partition=event_day())


def merge_events(events: DataFrame, root: str) -> DataFrame:
    """Merge the events into the store at `root` and return the committed table."""
    store = TableStore(events.sparkSession, root)
    append_new_events(store, events)
    store.commit()
    return store.read(EVENTS_BY_DAY_TABLE)


def merge_report(before: DataFrame, late: DataFrame, after: DataFrame) -> DataFrame:
    """Return daily counts of rows stored before and after a merge, late rows received and rows inserted."""
    tables = {"stored_before": before, "late_rows": late, "stored_after": after}
    indicators = union_all(
        df.select(event_day().alias("event_day"), F.lit(1).alias(name))
        for name, df in tables.items()
    )
    counts = indicators.groupBy("event_day").agg(
        *(sum_or_zero(name).alias(name) for name in tables)
    )
    added = F.col("stored_after") - F.col("stored_before")
    return counts.select(
        "event_day", "stored_before", "late_rows", added.alias("added"), "stored_after"
    )
