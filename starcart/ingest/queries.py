"""Ingestion jobs over a data directory. Jobs that write use the shared directory unless `output` is given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.ingest import flat_table, flatten, json_lines, late_events, repeats
from starcart.schemas import EVENT_KEY, EVENT_OBJECTS
from starcart.sources.datasets import event_lines, raw_events
from starcart.sources.scratch import new_output_path
from starcart.sources.store import TableStore


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw events tracked by the warehouse into the standard 68-column wide table."""
    return flatten.flatten(raw_events(spark, data_dir))


def write_flat_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the flat table with unique event keys and a column for every parameter, and report its size."""
    store = TableStore(spark, output or new_output_path(spark, "flat"))
    return flatten.table_report(
        flat_table.write_flat(raw_events(spark, data_dir), store, param_keys=None)
    )


def flat_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and columns that flattening the raw events with every parameter would produce."""
    return flatten.load_report(raw_events(spark, data_dir))


def discover_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics for every parameter key in the raw events."""
    return flatten.param_key_usage(raw_events(spark, data_dir))


def flatten_json_text_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested objects of every well-formed JSON line into prefixed columns."""
    lines = json_lines.with_parsed_event(event_lines(spark, data_dir), EVENT_OBJECTS)
    return flatten.flatten_objects(
        lines.filter("event IS NOT NULL").select("line_id", "event.*"), "line_id"
    )


def ingest_json_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the JSON lines into the nested event and quarantine tables, and return each line's status."""
    store = json_lines.ingest_lines(
        event_lines(spark, data_dir), output or new_output_path(spark, "ingest")
    )
    return json_lines.get_line_statuses(store)


def dedup_raw_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated events and their duplicates separately; return the retained keys and their copy counts."""
    store = repeats.write_deduplicated(
        raw_events(spark, data_dir), output or new_output_path(spark, "dedup")
    )
    return store.read(repeats.UNIQUE_EVENTS_TABLE).select(
        *EVENT_KEY, "event_bundle_sequence_id", "copies"
    )


def merge_late_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write on-time raw events partitioned by day, merge in late arrivals, and report the rows added per day."""
    output = output or new_output_path(spark, "late-events")
    events = raw_events(spark, data_dir)
    late = events.filter(~late_events.is_on_time())
    before = late_events.merge_events(events.filter(late_events.is_on_time()), output)
    return late_events.merge_report(
        before, late, late_events.merge_events(late, output)
    )
