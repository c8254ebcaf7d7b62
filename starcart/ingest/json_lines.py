"""Parse JSON Lines events into the nested event table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart.functions.clock import parse_day
from starcart.functions.json_text import parse_json_as
from starcart.operators.frames import union_all, with_expensive_column
from starcart.schemas import RAW_EVENT
from starcart.session import run_concurrently
from starcart.sources.datasets import repartition_small_input
from starcart.sources.scratch import materialize, scratch_scope
from starcart.sources.store import TableStore

EVENTS_TABLE = "raw_events"
QUARANTINE_TABLE = "quarantine"


def with_parsed_event(lines: DataFrame, schema: StructType = RAW_EVENT) -> DataFrame:
    """Add `event`, the payload parsed with `schema`, or null if it is not a single complete JSON object."""
    return with_expensive_column(
        lines,
        "event",
        parse_json_as(F.col("payload"), schema, real_lists=["event_params"]),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed `event` and a validation `status` to each line.

    The status is `malformed` if the line is not a single JSON object, `missing_params` if it has no
    parameter array, and `bad_field` if it lacks a name, an integer timestamp or a valid date. Otherwise
    it is `ok`, and any other field that fails to parse is set to null.
    """
    event = F.col("event")
    has_required_fields = (
        (event["event_name"] != "")
        & event["event_timestamp"].isNotNull()
        & parse_day(event["event_date"]).isNotNull()
    )
    status = (
        F.when(event.isNull(), "malformed")
        .when(event["event_params"].isNull(), "missing_params")
        .when(has_required_fields, "ok")
        .otherwise("bad_field")
    )
    return with_parsed_event(lines).withColumn("status", status)


def ingest_lines(lines: DataFrame, root: str) -> TableStore:
    """Load a batch into the store at `root`, partitioning valid events by day and quarantining the rest.

    The load is idempotent: lines whose `line_id` is already in either table are skipped, and both tables
    are updated in one commit, so replaying a batch or retrying after a failure creates no duplicates.
    """
    spark = lines.sparkSession
    store = TableStore(spark, root)
    if EVENTS_TABLE in store:
        # IDs increase over time, so the range filter can skip earlier batches using Parquet statistics.
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        loaded_lines = get_line_statuses(store).filter(
            F.col("line_id").between(min_id, max_id)
        )
        lines = lines.join(loaded_lines, "line_id", "left_anti")

    is_valid = F.col("status") == "ok"
    with scratch_scope(spark):
        parsed = materialize(
            parse_lines(repartition_small_input(lines)).withColumn(
                "payload", F.when(~is_valid, F.col("payload"))
            )
        )
        events = parsed.filter(is_valid).select("line_id", "event.*")
        run_concurrently(
            spark,
            lambda: store.append(
                EVENTS_TABLE, events, partition=F.col("event_date").cast("int")
            ),
            lambda: store.append(
                QUARANTINE_TABLE,
                parsed.filter(~is_valid).drop("event").hint("rebalance"),
            ),
        )
    store.commit()
    return store


def get_line_statuses(store: TableStore) -> DataFrame:
    """Return the status of each loaded line, plus the event's identifying columns for valid lines."""
    valid_lines = store.read(EVENTS_TABLE).select(
        "line_id",
        F.lit("ok").alias("status"),
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.array_size("event_params.key").alias("param_count"),
    )
    return union_all(
        [valid_lines, store.read(QUARANTINE_TABLE).select("line_id", "status")]
    )
