"""Gap-based sessionization: a user's session ends after more than 30 minutes of inactivity."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcart.functions.clock import MICROS_PER_MINUTE, periods_since_epoch
from starcart.operators.joins import lookup_join
from starcart.schemas import LONG, STRING, make_struct
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.streaming.changes import (
    apply_changes,
    read_affected_partitions,
    week_partition,
)
from starcart.streaming.runner import create_store_writer

SESSION_GAP = 30 * MICROS_PER_MINUTE

SESSIONS = "sessions"
SCHEMA = make_struct(
    user_pseudo_id=STRING,
    first_timestamp=LONG,
    last_timestamp=LONG,
    event_count=LONG,
    purchases=LONG,
)

_LONG_SESSION_PARTITION = "long"


def sessions_writer(
    raw: DataFrame, root: str, gap: int = SESSION_GAP
) -> DataStreamWriter:
    """Create a stream writer that upserts sessions, including open ones. A late event may merge two sessions."""
    instants = raw.filter("user_pseudo_id IS NOT NULL").selectExpr(
        "user_pseudo_id",
        "event_timestamp AS first_timestamp",
        "event_timestamp AS last_timestamp",
        "1 AS event_count",
        "int(event_name = 'purchase') AS purchases",
    )
    return create_store_writer(instants, root, partial(_extend_sessions, gap=gap))


def _extend_sessions(store: TableStore, instants: DataFrame, gap: int) -> None:
    # A user's events within a `gap`-sized time bucket always share a session. Pre-aggregating by bucket
    # limits skew in the window function that follows: at most 48 rows per user per day with the default gap.
    partial_sessions = materialize(
        _aggregate_spans(instants, periods_since_epoch(F.col("first_timestamp"), gap))
    )
    user_bounds = partial_sessions.groupBy("user_pseudo_id").agg(
        (F.min("first_timestamp") - gap).alias("since"),
        (F.max("last_timestamp") + gap).alias("until"),
    )
    weeks = F.sequence(
        week_partition(F.col("first_timestamp") - gap),
        week_partition(F.col("last_timestamp") + gap) + 1,
    )
    partitions = F.explode(
        F.array_append(weeks.cast("array<string>"), _LONG_SESSION_PARTITION)
    )
    existing_sessions = read_affected_partitions(
        store, SESSIONS, partial_sessions, partitions, SCHEMA
    )
    candidate_sessions = (
        lookup_join(existing_sessions, user_bounds, ["user_pseudo_id"], "inner")
        .filter("last_timestamp >= since AND first_timestamp <= until")
        .select(*SCHEMA.names)
    )
    merged_sessions = _merge_adjacent_spans(
        partial_sessions.unionByName(candidate_sessions), gap
    )
    apply_changes(
        store,
        SESSIONS,
        ["user_pseudo_id", "first_timestamp"],
        candidate_sessions,
        merged_sessions,
        _session_partition(),
    )


def _session_partition() -> Column:
    """Partition sessions by end week. The few that start before the preceding week share a separate partition."""
    start_week = week_partition("first_timestamp")
    end_week = week_partition("last_timestamp")
    return F.when(end_week - start_week > 1, _LONG_SESSION_PARTITION).otherwise(
        end_week.cast("string")
    )


def _merge_adjacent_spans(spans: DataFrame, gap: int) -> DataFrame:
    """Merge each user's spans that overlap or are at most `gap` apart."""
    user_window = Window.partitionBy("user_pseudo_id").orderBy("first_timestamp")
    previous_max_end = F.max("last_timestamp").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = spans.withColumn(
        "opens", F.col("first_timestamp") > previous_max_end + gap
    ).withColumn("session", F.count_if("opens").over(user_window))
    return _aggregate_spans(sessionized, F.col("session"))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregated = spans.groupBy("user_pseudo_id", group_key).agg(
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.sum("event_count").alias("event_count"),
        F.sum("purchases").alias("purchases"),
    )
    return aggregated.select(*SCHEMA.names)
