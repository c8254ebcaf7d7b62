"""Raw event export with one Parquet directory (shard) per day, e.g. `events_20210301`, `events_20210302`.

Single files from other exporters, such as `events_20210301.parquet`, are also read as shards.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import collect_distinct_values, row_hash
from starcart.schemas import RAW_EVENT
from starcart.sources.files import Location

log = logging.getLogger(__name__)

SHARD_PREFIX = "events_"

# Each task writes one file per day in its input. Above this average, shuffling first is cheaper.
_MAX_DAYS_PER_TASK = 12


def shard_name() -> Column:
    """Return the shard name for an event, derived from its `event_date`."""
    return F.concat(F.lit(SHARD_PREFIX), "event_date")


def list_shards(spark: SparkSession, directory: str) -> dict[str, str]:
    """Return a mapping of shard path to event date for the shards in `directory`."""
    location = Location(spark, directory)
    return {
        f"{location.path}/{name}": unquote(
            name.removeprefix(SHARD_PREFIX).removesuffix(".parquet")
        )
        for name in location.names()
        if name.startswith(SHARD_PREFIX)
    }


def export_shards(events: DataFrame, directory: str) -> list[str]:
    """Write events unchanged to their `event_date` shards and return the names of the shards written to.

    Only missing rows are written, so rerunning resumes an interrupted export and picks up new days and
    late-arriving rows, from either incremental or full input. Files are written to a hidden staging
    directory and then renamed into place. A large day is written by many tasks, as several files in one shard.
    """
    target = Location(events.sparkSession, directory)
    pending = _find_unexported_events(events, directory).withColumn(
        "shard", shard_name()
    )
    with target.work_folder("_export") as work_dir:
        staging_dir = work_dir / "shards"
        _repartition_by_day(pending).write.partitionBy("shard").parquet(
            staging_dir.path
        )
        written = [
            name.removeprefix("shard=")
            for name in staging_dir.names()
            if name.startswith("shard=")
        ]
        for name in written:
            _publish_shard(staging_dir / f"shard={name}", target / name)
    log.info("wrote to %d shards in %s", len(written), target.path)
    return written


def read_shards(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read shards into one DataFrame, merging schemas by column name. Missing columns are null."""
    merged_schema = (
        spark.read.option("mergeSchema", True).parquet(*sorted(paths)).schema
        if paths
        else StructType()
    )
    missing_fields = [
        field for field in RAW_EVENT if field.name not in merged_schema.names
    ]
    return spark.read.schema(StructType([*merged_schema, *missing_fields])).parquet(
        *sorted(paths)
    )


def read_shards_by_date_range(
    spark: SparkSession,
    directory: str,
    first: str | None = None,
    last: str | None = None,
) -> DataFrame:
    """Read the shards dated `first` to `last` (inclusive) without scanning the others."""
    paths = [
        path
        for path, day in list_shards(spark, directory).items()
        if (first or day) <= day <= (last or day)
    ]
    return read_shards(spark, paths)


def summarize_shards(events: DataFrame) -> DataFrame:
    """Return the shard name, event count, item count and timestamp range for each day."""
    return events.groupBy("event_date").agg(
        shard_name().alias("shard_name"),
        F.count("*").alias("event_count"),
        sum_or_zero(F.array_size("items.item_id")).alias("item_count"),
        F.min("event_timestamp").alias("first_timestamp"),
        F.max("event_timestamp").alias("last_timestamp"),
    )


def compute_shard_coverage(events: DataFrame) -> DataFrame:
    """Count non-null values in the optional columns per day, to help detect schema drift."""
    return events.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        F.count("user_ltv.revenue").alias("ltv_rows"),
        F.count("platform").alias("platform_rows"),
        F.count_distinct("user_pseudo_id").alias("user_count"),
    )


def _find_unexported_events(events: DataFrame, directory: str) -> DataFrame:
    """Return the events missing from their shards. Rows are compared only for days whose checksums differ."""
    spark = events.sparkSession
    day = F.col("event_date")
    shards = list_shards(spark, directory)
    existing_days = (
        set(collect_distinct_values(events, day)).intersection(shards.values())
        if shards
        else set()
    )
    if not existing_days:
        return events

    def read_source_and_target(days: set[str]) -> tuple[DataFrame, DataFrame]:
        paths = [path for path in shards if shards[path] in days]
        return events.filter(day.isin(*days)), spark.read.schema(events.schema).parquet(
            *paths
        )

    def collect_daily_checksums(df: DataFrame) -> set[tuple]:
        row_hashes = df.select(day, row_hash(df).alias("digest"))
        return set(row_hashes.groupBy(day).agg(F.count("*"), F.sum("digest")).collect())

    source_checksums, target_checksums = map(
        collect_daily_checksums, read_source_and_target(existing_days)
    )
    new_day_events = events.filter(~day.isin(*existing_days))
    if mismatched_days := {
        row.event_date for row in source_checksums - target_checksums
    }:
        source_df, target_df = read_source_and_target(mismatched_days)
        return new_day_events.union(source_df.exceptAll(target_df))
    return new_day_events


def _publish_shard(staging_dir: Location, shard: Location) -> None:
    if shard.exists():
        for name in staging_dir.names():
            (staging_dir / name).rename_to(shard / name)
    else:
        staging_dir.rename_to(shard)


def _repartition_by_day(events: DataFrame) -> DataFrame:
    """Repartition events by day, unless a scan of that column shows they are already roughly clustered."""
    task_shards = events.select(
        F.spark_partition_id().alias("task"), "shard"
    ).distinct()
    num_files, num_tasks = task_shards.agg(
        F.count("*"), F.count_distinct("task")
    ).first()
    return (
        events
        if num_files <= _MAX_DAYS_PER_TASK * num_tasks
        else events.hint("rebalance", "shard")
    )
