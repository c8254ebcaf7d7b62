"""Export, dump and restore jobs for a data folder. `output` defaults to a path in the shared folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcart.sources import dump, shards
from starcart.sources.datasets import (
    raw_events,
    read_table,
    repartition_small_input,
    table_path,
)
from starcart.sources.scratch import new_output_path


def export_daily_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw events as one shard per day and return a summary of the written shards."""
    output = output or new_output_path(spark, "shards")
    shards.export_shards(raw_events(spark, data_dir), output)
    return shards.summarize_shards(shards.read_shards_by_date_range(spark, output))


def dump_and_restore_flat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the flat event table as gzipped JSON Lines, restore it and profile the restored columns.

    An existing dump in `output` is reused only if the table has not changed since it was written.
    """
    output = output or new_output_path(spark, "handover")
    flat_events = repartition_small_input(
        read_table(spark, table_path(data_dir, "events_flat"))
    )
    folder = dump.get_or_create_dump(
        {dump.SINGLE_TABLE: flat_events},
        f"{output}/dumps",
        partial(dump.dump_table, flat_events),
    )
    return dump.profile_columns(
        dump.restore_table(spark, folder, output, "events_flat")
    )
