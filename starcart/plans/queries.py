"""Entry points for the large jobs on a data directory. `output` defaults to a path in the shared directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcart.plans import (
    end_to_end,
    erasure,
    handover,
    repair,
    reports,
    warehouse_jobs,
)
from starcart.sources.datasets import (
    read_flat_events,
    open_warehouse,
    raw_events,
    read_table,
    table_path,
)
from starcart.sources.dump import get_or_create_dump
from starcart.sources.scratch import new_output_path
from starcart.sources.store import TableStore
from starcart.warehouse.loading import copy_tables


def build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the star schema from the flat events and return each table's row count."""
    store = TableStore(spark, output or new_output_path(spark, "warehouse"))
    warehouse_jobs.build(read_flat_events(spark, data_dir), store)
    return warehouse_jobs.count_table_rows(store)


def incremental_warehouse_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the flat events into a copy of the stored warehouse and return each table's row count change."""
    store = TableStore(spark, output or new_output_path(spark, "warehouse"))
    copy_tables(open_warehouse(spark, data_dir), store)
    counts_before = warehouse_jobs.count_table_rows(store).toDF("tabla", "rows_before")
    warehouse_jobs.load_batch(read_flat_events(spark, data_dir), store)
    counts_after = warehouse_jobs.count_table_rows(store).toDF("tabla", "rows_after")
    return counts_before.join(counts_after, "tabla").selectExpr(
        "tabla", "rows_before", "rows_after - rows_before AS rows_added", "rows_after"
    )


def export_to_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the raw events into shards, the flat table and the star schema, and return all row counts."""
    return end_to_end.run(
        raw_events(spark, data_dir), output or new_output_path(spark, "end-to-end")
    )


def publish_analysis_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 22 standard reports and return their row counts."""
    store = TableStore(spark, output or new_output_path(spark, "reports"))
    return reports.publish(
        open_warehouse(spark, data_dir), read_flat_events(spark, data_dir), store
    )


def dump_and_restore_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dump the star schema as compressed text, restore it and profile the restored columns.

    An existing dump in `output` is reused only if no table has changed since it was written.
    """
    output = output or new_output_path(spark, "handover")
    source = open_warehouse(spark, data_dir)
    dump_dir = get_or_create_dump(
        source.tables(), f"{output}/dumps", partial(handover.dump_warehouse, source)
    )
    return handover.profile_warehouse(
        handover.restore_warehouse(dump_dir, TableStore(spark, output))
    )


def erase_opted_out_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the event, user and fact tables, excluding users who opted out of tracking, and return erasure counts."""
    store = TableStore(spark, output or new_output_path(spark, "erased"))
    flat_df = read_table(spark, table_path(data_dir, "events_flat"))
    return erasure.erase_opted_out(
        raw_events(spark, data_dir), flat_df, open_warehouse(spark, data_dir), store
    )


def repair_warehouse_references(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the stored warehouse, repairing key constraint violations, and return repair counts per foreign key."""
    store = TableStore(spark, output or new_output_path(spark, "mended"))
    return repair.repair_foreign_keys(open_warehouse(spark, data_dir), store)
