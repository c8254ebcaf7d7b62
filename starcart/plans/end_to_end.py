"""End-to-end pipeline from the raw export to the star schema, in three stages under one root directory.

    <root>/shards      the daily shards
    <root>/flat        a store with the flat table and the quarantined duplicate events
    <root>/warehouse   a store with the star schema

Each stage reads the previous stage's output and records its lineage, so a rerun skips completed
stages. New rows are exported and the affected days are flattened. The star schema is then fully
rebuilt, because a late-arriving price or purchase can change any of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcart.ingest import flatten, repeats
from starcart.ingest.flat_table import FLAT_TABLE, update_flat
from starcart.operators.frames import count_rows_by_table
from starcart.plans import warehouse_jobs
from starcart.sources import shards
from starcart.sources.store import TableStore
from starcart.warehouse.loading import LOADED_BATCHES


def run(raw_df: DataFrame, root: str) -> DataFrame:
    """Run the export, flatten and build stages and return the row count of each output table."""
    spark = raw_df.sparkSession
    flatten.require_event_columns(raw_df)
    shards.export_shards(raw_df, f"{root}/shards")
    exported_df = shards.read_shards_by_date_range(spark, f"{root}/shards")

    flat_store = TableStore(spark, f"{root}/flat")
    update_flat(f"{root}/shards", flat_store)

    warehouse_store = TableStore(spark, f"{root}/warehouse")
    batch_id = f"{FLAT_TABLE}@{flat_store.version}"
    if batch_id not in warehouse_store.notes.get(LOADED_BATCHES, []):
        warehouse_jobs.build(flat_store.read(FLAT_TABLE), warehouse_store, batch_id)

    staging_tables = {
        "shards": exported_df,
        FLAT_TABLE: flat_store.read(FLAT_TABLE),
        repeats.DUPLICATES_TABLE: flat_store.read(repeats.DUPLICATES_TABLE),
    }
    return count_rows_by_table(staging_tables).unionByName(
        warehouse_jobs.count_table_rows(warehouse_store)
    )
