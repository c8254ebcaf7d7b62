"""Data quality checks and listings for the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.operators.frames import count_rows_by_table
from starcart.quality import checks, listings, loads
from starcart.schemas import EVENT_KEY, STAR_SCHEMA
from starcart.sources.datasets import read_flat_events, open_warehouse
from starcart.sources.scratch import new_output_path
from starcart.sources.store import TableStore


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the eight warehouse tables."""
    warehouse = open_warehouse(spark, data_dir)
    return count_rows_by_table({table: warehouse[table] for table in STAR_SCHEMA})


def unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the event key and the dimensions' natural keys are unique."""
    event_key_result = checks.check_uniqueness(
        "events_flat", read_flat_events(spark, data_dir), EVENT_KEY
    )
    return event_key_result.unionByName(
        checks.check_natural_keys(open_warehouse(spark, data_dir))
    )


def fk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of every foreign key."""
    return checks.check_foreign_keys(open_warehouse(spark, data_dir))


def scd2_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SKUs with an invalid SCD2 price history."""
    return checks.find_invalid_histories(open_warehouse(spark, data_dir).producto)


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in every warehouse column and check that required columns have none."""
    return checks.check_required_columns(open_warehouse(spark, data_dir))


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose line total differs from their reported value."""
    return checks.find_unreconciled_orders(read_flat_events(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's event count with its weekday baseline to detect missing or duplicate loads."""
    return loads.check_daily_volumes(open_warehouse(spark, data_dir))


def repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate sale lines."""
    return loads.find_duplicate_sales(open_warehouse(spark, data_dir))


def inspect_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the warehouse listings and return the event listing with line numbers."""
    store = TableStore(spark, output or new_output_path(spark, "listings"))
    listings.write_listings(open_warehouse(spark, data_dir), store)
    return listings.read_listing(store, "events")
