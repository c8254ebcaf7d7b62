"""Entry points that run a streaming job on the available files in a data directory and return its table.

Rerunning a job with the same `output` resumes from its checkpoint. Without `output`, the job starts
from scratch in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcart.ingest.late_events import EVENTS_BY_DAY_TABLE
from starcart.quality import checks
from starcart.schemas import EVENT_KEY, RAW_EVENT
from starcart.sources.datasets import Warehouse, open_warehouse, table_path
from starcart.sources.scratch import new_output_path
from starcart.sources.store import TableStore
from starcart.streaming import carts, dimensions, events, refresh, sessions, totals
from starcart.streaming.jobs import run_job


def stream_flatten_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append incoming raw events to the flat table and return a summary by day and event name."""
    store = _run_until_caught_up(spark, "flatten", data_dir, "raw_events", output)
    return events.summarize_flat_events(
        events.read_committed_flat(spark, store.root.path)
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate and store incoming JSON events, and return the stored event keys."""
    store = _run_until_caught_up(
        spark, "unique-events", data_dir, "event_lines", output
    )
    return store.read(EVENTS_BY_DAY_TABLE, default=RAW_EVENT).select(*EVENT_KEY)


def stream_hourly_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming raw events into a funnel by hour and device type."""
    store = _run_until_caught_up(spark, "hourly-funnel", data_dir, "raw_events", output)
    return store.read(totals.HOURLY_FUNNEL, default=totals.HOURLY_FUNNEL_SCHEMA)


def stream_category_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate incoming sales into units and revenue by day and category."""
    store = _run_until_caught_up(spark, "category-sales", data_dir, "dw_ventas", output)
    return store.read(totals.CATEGORY_SALES, default=totals.CATEGORY_SALES_SCHEMA)


def stream_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize incoming raw events and return the sessions."""
    store = _run_until_caught_up(spark, "sessions", data_dir, "raw_events", output)
    return store.read(sessions.SESSIONS, default=sessions.SCHEMA)


def stream_cart_abandonment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track cart additions in incoming raw events and return each with its status."""
    store = _run_until_caught_up(spark, "carts", data_dir, "raw_events", output)
    return store.read(carts.ADDITIONS, default=carts.SCHEMA)


def stream_upsert_pagina(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pages from incoming flat events and return the updated page dimension."""
    pages = dimensions.read_dimension(
        _run_until_caught_up(spark, "pages", data_dir, "events_flat", output),
        "dim_pagina",
    )
    stored_ids = open_warehouse(spark, data_dir).pagina.selectExpr(
        "id", "id AS stored_id"
    )
    return pages.join(stored_ids, "id", "left").select(
        "url", "nombre", "event_count", "stored_id"
    )


def stream_price_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the price history from incoming raw events and return it."""
    store = _run_until_caught_up(spark, "price-history", data_dir, "raw_events", output)
    return dimensions.read_dimension(store, "dim_producto").select(
        "sku",
        "precio",
        "producto_activo_desde",
        "producto_activo_hasta",
        "is_current",
        "flag_cambio_precio",
    )


def stream_warehouse_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the star schema from incoming flat events and return a summary of its rows and links."""
    warehouse = Warehouse.in_store(
        _run_until_caught_up(spark, "warehouse", data_dir, "events_flat", output)
    )
    checks.require_passed(
        "foreign keys that point nowhere", checks.check_foreign_keys(warehouse)
    )
    return refresh.summary(warehouse)


def _run_until_caught_up(
    spark: SparkSession,
    job_name: str,
    data_dir: str,
    source_table: str,
    output: str | None,
) -> TableStore:
    root = output or new_output_path(spark, job_name)
    run_job(
        spark, job_name, table_path(data_dir, source_table), root, warehouse=data_dir
    )
    return TableStore(spark, root)
