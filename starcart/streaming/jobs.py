"""Registry of streaming jobs and their input schemas."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from starcart.schemas import EVENT_LINE, FLAT_EVENT, RAW_EVENT, STAR_SCHEMA
from starcart.sources.datasets import open_warehouse
from starcart.streaming import carts, dimensions, events, refresh, sessions, totals
from starcart.streaming.runner import read_stream, run

# Limits the work lost when a micro-batch fails while processing a large backlog.
FILES_PER_BATCH = 10_000


class Job(NamedTuple):
    schema: StructType
    writer: Callable[..., DataStreamWriter]
    needs_warehouse: bool = False


JOBS = {
    "flatten": Job(RAW_EVENT, events.flat_writer),
    "unique-events": Job(EVENT_LINE, events.unique_writer),
    "hourly-funnel": Job(RAW_EVENT, totals.hourly_funnel_writer),
    "category-sales": Job(
        STAR_SCHEMA["fact_ventas"], totals.category_sales_writer, needs_warehouse=True
    ),
    "sessions": Job(RAW_EVENT, sessions.sessions_writer),
    "carts": Job(RAW_EVENT, carts.carts_writer),
    "pages": Job(FLAT_EVENT, dimensions.pages_writer, needs_warehouse=True),
    "price-history": Job(RAW_EVENT, dimensions.price_history_writer),
    "warehouse": Job(FLAT_EVENT, refresh.warehouse_writer),
}


def run_job(
    spark: SparkSession,
    name: str,
    source_path: str,
    root: str,
    warehouse: str | None = None,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Run the named job on the Parquet files at `source_path`, storing its tables and checkpoint under `root`.

    The job stops once all available files are processed, unless `trigger_interval` is set to poll for new ones.
    """
    job = JOBS[name]
    if job.needs_warehouse and not warehouse:
        raise ValueError(f"the job {name} needs the location of a warehouse")
    extra_args = [open_warehouse(spark, warehouse)] if job.needs_warehouse else []
    run(
        job.writer(
            read_stream(spark, source_path, job.schema, files_per_batch),
            root,
            *extra_args,
        ),
        trigger_interval,
    )
