"""Run warehouse jobs.

A table argument is a Parquet file or directory, or `<store>/<table>` for a table committed by another job.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcart import catalog
from starcart.analytics.views import register_views
from starcart.functions.clock import MICROS_PER_DAY
from starcart.ingest import flat_table, flatten, json_lines, late_events
from starcart.operators.frames import count_rows_by_table
from starcart.plans import (
    end_to_end,
    erasure,
    handover,
    repair,
    reports,
    warehouse_jobs,
)
from starcart.quality import checks, listings
from starcart.schemas import PARAM_KEYS
from starcart.session import get_session
from starcart.sources import dump, shards
from starcart.sources.datasets import Warehouse, open_warehouse, read_flat, read_table
from starcart.sources.store import TableStore
from starcart.streaming import jobs as streams
from starcart.warehouse.facts import DEFAULT_MATCH_CONFIG, MatchConfig
from starcart.warehouse.loading import LOADED_BATCHES, copy_tables


def export_command(spark: SparkSession, raw: str, folder: str) -> DataFrame:
    """Export raw events to daily shards, writing only the events that are missing from them."""
    shards.export_shards(read_table(spark, raw), folder)
    return shards.summarize_shards(
        shards.read_shards_by_date_range(spark, folder)
    ).orderBy("event_date")


def flatten_command(
    spark: SparkSession,
    raw: str,
    store: str,
    first_day: str | None = None,
    last_day: str | None = None,
    params: str | None = None,
    all_params: bool = False,
) -> DataFrame:
    """Write `<store>/events_flat` from raw events or days of a folder of shards. --params is a list like a,b,c."""
    if shards.list_shards(spark, raw):
        events = shards.read_shards_by_date_range(spark, raw, first_day, last_day)
    elif first_day or last_day:
        raise ValueError(
            f"days can only be chosen from a folder of shards, and {raw} has none"
        )
    else:
        events = read_table(spark, raw)
    keys = params.split(",") if params else PARAM_KEYS
    return flatten.table_report(
        flat_table.write_flat(
            events, TableStore(spark, store), None if all_params else keys
        )
    )


def ingest_command(spark: SparkSession, lines: str, store: str) -> DataFrame:
    """Load JSON lines into `<store>/raw_events`, routing invalid records to `<store>/quarantine`."""
    tables = json_lines.ingest_lines(read_table(spark, lines), store)
    return json_lines.get_line_statuses(tables).groupBy("status").count()


def merge_late_command(spark: SparkSession, raw: str, store: str) -> DataFrame:
    """Merge late-arriving raw events into `<store>/events_by_day`, skipping those already present."""
    return count_rows_by_table(
        {
            late_events.EVENTS_BY_DAY_TABLE: late_events.merge_events(
                read_table(spark, raw), store
            )
        }
    )


def dump_command(spark: SparkSession, table: str, folder: str) -> None:
    """Dump a table to a new directory as compressed text, along with its schema."""
    dump.dump_table(read_table(spark, table), folder)


def restore_command(
    spark: SparkSession, folder: str, store: str, table: str = "events_flat"
) -> DataFrame:
    """Restore a dump as `<store>/<table>` if it passes integrity checks."""
    return dump.profile_columns(dump.restore_table(spark, folder, store, table))


def build_command(
    spark: SparkSession,
    flat: str,
    warehouse: str,
    batch_id: str | None = None,
    link_days: int = DEFAULT_MATCH_CONFIG.link_window // MICROS_PER_DAY,
    partial_devices: bool = False,
) -> DataFrame:
    """Build the star schema from flat events, overwriting any previous build."""
    store = TableStore(spark, warehouse)
    warehouse_jobs.build(
        read_flat(spark, flat),
        store,
        batch_id,
        MatchConfig(link_days * MICROS_PER_DAY, partial_devices),
    )
    return warehouse_jobs.count_table_rows(store)


def load_command(
    spark: SparkSession,
    flat: str,
    warehouse: str,
    batch_id: str | None = None,
    start_from: str | None = None,
    link_days: int = DEFAULT_MATCH_CONFIG.link_window // MICROS_PER_DAY,
    partial_devices: bool = False,
) -> DataFrame:
    """Load a batch of flat events idempotently. A new warehouse can be seeded with a copy of existing tables."""
    store = TableStore(spark, warehouse)
    if start_from:
        copy_tables(open_warehouse(spark, start_from), store)
    match_config = MatchConfig(link_days * MICROS_PER_DAY, partial_devices)
    if not warehouse_jobs.load_batch(
        read_flat(spark, flat), store, batch_id, match_config
    ):
        print("This batch is already in the warehouse.")
    return warehouse_jobs.count_table_rows(store)


def run_all_command(spark: SparkSession, raw: str, root: str) -> DataFrame:
    """Run the export, flatten and build stages end to end, skipping completed stages."""
    return end_to_end.run(read_table(spark, raw), root)


def check_command(spark: SparkSession, warehouse: str) -> None:
    """Validate keys, required columns, foreign keys and price histories; exit with status 1 on a violation."""
    checks.validate(open_warehouse(spark, warehouse))


def dump_warehouse_command(spark: SparkSession, warehouse: str, folder: str) -> None:
    """Dump a consistent snapshot of all eight tables to a new directory as compressed text."""
    store = TableStore(spark, warehouse)
    source = (
        Warehouse.in_store(store) if store.version else open_warehouse(spark, warehouse)
    )
    handover.dump_warehouse(source, folder, store.notes.get(LOADED_BATCHES, []))


def restore_warehouse_command(
    spark: SparkSession, folder: str, warehouse: str
) -> DataFrame:
    """Atomically restore a dump as the star schema at WAREHOUSE if it passes integrity checks."""
    return count_rows_by_table(
        handover.restore_warehouse(folder, TableStore(spark, warehouse)).tables()
    )


def repair_command(spark: SparkSession, warehouse: str, store: str) -> DataFrame:
    """Write a copy of the warehouse without doubled dimension rows and references that point nowhere."""
    return repair.repair_foreign_keys(
        open_warehouse(spark, warehouse), TableStore(spark, store)
    )


def erase_command(
    spark: SparkSession, raw: str, flat: str, warehouse: str, store: str
) -> DataFrame:
    """Write copies of the event, user and fact tables, excluding users who opted out of tracking."""
    tables = (
        read_table(spark, raw),
        read_table(spark, flat),
        open_warehouse(spark, warehouse),
    )
    return erasure.erase_opted_out(*tables, TableStore(spark, store))


def inspect_command(
    spark: SparkSession, warehouse: str, store: str, user: int = listings.DEFAULT_USER
) -> DataFrame:
    """Write sorted listings of the warehouse and show one user's events."""
    table_store = TableStore(spark, store)
    listings.write_listings(open_warehouse(spark, warehouse), table_store, user)
    return table_store.read("user_events")


def publish_command(
    spark: SparkSession, warehouse: str, flat: str, store: str
) -> DataFrame:
    """Write each standard report to `<store>/<report>`."""
    return reports.publish(
        open_warehouse(spark, warehouse),
        read_flat(spark, flat),
        TableStore(spark, store),
    )


def stream_command(
    spark: SparkSession,
    job: str,
    source: str,
    store: str,
    warehouse: str | None = None,
    every: str | None = None,
    files_per_batch: int = streams.FILES_PER_BATCH,
) -> None:
    """Run a streaming job on the available files, or keep it running on a trigger interval with --every "1 minute"."""
    streams.run_job(spark, job, source, store, warehouse, every, files_per_batch)


def query_command(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a data directory or, if it needs only the star schema, on a warehouse."""
    return catalog.queries()[name](spark, data_dir)


def sql_command(
    spark: SparkSession, warehouse: str, statement: str, flat: str | None = None
) -> DataFrame:
    """Run Spark SQL on the views fecha, usuario, ..., ventas, eventos and, with --flat, the staged events."""
    register_views(
        open_warehouse(spark, warehouse), read_flat(spark, flat) if flat else None
    )
    return spark.sql(statement)


def show_command(spark: SparkSession, table: str) -> DataFrame:
    """Show the first rows of a table."""
    return read_table(spark, table)


def unused_command(spark: SparkSession, store: str) -> None:
    """List the directories and files that a store no longer needs. Nothing is deleted."""
    for path in TableStore(spark, store).unused_paths():
        print(path)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "export": export_command,
    "flatten": flatten_command,
    "ingest": ingest_command,
    "merge-late": merge_late_command,
    "dump": dump_command,
    "restore": restore_command,
    "build": build_command,
    "load": load_command,
    "run-all": run_all_command,
    "check": check_command,
    "dump-warehouse": dump_warehouse_command,
    "restore-warehouse": restore_warehouse_command,
    "repair": repair_command,
    "erase": erase_command,
    "inspect": inspect_command,
    "publish": publish_command,
    "stream": stream_command,
    "query": query_command,
    "sql": sql_command,
    "show": show_command,
    "unused": unused_command,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(prog="starcart", description=__doc__)
    subcommands = parser.add_subparsers(dest="command", required=True)
    choices = {"job": list(streams.JOBS), "name": list(catalog.queries())}
    for name, command in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is inspect.Parameter.empty:
                allowed = choices.get(parameter.name)
                help_text = ", ".join(allowed or [])
                subcommand.add_argument(
                    parameter.name,
                    metavar=parameter.name.upper(),
                    choices=allowed,
                    help=help_text,
                )
            elif parameter.default is False:
                subcommand.add_argument(option, action="store_true")
            else:
                arg_type = int if isinstance(parameter.default, int) else str
                subcommand.add_argument(
                    option, type=arg_type, default=parameter.default
                )
        subcommand.add_argument(
            "--rows", type=int, default=30, help="how many rows of the result to show"
        )
        subcommand.add_argument(
            "--save",
            metavar="FOLDER",
            help="a new folder for the whole result, as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    command = COMMANDS[options.pop("command")]
    num_rows = options.pop("rows")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starcart").setLevel(logging.INFO)
    spark = get_session()
    try:
        result = command(spark, **options)
    except checks.ConstraintViolation as violation:
        print(violation, file=sys.stderr)
        return 1
    if result is not None:
        if output_path:
            result.write.parquet(output_path)
            result = spark.read.parquet(output_path)
        result.show(num_rows, truncate=False)
    return 0
