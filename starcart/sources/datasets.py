"""Readers for job inputs: individual tables, the event tables in a data folder, and warehouses.

A data folder holds one `<name>.parquet` file or folder per table: `raw_events`, `event_lines`,
`events_flat`, and the star schema as `dw_fecha`, `dw_ventas` and so on.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from starcart.operators.frames import conform_to_schema
from starcart.schemas import EVENT_KEY, EVENT_LINE, FLAT_EVENT, STAR_SCHEMA
from starcart.sources.files import Location, count_input_files
from starcart.sources.store import TableStore


class Warehouse:
    """Lazy access to the eight tables of the star schema."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = open_table

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        return {table: self[table] for table in STAR_SCHEMA}

    @classmethod
    def in_store(cls, store: TableStore) -> Warehouse:
        """Open the store's star schema, including uncommitted writes. Tables not yet written are empty."""
        return cls(
            lambda table: store.read(table, default=STAR_SCHEMA[table]).selectExpr(
                *STAR_SCHEMA[table].names
            )
        )

    fecha = property(lambda self: self["dim_fecha"], doc="Dates.")
    usuario = property(lambda self: self["dim_usuario"], doc="Users.")
    dispositivo = property(lambda self: self["dim_dispositivo"], doc="Device profiles.")
    categoria = property(lambda self: self["dim_categoria"], doc="Product categories.")
    producto = property(
        lambda self: self["dim_producto"], doc="Price versions of each SKU."
    )
    pagina = property(lambda self: self["dim_pagina"], doc="Pages.")
    ventas = property(
        lambda self: self["fact_ventas"], doc="Sales, one row per purchased item."
    )
    eventos = property(
        lambda self: self["fact_eventos"], doc="Events, one row per item."
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return posixpath.join(str(data_dir), f"{name}.parquet")


def exported_name(table: str) -> str:
    """Return a star-schema table's name in a data folder, e.g. `dw_fecha` for `dim_fecha`."""
    return "dw_" + table.partition("_")[2]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, or a committed table given as `<store root>/<table>`."""
    root, name = posixpath.split(str(path).rstrip("/"))
    store = TableStore(spark, root or ".")
    return store.read(name) if name in store else spark.read.parquet(str(path))


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat event table and conform it to the standard schema. Missing optional columns are null."""
    df = read_table(spark, path)
    if missing_columns := [
        name for name in ("event_date", *EVENT_KEY) if name not in df.columns
    ]:
        raise ValueError(
            f"{path} is no flat event table: it lacks {', '.join(missing_columns)}"
        )
    if "event_params" in df.columns:
        raise ValueError(f"{path} holds raw events, which must be flattened first")
    return conform_to_schema(df, FLAT_EVENT)


def repartition_small_input(
    df: DataFrame, bytes_per_task: int = 128 * 1024
) -> DataFrame:
    """Repartition a few small files across cores before expensive parsing; return larger inputs unchanged.

    JSON compresses so well that a file Spark reads in a single task can take seconds to parse.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if not 0 < count_input_files(df) <= num_cores // 4:
        return df
    num_tasks = (
        sum(Location(spark, unquote(file)).size() for file in df.inputFiles())
        // bytes_per_task
    )
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks <= 8 * num_cores
        else df
    )


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nested event export, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, "raw_events"))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of events delivered as JSON lines."""
    return spark.read.schema(EVENT_LINE).parquet(table_path(data_dir, "event_lines"))


def read_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flat event table with the standard schema."""
    return spark.read.schema(FLAT_EVENT).parquet(table_path(data_dir, "events_flat"))


def open_warehouse(spark: SparkSession, path: str) -> Warehouse:
    """Open the warehouse committed at `path`, falling back to the `dw_` tables in that data folder."""
    store = TableStore(spark, path)
    if any(table in store for table in STAR_SCHEMA):
        return Warehouse.in_store(store)
    return Warehouse(
        lambda table: spark.read.schema(STAR_SCHEMA[table]).parquet(
            table_path(path, exported_name(table))
        )
    )
