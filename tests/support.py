"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from starcart.definitions import load_definition
from starcart.schemas import EVENT_LINE, FLAT_EVENT, RAW_EVENT, STAR_SCHEMA
from starcart.sources.datasets import Warehouse, exported_name

SCHEMAS = {
    "raw_events": RAW_EVENT,
    "event_lines": EVENT_LINE,
    "events_flat": FLAT_EVENT,
} | {exported_name(table): schema for table, schema in STAR_SCHEMA.items()}


class Stopped(Exception):
    """Raised by tests to stop a job at a chosen point."""


def stop(*_arguments, **_options):
    raise Stopped


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Build a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def make_warehouse(spark: SparkSession, **tables: list[dict]) -> Warehouse:
    """Build a warehouse from the given rows, leaving unspecified tables empty."""
    return Warehouse(
        lambda table: make_df(spark, tables.get(table, []), STAR_SCHEMA[table])
    )


def write_tables(
    data_dir: Path, tables: Mapping[str, list[dict]], part: int = 0
) -> str:
    """Write one Parquet part file for each given table under the data directory."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, SCHEMAS[name]),
            data_dir / f"{name}.parquet" / f"part-{part}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count occurrences of each row as a tuple, with timestamps in UTC and floats rounded to ten significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [column.to_pylist() for column in table.columns]
    return Counter(_normalize_value(row) for row in zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = (
        to_multiset(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else Counter(map(_normalize_value, expected))
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, missing: {list(expected_counts - actual_counts)[:3]}"


def assert_matches_definition(actual: pa.Table, name: str, data_dir: str) -> None:
    """Assert that the result matches the named SQL definition, ignoring surrogate key assignment order for new rows."""
    expected = connect_duckdb(data_dir).sql(load_definition(name)).to_arrow_table()
    if name.startswith("fact_"):
        assert sorted(actual[0].to_pylist()) == list(range(1, len(actual) + 1))
        actual = actual.remove_column(0)
    assert actual.column_names == expected.column_names
    if actual.column_names[:2] == ["id", "stored_id"]:
        assert all(
            stored_id in (None, row_id)
            for row_id, stored_id in to_multiset(actual.select([0, 1]))
        )
    elif not name.startswith("dim_") or name == "dim_fecha":
        assert_same_rows(actual, expected)
        return
    assert_same_rows(actual.select(["id"]), expected.select(["id"]))
    assert_same_rows(actual.drop_columns("id"), expected.drop_columns("id"))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return f"{value + 0.0:.10g}"
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value
