"""Export the star schema as a single dump and restore all its tables atomically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import union_all
from starcart.quality import checks
from starcart.schemas import DATE, STAR_SCHEMA, STRING, TIMESTAMP
from starcart.session import run_concurrently
from starcart.sources import dump
from starcart.sources.datasets import Warehouse, exported_name
from starcart.sources.store import TableStore
from starcart.warehouse import loading

_NUMERIC_CONVERTERS = {STRING: F.length, DATE: F.unix_date, TIMESTAMP: F.unix_micros}


def dump_warehouse(
    warehouse: Warehouse, folder: str, loaded_batches: Sequence[str] = ()
) -> None:
    """Dump all eight tables, with their foreign key counts and loaded batch ids.

    A warehouse opened from a store is a snapshot of one commit, unaffected by concurrent loads.
    """
    metadata = {
        "references": _collect_foreign_key_counts(warehouse),
        "loaded_batches": list(loaded_batches),
    }
    dump.dump_tables(warehouse.tables(), folder, metadata)


def restore_warehouse(folder: str, store: TableStore) -> Warehouse:
    """Restore a dump as the store's star schema in one commit, after verifying its rows and foreign key counts.

    Data quality issues present in the source are preserved and do not fail verification.
    """
    tables, metadata = dump.read_dump(store.spark, folder)
    if tables.keys() != STAR_SCHEMA.keys():
        raise ValueError(f"{folder} is not the dump of a warehouse")
    loading.reset_warehouse(store)
    loading.write_tables(store, tables)
    restored = Warehouse.in_store(store)
    _, foreign_key_counts = run_concurrently(
        store.spark,
        lambda: dump.verify_restored_tables(restored.tables(), folder),
        lambda: _collect_foreign_key_counts(restored),
    )
    if foreign_key_counts != metadata["references"]:
        raise ValueError(f"the references in {folder} differ from what was dumped")
    store.notes[loading.LOADED_BATCHES] = metadata["loaded_batches"]
    store.commit()
    return restored


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return per-column control totals for source-to-target reconciliation: row, null and orphan counts and a sum.

    Strings are summed by length, true as 1, and dates and timestamps as epoch days and epoch microseconds.
    """

    def profile_column(field: StructField) -> Column:
        numeric_value = _NUMERIC_CONVERTERS.get(field.dataType, F.col)(field.name).cast(
            "decimal(28,2)"
        )
        return F.struct(
            F.lit(field.name).alias("columna"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            sum_or_zero(numeric_value).cast("decimal(38,2)").alias("total"),
        )

    column_stats = union_all(
        df.agg(F.array(*map(profile_column, df.schema)).alias("columns")).select(
            F.lit(exported_name(table)).alias("tabla"), F.inline("columns")
        )
        for table, df in warehouse.tables().items()
    )
    return column_stats.join(
        checks.check_foreign_keys(warehouse), ["tabla", "columna"], "left"
    ).select("tabla", "columna", "row_count", "null_count", "orphan_rows", "total")


def _collect_foreign_key_counts(warehouse: Warehouse) -> list[list]:
    return sorted(map(list, checks.check_foreign_keys(warehouse).collect()))
