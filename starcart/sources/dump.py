"""Dump and restore tables as gzipped JSON Lines, with a manifest that records their schemas.

JSON is used instead of CSV because it distinguishes null, the empty string and the string `null`, and
escapes line breaks, so every value round-trips unchanged.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import fingerprint, quoted
from starcart.schemas import STRING
from starcart.session import run_concurrently
from starcart.sources.files import Location
from starcart.sources.store import TableStore

# Gzip files are not splittable, so file size limits the parallelism of a restore.
ROWS_PER_FILE = 500_000
SINGLE_TABLE = "rows"

_MANIFEST_FILE = "_dump.json"
_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def has_dump(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a complete dump."""
    return (Location(spark, folder) / _MANIFEST_FILE).exists()


def dump_tables(
    tables: Mapping[str, DataFrame],
    folder: str,
    metadata: Any = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Dump the tables and optional JSON-serializable `metadata` to a folder that has no complete dump.

    The manifest is written last and records each table's schema, fingerprint and data location.
    An interrupted dump can therefore be retried in the same folder.
    """
    spark = next(iter(tables.values())).sparkSession
    if has_dump(spark, folder):
        raise FileExistsError(f"{folder} already holds a dump")

    def write_table(name: str, rows: DataFrame) -> dict[str, Any]:
        subfolder = f"{name}-{uuid.uuid4().hex}"
        writer = rows.write.options(
            compression="gzip", maxRecordsPerFile=rows_per_file, **_FORMATS
        )
        signature, _ = run_concurrently(
            spark,
            lambda: _compute_table_signature(rows),
            lambda: writer.json(f"{folder}/{subfolder}"),
        )
        return {"files": subfolder, "identity": signature}

    entries = run_concurrently(
        spark, *(partial(write_table, name, rows) for name, rows in tables.items())
    )
    manifest = {"tables": dict(zip(tables, entries)), "notes": metadata}
    (Location(spark, folder) / _MANIFEST_FILE).create_with_text(json.dumps(manifest))


def get_or_create_dump(
    tables: Mapping[str, DataFrame], root: str, write_dump: Callable[[str], None]
) -> str:
    """Return the latest dump folder under `root` if it matches `tables`, or a new one created by `write_dump`."""
    spark = next(iter(tables.values())).sparkSession
    dump_count = sum(
        has_dump(spark, f"{root}/{name}")
        for name in Location(spark, root).names()
        if name.isdigit()
    )
    if dump_count:
        signatures = {
            name: entry["identity"]
            for name, entry in _read_manifest(spark, f"{root}/{dump_count}")[
                "tables"
            ].items()
        }
        if signatures == dict(
            zip(
                tables,
                run_concurrently(
                    spark,
                    *(
                        partial(_compute_table_signature, rows)
                        for rows in tables.values()
                    ),
                ),
            )
        ):
            return f"{root}/{dump_count}"
    write_dump(f"{root}/{dump_count + 1}")
    return f"{root}/{dump_count + 1}"


def read_dump(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], Any]:
    """Read the tables and metadata of a complete dump.

    Store the tables and check them with `verify_restored_tables` before relying on them.
    """
    manifest = _read_manifest(spark, folder)

    def read_table(entry: dict[str, Any]) -> DataFrame:
        reader = spark.read.schema(StructType.fromJson(entry["identity"]["schema"]))
        return reader.options(mode="FAILFAST", **_FORMATS).json(
            f"{folder}/{entry['files']}"
        )

    return {
        name: read_table(entry) for name, entry in manifest["tables"].items()
    }, manifest["notes"]


def verify_restored_tables(
    restored_tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Raise ValueError if a restored table's fingerprint does not match the dump manifest."""
    spark = next(iter(restored_tables.values())).sparkSession
    entries = _read_manifest(spark, folder)["tables"]
    digests = run_concurrently(
        spark, *(partial(fingerprint, rows) for rows in restored_tables.values())
    )
    for name, digest in zip(restored_tables, digests):
        if digest != entries[name]["identity"]["fingerprint"]:
            raise ValueError(f"the {name} in {folder} differ from what was dumped")


def dump_table(
    rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Dump a single table with `dump_tables`."""
    dump_tables({SINGLE_TABLE: rows}, folder, rows_per_file=rows_per_file)


def restore_table(spark: SparkSession, folder: str, root: str, table: str) -> DataFrame:
    """Restore a single-table dump as `table` in the store at `root`, committing only if verification passes."""
    store = TableStore(spark, root)
    store.replace(table, read_dump(spark, folder)[0][SINGLE_TABLE])
    restored_df = store.read(table)
    verify_restored_tables({SINGLE_TABLE: restored_df}, folder)
    store.commit()
    return restored_df


def profile_columns(rows: DataFrame) -> DataFrame:
    """Count rows, nulls, empty strings and characters for each column in a single scan."""

    def profile_field(field: StructField) -> Column:
        string_value = (
            F.col(quoted(field.name))
            if field.dataType == STRING
            else F.lit(None).cast(STRING)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(quoted(field.name))).alias("null_count"),
            F.count_if(string_value == "").alias("empty_count"),
            sum_or_zero(F.length(string_value)).alias("char_count"),
        )

    return rows.agg(F.array(*map(profile_field, rows.schema)).alias("columns")).select(
        F.inline("columns")
    )


def _compute_table_signature(rows: DataFrame) -> dict[str, Any]:
    return {"schema": rows.schema.jsonValue(), "fingerprint": fingerprint(rows)}


def _read_manifest(spark: SparkSession, folder: str) -> dict[str, Any]:
    if not has_dump(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete dump")
    return json.loads((Location(spark, folder) / _MANIFEST_FILE).read_text())
