"""Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones are durable, and retrying an
append creates duplicates. Jobs therefore write every change to a new directory and then publish a
small JSON manifest that lists each table's directories or individual files:

    <root>/<table>/<write id>/[store_side=<flag>/][store_part=<value>/]*.parquet
    <root>/_commits/0000000007.json

Readers use the latest commit. An interrupted job leaves only directories that no commit
references, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart.operators.frames import create_empty_df
from starcart.sources.files import NO_SUCCESS_MARKER_OPTIONS, Location

log = logging.getLogger(__name__)

_PART, _SIDE = "store_part", "store_side"
_WRITE_FOLDER = re.compile(r".+/[0-9a-f]{32}")


class TableStore:
    """A snapshot of the tables under one root directory, as of the latest commit.

    Writes are visible to this instance immediately and to other readers after `commit`. `notes` holds small
    JSON metadata values that are committed with the tables, such as the batches already applied.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._commits = self.root / "_commits"
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((self._commits / commit_files[-1]).read_text())
            if commit_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def partitions(self, table: str) -> list[str]:
        """Return the values of the table's non-empty partitions as strings."""
        return sorted(
            {_parse_partition_value(entry) for entry in self._entries(table)} - {""}
        )

    def paths(self, table: str, partitions: Iterable[Any] | None = None) -> list[str]:
        """Return the table's Parquet directories and files, optionally limited to `partitions`."""
        return [
            f"{self.root.path}/{entry}" for entry in self._entries(table, partitions)
        ]

    def read(
        self,
        table: str,
        partitions: Iterable[Any] | None = None,
        default: StructType | None = None,
    ) -> DataFrame:
        """Read a table. If it does not exist and a `default` schema is given, return an empty DataFrame."""
        if table not in self and default is None:
            raise FileNotFoundError(f"no table {table} in {self.root.path}")
        return self._read(
            self._schema(table) if table in self else default,
            self._entries(table, partitions),
        )

    def replace(
        self, table: str, df: DataFrame, partition: Column | None = None
    ) -> None:
        """Replace the table's contents with `df`. `partition` is an expression to partition by, such as a date."""
        self._write(table, df, partition, keep=[])

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        replacing: Iterable[str] = (),
    ) -> None:
        """Append `df` to the table, creating it if needed, and remove the files in `replacing` from the manifest."""
        replaced_files = {file[file.rindex(f"/{table}/") + 1 :] for file in replacing}
        affected_dirs = {posixpath.dirname(file) for file in replaced_files}
        entries = [
            entry for entry in self._entries(table) if entry not in affected_dirs
        ]
        for directory in affected_dirs.intersection(self._entries(table)):
            entries += [
                f"{directory}/{name}"
                for name in (self.root / directory).names()
                if name.endswith(".parquet")
            ]
        self._write(
            table,
            df,
            partition,
            keep=[entry for entry in entries if entry not in replaced_files],
        )

    def replace_both(
        self,
        df: DataFrame,
        flag_col: str,
        true_table: str,
        false_table: str,
        partition: Column | None = None,
        keep_partitions: Collection[Any] = (),
    ) -> None:
        """Split `df` into two tables in a single pass, on a boolean column that is not stored.

        Replaces the contents of both tables, except for the partitions in `keep_partitions`.
        """
        written = self._write_files(
            true_table, df.withColumnRenamed(flag_col, _SIDE), partition, levels=[_SIDE]
        )
        for table, side in ((true_table, "true"), (false_table, "false")):
            entries = self._entries(table, keep_partitions) + [
                entry for entry in written if f"/{_SIDE}={side}" in entry
            ]
            self._tables[table] = {
                "schema": df.drop(flag_col).schema.jsonValue(),
                "entries": entries,
            }

    def compact(self, max_appends: int = 32, threshold_bytes: int = 32 * 2**20) -> None:
        """Compact the last `max_appends` entries of each table or partition if all are below `threshold_bytes`."""
        for table in self.tables():
            by_partition = defaultdict(list)
            for entry in self._entries(table):
                by_partition[_parse_partition_value(entry)].append(entry)
            for value, entries in by_partition.items():
                recent = entries[-max_appends:]
                if len(recent) == max_appends and all(
                    (self.root / entry).size() < threshold_bytes for entry in recent
                ):
                    keep = [
                        entry for entry in self._entries(table) if entry not in recent
                    ]
                    df = self._read(self._schema(table), recent).hint("rebalance")
                    self._write(
                        table,
                        df,
                        F.lit(value) if value else None,
                        keep,
                        rebalance=False,
                    )

    def drop(self, *tables: str) -> None:
        """Drop the tables from the next commit without deleting their data files."""
        for table in tables:
            self._tables.pop(table, None)

    def commit(self) -> None:
        """Commit all pending writes and `notes` atomically.

        Raises FileExistsError if another job has committed since this store was opened. This is not a lock:
        on file systems where a rename overwrites its target, two concurrent commits can both succeed.
        """
        manifest = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._tables,
        }
        (self._commits / f"{manifest['version']:010d}.json").create_with_text(
            json.dumps(manifest)
        )
        self.version += 1
        log.info("committed version %d of %s", self.version, self.root.path)

    def unused_paths(self) -> list[str]:
        """Return orphaned paths from superseded or incomplete writes. They can be deleted while no job is running."""
        referenced = {entry for table in self._tables for entry in self._entries(table)}
        ancestor_dirs = {
            str(parent)
            for entry in referenced
            for parent in PurePosixPath(entry).parents
        }

        def find_orphans(entry: str) -> list[str]:
            if entry in ancestor_dirs:
                return [
                    path
                    for name in (self.root / entry).names()
                    for path in find_orphans(f"{entry}/{name}")
                ]
            return [] if entry in referenced else [f"{self.root.path}/{entry}"]

        subdirs = [
            f"{table}/{name}"
            for table in self.tables()
            for name in (self.root / table).names()
        ]
        write_dirs = [
            subdir
            for subdir in subdirs
            if _WRITE_FOLDER.fullmatch(subdir) and (self.root / subdir).names()
        ]
        return [path for write_dir in write_dirs for path in find_orphans(write_dir)]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _entries(
        self, table: str, partitions: Iterable[Any] | None = None
    ) -> list[str]:
        """Return the table's manifest entries: directory and file paths relative to the root."""
        entries = self._tables[table]["entries"] if table in self else []
        if partitions is None:
            return entries
        partition_values = set(map(str, partitions))
        return [
            entry
            for entry in entries
            if _parse_partition_value(entry) in partition_values
        ]

    def _read(self, schema: StructType, entries: list[str]) -> DataFrame:
        if not entries:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root.path}/{entry}" for entry in entries)
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None,
        keep: list[str],
        rebalance: bool = True,
    ) -> None:
        if keep and dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in self._schema(table)
        }:
            raise ValueError(
                f"the new rows of {table} do not have the columns of the stored ones"
            )
        written = self._write_files(table, df, partition, rebalance)
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "entries": keep + written,
        }

    def _write_files(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None,
        rebalance: bool = True,
        levels: Sequence[str] = (),
    ) -> list[str]:
        """Write to a new directory, partitioned by the `levels` columns and then `partition`; return its entries."""
        write_dir = f"{table}/{uuid.uuid4().hex}"
        if partition is not None:
            df = df.withColumn(_PART, partition)
            levels = [*levels, _PART]
            # Rebalancing writes a small partition as one file and splits a large one across many tasks.
            df = df.hint("rebalance", _PART) if rebalance else df
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(*levels).parquet(
            (self.root / write_dir).path
        )
        log.info("wrote %s/%s", self.root.path, write_dir)
        entries = [write_dir]
        for level in levels:
            entries = [
                f"{parent}/{name}"
                for parent in entries
                for name in (self.root / parent).names()
                if name.startswith(level)
            ]
        return entries


def _parse_partition_value(entry: str) -> str:
    return unquote(entry.partition(f"/{_PART}=")[2].partition("/")[0])
