"""Partition-pruned reads and copy-on-write upserts and deletes for stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcart.functions.clock import MICROS_PER_WEEK, periods_since_epoch
from starcart.operators.frames import collect_distinct_values
from starcart.operators.joins import lookup_join
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore

_BUCKETS = "buckets"


def week_partition(micros: Column | str) -> Column:
    """Return the week partition for a timestamp. Late events and purchase links go back about a week."""
    return periods_since_epoch(
        F.col(micros) if isinstance(micros, str) else micros, MICROS_PER_WEEK
    )


def bucket_partition(store: TableStore, *key_cols: str) -> Column:
    """Return the hash bucket for a key, for tables that are looked up by key rather than by time.

    The bucket count is read from `spark.starcart.stream.buckets` on first use and then fixed for the store.
    """
    num_buckets = store.notes.setdefault(
        _BUCKETS, int(store.spark.conf.get("spark.starcart.stream.buckets", "16"))
    )
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_buckets))


def read_affected_partitions(
    store: TableStore, table: str, df: DataFrame, partition: Column, default: StructType
) -> DataFrame:
    """Read only the table partitions that the rows of `df` map to."""
    return store.read(
        table,
        collect_distinct_values(df, partition) if store.partitions(table) else None,
        default,
    )


def apply_changes(
    store: TableStore,
    table: str,
    key_cols: Sequence[str],
    deletes: DataFrame,
    inserts: DataFrame,
    partition: Column | None = None,
) -> None:
    """Delete the rows whose keys appear in `deletes`, then append `inserts`. Key matching is null-safe.

    The key lookup scans only the key columns of the partitions that `deletes` maps to.
    """
    partitions = (
        collect_distinct_values(deletes, partition)
        if partition is not None and table in store
        else None
    )
    affected_files = []
    if store.paths(table, partitions):
        stored = store.read(table, partitions)
        delete_keys = deletes.select(*key_cols)
        matched = lookup_join(
            stored.select(*key_cols, "_metadata.file_path"),
            delete_keys,
            key_cols,
            "left_semi",
            nulls_match=True,
        )
        if affected_files := [
            unquote(file)
            for file in collect_distinct_values(matched, F.col("file_path"))
        ]:
            file_rows = store.spark.read.schema(stored.schema).parquet(*affected_files)
            inserts = lookup_join(
                file_rows, delete_keys, key_cols, "left_anti", nulls_match=True
            ).unionByName(inserts)
    store.append(table, inserts, partition, replacing=affected_files)


def upsert(
    store: TableStore,
    table: str,
    key_cols: Sequence[str],
    df: DataFrame,
    partition: Column | None = None,
) -> None:
    """Upsert `df` into the table on `key_cols`. The key must determine the partition."""
    df = materialize(df) if table in store else df
    apply_changes(store, table, key_cols, df, df, partition)
