"""Write the flat table that the warehouse is built from, partitioned by day like the shards."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.ingest import flatten, repeats
from starcart.operators.frames import collect_distinct_values
from starcart.operators.joins import lookup_join
from starcart.schemas import EVENT_KEY, PARAM_KEYS
from starcart.sources import shards
from starcart.sources.files import Location
from starcart.sources.scratch import scratch_scope
from starcart.sources.store import TableStore

FLAT_TABLE = "events_flat"

_FLATTENED_BYTES = "flattened_bytes"


def write_flat(
    raw: DataFrame, store: TableStore, param_keys: Iterable[str] | None = PARAM_KEYS
) -> DataFrame:
    """Overwrite and return the store's flat table, deduplicated by event key. Duplicates go to a separate table.

    Each key in `param_keys` becomes a column. Pass None to include all parameters found in the data.
    """
    flatten.require_event_columns(raw)
    keys = flatten.find_param_keys(raw) if param_keys is None else param_keys
    with scratch_scope(store.spark):
        _write_flat_and_duplicates(
            store, repeats.flag_duplicates(flatten.filter_events(raw)), keys
        )
    store.notes.pop(_FLATTENED_BYTES, None)
    store.commit()
    return store.read(FLAT_TABLE)


def update_flat(shard_dir: str, store: TableStore) -> set[str]:
    """Incrementally update the standard flat table from a shard directory and return the days flattened.

    A day is flattened if its shard is new or has grown, or if one of its events is superseded by a duplicate
    in such a shard. For all other days, only the keys are read.
    """
    spark = store.spark
    event_date = F.col("event_date")
    day_by_path = shards.list_shards(spark, shard_dir)
    sizes = {day: Location(spark, path).size() for path, day in day_by_path.items()}
    previous_sizes = store.notes.get(_FLATTENED_BYTES)
    if sizes == previous_sizes:
        return set()
    # Shards are append-only. If one was deleted, reprocess all: any other may hold duplicates that must now be kept.
    previous_sizes = (
        previous_sizes
        if previous_sizes and previous_sizes.keys() <= sizes.keys()
        else {}
    )
    stale_days = {day for day in sizes if sizes[day] != previous_sizes.get(day)}

    events = flatten.filter_events(shards.read_shards(spark, list(day_by_path)))
    with scratch_scope(spark):
        duplicate_keys = repeats.repeated_keys(events)
        if previous_sizes:
            affected_keys = duplicate_keys.filter(
                F.col("_best.event_date").isin(*stale_days)
            )
            stale_days.update(
                collect_distinct_values(
                    lookup_join(events, affected_keys, EVENT_KEY, "left_semi"),
                    event_date,
                )
            )
        batch_df = spark.read.schema(events.schema).parquet(
            *(path for path in day_by_path if day_by_path[path] in stale_days)
        )
        _write_flat_and_duplicates(
            store,
            repeats.flag_duplicates(flatten.filter_events(batch_df), duplicate_keys),
            PARAM_KEYS,
            sizes.keys() - stale_days,
        )
    store.notes[_FLATTENED_BYTES] = sizes
    store.commit()
    return stale_days


def _write_flat_and_duplicates(
    store: TableStore,
    flagged_df: DataFrame,
    param_keys: Iterable[str],
    unchanged_days: Collection[str] = (),
) -> None:
    flat = flatten.flatten(
        flagged_df.withColumnRenamed("kept", "_kept"), param_keys, carry=["_kept"]
    )
    retained_partitions = [shards.SHARD_PREFIX + day for day in unchanged_days]
    store.replace_both(
        flat,
        "_kept",
        FLAT_TABLE,
        repeats.DUPLICATES_TABLE,
        shards.shard_name(),
        retained_partitions,
    )
