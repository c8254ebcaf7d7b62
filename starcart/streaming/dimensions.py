"""Slowly changing dimensions: page titles, users' first-seen locations and price history.

Surrogate keys stay stable when later events correct a row. The tables extend the star schema with a few
columns that track what the current values were derived from, and are bucketed by natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from starcart.operators.frames import conform_to_schema, union_all
from starcart.operators.joins import lookup_join
from starcart.schemas import GEOGRAPHY, LONG, STAR_SCHEMA, STRING, make_struct
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.streaming.changes import (
    bucket_partition,
    apply_changes,
    read_affected_partitions,
    week_partition,
)
from starcart.streaming.runner import create_store_writer
from starcart.warehouse import dimensions, loading, price_history
from starcart.warehouse.price_history import valid_from, valid_until
from starcart.warehouse.staging import (
    ITEM_NUMERIC_FIELDS,
    ITEM_TEXT_FIELDS,
    explode_items,
    stage_events,
)

_EXTRA_COLUMNS = {
    "dim_pagina": make_struct(event_count=LONG),
    "dim_usuario": make_struct(first_seen=LONG),
    "dim_producto": make_struct(categoria_nombre=STRING),
}

_NATURAL_KEY = {"dim_pagina": "url", "dim_usuario": "user_key", "dim_producto": "sku"}

_TITLE_COUNTS = "page_title_counts"
_PRICE_OBSERVATIONS = "price_sightings"
# Index of the weeks in which each SKU has price observations.
_OBSERVATION_WEEKS = "price_sighting_weeks"


def read_dimension(store: TableStore, table: str) -> DataFrame:
    """Read a dimension, including its extra columns. The result is empty before the first micro-batch."""
    return store.read(table, default=_get_dimension_schema(table))


def read_dimension_buckets(
    store: TableStore, table: str, df: DataFrame, key_col: str
) -> DataFrame:
    """Read the dimension buckets for the natural keys in column `key_col` of `df`."""
    return read_affected_partitions(
        store, table, df, bucket_partition(store, key_col), _get_dimension_schema(table)
    )


def pages_writer(flat: DataFrame, root: str, warehouse: Warehouse) -> DataStreamWriter:
    """Create a writer that updates a copy of the warehouse's page dimension with each page's most frequent title."""
    store = TableStore(flat.sparkSession, root)
    if "dim_pagina" not in store:
        initial_pages = conform_to_schema(
            warehouse.pagina.withColumn("event_count", F.lit(0)),
            _get_dimension_schema("dim_pagina"),
        )
        store.replace("dim_pagina", initial_pages, bucket_partition(store, "url"))
        store.commit()
    return create_store_writer(
        stage_events(flat).select("url", "page_title"), root, update_pages
    )


def price_history_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a writer that maintains the price history of every SKU in the raw events."""
    # Select fields individually so nested schema pruning can skip the other nineteen item fields.
    items = F.arrays_zip(
        *(
            F.col("items")[name].alias(name)
            for name in ITEM_TEXT_FIELDS + ITEM_NUMERIC_FIELDS
        )
    )
    events = raw.select(
        "event_timestamp",
        F.filter(items, lambda item: item["item_id"].isNotNull()).alias("j_items"),
    )
    return create_store_writer(
        events, root, lambda store, batch: update_products(store, materialize(batch))
    )


def update_pages(store: TableStore, events: DataFrame) -> None:
    """Update the title counts and assign each affected page its most frequent title across all batches."""
    batch_counts = materialize(dimensions.count_page_titles(events))
    urls = batch_counts.select("url").distinct()
    bucket = bucket_partition(store, "url")
    stored_counts = read_affected_partitions(
        store, _TITLE_COUNTS, batch_counts, bucket, batch_counts.schema
    )
    total_counts = (
        batch_counts.unionByName(lookup_join(stored_counts, urls, ["url"], "left_semi"))
        .groupBy("url", "page_title")
        .agg(F.sum("event_count").alias("event_count"))
    )
    stored = read_dimension_buckets(store, "dim_pagina", batch_counts, "url")
    stored = stored.drop("event_count").withColumnRenamed("nombre", "stored_title")
    pages = dimensions.select_most_frequent_titles(total_counts).join(
        stored, "url", "left"
    )
    pages = pages.withColumn("nombre", F.coalesce("nombre", "stored_title"))
    run_concurrently(
        store.spark,
        lambda: _upsert_dimension(store, "dim_pagina", materialize(pages)),
        lambda: apply_changes(
            store, _TITLE_COUNTS, ["url"], urls, total_counts, bucket
        ),
    )


def update_users(store: TableStore, events: DataFrame) -> None:
    """Insert new users, and update an existing user's location when an earlier event arrives."""
    stored = read_dimension_buckets(store, "dim_usuario", events, "user_pseudo_id")
    stored_as_events = stored.withColumnsRenamed(
        {"user_key": "user_pseudo_id", "first_seen": "event_timestamp"}
    )
    returning_users = lookup_join(
        stored_as_events,
        events.select("user_pseudo_id").distinct(),
        ["user_pseudo_id"],
        "left_semi",
    )
    users = dimensions.users(union_all([events, returning_users]))
    tracked_attrs = F.struct("first_seen", *GEOGRAPHY)
    users = users.join(
        stored.select("user_key", "id", tracked_attrs.alias("before")),
        "user_key",
        "left",
    )
    _upsert_dimension(
        store,
        "dim_usuario",
        materialize(
            users.filter(~tracked_attrs.eqNullSafe(F.col("before"))).drop("before")
        ),
    )


def update_products(store: TableStore, events: DataFrame) -> DataFrame:
    """Merge event prices into the SCD Type 2 history. A late-arriving price may split a version or move its start.

    Returns `item_id`, `is_current` and the newly covered interval (`since`, `until`) of each new or changed version.
    """
    stored = read_dimension_buckets(
        store, "dim_producto", explode_items(events), "item_id"
    )
    (old_versions, new_versions), _ = run_concurrently(
        store.spark,
        lambda: _replay_history(store, stored, events),
        lambda: loading.add_categories(store, events),
    )
    start_key = ["sku", "producto_activo_desde"]
    end_key = ["sku", "precio", "producto_activo_hasta"]
    tracked_attrs = F.struct(*new_versions.columns)
    obsolete_versions = lookup_join(
        old_versions,
        new_versions.select(*start_key),
        start_key,
        "left_anti",
        nulls_match=True,
    )

    # A version keeps its surrogate key if its start is unchanged, or if only its start has changed.
    previous_state = F.struct(
        "id", valid_until().alias("end"), tracked_attrs.alias("old")
    )
    start_lookup = old_versions.select(*start_key, previous_state.alias("kept"))
    end_lookup = obsolete_versions.select(
        *end_key, F.struct("id", valid_from().alias("start")).alias("moved")
    )
    changed = lookup_join(
        lookup_join(new_versions, start_lookup, start_key, nulls_match=True),
        end_lookup,
        end_key,
        nulls_match=True,
    )
    changed = changed.filter(~tracked_attrs.eqNullSafe(F.col("kept.old"))).withColumn(
        "id", F.coalesce("kept.id", "moved.id")
    )
    changed = materialize(loading.with_category_ids(store, changed))
    _upsert_dimension(store, "dim_producto", changed, retired=obsolete_versions)

    is_new_start = F.isnull("kept")
    return changed.select(
        F.col("sku").alias("item_id"),
        "is_current",
        F.when(is_new_start, valid_from()).otherwise(F.col("kept.end")).alias("since"),
        F.coalesce(F.when(is_new_start, F.col("moved.start")), valid_until()).alias(
            "until"
        ),
    )


def _replay_history(
    store: TableStore, stored: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Store the batch's price observations and return the old and recomputed versions of the affected SKUs.

    A new observation can only start a version or change whether the next stored observation does. So only the
    weeks that may contain that next observation are read; the existing versions substitute for the rest.
    """
    batch_observations = materialize(
        price_history.extract_price_observations(explode_items(events))
    )
    week = week_partition("event_timestamp").alias("week")
    bucket = bucket_partition(store, "item_id")
    batch_weeks = batch_observations.select("item_id", week).distinct()
    old_versions = lookup_join(
        stored,
        batch_observations.select("item_id").distinct().toDF("sku"),
        ["sku"],
        "left_semi",
        nulls_match=True,
    )
    observations = batch_observations
    if _PRICE_OBSERVATIONS in store:
        stored_weeks = read_affected_partitions(
            store, _OBSERVATION_WEEKS, batch_observations, bucket, batch_weeks.schema
        )
        weeks_to_read = materialize(
            _select_same_and_next_weeks(batch_weeks, stored_weeks)
        )
        stored_observations = read_affected_partitions(
            store,
            _PRICE_OBSERVATIONS,
            weeks_to_read,
            F.col("week"),
            batch_observations.schema,
        ).select("*", week)
        stored_observations = lookup_join(
            stored_observations,
            weeks_to_read,
            batch_weeks.columns,
            "left_semi",
            nulls_match=True,
        )
        observations = price_history.extract_price_observations(
            union_all(
                [
                    batch_observations,
                    stored_observations,
                    price_history.versions_to_observations(old_versions),
                ]
            )
        )
        batch_weeks = batch_weeks.subtract(stored_weeks)
    new_versions, *_ = run_concurrently(
        store.spark,
        lambda: price_history.versions(observations),
        lambda: store.append(_PRICE_OBSERVATIONS, batch_observations, week),
        lambda: store.append(_OBSERVATION_WEEKS, batch_weeks, bucket),
    )
    return old_versions, new_versions


def _select_same_and_next_weeks(
    batch_weeks: DataFrame, stored_weeks: DataFrame
) -> DataFrame:
    """For each SKU, return the stored weeks that match a batch week or are the first to follow one."""
    all_weeks = union_all(
        [
            batch_weeks.withColumn("is_new", F.lit(True)),
            stored_weeks.withColumn("is_known", F.lit(True)),
        ]
    )
    all_weeks = all_weeks.groupBy("item_id", "week").agg(
        F.max("is_new").alias("is_new"), F.max("is_known").alias("is_known")
    )
    all_weeks = all_weeks.withColumn(
        "follows_new",
        F.lag("is_new").over(Window.partitionBy("item_id").orderBy("week")),
    )
    return all_weeks.filter("is_known AND (is_new OR follows_new)").select(
        "item_id", "week"
    )


def _get_dimension_schema(table: str) -> StructType:
    return StructType([*STAR_SCHEMA[table], *_EXTRA_COLUMNS[table]])


def _upsert_dimension(
    store: TableStore, table: str, df: DataFrame, retired: DataFrame | None = None
) -> None:
    """Upsert dimension rows by `id`, assigning surrogate keys where it is null, and delete the `retired` rows."""
    inserts = loading.prepare_new_rows(
        store, table, df.filter("id IS NULL"), *_EXTRA_COLUMNS[table].names
    )
    updates = conform_to_schema(
        df.filter("id IS NOT NULL"), _get_dimension_schema(table)
    )
    natural_key = _NATURAL_KEY[table]
    deletes = (
        updates
        if retired is None
        else updates.select("id", natural_key).union(retired.select("id", natural_key))
    )
    apply_changes(
        store,
        table,
        ["id"],
        deletes,
        updates.unionByName(inserts),
        bucket_partition(store, natural_key),
    )
