"""Steps for loading one batch of flat events into the star schema.

The same steps handle initial and incremental loads: a table missing from the store is treated
as empty. The steps only write; the caller validates the result and commits it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.frames import conform_to_schema, union_all
from starcart.operators.joins import lookup_join
from starcart.operators.numbering import with_file_order_row_numbers
from starcart.schemas import DEVICE_PROFILE, FACTS, STAR_SCHEMA, primary_key
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse, repartition_small_input
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.warehouse import dimensions, facts, price_history
from starcart.warehouse.facts import DEFAULT_MATCH_CONFIG, MatchConfig
from starcart.warehouse.staging import explode_items, stage_events

# Store metadata keys for the batches already loaded and the per-table id counters.
LOADED_BATCHES = "loaded_batches"
_NEXT_IDS = "next_ids"


def date_partition(table: str) -> Column | None:
    """Return a fact table's partition expression (yyyyMM, or 0 for a null date), or None for other tables."""
    return F.expr("coalesce(fecha_id DIV 100, 0)") if table in FACTS else None


def write_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite the given tables in the store concurrently."""
    writes = (
        partial(store.replace, table, df, date_partition(table))
        for table, df in tables.items()
    )
    run_concurrently(store.spark, *writes)


def copy_tables(
    source: Warehouse, store: TableStore, tables: Iterable[str] = STAR_SCHEMA
) -> None:
    """Seed the store with tables from `source`, skipping any it already has. The source is not modified."""
    missing_tables = [table for table in tables if table not in store]
    write_tables(store, {table: source[table] for table in missing_tables})
    if missing_tables:
        store.commit()


def reset_warehouse(store: TableStore) -> None:
    """Drop the star schema and reset its batch log and id counters. Readers see the old data until the next commit."""
    store.drop(*STAR_SCHEMA)
    store.notes |= {LOADED_BATCHES: [], _NEXT_IDS: {}}


def materialize_staged_events(flat: DataFrame) -> DataFrame:
    """Stage and materialize the events so that downstream steps do not parse them again."""
    return materialize(stage_events(repartition_small_input(flat)))


def next_free_id(store: TableStore, table: str) -> int:
    """Return the next unused id for `table`. Only a copied table needs a scan to initialize its counter."""
    counters = store.notes.setdefault(_NEXT_IDS, {})
    if table not in counters:
        max_id = (
            store.read(table).agg(F.max(primary_key(table))).first()[0]
            if table in store
            else None
        )
        counters[table] = (max_id or 0) + 1
    return counters[table]


def with_next_ids(
    store: TableStore, table: str, rows: DataFrame, column: str
) -> DataFrame:
    """Assign the table's next unused ids to `rows` and advance its id counter."""
    start_id = next_free_id(store, table)
    materialized_df = materialize(rows)
    numbered_df, row_count = run_concurrently(
        store.spark,
        lambda: with_file_order_row_numbers(materialized_df, column, start_id),
        materialized_df.count,
    )
    store.notes[_NEXT_IDS][table] = start_id + row_count
    return numbered_df


def prepare_new_rows(
    store: TableStore, table: str, rows: DataFrame, *extra: str
) -> DataFrame:
    """Conform new rows to the table's schema, followed by the `extra` columns, and assign surrogate keys."""
    key_column = primary_key(table)
    return with_next_ids(
        store,
        table,
        conform_to_schema(rows, STAR_SCHEMA[table], *extra).drop(key_column),
        key_column,
    )


def add_dates(store: TableStore, events: DataFrame) -> None:
    """Insert new dates into the date dimension."""
    new_dates = dimensions.dates(events).join(
        Warehouse.in_store(store).fecha, "fecha", "left_anti"
    )
    store.append("dim_fecha", conform_to_schema(new_dates, STAR_SCHEMA["dim_fecha"]))


def add_users(store: TableStore, events: DataFrame) -> None:
    """Insert new users into the user dimension. Existing users are not updated, even if their location changed."""
    _insert_new_members(store, "dim_usuario", dimensions.users(events), ["user_key"])


def add_devices(store: TableStore, events: DataFrame) -> None:
    """Insert new profiles into the device dimension."""
    _insert_new_members(
        store, "dim_dispositivo", dimensions.devices(events), DEVICE_PROFILE
    )


def add_categories(store: TableStore, events: DataFrame) -> None:
    """Insert new item categories into the category dimension."""
    _insert_new_members(
        store,
        "dim_categoria",
        dimensions.extract_categories(explode_items(events)),
        ["nombre"],
    )


def merge_pages(store: TableStore, events: DataFrame) -> None:
    """Upsert pages by URL, keeping the existing title when the batch has none."""
    if "dim_pagina" not in store:
        store.replace(
            "dim_pagina",
            prepare_new_rows(store, "dim_pagina", dimensions.pages(events)),
        )
        return
    existing_pages = Warehouse.in_store(store).pagina
    batch_pages = materialize(dimensions.pages(events))
    titles = batch_pages.select("url", F.col("nombre").alias("title"))
    updated_pages = existing_pages.join(titles, "url", "left").withColumn(
        "nombre", F.coalesce("title", "nombre")
    )
    new_pages = prepare_new_rows(
        store, "dim_pagina", batch_pages.join(existing_pages, "url", "left_anti")
    )
    store.replace(
        "dim_pagina",
        union_all([updated_pages.select(*existing_pages.columns), new_pages]),
    )


def merge_products(store: TableStore, events: DataFrame) -> None:
    """Create or extend the SCD Type 2 price history, inserting any missing categories."""
    observations = price_history.extract_price_observations(explode_items(events))
    stored_history = Warehouse.in_store(store).producto

    def build_history_update() -> price_history.HistoryUpdate:
        if "dim_producto" in store:
            return price_history.extend_history(stored_history, observations)
        return price_history.HistoryUpdate(
            stored_history, price_history.versions(observations)
        )

    (existing_versions, new_versions), _ = run_concurrently(
        store.spark, build_history_update, partial(add_categories, store, events)
    )
    new_versions = prepare_new_rows(
        store, "dim_producto", with_category_ids(store, new_versions)
    )
    store.replace("dim_producto", union_all([existing_versions, new_versions]))


def with_category_ids(store: TableStore, versions: DataFrame) -> DataFrame:
    """Add `categoria_id` to product versions by looking up their category name."""
    categories = Warehouse.in_store(store).categoria.withColumnRenamed(
        "nombre", "categoria_nombre"
    )
    return facts.with_surrogate_key(
        versions, categories, ["categoria_nombre"], "categoria_id"
    )


def load_dimensions(store: TableStore, events: DataFrame) -> None:
    """Update all six dimensions from the staged events."""
    steps = (merge_products, merge_pages, add_users, add_devices, add_dates)
    run_concurrently(store.spark, *(partial(step, store, events) for step in steps))


def build_new_sales(
    store: TableStore, events: DataFrame, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Build the batch's sales rows with surrogate keys, followed by the source `INTERACTION_KEY` columns."""
    warehouse = Warehouse.in_store(store)
    sales = facts.with_dimension_ids(
        facts.sales(explode_items(events), warehouse.producto), warehouse, matching
    )
    return prepare_new_rows(store, "fact_ventas", sales, *facts.INTERACTION_KEY)


def add_sales(store: TableStore, sold: DataFrame) -> None:
    """Append the output of `build_new_sales` to the sales fact table."""
    store.append(
        "fact_ventas", sold.drop(*facts.INTERACTION_KEY), date_partition("fact_ventas")
    )


def add_events(
    store: TableStore,
    events: DataFrame,
    sold: DataFrame,
    spans: DataFrame,
    *extra: str,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Append and return the batch's event facts, linked to the sales in `sold` and product versions in `spans`.

    `extra` lists additional columns of the linked items that are returned but not stored.
    """
    warehouse = Warehouse.in_store(store)
    items = explode_items(events)
    # Replace the long device and page strings with ids first so that later joins shuffle narrow rows.
    df = facts.with_dimension_ids(
        facts.with_exact_sales(items, sold), warehouse, matching
    )
    df = facts.with_page_ids(df, warehouse)
    # Sort by event type and date so that report queries benefit from data skipping.
    df = facts.events(df, items, spans, sold, matching).sortWithinPartitions(
        "tipo", "fecha_id"
    )
    new_events = prepare_new_rows(store, "fact_eventos", df, *extra)
    store.append(
        "fact_eventos",
        new_events.select(*STAR_SCHEMA["fact_eventos"].names),
        date_partition("fact_eventos"),
    )
    return new_events


def _insert_new_members(
    store: TableStore, table: str, members: DataFrame, key: Sequence[str]
) -> None:
    existing_keys = Warehouse.in_store(store)[table].select(*key)
    new_members = lookup_join(
        members, existing_keys, key, "left_anti", nulls_match=True
    )
    store.append(table, prepare_new_rows(store, table, new_members))
