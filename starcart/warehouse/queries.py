"""Standalone staging, dimension, fact and dimension merge jobs over a data directory.

Jobs that write take an `output` store path, defaulting to the shared directory. The fact jobs overwrite any
star schema there. Merges run on a copy of the stored dimension, so the input files are never modified.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.operators.joins import join_on_nullable_key, lookup_join
from starcart.operators.numbering import with_row_numbers
from starcart.schemas import EVENT_KEY, GEOGRAPHY
from starcart.sources.datasets import (
    Warehouse,
    read_flat_events,
    open_warehouse,
    repartition_small_input,
)
from starcart.sources.scratch import materialize, new_output_path
from starcart.sources.store import TableStore
from starcart.warehouse import dimensions, facts, loading, price_history, staging

_ITEM_KEY = [*EVENT_KEY, "item_position", "item_id"]


def normalize_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw transaction ID to its normalized order ID."""
    return staging.count_order_id_variants(read_flat_events(spark, data_dir))


def stg_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed flat events."""
    return staging.clean_events(read_flat_events(spark, data_dir))


def stg_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the flat events into one typed row per item."""
    events = stg_base(spark, data_dir).select(
        "event_timestamp", "event_name", "user_pseudo_id", "j_items"
    )
    return staging.explode_items(events)


def dim_fecha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the flat events."""
    return dimensions.dates(_read_staged_events(spark, data_dir))


def dim_usuario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from the flat events."""
    return with_row_numbers(
        dimensions.users(_read_staged_events(spark, data_dir)).drop("first_seen"), "id"
    )


def dim_dispositivo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension from the flat events."""
    return with_row_numbers(
        dimensions.devices(_read_staged_events(spark, data_dir)), "id"
    )


def dim_categoria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension from the flat events."""
    return with_row_numbers(
        dimensions.extract_categories(_read_staged_items(spark, data_dir)), "id"
    )


def dim_producto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 price history from the flat events, with each version's category name."""
    observations = price_history.extract_price_observations(
        _read_staged_items(spark, data_dir)
    )
    return with_row_numbers(price_history.versions(observations), "id")


def dim_pagina(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page dimension from the flat events."""
    return with_row_numbers(
        dimensions.pages(_read_staged_events(spark, data_dir)).drop("event_count"), "id"
    )


def device_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat events that match a row in the stored device dimension."""
    return dimensions.compute_device_coverage(
        _read_staged_events(spark, data_dir),
        open_warehouse(spark, data_dir).dispositivo,
    )


def product_version_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each item to the price version of its SKU that was valid at event time."""
    items = materialize(
        _read_staged_items(spark, data_dir).select(
            *_ITEM_KEY, *price_history.OBSERVATION_ATTRIBUTES
        )
    )
    version_columns = ["precio", "producto_activo_desde", "producto_activo_hasta"]
    history = price_history.versions(price_history.extract_price_observations(items))
    matches = price_history.match_versions_at_event_time(
        items,
        materialize(price_history.get_validity_periods(history, *version_columns)),
    )
    return lookup_join(items, matches, ["item_id", "event_timestamp"]).select(
        *_ITEM_KEY, *(f"version.{name}" for name in version_columns)
    )


def next_purchase_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each item to the user's next purchase of the same SKU within seven days."""
    items = materialize(
        _read_staged_items(spark, data_dir).select(*_ITEM_KEY, "orden_id", "price")
    )
    products = items.filter("price IS NOT NULL").select("item_id").distinct()
    sales = lookup_join(
        items.filter(staging.is_sale()), products, ["item_id"], "left_semi"
    )
    return lookup_join(
        items.select(*_ITEM_KEY),
        facts.find_next_sales(items, sales),
        facts.INTERACTION_KEY,
    ).select(
        *_ITEM_KEY,
        F.col("next_sale.event_timestamp").alias("purchase_timestamp"),
        "next_sale.orden_id",
    )


def fact_ventas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dimensions and the sales fact table, and return the sales with their dimension attributes."""
    store, events = _prepare_store_with_dimensions(spark, data_dir, output)
    sales = loading.build_new_sales(store, events)
    loading.add_sales(store, sales)
    store.commit()

    warehouse = Warehouse.in_store(store)
    sales = _join_on_foreign_key(
        sales, "venta_id", "usuario_id", warehouse.usuario, "user_key"
    )
    sales = _join_on_foreign_key(
        sales,
        "venta_id",
        "producto_id",
        warehouse.producto,
        "sku",
        "precio AS precio_vigente",
    )
    sales = _join_on_foreign_key(
        sales,
        "venta_id",
        "dispositivo_id",
        warehouse.dispositivo,
        "tipo AS dispositivo_tipo",
    )
    return sales.select(
        "venta_id",
        "orden_id",
        "fecha_id",
        "user_key",
        "sku",
        "precio_vigente",
        "dispositivo_tipo",
        F.col("cantidad").cast("bigint"),
        "monto",
        "transaccion_exitosa",
        "descuento",
    )


def fact_eventos(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the dimensions and both fact tables, and return the event facts with dimension and sale attributes."""
    store, events = _prepare_store_with_dimensions(spark, data_dir, output)
    warehouse = Warehouse.in_store(store)
    sales = loading.build_new_sales(store, events)
    loading.add_sales(store, sales)
    validity_periods = price_history.get_validity_periods(warehouse.producto, "id")
    event_facts = loading.add_events(
        store,
        events,
        sales,
        validity_periods,
        "event_timestamp",
        "item_id",
        "link_kind",
    )
    store.commit()

    sales = sales.withColumnRenamed("venta_id", "id")
    event_facts = _join_on_foreign_key(
        event_facts, "evento_id", "usuario_id", warehouse.usuario, "user_key"
    )
    event_facts = _join_on_foreign_key(
        event_facts,
        "evento_id",
        "dispositivo_id",
        warehouse.dispositivo,
        "tipo AS dispositivo_tipo",
    )
    event_facts = _join_on_foreign_key(
        event_facts, "evento_id", "pagina_id", warehouse.pagina, "url AS pagina_url"
    )
    event_facts = _join_on_foreign_key(
        event_facts,
        "evento_id",
        "producto_id",
        warehouse.producto,
        "producto_activo_desde",
    )
    event_facts = _join_on_foreign_key(
        event_facts,
        "evento_id",
        "venta_id",
        sales,
        "orden_id",
        "event_timestamp AS venta_timestamp",
    )
    return event_facts.select(
        "evento_id",
        "event_timestamp",
        "tipo",
        "user_key",
        "item_id",
        "fecha_id",
        "dispositivo_tipo",
        "pagina_url",
        "producto_activo_desde",
        "link_kind",
        "orden_id",
        "venta_timestamp",
        F.col("cantidad").cast("bigint"),
    )


def insert_new_fechas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored date dimension with new dates from the flat events inserted."""
    merged = _run_merge_step(spark, data_dir, output, loading.add_dates, "dim_fecha")
    return merged.withColumn("is_new", F.isnull("stored_id")).drop(
        "stored_id", "before"
    )


def insert_new_usuarios(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored user dimension with new users from the flat events inserted."""
    merged = _run_merge_step(spark, data_dir, output, loading.add_users, "dim_usuario")
    return merged.select("id", "stored_id", "user_key", *GEOGRAPHY, "tipo")


def insert_new_categorias(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored category dimension with new categories from the flat events inserted."""
    merged = _run_merge_step(
        spark, data_dir, output, loading.add_categories, "dim_categoria"
    )
    return merged.select("id", "stored_id", "nombre", "descripcion")


def upsert_pagina(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert pages from the flat events into the page dimension and report each row's outcome."""
    outcome = (
        F.when(F.isnull("stored_id"), "inserted")
        .when(F.col("nombre").eqNullSafe(F.col("before.nombre")), "unchanged")
        .otherwise("updated")
    )
    merged = _run_merge_step(spark, data_dir, output, loading.merge_pages, "dim_pagina")
    return merged.select("id", "stored_id", "url", "nombre", outcome.alias("outcome"))


def merge_producto_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge prices from the flat events into the SCD Type 2 price history."""

    def merge_step(store: TableStore, events: DataFrame) -> None:
        loading.merge_products(
            store, materialize(events.select("event_timestamp", "j_items"))
        )

    return _run_merge_step(
        spark, data_dir, output, merge_step, "dim_producto", "dim_categoria"
    ).select(
        "id",
        "stored_id",
        "sku",
        "nombre",
        "precio",
        "producto_activo_desde",
        "producto_activo_hasta",
        "is_current",
        "flag_cambio_precio",
    )


def repair_producto_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored price history with gaps, overlaps and incorrect `is_current` flags repaired."""
    return price_history.repair(open_warehouse(spark, data_dir).producto).select(
        "id",
        "sku",
        "precio",
        "producto_activo_desde",
        "producto_activo_hasta",
        "is_current",
        "repaired",
    )


def _read_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_events(read_flat_events(spark, data_dir))


def _read_staged_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.explode_items(
        staging.stage_events(repartition_small_input(read_flat_events(spark, data_dir)))
    )


def _prepare_store_with_dimensions(
    spark: SparkSession, data_dir: str, output: str | None
) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, output or new_output_path(spark, "facts"))
    loading.reset_warehouse(store)
    events = loading.materialize_staged_events(read_flat_events(spark, data_dir))
    loading.load_dimensions(store, events)
    return store, events


def _join_on_foreign_key(
    df: DataFrame,
    row_id: str,
    foreign_key: str,
    lookup_df: DataFrame,
    *select_exprs: str,
) -> DataFrame:
    return join_on_nullable_key(
        df,
        lookup_df.selectExpr(f"id AS {foreign_key}", *select_exprs),
        foreign_key,
        row_id,
    )


def _run_merge_step(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    merge_step: Callable[[TableStore, DataFrame], None],
    table: str,
    *related_tables: str,
) -> DataFrame:
    """Run a merge step on a copy of the tables and return `table` with each row's pre-merge state in `before`."""
    source = open_warehouse(spark, data_dir)
    store = TableStore(spark, output or new_output_path(spark, table))
    loading.copy_tables(source, store, [table, *related_tables])
    merge_step(
        store,
        staging.stage_events(
            repartition_small_input(read_flat_events(spark, data_dir))
        ),
    )
    store.commit()
    before_df = source[table].select(
        F.col("id").alias("stored_id"), F.struct("*").alias("before")
    )
    return store.read(table).join(before_df, F.col("id") == F.col("stored_id"), "left")
