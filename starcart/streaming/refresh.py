"""Incrementally update the star schema from a stream of flat events that may arrive out of order.

After every micro-batch, the eight tables match a full rebuild from all events received so far, apart
from surrogate key values. Fact rows retain their source user, SKU and timestamp so that the rows
affected by a batch can be found and relinked:

* a new or shifted price version changes the product id of the SKU's sales and of its events in that period;
* a new sale is linked to the buyer's events in the preceding week and to events that reference its order.

Events are partitioned by week, sales by week and SKU bucket, and the other tables by key bucket.
Each micro-batch reads only the partitions relevant to its rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcart.operators.frames import (
    conform_to_schema,
    collect_distinct_values,
    union_all,
)
from starcart.operators.joins import lookup_join, drop_nulls
from starcart.schemas import LONG, STAR_SCHEMA, STRING, make_struct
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
from starcart.streaming.dimensions import (
    read_dimension_buckets,
    update_pages,
    update_products,
    update_users,
)
from starcart.streaming.runner import create_store_writer
from starcart.warehouse import facts, loading, price_history
from starcart.warehouse.facts import ORDER_LINE, INTERACTION_KEY, USER_AND_SKU
from starcart.warehouse.staging import explode_items, stage_events

_SALE_SOURCE_COLUMNS = ["orden_id", *INTERACTION_KEY]
_FIXED_IDS = ["dispositivo_id", "fecha_id", "pagina_id", "usuario_id"]

# Maps each order line to the weeks of the events that reference it, since they can arrive any time before the sale.
_ORDER_LINE_INDEX = "order_mentions"
_ORDER_LINE_INDEX_SCHEMA = make_struct(orden_id=STRING, item_id=STRING, week=LONG)


def warehouse_writer(flat: DataFrame, root: str) -> DataStreamWriter:
    """Create a stream writer that updates the star schema at `root`, with one commit per micro-batch."""
    return create_store_writer(stage_events(flat), root, refresh)


def refresh(store: TableStore, staged: DataFrame) -> None:
    """Apply one micro-batch of staged events to all eight tables."""
    events = materialize(staged)
    steps = (
        update_products,
        update_users,
        update_pages,
        loading.add_devices,
        loading.add_dates,
    )
    price_changes, *_ = run_concurrently(
        store.spark, *(partial(step, store, events) for step in steps)
    )

    full_warehouse = Warehouse.in_store(store)
    pruned_dims = {
        "dim_usuario": read_dimension_buckets(
            store, "dim_usuario", events, "user_pseudo_id"
        ),
        "dim_pagina": read_dimension_buckets(store, "dim_pagina", events, "url"),
    }
    warehouse = Warehouse(
        lambda table: (
            pruned_dims[table] if table in pruned_dims else full_warehouse[table]
        )
    )
    items = facts.with_page_ids(
        facts.with_dimension_ids(explode_items(events), warehouse), warehouse
    )
    measures = ["event_name", "price", "quantity", "item_revenue"]
    items = loading.with_next_ids(
        store,
        "items",
        items.select(*_SALE_SOURCE_COLUMNS, *_FIXED_IDS, *measures),
        "item_key",
    )

    linkable_sales = _refresh_sales(store, items, price_changes)
    stale_events = (
        _find_stale_events(store, price_changes, linkable_sales)
        if "fact_eventos" in store
        else None
    )
    index_entries = (
        drop_nulls(items, ORDER_LINE)
        .select(*ORDER_LINE, week_partition("event_timestamp").alias("week"))
        .distinct()
    )
    store.append(_ORDER_LINE_INDEX, index_entries, bucket_partition(store, *ORDER_LINE))
    _link_events(store, items, stale_events)


def summary(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count and, for fact tables, the number of rows linked to a product and to a sale."""

    def count_rows(table: str) -> DataFrame:
        link_columns = {"with_product": "producto_id", "with_sale": "venta_id"}
        foreign_keys = STAR_SCHEMA[table].names[1:]
        link_counts = [
            (
                F.count(column)
                if column in foreign_keys
                else F.lit(None).cast("bigint")
            ).alias(name)
            for name, column in link_columns.items()
        ]
        return warehouse[table].agg(
            F.lit(table).alias("tabla"), F.count("*").alias("row_count"), *link_counts
        )

    return union_all(map(count_rows, STAR_SCHEMA))


def _refresh_sales(
    store: TableStore, items: DataFrame, price_changes: DataFrame
) -> DataFrame:
    """Insert new sales and update existing ones to reference their SKU's current version.

    Returns the newly linkable sales: those that have a product id for the first time.
    """
    history = read_dimension_buckets(store, "dim_producto", items, "item_id")
    new_sales = facts.sales(items, history).withColumn("venta_id", F.col("item_key"))
    new_sales = conform_to_schema(
        new_sales, STAR_SCHEMA["fact_ventas"], *INTERACTION_KEY
    )
    repriced_skus = price_changes.filter("is_current").select("item_id").distinct()
    bucket_suffixes = tuple(
        f"_{bucket}"
        for bucket in collect_distinct_values(
            repriced_skus, bucket_partition(store, "item_id")
        )
    )
    partitions = [
        value
        for value in store.partitions("fact_ventas")
        if value.endswith(bucket_suffixes)
    ]
    existing_sales = lookup_join(
        store.read("fact_ventas", partitions, new_sales.schema),
        repriced_skus,
        ["item_id"],
        "left_semi",
    )
    updated_sales = facts.with_current_product(
        existing_sales.withColumnRenamed("producto_id", "old_product"), history
    )
    updated_sales = updated_sales.filter("NOT producto_id <=> old_product").withColumn(
        "moved", F.lit(True)
    )
    changes = materialize(union_all([new_sales, updated_sales]))
    upserts = changes.select(*new_sales.columns)
    partition_expr = _sales_partition(store, week_partition("event_timestamp"))
    apply_changes(
        store,
        "fact_ventas",
        ["venta_id"],
        changes.filter("moved"),
        upserts,
        partition_expr,
    )
    return changes.filter("producto_id IS NOT NULL AND old_product IS NULL")


def _sales_partition(store: TableStore, week: Column) -> Column:
    return F.concat_ws("_", week, bucket_partition(store, "item_id"))


def _lookup_order_line_weeks(store: TableStore, df: DataFrame) -> DataFrame:
    """Return the weeks in which any event referenced the order lines in `df`."""
    order_lines = drop_nulls(df, ORDER_LINE).select(*ORDER_LINE).distinct()
    index_entries = read_affected_partitions(
        store,
        _ORDER_LINE_INDEX,
        order_lines,
        bucket_partition(store, *ORDER_LINE),
        _ORDER_LINE_INDEX_SCHEMA,
    )
    return lookup_join(index_entries, order_lines, ORDER_LINE, "left_semi")


def _find_candidate_sales(store: TableStore, items: DataFrame) -> DataFrame:
    """Return the sales that `items` may link to, by order line or by user and SKU within the link window."""
    event_time = F.col("event_timestamp")
    window_weeks = F.explode(
        F.sequence(
            week_partition(event_time),
            week_partition(event_time + facts.DEFAULT_MATCH_CONFIG.link_window),
        )
    ).alias("week")
    partition_keys = items.select("item_id", window_weeks).union(
        _lookup_order_line_weeks(store, items).select("item_id", "week")
    )
    sales = store.read(
        "fact_ventas",
        collect_distinct_values(partition_keys, _sales_partition(store, F.col("week"))),
    )
    key_tables = {
        "same_buyer": items.select(*USER_AND_SKU),
        "same_order": items.select(*ORDER_LINE),
    }
    return materialize(
        _semi_join_any(
            sales.select("venta_id", "producto_id", *_SALE_SOURCE_COLUMNS), key_tables
        )
    )


def _find_stale_events(
    store: TableStore, price_changes: DataFrame, linkable_sales: DataFrame
) -> DataFrame:
    """Return stored events whose product version or sale may have changed, reading only the affected weeks."""
    stored_weeks = F.lit(store.partitions("fact_eventos")).cast("array<bigint>")

    def explode_weeks(start: Column, end: Column) -> Column:
        """Generate one row per stored week that overlaps [`start`, `end`]. A null `end` is unbounded."""
        weeks = F.filter(
            stored_weeks,
            lambda week: week.between(
                week_partition(start), F.coalesce(week_partition(end), week)
            ),
        )
        return F.explode(weeks).alias("week")

    sold_at = F.col("event_timestamp")
    affected_keys = {
        "repriced": price_changes.select(
            "item_id", explode_weeks(F.col("since"), F.col("until"))
        ),
        "bought": linkable_sales.select(
            *USER_AND_SKU,
            explode_weeks(sold_at - facts.DEFAULT_MATCH_CONFIG.link_window, sold_at),
        ),
        "ordered": _lookup_order_line_weeks(store, linkable_sales),
    }
    weeks = collect_distinct_values(union_all(affected_keys.values()), F.col("week"))
    events = store.read("fact_eventos", weeks).withColumn(
        "week", week_partition("event_timestamp")
    )
    return materialize(_semi_join_any(events, affected_keys))


def _link_events(
    store: TableStore, new_items: DataFrame, stale_events: DataFrame | None
) -> None:
    """Insert new items into the event fact table and relink stale events, leaving unchanged rows in place."""
    items = new_items.select(
        "item_key", *_SALE_SOURCE_COLUMNS, *_FIXED_IDS, "event_name"
    )
    if stale_events is not None:
        stale_items = stale_events.withColumnRenamed("tipo", "event_name").select(
            *items.columns
        )
        items = materialize(items.union(stale_items.distinct()))

    candidate_sales = _find_candidate_sales(store, items)
    periods = price_history.get_validity_periods(
        read_dimension_buckets(store, "dim_producto", items, "item_id"), "id"
    )
    periods = lookup_join(
        periods, items.select("item_id").distinct(), ["item_id"], "left_semi"
    )
    linked_events = facts.events(
        facts.with_exact_sales(items, candidate_sales), items, periods, candidate_sales
    )

    def assign_event_ids(df: DataFrame) -> DataFrame:
        return loading.prepare_new_rows(
            store, "fact_eventos", df, "item_key", *_SALE_SOURCE_COLUMNS
        )

    if stale_events is None:
        store.append(
            "fact_eventos",
            assign_event_ids(linked_events),
            week_partition("event_timestamp"),
        )
        return
    linked_events = materialize(linked_events)
    join_keys = ["item_key", "venta_id", "producto_id"]
    deletes = lookup_join(
        stale_events, linked_events, join_keys, "left_anti", nulls_match=True
    )
    inserts = lookup_join(
        linked_events, stale_events, join_keys, "left_anti", nulls_match=True
    )
    apply_changes(
        store,
        "fact_eventos",
        ["evento_id"],
        deletes,
        assign_event_ids(inserts),
        week_partition("event_timestamp"),
    )


def _semi_join_any(df: DataFrame, key_tables: dict[str, DataFrame]) -> DataFrame:
    """Return the rows of `df` that match at least one key table on all of that table's columns."""
    for name, keys_df in key_tables.items():
        df = lookup_join(
            df, keys_df.distinct().withColumn(name, F.lit(True)), keys_df.columns
        )
    return df.filter(F.coalesce(*key_tables)).drop(*key_tables)
