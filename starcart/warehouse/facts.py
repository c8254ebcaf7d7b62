"""Build the sales and event fact tables from staged items: resolve dimension keys and link events to sales."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.clock import MICROS_PER_WEEK
from starcart.operators.frames import union_all
from starcart.operators.joins import join_many_to_many, lookup_join
from starcart.operators.timeline import nearest
from starcart.schemas import DEVICE_PROFILE, UNITS
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize
from starcart.warehouse.price_history import match_versions_at_event_time
from starcart.warehouse.staging import is_sale, line_amount

ORDER_LINE = ["orden_id", "item_id"]
USER_AND_SKU = ["user_pseudo_id", "item_id"]
# Identifies a user's interaction with a SKU at a point in time.
INTERACTION_KEY = [*USER_AND_SKU, "event_timestamp"]


class MatchConfig(NamedTuple):
    """Options for matching fact rows to sales and devices."""

    # Attribution window: the maximum time from an event to its linked purchase, in microseconds.
    link_window: int = MICROS_PER_WEEK
    # Whether to use a null-safe join so that device profiles with null attributes can match.
    partial_devices: bool = False


DEFAULT_MATCH_CONFIG = MatchConfig()


def with_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    natural_key: Sequence[str],
    output_column: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Look up the dimension id by natural key and add it as `output_column`, using the highest if several match."""
    return lookup_join(
        df,
        dimension.groupBy(*natural_key).agg(F.max("id").alias(output_column)),
        natural_key,
        nulls_match=nulls_match,
    )


def with_dimension_ids(
    items: DataFrame, warehouse: Warehouse, matching: MatchConfig = DEFAULT_MATCH_CONFIG
) -> DataFrame:
    """Add the date, device and user surrogate keys to each item."""
    users = warehouse.usuario.withColumnRenamed("user_key", "user_pseudo_id")
    items = with_surrogate_key(items, warehouse.fecha, ["fecha"], "fecha_id")
    items = with_surrogate_key(
        items,
        warehouse.dispositivo,
        DEVICE_PROFILE,
        "dispositivo_id",
        matching.partial_devices,
    )
    return with_surrogate_key(items, users, ["user_pseudo_id"], "usuario_id")


def with_page_ids(items: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the page surrogate key to each item."""
    return with_surrogate_key(items, warehouse.pagina, ["url"], "pagina_id")


def with_current_product(df: DataFrame, history: DataFrame) -> DataFrame:
    """Add the `producto_id` of the current version of each `item_id`, regardless of event time."""
    current_versions = history.filter("is_current").withColumnRenamed("sku", "item_id")
    return with_surrogate_key(df, current_versions, ["item_id"], "producto_id")


def sales(items: DataFrame, history: DataFrame) -> DataFrame:
    """Build one sales row, with measures and product id, per purchased item that has an order id."""
    return with_current_product(items.filter(is_sale()), history).withColumns(
        {
            "cantidad": F.round("quantity").cast(UNITS),
            "monto": line_amount(),
            "transaccion_exitosa": F.lit(True),
            "descuento": F.lit(0),
        }
    )


def find_next_sales(
    items: DataFrame,
    sales_df: DataFrame,
    *columns: str,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """For each `INTERACTION_KEY` in `items`, find the user's first purchase of the SKU at or after that time.

    The `next_sale` struct holds the sale's `event_timestamp`, `orden_id` and `columns`; ties are broken
    by those fields in ascending order. Sales outside the link window are ignored.
    """
    candidate_sales = sales_df.select(*INTERACTION_KEY, "orden_id", *columns)
    matches = nearest(
        items,
        candidate_sales,
        USER_AND_SKU,
        "event_timestamp",
        forward=True,
        within=matching.link_window,
    )
    return matches.withColumnRenamed("match", "next_sale")


def with_exact_sales(items: DataFrame, sales_df: DataFrame) -> DataFrame:
    """Add `exact_sale` by left joining items to sales on order id and SKU, with one row per matching sale."""
    order_lines = _filter_linkable_sales(sales_df).select(
        *ORDER_LINE, F.col("venta_id").alias("exact_sale")
    )
    items_with_order = join_many_to_many(
        items.filter("orden_id IS NOT NULL"), order_lines, ORDER_LINE, "left"
    )
    return union_all([items_with_order, items.filter("orden_id IS NULL")])


def events(
    df: DataFrame,
    items: DataFrame,
    periods: DataFrame,
    sales_df: DataFrame,
    matching: MatchConfig = DEFAULT_MATCH_CONFIG,
) -> DataFrame:
    """Build event facts by linking `df` to a sale and to the product version in `periods` valid at event time.

    An exact sale (`link_kind` exact) takes precedence over the user's next purchase of the SKU within the link
    window (`link_kind` next). `df` is the output of `with_exact_sales`, possibly with extra columns. Both as-of
    joins use one materialized projection of the underlying `items` to avoid recomputing the joins behind `df`.
    """
    interactions = materialize(
        items.filter("item_id IS NOT NULL").select(*INTERACTION_KEY)
    )
    versions, next_sales = run_concurrently(
        df.sparkSession,
        lambda: match_versions_at_event_time(interactions, periods),
        lambda: find_next_sales(
            interactions,
            _filter_linkable_sales(sales_df),
            "venta_id",
            matching=matching,
        ),
    )
    df = lookup_join(
        lookup_join(df, versions, ["item_id", "event_timestamp"]),
        next_sales,
        INTERACTION_KEY,
    )
    return df.withColumns(
        {
            "producto_id": F.col("version.id"),
            "venta_id": F.coalesce("exact_sale", "next_sale.venta_id"),
            "link_kind": F.when(F.isnotnull("exact_sale"), "exact").when(
                F.isnotnull("next_sale"), "next"
            ),
            "tipo": F.col("event_name"),
            "cantidad": F.lit(1),
        }
    ).drop("version", "exact_sale", "next_sale")


def _filter_linkable_sales(sales_df: DataFrame) -> DataFrame:
    """Keep sales that have a product id, since events are only linked to those."""
    return sales_df.filter("producto_id IS NOT NULL")
