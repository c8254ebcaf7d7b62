"""SKU demand before and after price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.numbers import percent
from starcart.operators.timeline import with_sorted_neighbour
from starcart.sources.datasets import Warehouse
from starcart.warehouse.price_history import valid_from


def price_change_effect(warehouse: Warehouse) -> DataFrame:
    """Return each price change with the views, purchases and buy rate of the previous and new product versions."""
    event_types = {"views": "view_item", "purchases": "purchase"}
    demand = (
        warehouse.eventos.filter(F.col("tipo").isin(*event_types.values()))
        .groupBy(F.col("producto_id").alias("id"))
        .agg(
            *(
                F.count_if(F.col("tipo") == event_type).alias(metric)
                for metric, event_type in event_types.items()
            )
        )
    )
    versions = warehouse.producto.filter("sku IS NOT NULL").select(
        "id", "sku", "precio", valid_from().alias("start")
    )
    versions = versions.join(demand, "id", "left").fillna(0, list(event_types))
    versions = with_sorted_neighbour(
        versions, ["sku"], ["start", "id"], "before", F.struct("precio", *event_types)
    )

    price = F.col("precio")
    old_price = F.col("before.precio")
    return versions.filter(price != old_price).select(
        F.col("id").alias("producto_id"),
        "sku",
        "precio",
        old_price.alias("previous_precio"),
        F.when(old_price > 0, percent(price - old_price, old_price)).alias(
            "change_pct"
        ),
        "views",
        "purchases",
        F.col("before.views").alias("previous_views"),
        F.col("before.purchases").alias("previous_purchases"),
        F.try_divide("purchases", "views").alias("buy_rate"),
        F.try_divide("before.purchases", "before.views").alias("previous_buy_rate"),
    )
