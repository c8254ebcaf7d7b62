"""Streaming aggregates: hourly funnel metrics and daily sales by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starcart.analytics.revenue import product_categories
from starcart.functions.aggregates import sum_or_zero
from starcart.functions.clock import truncate_to_utc_hour
from starcart.functions.text import blank_as_null
from starcart.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MONEY_TOTAL,
    STRING,
    TIMESTAMP,
    make_struct,
)
from starcart.sources.datasets import Warehouse
from starcart.sources.store import TableStore
from starcart.streaming.changes import upsert, week_partition
from starcart.streaming.runner import create_store_writer

FUNNEL_COUNTS = {
    "views": "view_item",
    "carts": "add_to_cart",
    "checkouts": "begin_checkout",
    "purchases": "purchase",
}

HOURLY_FUNNEL = "hourly_funnel"
HOURLY_FUNNEL_SCHEMA = make_struct(
    hour_start=TIMESTAMP,
    device_category=STRING,
    **dict.fromkeys(FUNNEL_COUNTS, LONG),
    revenue=DOUBLE,
)

CATEGORY_SALES = "category_sales"
CATEGORY_SALES_SCHEMA = make_struct(
    fecha=DATE,
    categoria_nombre=STRING,
    line_count=LONG,
    units=LONG,
    revenue=MONEY_TOTAL,
)


def hourly_funnel_writer(raw: DataFrame, root: str) -> DataStreamWriter:
    """Create a stream writer that upserts views, carts, checkouts, purchases and revenue by hour and device type.

    The aggregation's state is one row per hour and device type, so it needs no watermark.
    """
    event_name = F.col("event_name")
    key_columns = ["hour_start", "device_category"]
    totals = (
        raw.filter(event_name.isin(*FUNNEL_COUNTS.values()))
        .groupBy(
            truncate_to_utc_hour(F.col("event_timestamp")).alias(key_columns[0]),
            blank_as_null("device.category").alias(key_columns[1]),
        )
        .agg(
            *(
                F.count_if(event_name == event).alias(column)
                for column, event in FUNNEL_COUNTS.items()
            ),
            sum_or_zero(
                F.when(event_name == "purchase", F.col("ecommerce.purchase_revenue"))
            ).alias("revenue"),
        )
    )

    def upsert_batch(store: TableStore, batch_df: DataFrame) -> None:
        upsert(
            store,
            HOURLY_FUNNEL,
            key_columns,
            batch_df,
            week_partition(F.unix_micros("hour_start")),
        )

    return create_store_writer(totals, root, upsert_batch).outputMode("update")


def category_sales_writer(
    sales: DataFrame, root: str, warehouse: Warehouse
) -> DataStreamWriter:
    """Create a stream writer that maintains order line counts, units and revenue by day and category.

    Each micro-batch is pre-aggregated by product before joining the dimensions. A stream-static join
    followed by a stateful aggregation would cause skew by sending all of a best seller's sales to one task.
    """

    def aggregate_sales(df: DataFrame, *key_columns: str) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )

    def merge_batch(store: TableStore, batch_df: DataFrame) -> None:
        increments = (
            aggregate_sales(batch_df, "fecha_id", "producto_id")
            .join(
                warehouse.fecha.selectExpr("id AS fecha_id", "fecha"),
                "fecha_id",
                "left",
            )
            .join(
                product_categories(warehouse).toDF("producto_id", "categoria_nombre"),
                "producto_id",
                "left",
            )
            .select(*CATEGORY_SALES_SCHEMA.names)
        )
        existing_totals = store.read(CATEGORY_SALES, default=CATEGORY_SALES_SCHEMA)
        store.replace(
            CATEGORY_SALES,
            aggregate_sales(
                increments.unionByName(existing_totals), "fecha", "categoria_nombre"
            ),
        )

    order_lines = sales.selectExpr(
        "fecha_id",
        "producto_id",
        "1 AS line_count",
        "bigint(cantidad) AS units",
        "monto AS revenue",
    )
    return create_store_writer(order_lines, root, merge_batch)
