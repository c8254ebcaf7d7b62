"""Clean and type the flat events. Every step is a projection; unparseable values become null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.clock import parse_day
from starcart.functions.json_text import parse_objects
from starcart.functions.numbers import to_amount, to_long
from starcart.functions.text import (
    blank_as_null,
    canonical_url,
    device_profile,
    order_id,
)
from starcart.schemas import EVENT_OBJECTS

ITEM_TEXT_FIELDS = ["item_id", "item_name", "item_brand", "item_category"]
ITEM_NUMERIC_FIELDS = ["price", "quantity", "item_revenue"]

_OPTIONAL_TEXT_FIELDS = [
    "platform",
    "page_title",
    "page_location",
    "page_referrer",
    "source",
    "medium",
    "campaign",
]
_DEVICE_FIELDS = [
    "category",
    "mobile_brand_name",
    "mobile_model_name",
    "operating_system",
    "operating_system_version",
    "language",
]


def clean_events(flat_events: DataFrame) -> DataFrame:
    """Convert blanks to null, parse numbers and the items array, and nest device and geo fields in structs."""
    browser = F.struct(
        *_clean_prefixed_fields("device_web_info", ["browser", "browser_version"])
    )
    return flat_events.select(
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        *(blank_as_null(name).alias(name) for name in _OPTIONAL_TEXT_FIELDS),
        F.coalesce(to_long(F.col("engagement_time_msec")), F.lit(0)).alias(
            "engagement_time_msec"
        ),
        order_id(F.col("transaction_id")).alias("transaction_id"),
        to_amount(F.col("value")).alias("value"),
        to_amount(F.col("tax")).alias("tax"),
        blank_as_null("currency").alias("currency"),
        F.struct(
            *_clean_prefixed_fields("device", _DEVICE_FIELDS), browser.alias("web_info")
        ).alias("j_device"),
        F.struct(
            *_clean_prefixed_fields("geo", EVENT_OBJECTS["geo"].dataType.names)
        ).alias("j_geo"),
        F.coalesce(
            parse_objects(F.col("items"), ITEM_TEXT_FIELDS + ITEM_NUMERIC_FIELDS),
            F.array(),
        ).alias("j_items"),
    )


def stage_events(flat_events: DataFrame) -> DataFrame:
    """Select the event columns needed to load the star schema: dimension natural keys and items."""
    device = device_profile(F.col("j_device"), F.col("platform"))
    return clean_events(flat_events).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        F.col("transaction_id").alias("orden_id"),
        parse_day(F.col("event_date")).alias("fecha"),
        canonical_url(F.col("page_location")).alias("url"),
        "page_title",
        F.col("j_geo.city").alias("ciudad"),
        F.col("j_geo.region").alias("provincia"),
        F.col("j_geo.country").alias("pais"),
        F.col("j_geo.sub_continent").alias("region"),
        *(value.alias(name) for name, value in device.items()),
        "j_items",
    )


def explode_items(events: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode cleaned or staged events into one row per item, keeping the other event columns.

    Events without items are dropped, unless `keep_empty` keeps each as one row with a null `item_position`.
    """
    event_columns = [name for name in events.columns if name != "j_items"]
    # Use an outer explode: for an inner one, Spark infers an array size filter that parses the JSON again.
    exploded = events.select(
        *event_columns, F.posexplode_outer("j_items").alias("index", "item")
    )
    return (exploded if keep_empty else exploded.filter("index IS NOT NULL")).select(
        *event_columns,
        (F.col("index") + 1).alias("item_position"),
        *(f"item.{name}" for name in ITEM_TEXT_FIELDS),
        *(to_amount(F.col(f"item.{name}")).alias(name) for name in ITEM_NUMERIC_FIELDS),
    )


def purchases(flat_events: DataFrame) -> DataFrame:
    """Return the line items of purchases with an order ID; a purchase without items keeps one row."""
    events = clean_events(flat_events).withColumnRenamed("transaction_id", "orden_id")
    return explode_items(events.filter(is_sale()), keep_empty=True)


def is_sale() -> Column:
    """Return whether a staged event or item is a purchase with an order ID."""
    return (F.col("event_name") == "purchase") & F.col("orden_id").isNotNull()


def line_amount() -> Column:
    """Return the item's revenue, falling back to its price. Quantity is ignored."""
    return F.coalesce("item_revenue", "price")


def count_order_id_variants(flat_events: DataFrame) -> DataFrame:
    """Return each distinct raw transaction ID with its normalized ID and event count."""
    by_raw_id = flat_events.filter("transaction_id IS NOT NULL").groupBy(
        F.col("transaction_id").alias("raw_id")
    )
    return by_raw_id.agg(F.count("*").alias("event_count")).select(
        "raw_id", order_id(F.col("raw_id")).alias("transaction_id"), "event_count"
    )


def _clean_prefixed_fields(prefix: str, names: Sequence[str]) -> list[Column]:
    return [blank_as_null(f"{prefix}_{name}").alias(name) for name in names]
