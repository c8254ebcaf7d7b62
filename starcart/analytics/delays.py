"""Time-to-purchase metrics, used to size the window for matching events to sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.clock import MICROS_PER_HOUR
from starcart.functions.numbers import percent
from starcart.operators.joins import lookup_join, drop_nulls
from starcart.sources.scratch import materialize
from starcart.warehouse import facts, staging


def time_to_purchase(
    flat_events: DataFrame, window_hours: tuple[int, ...] = (1, 24, 72, 168, 720)
) -> DataFrame:
    """Compute, per event type and window, the percentage of items the same user bought within that window.

    Purchase events and items with a null user or SKU are excluded. Recent items are right-censored: their
    window may not have elapsed, which biases the longer windows downward the most. The `mature` columns
    therefore count only items that are at least one full window older than the table's latest event.
    """
    items = staging.explode_items(staging.stage_events(flat_events))
    items = materialize(
        drop_nulls(items, facts.INTERACTION_KEY).select(
            *facts.INTERACTION_KEY, "event_name", "orden_id"
        )
    )
    interactions = items.filter(F.col("event_name") != "purchase")
    next_sales = facts.find_next_sales(
        interactions,
        items.filter(staging.is_sale()),
        matching=facts.MatchConfig(max(window_hours) * MICROS_PER_HOUR),
    )
    event_age = F.lit(flat_events.agg(F.max("event_timestamp")).first()[0]).cast(
        "long"
    ) - F.col("event_timestamp")
    purchase_delay = F.col("next_sale.event_timestamp") - F.col("event_timestamp")

    def count_for_window(hours: int) -> Column:
        is_bought = purchase_delay <= hours * MICROS_PER_HOUR
        is_mature = event_age >= hours * MICROS_PER_HOUR
        filters = {
            "bought": is_bought,
            "mature_items": is_mature,
            "mature_bought": is_mature & is_bought,
        }
        return F.struct(
            F.lit(hours).alias("within_hours"),
            *(F.count_if(filters[name]).alias(name) for name in filters),
        )

    return (
        lookup_join(interactions, next_sales, facts.INTERACTION_KEY)
        .groupBy("event_name")
        .agg(
            F.count("*").alias("items"),
            F.array(*map(count_for_window, window_hours)).alias("limits"),
        )
        .select("event_name", "items", F.inline("limits"))
        .select(
            "event_name",
            "within_hours",
            "items",
            "bought",
            percent(F.col("bought"), F.col("items")).alias("bought_pct"),
            "mature_items",
            "mature_bought",
            percent(F.col("mature_bought"), F.col("mature_items")).alias(
                "mature_bought_pct"
            ),
        )
    )
