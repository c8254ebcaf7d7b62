"""Last-touch and Markov chain attribution of purchases to traffic sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.functions.clock import MICROS_PER_WEEK
from starcart.operators.joins import lookup_join
from starcart.operators.markov import compute_success_before_return
from starcart.operators.timeline import nearest, with_sorted_neighbour
from starcart.schemas import EVENT_KEY
from starcart.sources.scratch import materialize

DIRECT_SOURCE = "(direct)"

_USER_KEY = ["user_pseudo_id"]


def last_touch(
    flat_events: DataFrame, lookback_micros: int = MICROS_PER_WEEK
) -> DataFrame:
    """Aggregate purchases, buyers and revenue by the last non-direct source in each purchase's lookback window."""
    events = _select_attribution_events(flat_events)
    purchases = events.filter(F.col("event_name") == "purchase")
    deduped = purchases.groupBy(*_USER_KEY, "event_timestamp").agg(
        F.max("ecommerce_purchase_revenue").alias("revenue")
    )
    touchpoints = _select_touchpoints(events).filter(F.col("source") != DIRECT_SOURCE)
    last_touchpoints = nearest(
        purchases, touchpoints, _USER_KEY, "event_timestamp", within=lookback_micros
    )
    return (
        lookup_join(deduped, last_touchpoints, [*_USER_KEY, "event_timestamp"])
        .groupBy(F.coalesce("match.source", F.lit(DIRECT_SOURCE)).alias("source"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_distinct("user_pseudo_id").alias("buyers"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def removal_effects(flat_events: DataFrame) -> DataFrame:
    """Compute each source's Markov chain removal effect: the fraction of conversions lost without it.

    A user's path is the sequence of session sources up to their first purchase. Removing a source loses
    exactly the converting paths through it, and each of those exits the source one final time. The loss is
    therefore its touchpoint count times the probability of converting without returning to it.
    """
    transitions = materialize(
        _count_transitions(_select_attribution_events(flat_events))
    )
    conversions = transitions.select(
        F.sum(F.when(F.col("success"), F.col("weight")))
    ).scalar()
    effects = materialize(
        transitions.groupBy("state")
        .agg(F.sum("weight").alias("touches"))
        .join(compute_success_before_return(transitions), "state")
        .select(
            F.col("state").alias("source"),
            "touches",
            (F.col("touches") * F.col("chance") / conversions).alias("removal_effect"),
        )
    )
    total_effect = effects.select(F.sum("removal_effect")).scalar()
    return effects.withColumn("share", F.try_divide("removal_effect", total_effect))


def _select_attribution_events(flat_events: DataFrame) -> DataFrame:
    """Materialize the rows and columns needed for attribution so the flat table is scanned only once."""
    events = flat_events.filter(
        F.isnotnull("user_pseudo_id")
        & F.col("event_name").isin("session_start", "purchase")
    )
    return materialize(
        events.select(*EVENT_KEY, "source", "ecommerce_purchase_revenue")
    )


def _select_touchpoints(events: DataFrame) -> DataFrame:
    session_starts = events.filter(
        (F.col("event_name") == "session_start") & (F.col("source") != "")
    )
    return session_starts.select(*_USER_KEY, "event_timestamp", "source")


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from each source to the next source or to a terminal state (purchase or no purchase)."""
    first_purchases = (
        events.filter(F.col("event_name") == "purchase")
        .groupBy(*_USER_KEY)
        .agg(F.min("event_timestamp").alias("bought_at"))
    )
    touchpoints = lookup_join(
        _select_touchpoints(events).distinct(), first_purchases, _USER_KEY
    )
    touchpoints = touchpoints.filter(
        "bought_at IS NULL OR event_timestamp <= bought_at"
    )
    transitions = with_sorted_neighbour(
        touchpoints,
        _USER_KEY,
        ["event_timestamp", "source"],
        "next",
        F.col("source"),
        forward=True,
    )
    is_conversion = F.isnull("next") & F.isnotnull("bought_at")
    return transitions.groupBy(
        F.col("source").alias("state"), "next", is_conversion.alias("success")
    ).agg(F.count("*").alias("weight"))
