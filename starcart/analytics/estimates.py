"""Approximate dashboard metrics that use mergeable sketches to avoid shuffling every user or page."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.analytics.periods import DAY, MONTH, with_period
from starcart.analytics.revenue import daily_tickets
from starcart.functions.aggregates import sum_or_zero
from starcart.functions.clock import monday
from starcart.functions.text import canonical_url
from starcart.sources.datasets import Warehouse

# HyperLogLog with 2**14 registers: a standard error of 0.8%, and nearly exact for small counts.
SKETCH_BITS = 14
ACTIVITY_WINDOWS = (1, 7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def weekly_country_sketches(warehouse: Warehouse) -> DataFrame:
    """Build event counts and HyperLogLog sketches of `visitors` and `buyers` per week and country.

    The sketches can be stored and merged across weeks and countries with `hll_union_agg`. Events are
    pre-aggregated by user and week before joining the user dimension, which is too large to broadcast.
    """
    user_countries = warehouse.usuario.filter("pais IS NOT NULL").selectExpr(
        "id AS usuario_id", "pais"
    )
    return (
        with_period(warehouse.eventos, warehouse, DAY)
        .groupBy(monday(F.col("fecha")).alias("week_start"), "usuario_id")
        .agg(
            F.count("*").alias("events"),
            F.bool_or(F.col("tipo") == "purchase").alias("bought"),
        )
        .join(user_countries, "usuario_id")
        .groupBy("week_start", "pais")
        .agg(
            F.sum("events").alias("event_count"),
            F.hll_sketch_agg("usuario_id", SKETCH_BITS).alias("visitors"),
            F.hll_sketch_agg(
                F.when(F.col("bought"), F.col("usuario_id")), SKETCH_BITS
            ).alias("buyers"),
        )
    )


def weekly_country_conversion(warehouse: Warehouse) -> DataFrame:
    """Estimate visitors, buyers and conversion rate per week and country. Event counts are exact."""
    return (
        weekly_country_sketches(warehouse)
        .withColumns(
            {name: F.hll_sketch_estimate(name) for name in ("visitors", "buyers")}
        )
        .withColumn("conversion_rate_pct", 100 * F.col("buyers") / F.col("visitors"))
    )


def rolling_active_users(
    warehouse: Warehouse, window_days: tuple[int, ...] = ACTIVITY_WINDOWS
) -> DataFrame:
    """Return each date's exact event count and estimated active users over each trailing window.

    Events are scanned once to build one sketch per day; each window is a union of daily sketches.
    """
    daily_sketches = (
        with_period(warehouse.eventos, warehouse, DAY)
        .groupBy("fecha")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("usuario_id", SKETCH_BITS).alias("users"),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))))
    )

    def estimate_users(days: int) -> Column:
        sketches = F.when(F.col("age") < days, F.col("users"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketches, True)).alias(
            f"active_{days}d"
        )

    metrics = daily_sketches.groupBy(F.date_add("fecha", "age").alias("fecha")).agg(
        sum_or_zero(F.when(F.col("age") == 0, F.col("events"))).alias("event_count"),
        *map(estimate_users, window_days),
    )
    return (
        warehouse.fecha.select("fecha")
        .distinct()
        .join(metrics, "fecha", "left")
        .fillna(0)
    )


def ticket_quantiles(warehouse: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Estimate monthly order value quantiles (relative rank error 1 / `accuracy`), with exact count, min and max."""
    quantiles = F.percentile_approx("ticket", list(QUANTILES.values()), accuracy)
    return (
        daily_tickets(warehouse, MONTH)
        .filter("ticket IS NOT NULL")
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("ticket_count"),
            F.min("ticket").alias("min_ticket"),
            F.max("ticket").alias("max_ticket"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def heavy_pages(
    flat_events: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find heavy-hitter pages with at least `min_share` of all events, using a single-pass frequent-items sketch.

    The estimation error is at most `max_error` times the event count, so there are no false negatives and
    no page with a share below `min_share - 2 * max_error` is returned. Each task emits one fixed-size sketch.
    """
    # The sketch's error is at most 3.5 divided by its hash table size, with a load factor of 0.75.
    max_items_tracked = math.ceil(3.5 / max_error)
    k = min(max_items_tracked, math.ceil(1 / (min_share - 2 * max_error)))
    top_pages = F.call_function(
        "approx_top_k", F.col("url"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        flat_events.filter(F.col("page_location") != "")
        .select(canonical_url(F.col("page_location")).alias("url"))
        .agg(top_pages.alias("leaders"), F.count("*").alias("total_events"))
        .select(F.inline("leaders").alias("url", "estimated_events"), "total_events")
        .filter(
            F.col("estimated_events") >= (min_share - max_error) * F.col("total_events")
        )
    )
