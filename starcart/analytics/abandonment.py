"""Checkout abandonment metrics: users who began a checkout that did not result in a sale.

A user with both completed and abandoned checkout items is counted in both groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.analytics.periods import WEEK, with_period
from starcart.analytics.revenue import device_types
from starcart.functions.numbers import percent
from starcart.sources.datasets import Warehouse


def checkouts(warehouse: Warehouse) -> DataFrame:
    """Return the `begin_checkout` item rows from the event fact table."""
    return warehouse.eventos.filter(F.col("tipo") == "begin_checkout")


def total(warehouse: Warehouse) -> DataFrame:
    """Return overall abandonment metrics as a single row."""
    return _compute_abandonment(checkouts(warehouse))


def by_device(warehouse: Warehouse) -> DataFrame:
    """Compute abandonment per device type, sorted by rate descending."""
    events = checkouts(warehouse).join(device_types(warehouse), "dispositivo_id")
    return _compute_abandonment(events, "dispositivo").orderBy(
        F.desc_nulls_first("abandono_pct"), "dispositivo"
    )


def by_week(warehouse: Warehouse) -> DataFrame:
    """Compute abandonment per week."""
    return _compute_abandonment(
        with_period(checkouts(warehouse), warehouse, WEEK), *WEEK
    )


def by_device_and_week(warehouse: Warehouse) -> DataFrame:
    """Compute abandonment per device type and week."""
    events = with_period(checkouts(warehouse), warehouse, WEEK).join(
        device_types(warehouse), "dispositivo_id"
    )
    return _compute_abandonment(events, *WEEK, "dispositivo").orderBy(
        F.asc_nulls_last("dispositivo"), *WEEK
    )


def week_on_week(warehouse: Warehouse) -> DataFrame:
    """Compute the change in each weekly metric from the previous week with checkouts."""

    def weekly_delta(metric: str) -> Column:
        return F.col(metric) - F.lag(metric).over(Window.orderBy(*WEEK))

    return (
        by_week(warehouse)
        .select(
            *WEEK,
            weekly_delta("usuarios_checkout").alias("delta_checkout"),
            weekly_delta("usuarios_con_compra").alias("delta_compra"),
            weekly_delta("usuarios_abandono").alias("delta_abandono"),
            F.round(weekly_delta("abandono_pct"), 2).alias("delta_abandono_pct"),
        )
        .orderBy(*WEEK)
    )


def _compute_abandonment(events: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate flags per user, then count users, avoiding the 3x row expansion of three distinct counts."""
    user_flags = events.groupBy(*group_cols, "usuario_id").agg(
        F.bool_or(F.isnotnull("venta_id")).alias("bought"),
        F.bool_or(F.isnull("venta_id")).alias("left"),
    )
    user_count = F.count("usuario_id")
    buyer_count, abandoned_count = (
        F.count(F.when(F.col(flag), F.col("usuario_id"))) for flag in ("bought", "left")
    )
    return user_flags.groupBy(*group_cols).agg(
        user_count.alias("usuarios_checkout"),
        buyer_count.alias("usuarios_con_compra"),
        abandoned_count.alias("usuarios_abandono"),
        percent(abandoned_count, user_count).alias("abandono_pct"),
    )
