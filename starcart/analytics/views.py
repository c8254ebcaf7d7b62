"""Temporary views over the warehouse for ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starcart.analytics.periods import calendar_weeks
from starcart.schemas import STAR_SCHEMA
from starcart.sources.datasets import Warehouse
from starcart.warehouse.staging import clean_events, explode_items


def register_views(warehouse: Warehouse, flat: DataFrame | None = None) -> list[str]:
    """Register the temporary views and return their names.

    Registers the eight warehouse tables (`fecha`, `ventas`, etc.) and `calendar_weeks`. If `flat` is
    provided, also registers `events_flat`, `stg_base` and `stg_items`.
    """
    views = {table.partition("_")[2]: warehouse[table] for table in STAR_SCHEMA}
    views["calendar_weeks"] = calendar_weeks(warehouse)
    if flat is not None:
        cleaned = clean_events(flat)
        views |= {
            "events_flat": flat,
            "stg_base": cleaned,
            "stg_items": explode_items(cleaned),
        }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
