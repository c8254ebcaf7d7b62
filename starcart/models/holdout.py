"""Date boundaries of the holdout period, which is excluded when training predictive models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starcart.sources.datasets import Warehouse


def latest_date(warehouse: Warehouse) -> Column:
    """Return the latest date in the date dimension as a literal, or null if there is none."""
    return F.lit(warehouse.fecha.agg(F.max("fecha")).first()[0]).cast("date")


def holdout_start(warehouse: Warehouse, days: int) -> Column:
    """Return the start of a holdout period of `days` calendar days ending on the latest date, inclusive."""
    return F.date_sub(latest_date(warehouse), days - 1)
