"""Date dimension helpers for weekly and monthly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.clock import monday
from starcart.sources.datasets import Warehouse

MONTH = ("anio", "mes")
WEEK = ("anio", "semana")
DAY = ("fecha",)


def calendar_weeks(warehouse: Warehouse) -> DataFrame:
    """Map each date `id` to the calendar year and ISO week of its Monday, so weeks are not split across years."""
    week_start = monday(F.col("fecha"))
    return warehouse.fecha.select(
        "id", F.year(week_start).alias("anio"), F.weekofyear(week_start).alias("semana")
    )


def with_period(
    facts: DataFrame, warehouse: Warehouse, period: tuple[str, ...]
) -> DataFrame:
    """Add the `MONTH`, `WEEK` or `DAY` columns from the date dimension, dropping facts with no matching date."""
    calendar = calendar_weeks(warehouse) if period == WEEK else warehouse.fecha
    return facts.join(
        calendar.select(F.col("id").alias("fecha_id"), *period), "fecha_id"
    )
