"""Checks for load errors that constraints do not catch: missing days and duplicate sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.schemas import MONEY_TOTAL
from starcart.sources.datasets import Warehouse


def check_daily_volumes(
    warehouse: Warehouse, lookback_weeks: int = 4, threshold_factor: int = 2
) -> DataFrame:
    """Compare the event count with a baseline for every day from the first date to the last.

    The baseline is the median for the same weekday over the previous `lookback_weeks`, excluding days
    without events. The status is `missing` for a day without events, `low` or `high` if the count deviates
    from the baseline by more than `threshold_factor`, and `ok` otherwise.
    """
    calendar = warehouse.fecha.select(
        F.explode(F.sequence(F.min("fecha"), F.max("fecha"))).alias("fecha")
    )
    volumes = (
        warehouse.eventos.groupBy(F.col("fecha_id").alias("id"))
        .count()
        .join(warehouse.fecha, "id")
        .groupBy("fecha")
        .agg(F.sum("count").alias("event_count"))
    )
    lookback_window = (
        Window.partitionBy(F.weekday("fecha"))
        .orderBy("fecha")
        .rowsBetween(-lookback_weeks, -1)
    )
    event_count = F.col("event_count")
    baseline = F.col("usual_count")
    status = (
        F.when(event_count.isNull(), "missing")
        .when(event_count * threshold_factor < baseline, "low")
        .when(event_count > baseline * threshold_factor, "high")
        .otherwise("ok")
    )
    return (
        calendar.join(volumes, "fecha", "left")
        .withColumn("usual_count", F.percentile(event_count, 0.5).over(lookback_window))
        .withColumn("status", status)
        .fillna(0, ["event_count"])
    )


def find_duplicate_sales(warehouse: Warehouse) -> DataFrame:
    """Return duplicate sale lines, regardless of date, with the excess revenue from the duplicates."""
    return (
        warehouse.ventas.groupBy(
            "orden_id", "usuario_id", "producto_id", "cantidad", "monto"
        )
        .agg(
            F.min("venta_id").alias("first_venta_id"),
            F.count("*").alias("copies"),
            (sum_or_zero("monto") - F.coalesce("monto", F.lit(0)))
            .cast(MONEY_TOTAL)
            .alias("surplus_revenue"),
        )
        .filter(F.col("copies") > 1)
    )
