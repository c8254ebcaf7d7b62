"""Daily demand forecast: each category's recent sales level times a shared day-of-week seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.analytics.periods import DAY, with_period
from starcart.functions.aggregates import sum_or_zero
from starcart.models.holdout import holdout_start
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize


def forecast_demand(
    warehouse: Warehouse,
    horizon: int = 28,
    level_weeks: int = 4,
    seasonality_weeks: int = 52,
) -> DataFrame:
    """Return actual and forecast units per category for each of the last `horizon` days.

    The model is fitted on earlier sales only: each category's weekly level on the preceding `level_weeks`,
    and the global day-of-week seasonality on the preceding `seasonality_weeks`. Units are net of
    returns, but forecasts are clipped at zero.
    """
    start_date = holdout_start(warehouse, horizon)
    daily_demand = materialize(_daily_demand(warehouse))

    def get_history(weeks: int) -> DataFrame:
        return daily_demand.filter(
            F.date_diff(start_date, "fecha").between(1, 7 * weeks)
        )

    units_by_weekday = dict(
        get_history(seasonality_weeks)
        .groupBy(F.weekday("fecha"))
        .sum("actual_units")
        .collect()
    )
    smoothed_units = [
        max(units_by_weekday.get(weekday, 0), 0) + 1 for weekday in range(7)
    ]
    seasonality = [units / sum(smoothed_units) for units in smoothed_units]
    levels = (
        get_history(level_weeks)
        .groupBy("categoria_id")
        .agg((F.sum("actual_units") / level_weeks).alias("weekly"))
    )

    forecast_dates = F.explode(
        F.sequence(start_date, F.date_add(start_date, horizon - 1))
    )
    return (
        warehouse.categoria.select(
            F.col("id").alias("categoria_id"), forecast_dates.alias("fecha")
        )
        .join(daily_demand, ["categoria_id", "fecha"], "left")
        .join(levels, "categoria_id", "left")
        .fillna(0, ["actual_units", "weekly"])
        .withColumn(
            "forecast_units",
            F.greatest("weekly", F.lit(0.0))
            * F.get(F.lit(seasonality), F.weekday("fecha")),
        )
        .select("categoria_id", "fecha", "actual_units", "forecast_units")
    )


def _daily_demand(warehouse: Warehouse) -> DataFrame:
    return (
        with_period(warehouse.ventas, warehouse, DAY)
        .groupBy("producto_id", "fecha")
        .agg(sum_or_zero(F.col("cantidad").cast("bigint")).alias("actual_units"))
        .join(
            warehouse.producto.selectExpr("id AS producto_id", "categoria_id"),
            "producto_id",
        )
        .groupBy("categoria_id", "fecha")
        .agg(F.sum("actual_units").alias("actual_units"))
    )
