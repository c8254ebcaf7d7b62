"""Product sales and cart abandonment metrics. Each price version of a SKU is a separate product.

Facts are pre-aggregated by product before joining the product dimension, so best sellers do not
cause join skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.analytics.periods import MONTH, with_period
from starcart.functions.numbers import percent
from starcart.operators.joins import lookup_join
from starcart.schemas import MONEY_TOTAL
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize


def best_sellers(warehouse: Warehouse, top: int = 50) -> DataFrame:
    """Return the products with the most units sold. Products whose quantities are all null sort first."""
    return (
        _units_sold(warehouse)
        .orderBy(F.desc_nulls_first("total_vendido"), "producto_id")
        .limit(top)
    )


def worst_sellers(warehouse: Warehouse, top: int = 50) -> DataFrame:
    """Return the sold products with the fewest units. Products whose quantities are all null sort last."""
    return (
        _units_sold(warehouse)
        .orderBy(F.asc_nulls_last("total_vendido"), "producto_id")
        .limit(top)
    )


def sales_by_category(warehouse: Warehouse) -> DataFrame:
    """Return units sold and revenue per category, sorted by revenue descending."""
    totals = _category_totals(warehouse, warehouse.ventas)
    return totals.orderBy(F.desc_nulls_first("total_monto_vendido"), "categoria_id")


def top_categories_month(warehouse: Warehouse, top: int = 5) -> DataFrame:
    """Return the top categories by revenue in each calendar month, with their share of the monthly total.

    Ranks and totals are partitioned by month only, across all years, to show seasonality.
    """
    revenue = F.col("total_monto_vendido")
    month_window = Window.partitionBy("mes")
    totals = _category_totals(
        warehouse, with_period(warehouse.ventas, warehouse, MONTH), *MONTH
    )
    ranked = totals.withColumns(
        {
            "rank_num": F.rank()
            .over(month_window.orderBy(revenue.desc_nulls_first()))
            .cast("bigint"),
            "porcentaje_del_total": percent(revenue, F.sum(revenue).over(month_window)),
        }
    )
    return ranked.filter(F.col("rank_num") <= top).orderBy(
        *MONTH, "rank_num", "categoria_id"
    )


def abandoned_carts(warehouse: Warehouse) -> DataFrame:
    """Return products with more units added to carts than purchased, sorted by abandoned units descending."""
    abandoned = _cart_surplus(warehouse, _cart_movements(warehouse))
    return abandoned.orderBy(F.desc("abandonados"), "producto_id")


def most_abandoned(
    warehouse: Warehouse, period: tuple[str, ...], top: int = 10
) -> DataFrame:
    """Return the most abandoned products per month or week, with their rank gain since they were last ranked.

    The previous rank may fall outside `top`. To avoid sorting all of a period's products in one task,
    ranks are derived from a histogram of abandoned units. The histogram is small because at most
    sqrt(2n) distinct positive integers can sum to n.
    """
    cart_activity = with_period(_cart_movements(warehouse), warehouse, period)
    abandoned = materialize(_cart_surplus(warehouse, cart_activity, *period))
    rank_key = F.struct(*period, "abandonados")

    rank_window = Window.partitionBy(*period).orderBy(F.desc("abandonados"))
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks = (
        abandoned.groupBy(*period, "abandonados")
        .count()
        .select(rank_key.alias("now"), rank.alias("rank_num"))
    )

    previous_rank_key = F.lag(rank_key).over(
        Window.partitionBy("producto_id").orderBy(*period)
    )
    ranked = abandoned.withColumns({"now": rank_key, "before": previous_rank_key})
    ranked = lookup_join(
        ranked, ranks.filter(F.col("rank_num") <= top), ["now"], "inner"
    )
    ranked = lookup_join(ranked, ranks.toDF("before", "rank_before"), ["before"])
    rank_delta = F.col("rank_before") - F.col("rank_num")
    return ranked.select(
        *abandoned.columns, "rank_num", rank_delta.alias("delta_rank")
    ).orderBy(*period, "rank_num", "producto_id")


def _sum_units(column: str) -> Column:
    return F.sum(F.col(column).cast("bigint"))


def _units_sold(warehouse: Warehouse) -> DataFrame:
    product_names = warehouse.producto.selectExpr(
        "id AS producto_id", "nombre AS producto_nombre"
    )
    units_sold = warehouse.ventas.groupBy("producto_id").agg(
        _sum_units("cantidad").alias("total_vendido")
    )
    return product_names.join(units_sold, "producto_id")


def _category_totals(warehouse: Warehouse, sales: DataFrame, *period: str) -> DataFrame:
    product_totals = sales.groupBy(*period, "producto_id").agg(
        _sum_units("cantidad").alias("units"), F.sum("monto").alias("amount")
    )
    return (
        product_totals.join(
            warehouse.producto.selectExpr("id AS producto_id", "categoria_id"),
            "producto_id",
        )
        .groupBy(*period, "categoria_id")
        .agg(
            F.sum("units").alias("total_items_vendidos"),
            F.sum("amount").cast(MONEY_TOTAL).alias("total_monto_vendido"),
        )
        .join(
            warehouse.categoria.selectExpr(
                "id AS categoria_id", "nombre AS categoria_nombre"
            ),
            "categoria_id",
        )
        .select(
            *period,
            "categoria_id",
            "categoria_nombre",
            "total_items_vendidos",
            "total_monto_vendido",
        )
    )


def _cart_movements(warehouse: Warehouse) -> DataFrame:
    """Union cart additions and sales so both can be summed in a single aggregation."""
    cart_additions = warehouse.eventos.filter(F.col("tipo") == "add_to_cart")
    return cart_additions.selectExpr(
        "fecha_id", "producto_id", "cantidad AS agregado"
    ).unionByName(
        warehouse.ventas.selectExpr("fecha_id", "producto_id", "cantidad AS comprado"),
        allowMissingColumns=True,
    )


def _cart_surplus(
    warehouse: Warehouse, cart_activity: DataFrame, *period: str
) -> DataFrame:
    return (
        cart_activity.groupBy(*period, "producto_id")
        .agg(
            _sum_units("agregado").alias("agregado"),
            F.coalesce(_sum_units("comprado"), F.lit(0)).alias("comprado"),
        )
        .withColumn("abandonados", F.col("agregado") - F.col("comprado"))
        .filter(F.col("abandonados") > 0)
        .join(
            warehouse.producto.selectExpr("id AS producto_id", "nombre"), "producto_id"
        )
        .select(*period, "producto_id", "nombre", "agregado", "comprado", "abandonados")
    )
