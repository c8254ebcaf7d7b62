"""Order value (ticket) and revenue metrics. All sales are included, even duplicate or unsuccessful ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcart.analytics.periods import WEEK, with_period
from starcart.functions.aggregates import sum_or_zero
from starcart.functions.numbers import percent, rounded_ratio
from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join
from starcart.schemas import MONEY_TOTAL
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize
from starcart.warehouse import staging

CUBE_ATTRIBUTES = ("month_start", "categoria", "pais", "dispositivo")
# The rollup expands this many sales to a million rows, which a task deduplicates in memory.
_CUBE_SALES_PER_TASK = 62_500


def avg_ticket(warehouse: Warehouse) -> DataFrame:
    """Return the average order value, unrounded."""
    orders = warehouse.ventas.groupBy("orden_id").agg(F.sum("monto").alias("ticket"))
    return orders.agg(
        F.try_divide(F.sum("ticket").cast("double"), F.count("ticket")).alias(
            "ticket_promedio"
        )
    )


def daily_tickets(warehouse: Warehouse, period: tuple[str, ...]) -> DataFrame:
    """Return the total amount (`ticket`) per order and date, with the period columns for that date."""
    tickets = warehouse.ventas.groupBy("orden_id", "fecha_id").agg(
        F.sum("monto").alias("ticket")
    )
    return with_period(tickets, warehouse, period)


def ticket_trend_week(warehouse: Warehouse) -> DataFrame:
    """Return the weekly average ticket with its prior-week value, three-week moving average and change.

    Each metric is rounded to cents before the next is derived from it, so the reported values
    reconcile. Weeks without sales are skipped. The unpartitioned window holds only one row per week.
    """
    week_window = Window.orderBy(*WEEK)
    three_week_window = week_window.rowsBetween(-2, Window.currentRow)
    ticket = F.col("ticket")
    previous = F.col("previous")
    metrics = {
        "ticket_promedio": ticket,
        "ticket_promedio_semana_anterior": previous,
        "media_movil_3_semanas": rounded_ratio(
            F.col("recent_total"), F.col("recent_weeks")
        ),
        "delta_semana_anterior": ticket - previous,
        "delta_porcentual_semana_anterior": F.when(
            previous > 0, percent(ticket - previous, previous)
        ),
    }
    return (
        daily_tickets(warehouse, WEEK)
        .groupBy(*WEEK)
        .agg(_rounded_mean("ticket").alias("ticket"))
        .withColumns(
            {
                "previous": F.lag(ticket).over(week_window),
                "recent_total": F.sum(ticket).over(three_week_window),
                "recent_weeks": F.count(ticket).over(three_week_window),
            }
        )
        .select(
            *WEEK,
            *(value.cast("double").alias(name) for name, value in metrics.items()),
        )
        .orderBy(*WEEK)
    )


def ticket_by_source(flat: DataFrame) -> DataFrame:
    """Return the average ticket per traffic source; an order counts once for each source seen with its ID."""
    sales = staging.purchases(flat).filter("item_position IS NOT NULL")
    orders = sales.groupBy("orden_id").agg(F.sum(staging.line_amount()).alias("ticket"))
    transaction_events = staging.clean_events(flat.filter("transaction_id IS NOT NULL"))
    order_sources = transaction_events.selectExpr(
        "transaction_id AS orden_id", "source"
    ).distinct()
    return (
        lookup_join(order_sources, orders, ["orden_id"], "inner")
        .groupBy("source")
        .agg(_rounded_mean("ticket").cast("double").alias("ticket_promedio"))
        .orderBy(F.desc_nulls_first("ticket_promedio"), "source")
    )


def revenue_by_device(warehouse: Warehouse) -> DataFrame:
    """Return buyer count, revenue and revenue share per device type, excluding sales without a device."""
    revenue = F.col("revenue_total")
    return (
        warehouse.ventas.join(device_types(warehouse), "dispositivo_id")
        .groupBy("dispositivo")
        .agg(
            F.count_distinct("usuario_id").alias("usuarios"),
            F.sum("monto").alias("revenue_total"),
        )
        .withColumn(
            "pct_revenue", percent(revenue, F.sum(revenue).over(Window.partitionBy()))
        )
        .orderBy(revenue.desc_nulls_first(), "dispositivo")
    )


def sales_cube(warehouse: Warehouse) -> DataFrame:
    """Aggregate sales by month, category, country and device type, with subtotals for all 16 grouping sets.

    `rolled_up` is a bitmask of the attributes that a row aggregates over, with month as the highest
    bit. It distinguishes a subtotal from a null in the data.

    Additive measures are rolled up from the finest grain. Distinct order and buyer counts are not additive,
    and a plain cube would shuffle every sale 48 times to compute them. Instead, the distinct cells of each
    order and buyer, bounded by the size of the cube, are co-located and rolled up within their partition.
    Spark would size partitions by the rows before the rollup, so their number is derived from the sales count.
    """
    months = warehouse.fecha.selectExpr(
        "id AS fecha_id", "trunc(fecha, 'month') AS month_start"
    )
    id_cols = ["orden_id", "usuario_id"]
    sales = materialize(
        warehouse.ventas.join(months, "fecha_id", "left")
        .join(device_types(warehouse), "dispositivo_id", "left")
        .join(product_categories(warehouse), "producto_id", "left")
        .join(
            warehouse.usuario.selectExpr("id AS usuario_id", "pais"),
            "usuario_id",
            "left",
        )
        .selectExpr(
            *CUBE_ATTRIBUTES,
            *id_cols,
            "1 AS line_count",
            "bigint(cantidad) AS units",
            "monto AS revenue",
        )
    )
    additive_cols = ["line_count", "units", "revenue"]
    cell_totals = sales.groupBy(*CUBE_ATTRIBUTES).agg(
        *(F.sum(name).alias(name) for name in additive_cols)
    )
    num_partitions = sales.count() // _CUBE_SALES_PER_TASK + 1
    distinct_id_dfs = [
        _roll_up(
            sales.select(*CUBE_ATTRIBUTES, id_col)
            .distinct()
            .repartition(num_partitions, id_col)
        ).distinct()
        for id_col in id_cols
    ]
    return (
        union_all([_roll_up(cell_totals), *distinct_id_dfs])
        .groupBy("rolled_up", *CUBE_ATTRIBUTES)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("orden_id").alias("order_count"),
            F.count("usuario_id").alias("buyer_count"),
            sum_or_zero("units").alias("units"),
            sum_or_zero("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def device_types(warehouse: Warehouse) -> DataFrame:
    """Return a lookup from `dispositivo_id` to device type (`dispositivo`)."""
    return warehouse.dispositivo.selectExpr(
        "id AS dispositivo_id", "tipo AS dispositivo"
    )


def product_categories(warehouse: Warehouse) -> DataFrame:
    """Return a lookup from `producto_id` to category name (`categoria`), excluding uncategorized products."""
    categories = warehouse.categoria.selectExpr(
        "id AS categoria_id", "nombre AS categoria"
    )
    return warehouse.producto.join(categories, "categoria_id").selectExpr(
        "id AS producto_id", "categoria"
    )


def _roll_up(cells: DataFrame) -> DataFrame:
    """Emit each row once per grouping set. Unlike `cube`, exploding preserves the input partitioning."""
    exploded = cells.withColumn(
        "rolled_up", F.explode(F.lit(list(range(2 ** len(CUBE_ATTRIBUTES)))))
    )
    masked_cols = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_ATTRIBUTES))
    }
    return exploded.withColumns(masked_cols)


def _rounded_mean(amount_col: str) -> Column:
    return rounded_ratio(F.sum(amount_col), F.count(amount_col))
