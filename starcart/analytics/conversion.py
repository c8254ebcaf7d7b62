"""Visitor-to-buyer conversion rates by source, week, country and cohort.

Facts are aggregated to one row per user and period before joining, so high-volume users such as
shared terminals do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starcart.analytics.periods import DAY, MONTH, WEEK, with_period
from starcart.functions.aggregates import sum_or_zero
from starcart.functions.numbers import percent
from starcart.operators.joins import lookup_join
from starcart.schemas import MONEY_TOTAL
from starcart.sources.datasets import Warehouse
from starcart.sources.store import TableStore
from starcart.warehouse import staging

COUNTRY_TABLE = "conversion_rate_per_country"


def by_source(flat: DataFrame) -> DataFrame:
    """Compute conversion per traffic source. A buyer counts toward every non-null source they came from."""
    user_events = flat.filter("user_pseudo_id IS NOT NULL")
    user_sources = (
        staging.clean_events(user_events).select("user_pseudo_id", "source").distinct()
    )
    sales = staging.purchases(user_events).filter("item_position IS NOT NULL")
    buyers = sales.select("user_pseudo_id", F.lit(True).alias("bought")).distinct()
    users_by_source = lookup_join(user_sources, buyers, ["user_pseudo_id"]).groupBy(
        "source"
    )
    rates = _aggregate_conversion(
        users_by_source, buyer=F.col("bought") & F.isnotnull("source")
    )
    return rates.orderBy(F.desc("conversion_rate_pct"), "source")


def by_week(warehouse: Warehouse) -> DataFrame:
    """Compute weekly conversion. Visitors need a non-null country but buyers do not, so the rate can exceed 100%."""
    is_visitor = F.col("browsed") & F.isnotnull("pais")
    is_buyer = F.col("bought")
    users_by_week = (
        _user_activity(warehouse, WEEK).filter(is_visitor | is_buyer).groupBy(*WEEK)
    )
    return _aggregate_conversion(users_by_week, is_buyer, is_visitor)


def by_country(warehouse: Warehouse) -> DataFrame:
    """Compute conversion across all users in each country. `ventas_totales` counts each buyer once."""
    return (
        _country_rates(warehouse)
        .withColumn("ventas_totales", F.col("usuarios_compradores"))
        .select(
            "pais",
            "usuarios_visitantes",
            "usuarios_compradores",
            "ventas_totales",
            "conversion_rate_pct",
        )
        .orderBy(F.desc("ventas_totales"), "pais")
    )


def by_country_and_month(warehouse: Warehouse) -> DataFrame:
    """Return each country's all-time conversion, repeated for every month in the date dimension.

    Use `by_active_country_and_month` for rates based on each month's activity.
    """
    months = warehouse.fecha.select(F.collect_set(F.struct(*MONTH))).scalar()
    country_rates = _country_rates(warehouse)
    return country_rates.withColumn("months", months).select(
        F.inline("months"), *country_rates.columns
    )


def by_active_country_and_month(warehouse: Warehouse) -> DataFrame:
    """Compute conversion per month and country among users with an event or a sale in that month."""
    active_users = _user_activity(warehouse, MONTH).filter("pais IS NOT NULL")
    return _aggregate_conversion(
        active_users.groupBy(*MONTH, "pais"), buyer=F.col("bought")
    )


def load_or_build_country_table(
    warehouse: Warehouse, store: TableStore, refresh: bool = False
) -> DataFrame:
    """Read the stored `by_country_and_month` table, building it first if it is missing or `refresh` is set."""
    if refresh or COUNTRY_TABLE not in store:
        store.replace(COUNTRY_TABLE, by_country_and_month(warehouse))
        store.commit()
    return store.read(COUNTRY_TABLE)


def low_conversion(country_table: DataFrame, max_pct: float = 30) -> DataFrame:
    """Filter the stored country table to conversion rates of at most `max_pct`, sorted chronologically."""
    return country_table.filter(F.col("conversion_rate_pct") <= max_pct).orderBy(
        *MONTH, "pais"
    )


def cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention and revenue for buyer cohorts, defined by month of first successful purchase."""
    sales = warehouse.ventas.filter("transaccion_exitosa AND usuario_id IS NOT NULL")
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        with_period(sales, warehouse, DAY)
        .groupBy("usuario_id", F.trunc("fecha", "month").alias("month"))
        .agg(F.sum("monto").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("usuario_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active_buyers"),
            sum_or_zero("revenue").cast(MONEY_TOTAL).alias("revenue"),
        )
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "active_buyers",
            percent(F.col("active_buyers"), cohort_size).alias("retention_pct"),
            "revenue",
        )
    )


def _aggregate_conversion(
    grouped_users: GroupedData, buyer: Column, visitor: Column | None = None
) -> DataFrame:
    """Compute visitors, buyers and conversion rate per group. Expects one row per user in each group."""
    visitor_count = F.count("*") if visitor is None else F.count_if(visitor)
    return grouped_users.agg(
        visitor_count.alias("usuarios_visitantes"),
        F.count_if(buyer).alias("usuarios_compradores"),
        percent(F.count_if(buyer), visitor_count).alias("conversion_rate_pct"),
    )


def _country_rates(warehouse: Warehouse) -> DataFrame:
    buyers = (
        warehouse.ventas.filter("transaccion_exitosa").select("usuario_id").distinct()
    )
    users = warehouse.usuario.filter("pais IS NOT NULL")
    users = users.join(buyers, F.col("id") == F.col("usuario_id"), "left")
    return _aggregate_conversion(users.groupBy("pais"), buyer=F.isnotnull("usuario_id"))


def _user_activity(warehouse: Warehouse, period: tuple[str, ...]) -> DataFrame:
    """Return one row per known user and active period, with `pais` and the `browsed` and `bought` flags."""
    events = warehouse.eventos.selectExpr(
        "usuario_id", "fecha_id", "true AS browsed", "false AS bought"
    )
    sales = warehouse.ventas.selectExpr(
        "usuario_id",
        "fecha_id",
        "false AS browsed",
        "transaccion_exitosa IS TRUE AS bought",
    )
    return (
        with_period(events.unionByName(sales), warehouse, period)
        .groupBy("usuario_id", *period)
        .agg(F.bool_or("browsed").alias("browsed"), F.bool_or("bought").alias("bought"))
        .join(warehouse.usuario.selectExpr("id AS usuario_id", "pais"), "usuario_id")
    )
