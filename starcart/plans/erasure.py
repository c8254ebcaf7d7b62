"""Erase users who opted out of tracking from the event tables and the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join
from starcart.quality.checks import require_no_violations
from starcart.schemas import STAR_SCHEMA
from starcart.sources.datasets import Warehouse, exported_name
from starcart.sources.scratch import materialize, scratch_scope
from starcart.sources.store import TableStore
from starcart.warehouse.loading import write_tables

OPTED_OUT = "Yes"

# User identifier column for each table that has one.
_USER_COLUMNS = {
    "raw_events": "user_pseudo_id",
    "events_flat": "user_pseudo_id",
    "dim_usuario": "user_key",
    "fact_ventas": "usuario_id",
    "fact_eventos": "usuario_id",
}


def find_opted_out_users(raw_df: DataFrame, flat_df: DataFrame) -> DataFrame:
    """Return the distinct users who limited ad tracking in at least one event."""
    flag_sources = {
        "device.is_limited_ad_tracking": raw_df,
        "device_is_limited_ad_tracking": flat_df,
    }
    users = union_all(
        df.filter(F.col(flag_col) == OPTED_OUT).select("user_pseudo_id")
        for flag_col, df in flag_sources.items()
    )
    return users.filter("user_pseudo_id IS NOT NULL").distinct()


def erase_opted_out(
    raw_df: DataFrame, flat_df: DataFrame, warehouse: Warehouse, store: TableStore
) -> DataFrame:
    """Copy the five tables with user identifiers, excluding opted-out users, and return erasure counts per table.

    References from other users' events to an erased sale are set to null. The copies are validated and then
    committed atomically. The input is not modified, so a restarted job finds the same users; its owner is
    responsible for deleting it afterwards. The list of erased users is not retained.
    """
    source_tables = {"raw_events": raw_df, "events_flat": flat_df} | {
        table: warehouse[table] for table in _USER_COLUMNS if table in STAR_SCHEMA
    }
    with scratch_scope(store.spark):
        user_keys = materialize(find_opted_out_users(raw_df, flat_df))
        user_ids = materialize(
            _filter_by_values(
                source_tables["dim_usuario"], "user_key", user_keys
            ).select("id")
        )
        sale_ids = materialize(
            _filter_by_values(
                source_tables["fact_ventas"], "usuario_id", user_ids
            ).select("venta_id")
        )
        keys_to_erase = {
            table: user_ids if user_col == "usuario_id" else user_keys
            for table, user_col in _USER_COLUMNS.items()
        }

        filtered_tables = {
            table: _filter_by_values(
                source_tables[table], user_col, keys_to_erase[table], "left_anti"
            )
            for table, user_col in _USER_COLUMNS.items()
        }
        events = lookup_join(
            filtered_tables["fact_eventos"],
            sale_ids.withColumn("_erased", F.lit(True)),
            ["venta_id"],
        )
        events = events.withColumn(
            "venta_id", F.when(F.isnull("_erased"), F.col("venta_id"))
        ).drop("_erased")
        write_tables(store, filtered_tables | {"fact_eventos": events})

        erasure_checks = [
            (table, user_col, keys_to_erase[table])
            for table, user_col in _USER_COLUMNS.items()
        ] + [("fact_eventos", "venta_id", sale_ids)]
        violations = (
            _filter_by_values(store.read(table), col_name, values).select(
                F.lit(f"{table}.{col_name}").alias("found_in")
            )
            for table, col_name, values in erasure_checks
        )
        require_no_violations("traces of erased users", union_all(violations))
        links_cleared = _filter_by_values(
            filtered_tables["fact_eventos"], "venta_id", sale_ids
        ).count()
    store.commit()
    return _build_erasure_report(source_tables, store, links_cleared)


def _filter_by_values(
    df: DataFrame, col_name: str, values: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose `col_name` is in `values`, or exclude them if `how` is `left_anti`."""
    return lookup_join(df, values.toDF(col_name), [col_name], how)


def _build_erasure_report(
    source_tables: dict[str, DataFrame], store: TableStore, links_cleared: int
) -> DataFrame:
    def table_label(table: str) -> Column:
        return F.lit(exported_name(table) if table in STAR_SCHEMA else table).alias(
            "tabla"
        )

    counts = [
        df.agg(table_label(table), F.count("*").alias("rows_before"))
        for table, df in source_tables.items()
    ]
    counts += [
        store.read(table).agg(
            table_label(table),
            F.count("*").alias("rows_after"),
            F.count_distinct(user_col).alias("users"),
        )
        for table, user_col in _USER_COLUMNS.items()
    ]
    return (
        union_all(counts)
        .groupBy("tabla")
        .agg(
            sum_or_zero("rows_before").alias("rows_before"),
            (F.sum("rows_before") - F.sum("rows_after")).alias("rows_erased"),
            F.when(F.col("tabla") == "dw_eventos", links_cleared)
            .otherwise(0)
            .cast("long")
            .alias("links_cleared"),
            sum_or_zero("rows_after").alias("rows_after"),
            sum_or_zero("users").alias("users_after"),
        )
    )
