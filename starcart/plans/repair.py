"""Repair key uniqueness and referential integrity in a stored warehouse without dropping fact rows.

Fixes are computed on the distinct values of each foreign key. Only changed values are then joined to
the large tables, which avoids shuffling those tables unless very many values change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.functions.clock import parse_day
from starcart.operators.frames import conform_to_schema, union_all
from starcart.operators.joins import lookup_join
from starcart.quality import checks
from starcart.quality.checks import FOREIGN_KEYS, NATURAL_KEYS
from starcart.schemas import STAR_SCHEMA, primary_key
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse, exported_name
from starcart.sources.scratch import materialize
from starcart.sources.store import TableStore
from starcart.warehouse import dimensions, loading

CHANGED_REFERENCES = "changed_references"

_DEDUP_KEYS = {
    table: key for table, key in NATURAL_KEYS.items() if table != "dim_fecha"
}
_FIX_TYPES = ("moved", "dated", "cleared")


def repair_foreign_keys(source: Warehouse, store: TableStore) -> DataFrame:
    """Replace the store's star schema with a repaired copy of `source` and return repair counts per foreign key.

    Dimensions are deduplicated by natural key, keeping the highest id and remapping references to it (`moved`).
    Missing referenced dates are inserted (`dated`). Other orphaned references are set to null (`cleared`). The
    `changed_references` table records the old values. The result is validated and then committed atomically.
    """
    tables = source.tables()
    duplicate_id_map = materialize(
        union_all(_map_duplicate_ids(table, tables[table]) for table in _DEDUP_KEYS)
    )
    fixes = materialize(_plan_fixes(source, duplicate_id_map))

    for table in _DEDUP_KEYS:
        tables[table] = lookup_join(
            tables[table],
            duplicate_id_map.filter(F.col("target") == table),
            ["id"],
            "left_anti",
        )
    missing_dates = dimensions.dates(
        fixes.filter("fix = 'dated'").select(_parse_date_from_id().alias("fecha"))
    )
    tables["dim_fecha"] = tables["dim_fecha"].union(
        conform_to_schema(missing_dates, STAR_SCHEMA["dim_fecha"])
    )
    change_logs = []
    for table in dict.fromkeys(key.table for key in FOREIGN_KEYS):
        tables[table], change_log = _remap_foreign_keys(
            table, tables[table], fixes.filter("fix != 'dated'")
        )
        change_logs.append(change_log)

    loading.reset_warehouse(store)
    loading.write_tables(store, tables | {CHANGED_REFERENCES: union_all(change_logs)})
    repaired = Warehouse.in_store(store)
    reference_counts = materialize(checks.count_referenced_ids(repaired))
    _validate(repaired, reference_counts)
    store.commit()
    return _build_repair_report(fixes, reference_counts, repaired)


def _map_duplicate_ids(table: str, df: DataFrame) -> DataFrame:
    """Map the `id` of each superseded duplicate to the highest id with the same natural key (`new_id`)."""
    natural_key = _DEDUP_KEYS[table]
    duplicate_keys = (
        df.groupBy(*natural_key)
        .agg(F.max("id").alias("new_id"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    duplicates = lookup_join(
        df, duplicate_keys, natural_key, "inner", nulls_match=True
    ).filter("id < new_id")
    return duplicates.select(F.lit(table).alias("target"), "id", "new_id")


def _parse_date_from_id() -> Column:
    return parse_day(F.col("id").cast("string"))


def _plan_fixes(source: Warehouse, duplicate_id_map: DataFrame) -> DataFrame:
    """Return the values that need a `fix` for each foreign key (`rule`), with their row `count` and any `new_id`."""
    fk_values = checks.count_referenced_ids(source).filter("id IS NOT NULL")
    fk_values = fk_values.withColumn(
        "target", F.get(F.lit([key.target for key in FOREIGN_KEYS]), "rule")
    )
    is_valid_date_key = (
        F.col("target") == "dim_fecha"
    ) & _parse_date_from_id().isNotNull()
    fix_type = F.when(F.isnotnull("new_id"), "moved").when(
        F.isnull("found"), F.when(is_valid_date_key, "dated").otherwise("cleared")
    )
    fk_values = lookup_join(fk_values, duplicate_id_map, ["target", "id"]).select(
        "rule", "id", "new_id", "count", fix_type.alias("fix")
    )
    return fk_values.filter("fix IS NOT NULL")


def _remap_foreign_keys(
    table: str, df: DataFrame, fixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with its foreign keys remapped or set to null, and a change log with one row per changed value."""
    new_values, change_cols = {}, []
    for rule_id, (child_table, fk_col, _) in enumerate(FOREIGN_KEYS):
        if child_table == table:
            change_col = f"{fk_col}_change"
            change_struct = F.struct(
                F.lit(fk_col).alias("columna"), F.col("id").alias("old_id"), "new_id"
            ).alias(change_col)
            df = lookup_join(
                df,
                fixes.filter(F.col("rule") == rule_id).select(
                    F.col("id").alias(fk_col), change_struct
                ),
                [fk_col],
            )
            new_values[fk_col] = F.when(F.isnull(change_col), F.col(fk_col)).otherwise(
                F.col(change_col)["new_id"]
            )
            change_cols.append(change_col)
    change_log = df.filter(F.coalesce(*change_cols).isNotNull()).select(
        F.lit(exported_name(table)).alias("tabla"),
        F.col(primary_key(table)).alias("row_id"),
        F.inline(F.array_compact(F.array(*change_cols))),
    )
    return df.withColumns(new_values).drop(*change_cols), change_log


def _validate(repaired: Warehouse, reference_counts: DataFrame) -> None:
    duplicates = union_all(
        _map_duplicate_ids(table, repaired[table]) for table in _DEDUP_KEYS
    )
    orphans = reference_counts.filter("id IS NOT NULL AND found IS NULL")
    run_concurrently(
        reference_counts.sparkSession,
        lambda: checks.require_no_violations(
            "repeated ids", checks.find_duplicate_ids(repaired)
        ),
        lambda: checks.require_no_violations("repeated natural keys", duplicates),
        lambda: checks.require_no_violations(
            "foreign keys that point nowhere", orphans
        ),
    )


def _build_repair_report(
    fixes: DataFrame, reference_counts: DataFrame, repaired: Warehouse
) -> DataFrame:
    target_row_counts = (
        repaired[key.target].agg(
            F.lit(rule_id).alias("rule"), F.count("*").alias("size")
        )
        for rule_id, key in enumerate(FOREIGN_KEYS)
    )
    return checks.aggregate_by_foreign_key(
        union_all([fixes, reference_counts, *target_row_counts]),
        *(
            sum_or_zero(F.when(F.col("fix") == fix_type, F.col("count"))).alias(
                f"{fix_type}_rows"
            )
            for fix_type in _FIX_TYPES
        ),
        sum_or_zero(F.when(F.isnull("id"), F.col("count"))).alias("null_rows"),
        F.count("found").alias("used_targets"),
        sum_or_zero("size").alias("target_rows"),
    )
