"""Data quality checks that count violations of the constraints a database would enforce."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import sum_or_zero
from starcart.operators.frames import union_all
from starcart.operators.joins import drop_nulls
from starcart.schemas import DEVICE_PROFILE, MONEY_TOTAL, STAR_SCHEMA, primary_key
from starcart.session import run_concurrently
from starcart.sources.datasets import Warehouse, exported_name
from starcart.warehouse import price_history, staging

NATURAL_KEYS = {
    "dim_fecha": ["fecha"],
    "dim_usuario": ["user_key"],
    "dim_dispositivo": DEVICE_PROFILE,
    "dim_categoria": ["nombre"],
    "dim_pagina": ["url"],
}

# NOT NULL columns, in addition to each table's primary key.
REQUIRED_COLUMNS = {
    "dim_fecha": ["fecha"],
    "dim_usuario": ["user_key"],
    "dim_categoria": ["nombre"],
    "dim_producto": ["producto_activo_desde"],
}


class ForeignKey(NamedTuple):
    table: str
    column: str
    target: str


FOREIGN_KEYS = [
    ForeignKey("dim_producto", "categoria_id", "dim_categoria"),
    ForeignKey("fact_ventas", "dispositivo_id", "dim_dispositivo"),
    ForeignKey("fact_ventas", "fecha_id", "dim_fecha"),
    ForeignKey("fact_ventas", "producto_id", "dim_producto"),
    ForeignKey("fact_ventas", "usuario_id", "dim_usuario"),
    ForeignKey("fact_eventos", "dispositivo_id", "dim_dispositivo"),
    ForeignKey("fact_eventos", "fecha_id", "dim_fecha"),
    ForeignKey("fact_eventos", "producto_id", "dim_producto"),
    ForeignKey("fact_eventos", "usuario_id", "dim_usuario"),
    ForeignKey("fact_eventos", "pagina_id", "dim_pagina"),
    ForeignKey("fact_eventos", "venta_id", "fact_ventas"),
]


class ConstraintViolation(Exception):
    """Raised when a load violates the warehouse constraints. The load is not committed."""


def check_uniqueness(
    table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return a one-row summary of whether the key is unique. Rows with a null key column are ignored."""
    key_count = F.col("count")
    return (
        drop_nulls(df, key_columns)
        .groupBy(*key_columns)
        .count()
        .agg(
            F.lit(table_name).alias("tabla"),
            sum_or_zero(key_count).alias("checked_rows"),
            F.count_if(key_count > 1).alias("repeated_keys"),
            sum_or_zero(key_count - 1).alias("surplus_rows"),
            (F.count_if(key_count > 1) == 0).alias("passed"),
        )
    )


def check_natural_keys(warehouse: Warehouse) -> DataFrame:
    """Run `check_uniqueness` on the natural key of each dimension that has one."""
    return union_all(
        check_uniqueness(exported_name(table), warehouse[table], key)
        for table, key in NATURAL_KEYS.items()
    )


def find_duplicate_ids(warehouse: Warehouse) -> DataFrame:
    """Return the blocks of 64 ids that contain a duplicate primary key, by table and `first_id`.

    Each id sets one bit in its block's bitmap, so a block with fewer set bits than rows has a duplicate.
    Ids are written in contiguous ranges, so a task shuffles one row per block rather than one per id.
    """
    ids = union_all(
        warehouse[table].selectExpr(
            f"'{exported_name(table)}' AS tabla", f"{primary_key(table)} AS id"
        )
        for table in STAR_SCHEMA
    )
    return (
        ids.groupBy("tabla", F.expr("id & ~63").alias("first_id"))
        .agg(
            F.expr("count(id) - bit_count(bit_or(shiftleft(1L, int(id & 63))))").alias(
                "surplus_rows"
            )
        )
        .filter(F.col("surplus_rows") > 0)
    )


def check_required_columns(
    warehouse: Warehouse, only_required: bool = False
) -> DataFrame:
    """Count nulls per column, scanning each table once. A required column fails if it has any."""

    def count_nulls(table: str) -> DataFrame:
        df = warehouse[table]
        required_columns = [primary_key(table), *REQUIRED_COLUMNS.get(table, [])]
        checked_columns = required_columns if only_required else df.columns
        null_count_exprs = [
            f"count(*) - count(`{name}`) AS `{name}`" for name in checked_columns
        ]
        return (
            df.selectExpr("count(*) AS row_count", *null_count_exprs)
            .unpivot("row_count", None, "columna", "null_count")
            .select(
                F.lit(exported_name(table)).alias("tabla"),
                "columna",
                "row_count",
                "null_count",
                F.col("columna").isin(required_columns).alias("required"),
            )
        )

    return union_all(map(count_nulls, STAR_SCHEMA)).withColumn(
        "passed", ~F.col("required") | (F.col("null_count") == 0)
    )


def count_referenced_ids(
    warehouse: Warehouse, subset: Warehouse | None = None
) -> DataFrame:
    """Count referencing rows per `rule` (an index into FOREIGN_KEYS) and `id`; `found` marks ids that exist.

    `subset` restricts the referencing rows, for example to those a load added. Each table is scanned
    once for all its foreign keys and aggregated to their distinct values before the join.
    """
    foreign_key_dfs, primary_key_dfs = [], []
    for table in STAR_SCHEMA:
        outgoing_refs = [
            F.struct(F.lit(rule).alias("rule"), F.col(key.column).alias("id"))
            for rule, key in enumerate(FOREIGN_KEYS)
            if key.table == table
        ]
        if outgoing_refs:
            foreign_key_dfs.append(
                (subset or warehouse)[table].select(F.inline(F.array(*outgoing_refs)))
            )
        if incoming_rules := [
            rule for rule, key in enumerate(FOREIGN_KEYS) if key.target == table
        ]:
            id_column = F.col(primary_key(table)).alias("id")
            primary_key_dfs.append(
                warehouse[table].select(
                    F.explode(F.lit(incoming_rules)).alias("rule"), id_column
                )
            )

    existing_ids = union_all(primary_key_dfs).withColumn("found", F.lit(True))
    return (
        union_all(foreign_key_dfs)
        .groupBy("rule", "id")
        .count()
        .join(existing_ids, ["rule", "id"], "left")
    )


def aggregate_by_foreign_key(df: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by `rule`, returning one row of `tabla`, `columna` and `measures` for every foreign key."""
    all_rules = df.sparkSession.range(len(FOREIGN_KEYS), numPartitions=1).selectExpr(
        "int(id) AS rule"
    )
    return (
        union_all([df, all_rules])
        .groupBy("rule")
        .agg(
            F.get(
                F.lit([exported_name(key.table) for key in FOREIGN_KEYS]), "rule"
            ).alias("tabla"),
            F.get(F.lit([key.column for key in FOREIGN_KEYS]), "rule").alias("columna"),
            *measures,
        )
        .drop("rule")
    )


def check_foreign_keys(
    warehouse: Warehouse, subset: Warehouse | None = None
) -> DataFrame:
    """Check referential integrity by counting null and orphan rows per foreign key. Nulls are allowed."""
    is_orphan = F.isnotnull("id") & F.isnull("found")
    return aggregate_by_foreign_key(
        count_referenced_ids(warehouse, subset),
        sum_or_zero(F.when(F.isnull("id"), F.col("count"))).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
        (F.count_if(is_orphan) == 0).alias("passed"),
    )


def find_invalid_histories(history: DataFrame) -> DataFrame:
    """Return SKUs with multiple open SCD2 versions, duplicate start times, overlaps, gaps or a wrong current flag."""
    valid_until = price_history.valid_until()
    next_start = F.col("next_start")
    violation_conditions = {
        "repeated_starts": F.col("start") == next_start,
        "overlap_count": price_history.overlaps_successor(),
        "gap_count": valid_until < next_start - 1,
        "wrong_flags": F.col("is_current") != valid_until.isNull(),
    }
    return (
        price_history.with_next_start(history)
        .groupBy("sku")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(valid_until.isNull()).alias("open_versions"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
        .filter((F.col("open_versions") > 1) | (F.greatest(*violation_conditions) > 0))
    )


def find_unreconciled_orders(flat_events: DataFrame) -> DataFrame:
    """Return orders whose line total differs from the value reported by their purchase events."""
    orders = staging.purchases(flat_events).groupBy("orden_id")
    return (
        orders.agg(
            F.count_if(F.coalesce("item_position", F.lit(1)) == 1).alias(
                "purchase_events"
            ),
            F.count("item_position").alias("line_count"),
            sum_or_zero(staging.line_amount()).alias("line_total"),
            F.max("value").cast(MONEY_TOTAL).alias("reported_value"),
        )
        .withColumn(
            "difference",
            (F.col("line_total") - F.col("reported_value")).cast(MONEY_TOTAL),
        )
        .filter(~F.col("difference").eqNullSafe(0))
    )


def validate(warehouse: Warehouse, added: Warehouse | None = None) -> None:
    """Raise ConstraintViolation if the warehouse violates any constraint.

    After an incremental load, pass the new rows as `added` so that violations from earlier loads do not
    fail it. Ids must still be unique across each table, but the other checks apply only to the new rows.
    """
    spark = warehouse.fecha.sparkSession
    run_concurrently(
        spark,
        lambda: validate_keys(warehouse, added),
        lambda: validate_dimensions(added or warehouse),
    )


def validate_dimensions(warehouse: Warehouse) -> None:
    """Validate natural keys and price histories. Requires only the dimension tables."""
    history = warehouse.producto
    run_concurrently(
        history.sparkSession,
        lambda: require_passed("repeated natural keys", check_natural_keys(warehouse)),
        lambda: require_no_violations(
            "broken price histories", find_invalid_histories(history)
        ),
    )


def validate_keys(warehouse: Warehouse, added: Warehouse | None = None) -> None:
    """Validate primary keys, required columns and foreign keys. See `validate` for `added`."""
    warehouse = Warehouse(warehouse.tables().get)
    run_concurrently(
        warehouse.fecha.sparkSession,
        lambda: require_no_violations("repeated ids", find_duplicate_ids(warehouse)),
        lambda: require_passed(
            "nulls in required columns",
            check_required_columns(added or warehouse, only_required=True),
        ),
        lambda: require_passed(
            "foreign keys that point nowhere", check_foreign_keys(warehouse, added)
        ),
    )


def require_passed(message: str, check_results: DataFrame) -> None:
    """Raise ConstraintViolation if `passed` is false for any row of the check results."""
    require_no_violations(message, check_results.filter(~F.col("passed")))


def require_no_violations(message: str, violations: DataFrame) -> None:
    """Raise ConstraintViolation, with a few examples, if there are any violations."""
    if examples := violations.orderBy(violations.columns[0]).take(5):
        raise ConstraintViolation(f"{message}: {[row.asDict() for row in examples]}")
