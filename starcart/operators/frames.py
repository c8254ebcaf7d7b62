"""General-purpose DataFrame helpers."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Select and cast columns in `schema` order, filling missing ones with null, then append `extra_cols`."""
    existing_cols = {name: quoted(name) for name in rows.columns}
    cast_exprs = [
        f"CAST({existing_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return rows.selectExpr(*cast_exprs, *map(quoted, extra_cols))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, ensuring that `expr` is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below the projection,
    but Spark never pushes a filter that depends on a generator's output below the generator.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def collect_distinct_values(rows: DataFrame, column: Column) -> list:
    """Collect the distinct values of `column`, such as files, days or weeks, to the driver."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def count_rows_by_table(
    tables: Mapping[str, DataFrame], label: str = "tabla"
) -> DataFrame:
    """Return each table's `row_count`, including empty tables, with its name in the column given by `label`."""
    return union_all(
        df.agg(F.lit(name).alias(label), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash over all columns, cast to decimal so that hashes sum exactly without overflow."""
    nested_types = (StructType, ArrayType, MapType)
    exprs = [
        (
            f"to_json({quoted(field.name)})"
            if isinstance(field.dataType, nested_types)
            else quoted(field.name)
        )
        for field in sorted(rows.schema, key=lambda field: field.name)
    ]
    # Hash functions skip nulls, so null flags are needed to distinguish (null, "a") from ("a", null).
    null_flags = ", ".join(f"{expr} IS NULL" for expr in exprs)
    return F.expr(
        f"CAST(xxhash64({', '.join(exprs)}, array({null_flags})) AS decimal(38,0))"
    )


def fingerprint(rows: DataFrame) -> str:
    """Compute a checksum of the rows, including duplicates, independent of row order and file layout.

    Combines the row count with the exact sum of the row hashes, in one scan and without shuffling the rows.
    """
    row_count, hash_sum = (
        rows.select(row_hash(rows).alias("digest"))
        .agg(F.count("*"), F.sum("digest"))
        .first()
    )
    return f"{row_count}:{hash_sum or 0}"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
