"""Skew-tolerant joins. None forces a broadcast: Spark chooses one based on runtime size statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 256


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `df` to a derived `lookup_df` on shared key columns, letting Spark split skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle and no downstream operator relies on the join's partitioning. A lookup table just
    aggregated by the join key breaks the first condition, and a subsequent aggregation breaks the second.
    Null-safe equality uses a different hash partitioning from either, which restores both conditions.

    `how` is left, inner, left_semi or left_anti. Null keys match nothing unless `nulls_match` is set.
    """
    if not nulls_match:
        lookup_df = drop_nulls(lookup_df, keys)
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_on_nullable_key(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left join on a `key` that is often null, such as an event's sale ID, avoiding null-key skew.

    A shuffle sends all null keys to one partition, which AQE only splits once it is very large. Null-key rows
    are instead partitioned by `row_id`, a unique column of the same type as the key, and remain unmatched.
    """
    key_alias = f"_their_{key}"
    join_condition = (F.coalesce(key, row_id) == F.col(key_alias)) & F.isnotnull(key)
    return df.join(
        lookup_df.withColumnRenamed(key, key_alias), join_condition, "left"
    ).drop(key_alias)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lane_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner or left join where both sides may have many rows per key.

    Such a key can have a small input but a huge output, which AQE cannot predict. Its right rows, which
    must be distinct, are salted into buckets of about `lane_rows` rows, and its left rows are replicated
    to every bucket, so no task outputs much more than `lane_rows` times its input.
    """
    hot_keys = (
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / lane_rows).alias("_lanes"))
        .filter(F.col("_lanes") > 1)
    )
    num_salts = F.coalesce("_lanes", F.lit(1))
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    row_salt = F.pmod(F.xxhash64(*right.columns), num_salts)
    left = lookup_join(left, hot_keys, keys).withColumn("_lane", all_salts)
    right = (
        lookup_join(right, hot_keys, keys)
        .withColumns({"_lane": row_salt, "_matched": F.lit(True)})
        .drop("_lanes")
    )
    # A hot key always has matches, so drop the unmatched rows produced by an empty salt bucket.
    joined = lookup_join(left, right, [*keys, "_lane"], how).filter(
        "_matched OR _lanes IS NULL"
    )
    return joined.drop("_lanes", "_lane", "_matched")


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
