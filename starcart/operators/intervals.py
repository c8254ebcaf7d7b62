"""Resolve overlapping intervals without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.operators.joins import lookup_join

# Timestamps are epoch microseconds; 2**60 covers more than 36,000 years on either side of the epoch.
_LEVELS = 60


def compute_max_value_timeline(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, value: str
) -> DataFrame:
    """Compute the maximum active `value` per key over time, as change points: `keys`, `start` and `value`.

    A row is emitted at each interval's start and just after its end. Its value holds until the next
    row and is null if no interval is active. Ends are inclusive, and a null end means open-ended.

    Each interval is covered by dyadic blocks (aligned, of size 1, 2, 4, ...), at most two per level,
    and a timestamp falls in one block per level. An equi-join on blocks keeps the work linear even if
    all intervals of a key overlap, where a range join would be quadratic.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_LEVELS))).alias("_level")
    end_exclusive = F.coalesce(F.col(end) + 1, F.lit(2**_LEVELS))

    def get_block_index(timestamp: Column) -> Column:
        return F.call_function("shiftright", timestamp, F.col("_level"))

    first_full_block = get_block_index(F.col(start) - 1) + 1
    last_full_block = get_block_index(end_exclusive) - 1
    blocks = (
        intervals.select("*", levels)
        .filter(first_full_block <= last_full_block)
        .select(
            *keys,
            "_level",
            value,
            F.explode(F.array(first_full_block, last_full_block)).alias("_block"),
        )
        .groupBy(*keys, "_level", "_block")
        .agg(F.max(value).alias(value))
    )
    change_points = (
        intervals.select(
            *keys,
            F.explode(F.array_compact(F.array(start, F.col(end) + 1))).alias(start),
        )
        .distinct()
        .select("*", levels)
        .withColumn("_block", get_block_index(F.col(start)))
    )
    # Hint a sort-merge join: Spark's size estimates ignore explode, so it could wrongly broadcast the blocks.
    joined = lookup_join(
        change_points, blocks.hint("merge"), [*keys, "_level", "_block"]
    )
    return joined.groupBy(*keys, start).agg(F.max(value).alias(value))
