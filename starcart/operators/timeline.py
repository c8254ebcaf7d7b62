"""Skew-resistant lag, lead and as-of lookups that avoid sorting a hot key in a single task.

A window partitioned by user or SKU sends all rows of a hot key to one task. These operators first
count rows per key and split hot keys into ten-minute slices. One window then runs within each slice,
or over all rows of a non-skewed key. A second window runs over one summary row per slice and
propagates values across slice boundaries. For a hot key, both are bounded by time: the first holds
the distinct timestamps in ten minutes, the second 53,000 rows per year.

Times are epoch microseconds. Inputs are scanned several times, so materialize expensive plans first.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starcart.functions.clock import MICROS_PER_MINUTE, periods_since_epoch
from starcart.operators.frames import union_all
from starcart.operators.joins import lookup_join, drop_nulls
from starcart.operators.numbering import with_row_numbers
from starcart.sources.scratch import materialize


class SliceConfig(NamedTuple):
    """Slice length and hot-key thresholds. These affect only partitioning, never results."""

    length: int = 10 * MICROS_PER_MINUTE
    busy_rows: int = 20_000
    # Caps the hot-key list broadcast to every task. Any key beyond the cap has under 1/50,000 of the rows.
    max_keys: int = 50_000


BY_TIME = SliceConfig()
BY_ROW_NUMBER = SliceConfig(length=20_000)


def with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    name: str,
    value: Column,
    forward: bool = False,
    slicing: SliceConfig = BY_TIME,
) -> DataFrame:
    """Add column `name` with the `value` of the key's previous row, or of its next row if `forward`.

    Equivalent to `lag` or `lead`, given one row per key and `time`. Rows with a null key form their own group.
    """
    offset_fn, boundary_agg = (F.lead, F.min_by) if forward else (F.lag, F.max_by)
    sliced = _with_slice_id(
        rows, _busy_keys(rows, keys, slicing), F.col(time), slicing
    ).withColumn("_value", value)

    across_slices = Window.partitionBy(*keys).orderBy("_slice")
    boundary_rows = (
        sliced.filter("_slice IS NOT NULL")
        .groupBy(*keys, "_slice")
        .agg(boundary_agg("_value", time).alias("_value"))
        .withColumns(
            {
                "_value": offset_fn("_value").over(across_slices),
                "_side": F.lit(1 if forward else -1),
            }
        )
    )

    # Add one synthetic boundary row per slice, holding the value from the adjacent slice.
    within_slice = Window.partitionBy(*keys, "_slice").orderBy("_side", time)
    return (
        union_all([sliced.withColumn("_side", F.lit(0)), boundary_rows])
        .withColumn(name, offset_fn("_value").over(within_slice))
        .filter(F.col("_side") == 0)
        .drop("_slice", "_value", "_side")
    )


def with_sorted_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    value: Column,
    forward: bool = False,
    slicing: SliceConfig = BY_ROW_NUMBER,
) -> DataFrame:
    """Apply `with_neighbour` over any unique `order`, such as a non-unique timestamp with an id as tiebreaker.

    Costs one extra shuffle: the rows are sorted and numbered, and the row number is used as the time column.
    """
    numbered_df = with_row_numbers(rows.orderBy(*keys, *order), "_place")
    return with_neighbour(
        numbered_df, keys, "_place", name, value, forward, slicing
    ).drop("_place")


def nearest(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    time: str,
    forward: bool = False,
    within: int | None = None,
    slicing: SliceConfig = BY_TIME,
) -> DataFrame:
    """For each distinct key and time in `probes`, find the key's latest candidate at or before that time.

    With `forward`, find the earliest candidate at or after it; `within` is an inclusive time tolerance.
    Timestamp ties are broken by the remaining columns, ascending. Null keys never match.

    Returns matched probes only, with `keys`, `time` and `match`, a struct of the candidate's time and
    remaining columns. Join it back with `lookup_join` to complete an as-of join; this keeps wide
    probe rows and their duplicates out of the window.
    """
    payload_cols = [
        column for column in candidates.columns if column not in (*keys, time)
    ]
    probe_rows = probes.select(*keys, time, F.lit(True).alias("_probe"))
    candidate_rows = candidates.select(
        *keys,
        time,
        F.lit(False).alias("_probe"),
        F.struct(time, *payload_cols).alias("match"),
    )
    # Bitwise NOT reverses the time order, turning a forward lookup into a backward one.
    sort_time = F.bitwise_not(time) if forward else F.col(time)
    combined = drop_nulls(union_all([probe_rows, candidate_rows]), keys)
    hot_keys = _busy_keys(combined, keys, slicing)
    combined = _with_slice_id(combined, hot_keys, sort_time, slicing)
    parts = [combined.filter("_slice IS NULL")]
    if len(hot_keys):
        group_cols = [*keys, "_slice", "_probe"]
        hot_key_rows = materialize(
            combined.filter("_slice IS NOT NULL")
            .groupBy(*group_cols, time)
            .agg(F.min("match").alias("match"))
        )
        last_candidate = F.min(F.struct(F.bitwise_not(sort_time), "match"))[
            "match"
        ].alias("match")
        # Forward-fill the last candidate from preceding slices into each slice that has probes.
        across_slices = Window.partitionBy(*keys).orderBy("_slice", F.desc("_probe"))
        parts += [
            hot_key_rows,
            _match_probes_asof(
                hot_key_rows.groupBy(*group_cols).agg(last_candidate), across_slices
            ),
        ]
    # A forward-filled boundary row has a null time, so it sorts first in its slice.
    within_slice = Window.partitionBy(*keys, "_slice").orderBy(
        sort_time.asc_nulls_first(), "_probe", F.desc("match")
    )
    matches = _match_probes_asof(union_all(parts), within_slice)
    if within is not None:
        matches = matches.filter(
            F.try_subtract(F.col("match")[time], F.col(time)).between(-within, within)
        )
    return matches.distinct().drop("_slice")


def _match_probes_asof(
    probes_and_candidates: DataFrame, window: WindowSpec
) -> DataFrame:
    """Return each probe with the last preceding candidate in window order as its `match`, dropping unmatched probes."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled_df = probes_and_candidates.withColumn(
        "match", F.last("match", ignorenulls=True).over(running_window)
    )
    return filled_df.filter("_probe AND match IS NOT NULL").drop("_probe")


def _busy_keys(rows: DataFrame, keys: Sequence[str], slicing: SliceConfig) -> pa.Table:
    counts = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > slicing.busy_rows)
    )
    return counts.orderBy(F.desc("_rows")).limit(slicing.max_keys).toArrow()


def _with_slice_id(
    rows: DataFrame, hot_keys: pa.Table, sort_time: Column, slicing: SliceConfig
) -> DataFrame:
    """Add `_slice`, holding the slice number for rows with a hot key and null otherwise."""
    if not len(hot_keys):
        return rows.withColumn("_slice", F.lit(None).cast("long"))
    rows = lookup_join(
        rows,
        rows.sparkSession.createDataFrame(hot_keys),
        hot_keys.column_names[:-1],
        nulls_match=True,
    )
    return rows.withColumn(
        "_slice",
        F.when(F.isnotnull("_rows"), periods_since_epoch(sort_time, slicing.length)),
    ).drop("_rows")
