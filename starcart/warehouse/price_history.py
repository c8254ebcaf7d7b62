"""SCD Type 2 product dimension: each price change creates a new version of the SKU.

A version is valid from `producto_activo_desde` to `producto_activo_hasta`, inclusive; the latest
version is open-ended.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import lowest
from starcart.functions.text import blank_as_null
from starcart.operators.frames import union_all
from starcart.operators.intervals import compute_max_value_timeline
from starcart.operators.joins import lookup_join
from starcart.operators.timeline import nearest, with_neighbour, with_sorted_neighbour
from starcart.sources.scratch import materialize

# Listed in tie-breaking order for items with the same SKU and timestamp.
OBSERVATION_ATTRIBUTES = ["price", "item_name", "item_category", "item_brand"]


class HistoryUpdate(NamedTuple):
    stored: DataFrame
    added: DataFrame


def valid_from() -> Column:
    return F.unix_micros("producto_activo_desde")


def valid_until() -> Column:
    return F.unix_micros("producto_activo_hasta")


def extract_price_observations(items: DataFrame) -> DataFrame:
    """Deduplicate priced items by SKU and timestamp, keeping the lowest by price, name, category and brand.

    The output uses the item column names, so observations can be merged by passing them in again.
    """
    return (
        items.filter("price IS NOT NULL")
        .groupBy("item_id", "event_timestamp")
        .agg(lowest(*OBSERVATION_ATTRIBUTES).alias("item"))
        .select("item_id", "event_timestamp", "item.*")
    )


def versions(observations: DataFrame) -> DataFrame:
    """Build product versions from price observations. Items with a null id share a single history."""
    window_columns = (["item_id"], "event_timestamp")
    changes = with_neighbour(
        materialize(observations), *window_columns, "previous_price", F.col("price")
    )
    changes = materialize(
        changes.filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    return with_neighbour(
        changes, *window_columns, "next_start", F.col("event_timestamp"), forward=True
    ).select(
        F.col("item_id").alias("sku"),
        F.col("item_name").alias("nombre"),
        F.col("item_brand").alias("descripcion"),
        blank_as_null("item_category").alias("categoria_nombre"),
        F.col("price").alias("precio"),
        F.timestamp_micros("event_timestamp").alias("producto_activo_desde"),
        F.timestamp_micros(F.col("next_start") - 1).alias("producto_activo_hasta"),
        F.isnull("next_start").alias("is_current"),
        F.isnotnull("previous_price").alias("flag_cambio_precio"),
    )


def versions_to_observations(history: DataFrame) -> DataFrame:
    """Convert the output of `versions` back to the price observations that started each version."""
    return history.select(
        F.col("sku").alias("item_id"),
        valid_from().alias("event_timestamp"),
        F.col("precio").alias("price"),
        F.col("nombre").alias("item_name"),
        F.col("categoria_nombre").alias("item_category"),
        F.col("descripcion").alias("item_brand"),
    )


def extend_history(stored_history: DataFrame, observations: DataFrame) -> HistoryUpdate:
    """Apply new observations to a history, returning the existing versions (closed if superseded) and new ones.

    Only the latest version of a SKU can change. Late observations at or before its start are
    ignored, as are items with a null id, which have no history to extend.
    """
    latest_versions = materialize(
        stored_history.groupBy(F.col("sku").alias("item_id"))
        .agg(F.max(F.struct(valid_from().alias("start"), "id", "precio")).alias("head"))
        .join(observations.select("item_id").distinct(), "item_id", "left_semi")
    )
    new_observations = lookup_join(
        observations.filter("item_id IS NOT NULL"), latest_versions, ["item_id"]
    ).filter(F.isnull("head") | (F.col("event_timestamp") > F.col("head.start")))
    # Use each SKU's latest version as its first observation so that the batch is compared with the stored price.
    baseline_prices = latest_versions.select(
        "item_id",
        F.col("head.start").alias("event_timestamp"),
        F.col("head.precio").alias("price"),
    )
    history = versions(union_all([new_observations.drop("head"), baseline_prices]))
    history = materialize(
        lookup_join(
            history, latest_versions.withColumnRenamed("item_id", "sku"), ["sku"]
        )
    )
    is_existing_version = valid_from().eqNullSafe(F.col("head.start"))

    end_timestamps = history.filter(is_existing_version & ~F.col("is_current")).select(
        "head.id", F.col("producto_activo_hasta").alias("ending")
    )
    updated_history = stored_history.join(end_timestamps, "id", "left").withColumns(
        {
            "producto_activo_hasta": F.coalesce("ending", "producto_activo_hasta"),
            "is_current": F.col("is_current") & F.isnull("ending"),
        }
    )
    return HistoryUpdate(
        updated_history.drop("ending"),
        history.filter(~is_existing_version).drop("head"),
    )


def with_next_start(history: DataFrame) -> DataFrame:
    """Drop versions with a null SKU and add `next_start`, the next version's start time in microseconds."""
    sku_versions = history.filter("sku IS NOT NULL").withColumn("start", valid_from())
    return with_sorted_neighbour(
        sku_versions,
        ["sku"],
        ["start", "id"],
        "next_start",
        F.col("start"),
        forward=True,
    )


def overlaps_successor() -> Column:
    """Return a predicate for rows of `with_next_start` that are still valid when the next version starts."""
    return F.isnotnull("next_start") & (
        valid_until().isNull() | (valid_until() >= F.col("next_start"))
    )


def repair(history: DataFrame) -> DataFrame:
    """Fix gaps, overlaps and incorrect `is_current` flags in a history, flagging changed rows as `repaired`.

    Each version is closed just before the next one starts. No rows are deleted, since facts may reference
    them, so when versions share a start time, all but the last get an empty validity period.
    """
    expected_end = F.coalesce(
        F.timestamp_micros(F.col("next_start") - 1), "producto_activo_hasta"
    )
    is_consistent = expected_end.eqNullSafe(F.col("producto_activo_hasta")) & (
        F.col("is_current") == expected_end.isNull()
    )
    repaired_versions = with_next_start(history).withColumns(
        {
            "producto_activo_hasta": expected_end,
            "is_current": expected_end.isNull(),
            "repaired": ~is_consistent,
        }
    )
    null_sku_versions = history.filter("sku IS NULL").withColumn(
        "repaired", F.lit(False)
    )
    return repaired_versions.select(*null_sku_versions.columns).union(null_sku_versions)


def get_validity_periods(history: DataFrame, *columns: str) -> DataFrame:
    """Select each version's `item_id`, start and end, plus `columns`. Assumes the history has no overlaps."""
    return history.select(
        F.col("sku").alias("item_id"),
        valid_from().alias("event_timestamp"),
        valid_until().alias("until"),
        *columns,
    )


def get_disjoint_periods(history: DataFrame) -> DataFrame:
    """Return validity periods with their version `id`, resolving any overlaps by taking the highest id."""
    history = with_next_start(
        history.filter(valid_until().isNull() | (valid_until() >= valid_from()))
    )
    periods = materialize(
        get_validity_periods(
            history.withColumn("overlaps", overlaps_successor()), "id", "overlaps"
        )
    )
    skus_with_overlaps = periods.filter(F.col("overlaps")).select("item_id").distinct()
    periods = periods.drop("overlaps")
    if skus_with_overlaps.isEmpty():
        return periods
    affected_periods = lookup_join(
        periods, skus_with_overlaps, ["item_id"], "left_semi"
    )
    resolved_periods = compute_max_value_timeline(
        affected_periods, ["item_id"], "event_timestamp", "until", "id"
    )
    return materialize(
        union_all(
            [
                lookup_join(periods, skus_with_overlaps, ["item_id"], "left_anti"),
                resolved_periods,
            ]
        )
    )


def match_versions_at_event_time(items: DataFrame, periods: DataFrame) -> DataFrame:
    """As-of join `items` to `periods` to find the `version` valid for each `item_id` and `event_timestamp`."""
    matches = nearest(items, periods, ["item_id"], "event_timestamp")
    period_end = F.col("match.until")
    is_valid = period_end.isNull() | (period_end >= F.col("event_timestamp"))
    return matches.filter(is_valid).withColumnRenamed("match", "version")
