"""Derive the date, user, device, category and page dimensions from staged events.

Each uses map-side partial aggregation, so a hot user or page key shuffles only one row per task.
Surrogate keys are assigned at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcart.functions.aggregates import lowest
from starcart.functions.clock import to_date_key
from starcart.operators.joins import lookup_join
from starcart.schemas import DEVICE_PROFILE, GEOGRAPHY

ANONYMOUS = "anon"


def dates(events: DataFrame) -> DataFrame:
    """Build one row per event export date. Weekdays start at Sunday = 0; week numbers are ISO weeks."""
    day = F.dayofmonth("fecha")
    month = F.month("fecha")
    distinct_dates = events.select("fecha").distinct().filter("fecha IS NOT NULL")
    return distinct_dates.select(
        to_date_key(F.col("fecha")).alias("id"),
        "fecha",
        day.alias("dia"),
        month.alias("mes"),
        F.year("fecha").alias("anio"),
        day.alias("dia_mes"),
        (F.dayofweek("fecha") - 1).alias("dia_semana"),
        F.weekofyear("fecha").alias("semana_anio"),
        month.alias("mes_numero"),
        F.ceil(month / 4).cast("int").alias("numero_cuatrimestre"),
        (F.weekday("fecha") >= 5).alias("fin_de_semana"),
    )


def users(events: DataFrame) -> DataFrame:
    """Return one row per user with the location and timestamp (`first_seen`) of their earliest event."""
    return (
        events.filter("user_pseudo_id IS NOT NULL")
        .groupBy(F.col("user_pseudo_id").alias("user_key"))
        .agg(lowest("event_timestamp", *GEOGRAPHY).alias("earliest"))
        .select("user_key", "earliest.*", F.lit(ANONYMOUS).alias("tipo"))
        .withColumnRenamed("event_timestamp", "first_seen")
    )


def devices(events: DataFrame) -> DataFrame:
    """Return the distinct device profiles, treating nulls as equal."""
    return events.select(*DEVICE_PROFILE).distinct()


def extract_categories(items: DataFrame) -> DataFrame:
    """Return the distinct non-empty category names, without normalizing them."""
    return (
        items.select(F.col("item_category").alias("nombre"))
        .filter(F.col("nombre") != "")
        .distinct()
    )


def count_page_titles(events: DataFrame) -> DataFrame:
    """Count events by URL and page title, including null titles."""
    title_counts = events.groupBy("url", "page_title").agg(
        F.count("url").alias("event_count")
    )
    return title_counts.filter(F.col("event_count") > 0)


def select_most_frequent_titles(title_counts: DataFrame) -> DataFrame:
    """Reduce `count_page_titles` output to each URL's event count and most frequent title (the lowest if tied)."""
    sort_key = F.when(
        F.isnotnull("page_title"), F.struct(-F.col("event_count"), "page_title")
    )
    return title_counts.groupBy("url").agg(
        F.min(sort_key)["page_title"].alias("nombre"),
        F.sum("event_count").alias("event_count"),
    )


def pages(events: DataFrame) -> DataFrame:
    """Return each canonical URL with its most frequent title."""
    return select_most_frequent_titles(count_page_titles(events))


def compute_device_coverage(events: DataFrame, device_dim: DataFrame) -> DataFrame:
    """Count the events per device type that match a stored profile under strict and null-safe equality.

    Fact tables use strict equality by default, so the difference is the matches lost to incomplete profiles.
    """
    known_profiles = device_dim.select(
        *DEVICE_PROFILE, F.lit(True).alias("known")
    ).distinct()
    profile_counts = lookup_join(
        events.groupBy(*DEVICE_PROFILE).count(),
        known_profiles,
        DEVICE_PROFILE,
        nulls_match=True,
    )
    is_complete = F.expr(
        " AND ".join(f"{column} IS NOT NULL" for column in DEVICE_PROFILE)
    )
    return profile_counts.groupBy("tipo").agg(
        F.sum("count").alias("event_count"),
        F.sum(F.when(F.col("known") & is_complete, F.col("count")).otherwise(0)).alias(
            "matched_strict"
        ),
        F.sum(F.when(F.col("known"), F.col("count")).otherwise(0)).alias(
            "matched_null_safe"
        ),
    )
