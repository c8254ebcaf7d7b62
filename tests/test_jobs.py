"""Tests for batch job idempotency, failure recovery and handling of invalid data."""

import datetime
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcart.analytics.queries import country_month_conversion
from starcart.catalog import queries
from starcart.functions.clock import MICROS_PER_WEEK
from starcart.ingest import flatten
from starcart.plans import warehouse_jobs
from starcart.plans.queries import (
    build_warehouse,
    export_to_warehouse,
    publish_analysis_reports,
)
from starcart.quality import checks, listings
from starcart.schemas import FLAT_EVENT, STAR_SCHEMA
from starcart.sources.datasets import Warehouse, read_flat_events, open_warehouse
from starcart.sources.store import TableStore
from starcart.warehouse import loading, price_history
from starcart.warehouse.facts import MatchConfig
from starcart.warehouse.queries import stg_items
from tests import awkward
from tests.support import (
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    to_multiset,
    make_df,
    stop,
    write_tables,
)


def test_build_replaces_previous_warehouse_only_on_success(
    spark, awkward_dir, shop_dir, tmp_path, monkeypatch
):
    previous_counts = build_warehouse(spark, shop_dir, tmp_path).toArrow()
    add_dates = loading.add_dates

    def add_dates_twice(store, events_df):
        add_dates(store, events_df)
        store.append("dim_fecha", store.read("dim_fecha"))

    with monkeypatch.context() as patch, pytest.raises(
        checks.ConstraintViolation, match="dw_fecha"
    ):
        patch.setattr(loading, "add_dates", add_dates_twice)
        build_warehouse(spark, awkward_dir, tmp_path)
    assert_same_rows(
        warehouse_jobs.count_table_rows(TableStore(spark, tmp_path)), previous_counts
    )

    assert_matches_definition(
        build_warehouse(spark, awkward_dir, tmp_path).toArrow(),
        "build_warehouse",
        awkward_dir,
    )
    store = TableStore(spark, tmp_path)
    assert all(
        store.read(table).schema == schema for table, schema in STAR_SCHEMA.items()
    )
    assert not warehouse_jobs.load_batch(
        read_flat_events(spark, awkward_dir).repartition(3), store
    )


def test_load_preserves_existing_facts_and_uses_highest_valid_version(
    spark, awkward_dir, tmp_path, monkeypatch
):
    existing = open_warehouse(spark, awkward_dir)
    flat_df = read_flat_events(spark, awkward_dir)
    loading.copy_tables(existing, TableStore(spark, tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loading, "add_events", stop)
        warehouse_jobs.load_batch(flat_df, TableStore(spark, tmp_path))
    assert warehouse_jobs.load_batch(flat_df, TableStore(spark, tmp_path))
    assert not warehouse_jobs.load_batch(flat_df, TableStore(spark, tmp_path))

    merged = open_warehouse(spark, tmp_path)
    assert to_multiset(existing.ventas) <= to_multiset(merged.ventas) and to_multiset(
        existing.eventos
    ) <= to_multiset(merged.eventos)
    versions = merged.producto.toArrow().to_pylist()

    def get_valid_version_id(item):
        event_time = datetime.datetime(
            1970, 1, 1, tzinfo=datetime.UTC
        ) + datetime.timedelta(0, 0, item.event_timestamp)
        valid_ids = [
            version["id"]
            for version in versions
            if item.item_id is not None
            and version["sku"] == item.item_id
            and version["producto_activo_desde"]
            <= event_time
            <= (version["producto_activo_hasta"] or event_time)
        ]
        return max(valid_ids, default=None)

    expected = [
        (item.event_name, get_valid_version_id(item))
        for item in stg_items(spark, awkward_dir).collect()
    ]
    added = to_multiset(
        merged.eventos.exceptAll(existing.eventos).select("tipo", "producto_id")
    )
    assert set(added) == set(expected) and added >= Counter(expected)


def test_batch_with_same_keys_and_different_items_loads_into_month_partition(
    spark, tmp_path
):
    purchase = {
        "event_date": "20210301",
        "event_timestamp": 1,
        "event_name": "purchase",
        "user_pseudo_id": "ana",
    }
    first_df, second_df = (
        make_df(spark, [purchase | {"transaction_id": "7", "items": items}], FLAT_EVENT)
        for items in ('[{"item_id": "A"}]', '[{"item_id": "B"}, {"item_id": "C"}]')
    )
    store = TableStore(spark, tmp_path)
    assert [
        warehouse_jobs.load_batch(df, store) for df in (first_df, second_df, second_df)
    ] == [True, True, False]
    assert (
        store.read("fact_ventas", [202103]).count()
        == store.read("fact_eventos", [202103]).count()
        == 3
    )


def test_chronological_loads_match_full_build_dimensions(
    spark, awkward_dir, built_warehouse, tmp_path
):
    flat_df = read_flat_events(spark, awkward_dir)
    before_cutoff = F.col("event_timestamp") < awkward.START + MICROS_PER_WEEK
    for batch_df in (flat_df.filter(before_cutoff), flat_df.filter(~before_cutoff)):
        assert warehouse_jobs.load_batch(batch_df, TableStore(spark, tmp_path))

    loaded = open_warehouse(spark, tmp_path)
    checks.validate(loaded)
    for table in ("dim_fecha", "dim_usuario", "dim_dispositivo", "dim_categoria"):
        assert_same_rows(loaded[table].drop("id"), built_warehouse[table].drop("id"))
    histories = [
        warehouse.producto.filter("sku IS NOT NULL")
        for warehouse in (loaded, built_warehouse)
    ]
    assert_same_rows(
        *(history_df.drop("id", "categoria_id") for history_df in histories)
    )
    assert_same_rows(
        loaded.ventas.select("venta_id"), built_warehouse.ventas.select("venta_id")
    )


@pytest.mark.parametrize(
    "name",
    [
        "insert_new_fechas",
        "insert_new_usuarios",
        "insert_new_categorias",
        "upsert_pagina",
        "merge_producto_history",
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, name):
    merge = queries()[name]
    assert_same_rows(
        merge(spark, awkward_dir, tmp_path).toArrow(),
        merge(spark, awkward_dir, tmp_path),
    )


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loading, "add_sales", stop)
        export_to_warehouse(spark, awkward_dir, tmp_path)

    monkeypatch.setattr(flatten, "flatten", stop)
    resumed_counts = export_to_warehouse(spark, awkward_dir, tmp_path).toArrow()
    assert_matches_definition(resumed_counts, "export_to_warehouse", awkward_dir)
    monkeypatch.setattr(warehouse_jobs, "build", stop)
    assert_same_rows(export_to_warehouse(spark, awkward_dir, tmp_path), resumed_counts)


def test_pipeline_loads_new_events(spark, awkward_rows, awkward_dir, tmp_path):
    for part in (0, 1):
        data_dir = write_tables(
            tmp_path / "data", {"raw_events": awkward_rows["raw_events"][part::2]}, part
        )
        counts_df = export_to_warehouse(spark, data_dir, tmp_path / "shop")
    assert_matches_definition(counts_df.toArrow(), "export_to_warehouse", awkward_dir)


def test_pipeline_accepts_batch_of_only_late_events(spark, tmp_path):
    events = [
        {"event_date": "20210301", "event_timestamp": ts, "event_name": "purchase"}
        for ts in range(7)
    ]
    for name, batch in (("first", events[:5]), ("late", events[5:])):
        counts_df = export_to_warehouse(
            spark,
            write_tables(tmp_path / name, {"raw_events": batch}),
            tmp_path / "shop",
        )
    assert {("shards", 7), ("events_flat", 7)} <= set(to_multiset(counts_df))


def test_country_month_conversion_updates_only_on_refresh(
    spark, awkward_dir, empty_dir, tmp_path
):
    initial_df = country_month_conversion(spark, awkward_dir, tmp_path)
    assert_same_rows(country_month_conversion(spark, empty_dir, tmp_path), initial_df)
    assert country_month_conversion(spark, empty_dir, tmp_path, refresh=True).isEmpty()


def test_listings_are_written_in_order(spark, awkward_dir, tmp_path):
    warehouse = open_warehouse(spark, awkward_dir)
    store = TableStore(spark, tmp_path)
    listings.write_listings(warehouse, store, usuario_id=1)

    def read_in_file_order(table, column):
        return (
            store.read(table)
            .orderBy("_metadata.file_name", "_metadata.row_index")
            .toArrow()[column]
            .to_pylist()
        )

    for values in (
        read_in_file_order("events", "usuario_id"),
        read_in_file_order("pages", "nombre"),
    ):
        assert values == sorted(
            values, key=lambda value: (value is None, value), reverse=True
        )
    numbered_rows = (
        listings.read_listing(store, "events").orderBy("line_number").collect()
    )
    assert read_in_file_order("events", "evento_id") == [
        row.evento_id for row in numbered_rows
    ]
    assert_same_rows(
        store.read("user_events"), warehouse.eventos.filter("usuario_id = 1")
    )
    assert_same_rows(store.read("sales"), warehouse.ventas)


@pytest.mark.parametrize(
    ("table", "column", "value", "fault"),
    [
        ("dim_usuario", "user_key", None, "nulls in required columns"),
        ("dim_usuario", "user_key", "twin", "repeated natural keys"),
        ("fact_eventos", "evento_id", 1, "repeated ids"),
        ("fact_eventos", "pagina_id", -1, "point nowhere"),
        ("dim_producto", "is_current", True, "broken price histories"),
    ],
)
def test_validate_reports_each_violation_type(
    built_warehouse, table, column, value, fault
):
    def read_with_violation(name):
        df = built_warehouse[name]
        return (
            df.withColumn(column, F.lit(value).cast(df.schema[column].dataType))
            if name == table
            else df
        )

    with pytest.raises(checks.ConstraintViolation, match=fault):
        checks.validate(Warehouse(read_with_violation))


def test_history_repair_fixes_all_violations_except_duplicate_start_times(
    spark, awkward_dir
):
    history_df = open_warehouse(spark, awkward_dir).producto
    violation_filter = (
        "open_versions > 1 OR overlap_count + gap_count + wrong_flags > 0"
    )
    assert (
        not checks.find_invalid_histories(history_df).filter(violation_filter).isEmpty()
    )
    assert (
        checks.find_invalid_histories(price_history.repair(history_df))
        .filter(violation_filter)
        .isEmpty()
    )


def test_matching_rules_are_configurable(spark, awkward_dir, built_warehouse, tmp_path):
    store = TableStore(spark, tmp_path)
    warehouse_jobs.build(
        read_flat_events(spark, awkward_dir),
        store,
        matching=MatchConfig(link_window=0, partial_devices=True),
    )

    def count_unmatched(df):
        return df.selectExpr(
            "count_if(dispositivo_id IS NULL) devices",
            "count_if(venta_id IS NULL) sales",
        ).first()

    default_counts = count_unmatched(built_warehouse.eventos)
    custom_counts = count_unmatched(store.read("fact_eventos"))
    assert custom_counts.devices == 0 < default_counts.devices
    assert custom_counts.sales > default_counts.sales
