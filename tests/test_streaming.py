"""Test that streaming jobs match batch results despite out-of-order data and restarts."""

import json
import threading
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from starcart.catalog import queries
from starcart.functions.clock import MICROS_PER_MINUTE, MICROS_PER_WEEK
from starcart.plans.queries import build_warehouse
from starcart.sources.datasets import open_warehouse, table_path
from starcart.sources.store import TableStore
from starcart.streaming import sessions
from starcart.streaming.jobs import run_job
from starcart.streaming.queries import (
    stream_cart_abandonment,
    stream_price_history,
    stream_sessions,
)
from starcart.warehouse.price_history import valid_from
from tests import star
from tests.support import (
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    to_multiset,
    write_tables,
)

SOURCES = {
    "stream_dedup_events": "event_lines",
    "stream_hourly_funnel": "raw_events",
    "stream_category_sales": "dw_ventas",
    "stream_sessions": "raw_events",
    "stream_cart_abandonment": "raw_events",
    "stream_upsert_pagina": "events_flat",
    "stream_price_history": "raw_events",
}


class FileStreamHarness:
    """Write a source table one file at a time and run a streaming query after each file."""

    def __init__(self, spark, base_dir, query, table, static_tables=None):
        self.spark = spark
        self.query = query
        self.table = table
        self.data = base_dir / "data"
        self.output = str(base_dir / "output")
        self.files = 0
        write_tables(
            self.data,
            {
                name: rows
                for name, rows in (static_tables or {}).items()
                if name != table
            },
        )

    def deliver(self, rows):
        self.files += 1
        write_tables(self.data, {self.table: rows}, part=self.files)
        return self.query(self.spark, str(self.data), self.output)


@pytest.fixture
def opened(monkeypatch):
    """Track the partitions of each table read by micro-batches since the last `clear`."""
    partitions_read = defaultdict(set)
    original_read = TableStore.read

    def record_and_read(store, table, wanted=None, default=None):
        if threading.current_thread() is not threading.main_thread():
            stored_partitions = set(store.partitions(table))
            partitions_read[table] |= (
                stored_partitions
                if wanted is None
                else stored_partitions & set(map(str, wanted))
            )
        return original_read(store, table, wanted, default)

    monkeypatch.setattr(TableStore, "read", record_and_read)
    return partitions_read


def split_into_three_batches(rows):
    return rows[::3], rows[1::3], rows[2::3]


def event(name, timestamp, user="u", **item_fields):
    return {
        "event_name": name,
        "event_timestamp": timestamp,
        "user_pseudo_id": user,
        "items": [{"item_id": "A", **item_fields}],
    }


@pytest.mark.parametrize("name", SOURCES)
def test_processes_rows_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward_rows, awkward_dir, tmp_path, monkeypatch, name
):
    harness = FileStreamHarness(
        spark, tmp_path, queries()[name], SOURCES[name], awkward_rows
    )
    first_batch, second_batch, third_batch = split_into_three_batches(
        awkward_rows[harness.table]
    )
    original_commit = TableStore.commit

    def fail_before_commit(store):
        raise Stopped

    def fail_after_commit(store):
        original_commit(store)
        raise Stopped

    harness.deliver(first_batch)
    for failing_commit, rows in (
        (fail_before_commit, second_batch),
        (fail_after_commit, []),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(TableStore, "commit", failing_commit)
            harness.deliver(rows)
    assert_matches_definition(harness.deliver(third_batch).toArrow(), name, awkward_dir)


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, awkward_rows, awkward_dir, tmp_path
):
    for part, rows in enumerate(split_into_three_batches(awkward_rows["raw_events"])):
        write_tables(tmp_path, {"raw_events": rows}, part)
    run_job(
        spark,
        "sessions",
        table_path(tmp_path, "raw_events"),
        f"{tmp_path}/live",
        files_per_batch=1,
    )
    store = TableStore(spark, f"{tmp_path}/live")
    assert store.version == 3
    assert_matches_definition(
        store.read(sessions.SESSIONS).toArrow(), "stream_sessions", awkward_dir
    )


def test_flatten_stream_resumes_from_checkpoint(
    spark, awkward_rows, awkward_dir, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, queries()["stream_flatten_events"], "raw_events"
    )
    for rows in split_into_three_batches(awkward_rows["raw_events"]):
        harness.deliver(rows)
    assert_matches_definition(
        spark.read.parquet(f"{harness.output}/events_flat").toArrow(),
        "flatten_events",
        awkward_dir,
    )


def test_incremental_refresh_matches_full_build_and_preserves_surrogate_keys(
    spark, awkward_rows, built_warehouse, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, queries()["stream_warehouse_refresh"], "events_flat"
    )
    rows = awkward_rows["events_flat"]
    harness.deliver(rows[:40])
    initial_warehouse = open_warehouse(spark, harness.output)
    harness.deliver(rows[40:-8])
    harness.deliver(rows[-8:])

    final_warehouse = open_warehouse(spark, harness.output)
    assert star.content(final_warehouse) == star.content(built_warehouse)
    assert to_multiset(
        initial_warehouse.usuario.select("id", "user_key")
    ) <= to_multiset(final_warehouse.usuario.select("id", "user_key"))
    assert to_multiset(initial_warehouse.pagina.select("id", "url")) <= to_multiset(
        final_warehouse.pagina.select("id", "url")
    )


def test_late_event_merges_sessions_without_rewriting_unrelated_partitions(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, stream_sessions, "raw_events")
    session_start = MICROS_PER_WEEK - 30 * MICROS_PER_MINUTE
    session_end = MICROS_PER_WEEK + 30 * MICROS_PER_MINUTE
    assert (
        harness.deliver(
            [
                event("x", session_start),
                event("purchase", session_end),
                event("x", 5 * MICROS_PER_WEEK),
            ]
        ).count()
        == 3
    )
    unrelated_paths = TableStore(spark, harness.output).paths(sessions.SESSIONS, [5])

    merged_df = harness.deliver([event("x", MICROS_PER_WEEK)])
    assert_same_rows(
        merged_df,
        [
            ("u", session_start, session_end, 3, 1),
            ("u", 5 * MICROS_PER_WEEK, 5 * MICROS_PER_WEEK, 1, 0),
        ],
    )
    assert (
        TableStore(spark, harness.output).paths(sessions.SESSIONS, [5])
        == unrelated_paths
    )


def test_cart_is_abandoned_on_event_time_timeout_and_converted_by_late_purchase(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, stream_cart_abandonment, "raw_events")
    assert (
        harness.deliver(
            [event("add_to_cart", 5), event("scroll", 5 + MICROS_PER_WEEK, user=None)]
        )
        .first()
        .status
        == "open"
    )
    assert (
        harness.deliver([event("scroll", 6 + MICROS_PER_WEEK, user=None)])
        .first()
        .status
        == "abandoned"
    )
    assert_same_rows(
        harness.deliver([event("purchase", 5 + MICROS_PER_WEEK)]),
        [("u", "A", 5, 5 + MICROS_PER_WEEK, "bought")],
    )


def test_late_prices_backdate_and_split_scd2_version(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, stream_price_history, "raw_events")
    assert (
        harness.deliver(
            [event("x", 10, price="5"), event("x", 3 * MICROS_PER_WEEK, price="5")]
        ).count()
        == 1
    )
    harness.deliver([event("x", 2, price="5.00")])
    assert_same_rows(
        open_warehouse(spark, harness.output).producto.select("id", valid_from()),
        [(1, 2)],
    )

    history_df = harness.deliver([event("x", MICROS_PER_WEEK, price="6")])
    version_starts_df = history_df.selectExpr(
        "int(precio)", "unix_micros(producto_activo_desde)", "is_current"
    )
    assert_same_rows(
        version_starts_df,
        [(5, 2, False), (6, MICROS_PER_WEEK, False), (5, 3 * MICROS_PER_WEEK, True)],
    )


def test_late_event_reads_only_affected_partitions_and_updates_long_session(
    spark, tmp_path, opened
):
    harness = FileStreamHarness(spark, tmp_path, stream_sessions, "raw_events")
    long_session_events = [
        event("x", timestamp, "restless")
        for timestamp in range(0, 5 * MICROS_PER_WEEK, 30 * MICROS_PER_MINUTE)
    ]
    harness.deliver(
        long_session_events
        + [
            event("x", week * MICROS_PER_WEEK + 60 * MICROS_PER_MINUTE)
            for week in range(12)
        ]
    )
    sessions_df = harness.deliver(
        [
            event("purchase", MICROS_PER_WEEK + 60 * MICROS_PER_MINUTE, "restless"),
            event("x", 11 * MICROS_PER_WEEK + 70 * MICROS_PER_MINUTE),
        ]
    )

    assert opened[sessions.SESSIONS] == {"1", "2", "11", "long"}
    assert to_multiset(sessions_df.select("event_count", "purchases")) == {
        (len(long_session_events) + 1, 1): 1,
        (2, 0): 1,
        (1, 0): 11,
    }


def test_late_price_reads_only_partitions_up_to_next_observation(
    spark, tmp_path, opened
):
    harness = FileStreamHarness(spark, tmp_path, stream_price_history, "raw_events")
    other_sku_events = [
        event("x", week * MICROS_PER_WEEK, item_id="B", price="1") for week in range(12)
    ]
    harness.deliver(
        other_sku_events
        + [event("x", week * MICROS_PER_WEEK, price="5") for week in (0, 1, 4, 5, 11)]
    )
    history_df = harness.deliver(
        [
            event("x", MICROS_PER_WEEK + 1, price="6"),
            event("x", 11 * MICROS_PER_WEEK + 1, price="7"),
        ]
    ).filter("sku = 'A'")

    assert opened["price_sightings"] == {"1", "4", "11"}
    version_starts_df = history_df.selectExpr(
        "int(precio)", "unix_micros(producto_activo_desde)"
    )
    assert_same_rows(
        version_starts_df,
        [
            (5, 0),
            (6, MICROS_PER_WEEK + 1),
            (5, 4 * MICROS_PER_WEEK),
            (7, 11 * MICROS_PER_WEEK + 1),
        ],
    )


def test_small_batch_reads_and_rewrites_only_affected_warehouse_partitions(
    spark, tmp_path, opened
):
    def make_flat_event(name, week, user, sku, price=5, order_id=None):
        base_fields = {
            "event_date": "20210301",
            "event_timestamp": week * MICROS_PER_WEEK + price,
            "event_name": name,
        }
        product_fields = {
            "items": json.dumps([{"item_id": sku, "price": price}]),
            "page_location": f"shop.example/{sku}",
        }
        return (
            base_fields
            | product_fields
            | {"user_pseudo_id": user, "transaction_id": order_id}
        )

    def get_data_files(table):
        return set(TableStore(spark, harness.output).read(table).inputFiles())

    harness = FileStreamHarness(
        spark, tmp_path, queries()["stream_warehouse_refresh"], "events_flat"
    )
    week_sku_pairs = [(week, sku) for week in range(10) for sku in "ABCDEF"]
    harness.deliver(
        [
            make_flat_event(
                "purchase", week, f"{sku}{week}", sku, order_id=f"{sku}-{week}"
            )
            for week, sku in week_sku_pairs
        ]
    )
    files_before = {
        table: get_data_files(table) for table in ("fact_ventas", "fact_eventos")
    }

    opened.clear()
    harness.deliver(
        [
            make_flat_event("view_item", 9, "A9", "A", order_id="A-2"),
            make_flat_event("purchase", 9, "A9", "A", order_id="new"),
        ]
    )
    assert {partition.split("_")[0] for partition in opened["fact_ventas"]} == {
        "2",
        "9",
    }
    assert len(opened["fact_ventas"]) == 2 and opened["fact_eventos"] == {"8", "9"}
    assert all(
        len(opened[table]) == 1
        for table in ("dim_usuario", "dim_producto", "dim_pagina", "page_title_counts")
    )
    # The batch references two orders, and relinking the stored purchase adds a third.
    assert len(opened["order_mentions"]) <= 3
    assert all(files_before[table] < get_data_files(table) for table in files_before)

    harness.deliver([make_flat_event("view_item", 9, "A9", "A", price=6)])
    assert (
        len(files_before["fact_ventas"] - get_data_files("fact_ventas"))
        == 10
        <= len(files_before["fact_ventas"]) / 4
    )
    build_warehouse(spark, str(harness.data), tmp_path / "whole")
    assert star.content(open_warehouse(spark, harness.output)) == star.content(
        open_warehouse(spark, tmp_path / "whole")
    )
