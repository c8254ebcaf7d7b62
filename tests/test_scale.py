"""Test query plan properties that matter at scale but are not visible in results on small datasets."""

import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starcart.analytics import revenue
from starcart.catalog import queries
from starcart.functions.clock import MICROS_PER_DAY
from starcart.operators.frames import conform_to_schema
from starcart.operators.timeline import nearest, with_neighbour, with_sorted_neighbour
from starcart.schemas import STAR_SCHEMA
from starcart.sources.datasets import Warehouse
from starcart.sources.scratch import materialize
from starcart.warehouse import loading
from tests.support import assert_same_rows, make_warehouse, write_tables


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, shop_dir, settings, monkeypatch):
    """Return a function that captures the physical plans of a query's result and all its Parquet writes."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    def capture_plans(name):
        result_df = queries()[name](spark, shop_dir)
        return "\n".join([*plans, get_executed_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return capture_plans


@pytest.mark.parametrize(
    "name", ["flatten_events", "flatten_json_text_structs", "stg_base", "stg_items"]
)
def test_flattening_and_staging_do_not_shuffle(plans_of, name):
    assert "Exchange" not in plans_of(name)


@pytest.mark.parametrize(
    "name", ["stg_items", "next_purchase_link", "ticket_by_source", "fact_eventos"]
)
def test_items_are_parsed_once(plans_of, name):
    assert plans_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "incremental_warehouse_load",
        "publish_analysis_reports",
        "frequent_baskets",
        "product_recommendations",
    ],
)
def test_plans_have_no_forced_broadcasts_cartesian_products_or_python_udfs(
    plans_of, settings, name
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall("Broadcast|Cartesian|Python", plans_of(name))


def test_event_fact_scans_staged_events_at_most_three_times(
    plans_of, every_key_busy, monkeypatch
):
    staged_dfs = []
    original_add_events = loading.add_events

    def materialize_and_add_events(store, events, *args, **kwargs):
        staged_dfs.append(materialize(events))
        return original_add_events(store, staged_dfs[0], *args, **kwargs)

    monkeypatch.setattr(loading, "add_events", materialize_and_add_events)
    plans = plans_of("fact_eventos")
    assert 0 < plans.count(Path(staged_dfs[0].inputFiles()[0]).parent.name) <= 3


def test_scan_uses_predicate_pushdown_and_column_pruning(plans_of):
    plan = plans_of("abandonment_total")
    assert "EqualTo(tipo,begin_checkout)" in plan
    assert "ReadSchema: struct<venta_id:bigint,usuario_id:bigint,tipo:string>" in plan


@pytest.mark.parametrize(
    "search",
    [
        lambda df: with_neighbour(df, ["key"], "time", "previous", F.col("id")),
        lambda df: with_sorted_neighbour(df, ["key"], ["id"], "previous", F.col("id")),
        lambda df: nearest(df, df, ["key"], "time"),
    ],
    ids=["neighbour", "sorted neighbour", "nearest"],
)
def test_single_hot_key_is_distributed_across_partitions(spark, settings, search):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(1_000_000).selectExpr(
        "id", "'hot' AS key", f"id * {MICROS_PER_DAY // 100_000} AS time"
    )
    by_partition = (
        search(skewed_df)
        .selectExpr("spark_partition_id() AS task", "hash(*) AS content")
        .groupBy("task")
    )
    assert (
        max(
            row[1]
            for row in by_partition.agg({"content": "approx_count_distinct"}).collect()
        )
        < 300_000
    )


@pytest.mark.parametrize(
    ("name", "shown", "expected"),
    [
        (
            "fact_eventos",
            "venta_timestamp",
            [time if time < 400 else None for time in range(2000)],
        ),
        ("fact_ventas", "dispositivo_tipo", [None] * 400),
    ],
    ids=["events without a sale", "sales without a device"],
)
def test_facts_with_null_foreign_keys_are_distributed_across_partitions(
    spark, settings, tmp_path, name, shown, expected
):
    def make_event(time):
        base_fields = {
            "event_date": "19700101",
            "event_timestamp": time,
            "user_pseudo_id": f"u{time}",
        }
        type_fields = (
            {"event_name": "purchase", "transaction_id": f"o{time}"}
            if time < 400
            else {"event_name": "view_item"}
        )
        return base_fields | type_fields | {"items": '[{"item_id": "A", "price": 5}]'}

    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    data_dir = write_tables(
        tmp_path, {"events_flat": [make_event(time) for time in range(2000)]}
    )
    rows = (
        queries()[name](spark, data_dir)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert Counter(row[shown] for row in rows) == Counter(expected)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_sales_cube_partition_size_stays_bounded_as_input_grows(
    spark, settings, monkeypatch
):
    rollup_dfs = []
    original_roll_up = revenue._roll_up

    def record_and_roll_up(cells):
        rollup_dfs.append(original_roll_up(cells))
        return rollup_dfs[-1]

    def measure_max_partition_rows(num_sales):
        rollup_dfs.clear()
        sales_df = spark.range(num_sales).selectExpr(
            "id DIV 2 AS orden_id", "id DIV 4 AS usuario_id", "3 AS monto"
        )
        tables = make_warehouse(spark).tables() | {
            "fact_ventas": conform_to_schema(sales_df, STAR_SCHEMA["fact_ventas"])
        }
        totals_df = revenue.sales_cube(Warehouse(tables.get)).drop(
            *revenue.CUBE_ATTRIBUTES
        )
        assert_same_rows(
            totals_df,
            [
                (level, num_sales, num_sales // 2, num_sales // 4, 0, 3 * num_sales)
                for level in range(16)
            ],
        )
        return max(
            row[1]
            for df in rollup_dfs
            for row in df.groupBy(F.spark_partition_id()).count().collect()
        )

    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(revenue, "_roll_up", record_and_roll_up)
    assert measure_max_partition_rows(480_000) < 1.25 * measure_max_partition_rows(
        120_000
    )
