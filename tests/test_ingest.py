"""Tests for flattening, JSON Lines ingestion, deduplication and late-arriving events."""

import json

import pytest
from pyspark.sql import functions as F

from starcart.ingest import flatten, json_lines, late_events, repeats
from starcart.ingest.flat_table import FLAT_TABLE, update_flat, write_flat
from starcart.schemas import EVENT_LINE, EVENT_OBJECTS, FLAT_EVENT, RAW_EVENT
from starcart.sources.datasets import event_lines, raw_events, table_path
from starcart.sources.shards import export_shards
from starcart.sources.store import TableStore
from tests.support import Stopped, assert_same_rows, make_df, stop, write_tables


def make_purchase_event(*params):
    return {
        "event_name": "purchase",
        "event_params": [{"key": key, "value": value} for key, value in params],
    }


def test_flatten_matches_declared_schema(spark, shop_dir):
    assert (
        flatten.flatten(raw_events(spark, shop_dir)).schema.simpleString()
        == FLAT_EVENT.simpleString()
    )


def test_flatten_uses_last_param_entry_and_first_non_null_field(spark):
    event = make_purchase_event(
        ("source", {"string_value": "early"}),
        ("source", {"string_value": "", "int_value": 1}),
        (None, {"int_value": 2}),
        ("tax", {"float_value": 1.5, "double_value": 9.0}),
        ("medium", {"int_value": 3}),
        ("medium", None),
        ("term", {}),
    )
    flat_df = flatten.flatten(make_df(spark, [event], RAW_EVENT)).select(
        "source", "tax", "medium", "term", "items"
    )
    assert_same_rows(flat_df, [("", "1.5", None, flatten.EMPTY_VALUE, "null")])


def test_discovered_params_get_sanitized_column_names(spark):
    keys = ["a.b", "a-b", "size (eu)", "platform"]
    event = make_purchase_event(*((key, {"string_value": key}) for key in keys)) | {
        "platform": "WEB"
    }
    events_df = make_df(spark, [event], RAW_EVENT)
    flat_df = flatten.flatten(events_df, flatten.find_param_keys(events_df))
    actual_df = flat_df.select("a_b", "size__eu_", "platform", "platform_")
    assert_same_rows(actual_df, [("a-b", "size (eu)", "WEB", "platform")])
    assert_same_rows(
        flatten.table_report(flat_df.drop("platform_")), flatten.load_report(events_df)
    )


def test_write_flat_creates_columns_for_all_or_selected_params(spark, tmp_path):
    event = make_purchase_event(
        *((f"key {index}", {"int_value": index}) for index in range(2_001))
    )
    events_df = raw_events(spark, write_tables(tmp_path, {"raw_events": [event]}))
    store = TableStore(spark, tmp_path)
    flat_df = write_flat(events_df, store, param_keys=None)
    assert (
        len(flat_df.columns) == 42 + 2_001
        and flat_df.select("key_2000").first()[0] == "2000"
    )
    assert len(write_flat(events_df, store, ["key 7"]).columns) == 42 + 1


def test_write_flat_includes_all_custom_params(spark, shop_dir, tmp_path):
    events_df = spark.read.parquet(table_path(shop_dir, "raw_events_custom"))
    flat_table = write_flat(
        events_df, TableStore(spark, tmp_path), param_keys=None
    ).toArrow()
    assert flat_table.num_columns == 42 + len(
        set(map(flatten.column_name, flatten.find_param_keys(events_df)))
    )


def test_update_flat_processes_only_partitions_with_new_or_superseded_events(
    spark, tmp_path
):
    def ingest_batch(*events):
        columns = ["event_date", "user_pseudo_id", "event_bundle_sequence_id"]
        rows = [
            dict(zip(columns, event)) | {"event_name": "purchase", "event_timestamp": 1}
            for event in events
        ]
        export_shards(make_df(spark, rows, RAW_EVENT), tmp_path / "shards")
        return update_flat(tmp_path / "shards", TableStore(spark, tmp_path))

    assert ingest_batch(("1", "ana", 5), ("2/x", "bo", 5), ("", "cy", 5)) == {
        "1",
        "2/x",
        "",
    }
    assert ingest_batch(("4", "ana", 5)) == {"4"}
    assert ingest_batch(("4", "bo", 3)) == {"2/x", "4"}
    assert ingest_batch() == set()
    unique_df, duplicates_df = (
        TableStore(spark, tmp_path).read(table)
        for table in (FLAT_TABLE, repeats.DUPLICATES_TABLE)
    )
    assert_same_rows(
        unique_df.select("event_date", "user_pseudo_id"),
        [("1", "ana"), ("4", "bo"), ("", "cy")],
    )
    assert_same_rows(
        duplicates_df.select("event_date", "user_pseudo_id"),
        [("4", "ana"), ("2/x", "bo")],
    )


def test_params_differing_only_in_case_get_separate_columns(spark):
    events_df = make_df(
        spark,
        [
            make_purchase_event(
                ("Source", {"int_value": 1}), ("source", {"int_value": 2})
            )
        ],
        RAW_EVENT,
    )
    assert_same_rows(
        flatten.flatten(events_df, flatten.find_param_keys(events_df)).select(
            "source", "Source_"
        ),
        [("2", "1")],
    )


def test_flatten_treats_json_strings_like_structs(spark, awkward_dir):
    events_df = raw_events(spark, awkward_dir)
    serialized_df = events_df.withColumns(
        {name: F.to_json(name) for name in EVENT_OBJECTS.names}
    )
    assert_same_rows(flatten.flatten(serialized_df), flatten.flatten(events_df))


def test_flatten_requires_only_key_columns_and_event_params(spark, awkward_dir):
    events_df = raw_events(spark, awkward_dir)
    assert len(flatten.flatten(events_df.drop("geo", "platform")).columns) == 68 - 7
    with pytest.raises(ValueError, match="event_params"):
        flatten.flatten(events_df.drop("event_params"))


def test_events_round_trip_through_json_lines(spark, shop_dir):
    events_df = raw_events(spark, shop_dir)
    lines_df = events_df.withColumn("items", F.to_json("items")).select(
        F.to_json(F.struct("*")).alias("payload")
    )
    parsed_df = json_lines.parse_lines(lines_df)
    assert_same_rows(
        parsed_df.filter("status = 'ok'").select("event.*"),
        events_df.filter("event_params IS NOT NULL"),
    )
    expected_rejections = [("missing_params",)] * events_df.filter(
        "event_params IS NULL"
    ).count()
    assert_same_rows(
        parsed_df.filter("status <> 'ok'").select("status"), expected_rejections
    )


def test_parse_lines_requires_params_array_but_accepts_any_elements(spark):
    base_event = {"event_date": "20210301", "event_timestamp": "1", "event_name": "x"}
    params = [[], [1, None, {"key": "k"}], "[]", {"key": "k"}]
    lines_df = make_df(
        spark,
        [
            {"payload": json.dumps(base_event | {"event_params": value})}
            for value in params
        ],
        EVENT_LINE,
    )
    parsed_df = json_lines.parse_lines(lines_df).select(
        "status", "event.event_params.key"
    )
    assert_same_rows(
        parsed_df,
        [("ok", []), ("ok", [None, None, "k"]), *[("missing_params", None)] * 2],
    )


def test_lines_load_exactly_once_despite_failures_and_overlapping_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    lines_df = event_lines(spark, awkward_dir)
    json_lines.ingest_lines(lines_df.filter("line_id < 90"), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(TableStore, "commit", stop)
        json_lines.ingest_lines(lines_df, tmp_path)
    store = json_lines.ingest_lines(lines_df, tmp_path)

    assert_same_rows(
        json_lines.get_line_statuses(store).select("line_id"),
        lines_df.select("line_id"),
    )
    assert (
        store.read(json_lines.QUARANTINE_TABLE)
        .select(*lines_df.columns)
        .exceptAll(lines_df)
        .isEmpty()
    )


def test_deduplication_splits_input_into_unique_and_duplicate_rows(
    spark, awkward_dir, tmp_path
):
    events_df = raw_events(spark, awkward_dir)
    store = repeats.write_deduplicated(events_df, tmp_path)
    unique_df = store.read(repeats.UNIQUE_EVENTS_TABLE).drop("copies")
    assert_same_rows(
        unique_df.unionByName(store.read(repeats.DUPLICATES_TABLE).drop("copies")),
        events_df,
    )
    assert repeats.flag_duplicates(unique_df).filter("NOT kept").isEmpty()


def test_merge_adds_files_only_to_partitions_with_new_events(
    spark, awkward_dir, tmp_path
):
    events_df = raw_events(spark, awkward_dir)
    before_df = late_events.merge_events(events_df, tmp_path)
    late_df = make_df(
        spark, [{"event_timestamp": -1, "event_name": "purchase"}] * 2, RAW_EVENT
    )
    after_df = late_events.merge_events(events_df.unionByName(late_df), tmp_path)

    assert after_df.count() == before_df.count() + 1
    (added_file,) = set(after_df.inputFiles()) ^ set(before_df.inputFiles())
    assert "1969-12-31" in added_file
