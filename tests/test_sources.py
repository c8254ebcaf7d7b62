"""Test table stores, shards, dumps and the shared scratch directory."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcart.schemas import RAW_EVENT
from starcart.session import run_concurrently
from starcart.sources import dump, shards
from starcart.sources.datasets import read_flat_events, raw_events, read_table
from starcart.sources.files import Location
from starcart.sources.queries import dump_and_restore_flat
from starcart.sources.scratch import materialize, scratch_scope, get_shared_folder
from starcart.sources.store import TableStore
from starcart.streaming.changes import apply_changes
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    make_df,
    stop,
    write_tables,
)


def test_writes_are_visible_to_other_readers_only_after_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(3))
    store.commit()
    store.append("numbers", spark.range(2))
    assert store.read("numbers").count() == 5
    assert read_table(spark, f"{tmp_path}/numbers").count() == 3
    store.commit()
    assert read_table(spark, f"{tmp_path}/numbers").count() == 5


def test_conflicting_commit_from_second_writer_fails(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()


@pytest.mark.parametrize("partitioned", [False, True])
def test_apply_changes_rewrites_only_affected_file_and_deletes_no_files(
    spark, tmp_path, settings, partitioned
):
    settings({"spark.sql.files.maxRecordsPerFile": "2"})
    store = TableStore(spark, tmp_path / "with space")
    partition_expr = F.col("id") % 2 if partitioned else None
    store.replace("numbers", spark.range(12), partition_expr)
    files_before = set(store.read("numbers").inputFiles())
    (tmp_path / "with space" / "numbers" / "notes.txt").write_text("not the store's")
    apply_changes(
        store, "numbers", ["id"], spark.range(4, 5), spark.range(30, 31), partition_expr
    )

    assert_same_rows(
        store.read("numbers"), [(number,) for number in [*range(12), 30] if number != 4]
    )
    (replaced_file,) = files_before - set(store.read("numbers").inputFiles())
    (unused_file,) = (
        Path(path) for path in store.unused_paths() if not path.endswith("_SUCCESS")
    )
    assert unused_file.name == Path(replaced_file).name and unused_file.exists()


@pytest.mark.parametrize("partitioned", [False, True])
def test_small_appends_are_compacted(spark, tmp_path, partitioned):
    store = TableStore(spark, tmp_path)
    for start in range(0, 8, 2):
        store.append(
            "numbers",
            spark.range(start, start + 2),
            F.col("id") % 2 if partitioned else None,
        )
        store.compact(max_appends=3)
    assert len(store.paths("numbers")) == (4 if partitioned else 2)
    assert_same_rows(
        store.read("numbers", [0, 1] if partitioned else None), spark.range(8)
    )


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.replace("numbers", spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        store.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(unscoped_df).inputFiles()
        )
    assert scoped_files and not any(
        Location(spark, file).exists() for file in scoped_files
    )
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_interrupted_export_resumes_without_rewriting_completed_shards(
    spark, awkward_dir, tmp_path, monkeypatch
):
    events_df = raw_events(spark, awkward_dir)
    original_rename = Location.rename_to

    def fail_after_three_shards(source, target):
        if len(list(tmp_path.glob("events_*"))) == 3:
            raise Stopped
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "rename_to", fail_after_three_shards)
        shards.export_shards(events_df, tmp_path)
    completed_files = set(tmp_path.glob("events_*/*.parquet"))

    assert shards.export_shards(events_df, tmp_path)
    assert shards.export_shards(events_df, tmp_path) == []
    assert completed_files < set(tmp_path.glob("events_*/*.parquet"))
    assert_same_rows(shards.read_shards_by_date_range(spark, tmp_path), events_df)


def test_late_rows_for_exported_dates_are_appended_once(spark, awkward_dir, tmp_path):
    events_df = raw_events(spark, awkward_dir)
    shards.export_shards(
        events_df.filter("event_name <> 'purchase'").distinct(), tmp_path
    )
    shards.export_shards(events_df, tmp_path)
    assert_same_rows(shards.read_shards_by_date_range(spark, tmp_path), events_df)


@pytest.mark.parametrize("late_rows", [2, 5])
def test_batch_of_only_late_rows_is_appended_once(spark, tmp_path, late_rows):
    initial_batch = [
        {"event_date": "20210301", "event_timestamp": timestamp, "geo": {"city": "X"}}
        for timestamp in range(5)
    ]
    late_batch = [
        event | {"geo": {"region": "X"}} for event in initial_batch[:late_rows]
    ]
    for batch in (initial_batch, late_batch, late_batch, initial_batch):
        shards.export_shards(make_df(spark, batch, RAW_EVENT), tmp_path)
    assert_same_rows(
        shards.read_shards_by_date_range(spark, tmp_path),
        make_arrow_table(initial_batch + late_batch, RAW_EVENT),
    )


def test_column_missing_from_all_shards_is_null(spark, tmp_path):
    shard = make_arrow_table([{"event_date": "20210301"}], RAW_EVENT).drop_columns(
        "user_ltv"
    )
    pq.write_table(shard, tmp_path / "events_20210301.parquet")
    assert_same_rows(
        shards.compute_shard_coverage(
            shards.read_shards_by_date_range(spark, tmp_path)
        ),
        [("20210301", 1, 0, 0, 0)],
    )


def test_shards_are_read_by_column_name_and_filtered_by_date(spark, tmp_path):
    columns_by_day = {
        "20210101": ["event_date"],
        "20210102": ["platform", "event_date"],
        "20210103": ["event_date"],
    }
    for day, columns in columns_by_day.items():
        shard = make_arrow_table(
            [{"event_date": day, "platform": "WEB"}], RAW_EVENT
        ).select(columns)
        pq.write_table(shard, tmp_path / f"events_{day}.parquet")
    events_df = shards.read_shards_by_date_range(
        spark, tmp_path, last="20210102"
    ).select("event_date", "platform")
    assert_same_rows(events_df, [("20210101", None), ("20210102", "WEB")])


def test_dump_round_trip_preserves_all_values(spark, awkward_dir, tmp_path):
    strings = [None, "", "null", " 1.50 ", 'a"b\\', "x\r\ny ", "ñ\U0001f600\x00"]
    doubles = [None, float("nan"), float("inf"), float("-inf"), -0.0, 0.1 + 0.2, 5e-324]
    timestamp = datetime.datetime(2021, 1, 1, 0, 0, 0, 123456, datetime.UTC)
    edge_case_rows = [
        (text, double, timestamp) for text, double in zip(strings, doubles, strict=True)
    ] * 2
    tables = {
        "unusual": make_df(
            spark, edge_case_rows, "text string, number double, moment timestamp"
        ),
        "flat": read_flat_events(spark, awkward_dir),
    }
    for name, df in tables.items():
        dump.dump_table(df, f"{tmp_path}/{name}-dump")
        assert list(tmp_path.glob(f"{name}-dump/*/*.json.gz"))
        assert_same_rows(
            dump.restore_table(spark, f"{tmp_path}/{name}-dump", tmp_path, name), df
        )


def test_interrupted_dump_can_be_retried_and_complete_dump_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "create_with_text", stop)
        dump.dump_table(spark.range(3), tmp_path)
    dump.dump_table(spark.range(3), tmp_path)
    with pytest.raises(FileExistsError):
        dump.dump_table(spark.range(9), tmp_path)
    assert_same_rows(
        dump.restore_table(spark, tmp_path, tmp_path, "numbers"), spark.range(3)
    )


def test_restore_rejects_dump_with_missing_file(spark, tmp_path):
    dump.dump_table(
        spark.range(10, numPartitions=1), f"{tmp_path}/dump", rows_per_file=5
    )
    next(tmp_path.glob("dump/*/*.json.gz")).unlink()
    with pytest.raises(ValueError, match="differ"):
        dump.restore_table(spark, f"{tmp_path}/dump", tmp_path, "numbers")
    assert "numbers" not in TableStore(spark, tmp_path)


def test_new_dump_is_created_only_when_table_changes(spark, tmp_path):
    for row_count, expected_dumps in ((1, 1), (3, 2), (3, 2)):
        data_dir = write_tables(
            tmp_path / f"data-{row_count}",
            {"events_flat": [{"event_name": "purchase"}] * row_count},
        )
        assert (
            dump_and_restore_flat(spark, data_dir, tmp_path / "out").first().row_count
            == row_count
        )
        assert len(list(tmp_path.glob("out/dumps/*/_dump.json"))) == expected_dumps
