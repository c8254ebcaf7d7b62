"""Test warehouse dump and restore, foreign key repair and user erasure. All users and data defects are synthetic."""

import pytest

from starcart.plans import handover, repair
from starcart.plans.queries import (
    dump_and_restore_warehouse,
    erase_opted_out_users,
    repair_warehouse_references,
)
from starcart.sources.datasets import open_warehouse, read_table
from starcart.sources.store import TableStore
from starcart.warehouse.loading import LOADED_BATCHES
from tests.support import (
    SCHEMAS,
    Stopped,
    assert_matches_definition,
    assert_same_rows,
    stop,
    write_tables,
)


def create_data_folder(data_dir, **tables):
    return write_tables(data_dir, dict.fromkeys(SCHEMAS, []) | tables)


def assert_same_warehouse(actual, expected):
    for table, expected_df in expected.tables().items():
        assert actual[table].dtypes == expected_df.dtypes
        assert_same_rows(actual[table], expected_df)


def test_changed_warehouse_is_dumped_again_and_restored_with_invalid_rows_intact(
    spark, empty_dir, awkward_dir, tmp_path
):
    for source_dir in (empty_dir, awkward_dir):
        dump_and_restore_warehouse(spark, source_dir, tmp_path)
    assert_same_warehouse(
        open_warehouse(spark, tmp_path), open_warehouse(spark, awkward_dir)
    )


def test_restoring_corrupt_or_incomplete_dump_leaves_tables_unchanged(
    spark, awkward_dir, tmp_path
):
    handover.dump_warehouse(
        open_warehouse(spark, awkward_dir), tmp_path / "dump", ["monday"]
    )
    handover.restore_warehouse(tmp_path / "dump", TableStore(spark, tmp_path))
    for missing_file_glob, expected_error in (
        ("dim_pagina-*/*.json.gz", ValueError),
        ("_dump.json", FileNotFoundError),
    ):
        next(tmp_path.glob(f"dump/{missing_file_glob}")).unlink()
        with pytest.raises(expected_error):
            handover.restore_warehouse(tmp_path / "dump", TableStore(spark, tmp_path))
    store = TableStore(spark, tmp_path)
    assert (store.version, store.notes[LOADED_BATCHES]) == (1, ["monday"])


def test_repair_remaps_or_nulls_foreign_keys_and_backfills_dates_idempotently(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path / "data",
        dw_usuario=[
            {"id": 1, "user_key": "ana"},
            {"id": 4, "user_key": "ana"},
            {"id": 2, "user_key": "Ana"},
        ],
        dw_dispositivo=[{"id": 1, "tipo": "tv"}, {"id": 2, "tipo": "tv"}],
        dw_ventas=[
            {
                "venta_id": 1,
                "usuario_id": 1,
                "dispositivo_id": 1,
                "fecha_id": 20200229,
                "producto_id": 9,
            }
        ],
        dw_eventos=[
            {"evento_id": 7, "venta_id": 1, "usuario_id": 2, "fecha_id": 20210229}
        ],
    )
    report_df = repair_warehouse_references(spark, data_dir, tmp_path / "once")
    assert_matches_definition(
        report_df.toArrow(), "repair_warehouse_references", data_dir
    )
    changes = [("dispositivo_id", 1, 2), ("producto_id", 9, None), ("usuario_id", 1, 4)]
    expected = [
        *(("dw_ventas", 1, *change) for change in changes),
        ("dw_eventos", 7, "fecha_id", 20210229, None),
    ]
    assert_same_rows(
        read_table(spark, tmp_path / "once" / repair.CHANGED_REFERENCES), expected
    )
    repaired_warehouse = open_warehouse(spark, tmp_path / "once")
    assert_same_rows(
        repaired_warehouse.fecha.select("id", "fin_de_semana"), [(20200229, True)]
    )

    repair_warehouse_references(spark, tmp_path / "once", tmp_path / "twice")
    assert_same_warehouse(open_warehouse(spark, tmp_path / "twice"), repaired_warehouse)


def test_single_opt_out_erases_user_from_all_tables_after_interrupted_run(
    spark, tmp_path, monkeypatch
):
    opt_out_flags = [
        ("ana", "Yes"),
        ("ana", "No"),
        ("bo", "No"),
        ("cy", "yes"),
        (None, "Yes"),
    ]
    data_dir = create_data_folder(
        tmp_path / "data",
        raw_events=[
            {"user_pseudo_id": user, "device": {"is_limited_ad_tracking": flag}}
            for user, flag in opt_out_flags
        ],
        events_flat=[
            {"user_pseudo_id": "bo", "device_is_limited_ad_tracking": "Yes"},
            {"user_pseudo_id": "ana"},
        ],
        dw_usuario=[
            {"id": user_id, "user_key": user}
            for user_id, user in enumerate(["ana", "ana", "bo", "cy"])
        ],
        dw_ventas=[
            {"venta_id": sale_id, "usuario_id": user_id}
            for sale_id, user_id in enumerate([1, 3, None, 99])
        ],
        dw_eventos=[
            {"evento_id": sale_id, "usuario_id": user_id, "venta_id": sale_id}
            for sale_id, user_id in enumerate([3, 3, 2])
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(TableStore, "commit", stop)
        erase_opted_out_users(spark, data_dir, tmp_path)
    assert not TableStore(spark, tmp_path).tables()

    report_df = erase_opted_out_users(spark, data_dir, tmp_path)
    assert_matches_definition(report_df.toArrow(), "erase_opted_out_users", data_dir)
    store = TableStore(spark, tmp_path)
    assert_same_rows(
        store.read("raw_events").select("user_pseudo_id"), [("cy",), (None,)]
    )
    assert_same_rows(store.read("fact_ventas").select("venta_id"), [(1,), (2,), (3,)])
    assert_same_rows(
        store.read("fact_eventos").select("evento_id", "venta_id"), [(0, None), (1, 1)]
    )
