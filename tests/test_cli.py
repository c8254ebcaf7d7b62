"""Test the CLI end to end, with each command reading the previous command's output."""

import pytest

from starcart.cli import main
from starcart.sources.datasets import read_table, table_path
from tests.support import assert_matches_definition


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_raw_export_to_reports(run, awkward_dir, tmp_path):
    shards_dir, flat_dir, restored_dir, warehouse_dir = (
        tmp_path / name for name in ("shards", "flat", "copy", "warehouse")
    )
    assert "events_20201230" in run(
        "export", table_path(awkward_dir, "raw_events"), shards_dir
    )
    assert "size__eu_" in run(
        "flatten", shards_dir, flat_dir, "--all-params", "--first-day", "20201230"
    )
    run("dump", flat_dir / "events_flat", tmp_path / "dump")
    run("restore", tmp_path / "dump", restored_dir)
    assert "fact_eventos" in run("build", restored_dir / "events_flat", warehouse_dir)
    assert "already in the warehouse" in run(
        "load", flat_dir / "events_flat", warehouse_dir
    )
    run("check", warehouse_dir)
    assert "evento_id" in run(
        "inspect", warehouse_dir, tmp_path / "listings", "--user", 1
    )
    run("publish", warehouse_dir, flat_dir / "events_flat", tmp_path / "reports")
    assert run("show", tmp_path / "reports" / "abandonment_total") == run(
        "query", "abandonment_total", warehouse_dir
    )
    assert run("unused", warehouse_dir) == ""


def test_ingest_merge_late_and_stream_commands(run, spark, awkward_dir, tmp_path):
    assert "malformed" in run(
        "ingest", table_path(awkward_dir, "event_lines"), tmp_path / "delivered"
    )
    assert "events_by_day" in run(
        "merge-late", tmp_path / "delivered" / "raw_events", tmp_path / "merged"
    )
    run(
        "stream",
        "category-sales",
        table_path(awkward_dir, "dw_ventas"),
        tmp_path / "live",
        "--warehouse",
        awkward_dir,
    )
    totals_df = read_table(spark, tmp_path / "live" / "category_sales")
    assert_matches_definition(totals_df.toArrow(), "stream_category_sales", awkward_dir)


def test_warehouse_maintenance_commands(run, awkward_dir, tmp_path):
    run("dump-warehouse", awkward_dir, tmp_path / "dump")
    assert "fact_eventos" in run(
        "restore-warehouse", tmp_path / "dump", tmp_path / "restored"
    )
    assert "cleared_rows" in run("repair", tmp_path / "restored", tmp_path / "mended")
    run("dump-warehouse", tmp_path / "mended", tmp_path / "dump-of-store")
    event_paths = (
        table_path(awkward_dir, name) for name in ("raw_events", "events_flat")
    )
    assert "rows_erased" in run(
        "erase", *event_paths, tmp_path / "mended", tmp_path / "erased"
    )


def test_flatten_extracts_only_selected_params(run, awkward_dir, tmp_path):
    report = run(
        "flatten",
        table_path(awkward_dir, "raw_events"),
        tmp_path,
        "--params",
        "size (eu),source",
    )
    assert "size__eu_" in report and "page_title" not in report


def test_sql_command_runs_ad_hoc_query(run, awkward_dir):
    statement = """
        SELECT count(DISTINCT user_pseudo_id) AS known_users
        FROM stg_items JOIN usuario ON user_key = user_pseudo_id
    """
    assert "|2 " in run(
        "sql", awkward_dir, statement, "--flat", table_path(awkward_dir, "events_flat")
    )


def test_query_saves_result(run, spark, awkward_dir, tmp_path):
    run(
        "query",
        "cohort_retention",
        awkward_dir,
        "--save",
        tmp_path / "cohorts",
        "--rows",
        1,
    )
    assert_matches_definition(
        read_table(spark, tmp_path / "cohorts").toArrow(),
        "cohort_retention",
        awkward_dir,
    )


def test_build_rejects_wrong_input_schema(run, awkward_dir, tmp_path):
    for table, expected_error in (
        ("raw_events", "flattened first"),
        ("dw_fecha", "lacks event_date"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            run("build", table_path(awkward_dir, table), tmp_path)


def test_failed_check_returns_nonzero_exit_code(spark, awkward_dir, capsys):
    assert main(["check", awkward_dir]) == 1
    assert "point nowhere" in capsys.readouterr().err
