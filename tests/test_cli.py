"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from panelprep.cli import main
from panelprep.plans.etl_sql import FEATURES_APPENDED_TWICE
from panelprep.reports import REPORTS
from panelprep.sinks.append_log import AppendLog
from panelprep.sinks.layered import LayeredTable
from panelprep.sources.files import read_csv
from panelprep.streaming.jobs_sql import UNRESOLVED_NAMES
from tests.compare import assert_matches_sql


def run(command):
    main(command.split())


def test_list_prints_every_report_with_summary(capsys):
    run("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition("(")[0] for line in lines[::2]] == list(REPORTS)
    assert all(summary.strip() for summary in lines[1::2])


def test_report_accepts_parameters_and_saves_output(spark, awkward_tables, tmp_path):
    run(
        f"report head_rows --source {awkward_tables} --set rows=2 --save {tmp_path} --format csv"
    )
    assert read_csv(spark, str(tmp_path), multi_line=True).count() == 2


def test_invalid_arguments_exit_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="head_rows takes no lines"):
        run(f"report head_rows --source {tmp_path} --set lines=2")
    with pytest.raises(SystemExit, match="Cannot open the input 'projects'"):
        run(f"report head_rows --source {tmp_path}")


def test_upsert_list_show_and_drop_table(awkward_tables, warehouse, capsys):
    target_args = f"--database {warehouse.name} --table features"
    run(f"upsert --source {awkward_tables} {target_args} --extended")
    run(f"tables --database {warehouse.name}")
    assert capsys.readouterr().out == "features\n"
    run(f"show {target_args}")
    assert "electricity_percent" in capsys.readouterr().out
    run(f"drop {target_args}")
    assert warehouse.table_names() == []


def test_migrate_layered_table_and_append_to_log(spark, empty_tables, warehouse):
    common_args = f"--source {empty_tables} --database {warehouse.name} --table"
    run(f"upsert {common_args} features --layered --buckets 3")
    run(f"migrate {common_args} features")
    run(f"append {common_args} history --load-id monday")
    assert (
        LayeredTable(warehouse, "features").read().columns[-1] == "electricity_percent"
    )
    assert AppendLog(warehouse, "history").loads() == ["monday"]


def test_append_writes_features_over_jdbc(spark, awkward_tables, database, tmp_path):
    target_args = f"--jdbc-url {database.url} --table features"
    run(f"append --source {awkward_tables} {target_args}")
    run(f"show {target_args} --save {tmp_path}")
    expected_sql = f"SELECT DISTINCT * FROM ({FEATURES_APPENDED_TWICE})"
    assert_matches_sql(spark.read.parquet(str(tmp_path)), expected_sql, awkward_tables)


def test_follow_processes_streaming_feed(spark, awkward_tables, warehouse, tmp_path):
    spark.read.parquet(str(awkward_tables / "project_updates.parquet")).write.parquet(
        str(tmp_path / "feed")
    )
    path_args = " ".join(f"--{name} {tmp_path / name}" for name in ("feed", "save"))
    run(
        f"follow unresolved_names --source {awkward_tables} --database {warehouse.name} {path_args}"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "save")), UNRESOLVED_NAMES, awkward_tables
    )
