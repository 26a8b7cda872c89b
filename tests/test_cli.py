"""Tests for the CLI and the session setup it shares with library users."""

from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import read_rows, write_input_tables
from waybill.catalog import jobs
from waybill.cli import main
from waybill.session import CHECKPOINT_DIR, materialize, get_checkpoint_dir


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_report_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "top_avg_maintenance_cost",
            "--input",
            sample_dir,
            "--top",
            "3",
            "--output",
            str(tmp_path / "top.parquet"),
        ]
    )
    assert len(read_rows(tmp_path, "top")) == 3


def test_jobs_share_state_through_stores(spark, awkward_dir, tmp_path):
    def run_job(job, *options):
        store_args = [
            "--operations",
            str(tmp_path / "a"),
            "--support",
            str(tmp_path / "b"),
        ]
        main(
            [
                job,
                "--input",
                awkward_dir,
                *store_args,
                "--output",
                str(tmp_path / f"{job}.parquet"),
                *options,
            ]
        )
        return read_rows(tmp_path, job)

    run_id_args = ("--run-id", "day-1")
    run_job("two_store_placement", *run_id_args)
    assert (
        len(run_job("append_limit_rule", "--rule-key", "A", "--threshold", "-1000.50"))
        == 6
    )
    with pytest.raises(ValueError, match="needs a run id"):
        run_job("maintenance_ingest")
    vehicles = run_job("maintenance_ingest", *run_id_args)
    assert (
        sum(row["accepted"] for row in vehicles)
        == 0
        < sum(row["refused"] for row in vehicles)
    )
    assert "over_limit" in {
        row["reason"]
        for row in run_job("stored_table", "--name", "maintenance_quarantine")
    }
    assert {str(row["threshold"]) for row in run_job("spending_alerts")} == {"-1000.50"}


def test_correct_bills_applies_corrections_table(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, vehicles=[{"vehicle_id": 2}], maintenance=[(1, 1, None, 10, None)]
    )
    corrections_df = spark.sql(
        "SELECT 1L AS change_id, 1L AS maintenance_id, 2L AS vehicle_id, 12.50 AS cost"
    )
    corrections_df.write.parquet(f"{data_dir}/bill_corrections.parquet")
    main(["correct_bills", "--input", data_dir, "--output", f"{data_dir}/done.parquet"])
    assert [
        (row["outcome"], row["new_vehicle_total"])
        for row in read_rows(data_dir, "done")
    ] == [("applied", 12.5)]


def test_sql_command_can_query_predefined_views(spark, awkward_dir, capsys):
    main(
        [
            "sql",
            "--input",
            awkward_dir,
            "--statement",
            "SELECT count(*) + 1000 FROM vehicle_financial_summary",
        ]
    )
    assert "1030" in capsys.readouterr().out


def test_store_options_must_be_given_together(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["maintenance_ingest", "--input", awkward_dir, "--support", "somewhere"])
    assert "go together" in capsys.readouterr().err


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(get_checkpoint_dir(spark)).path in file for file in files
    )


def make_fake_session(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    assert (
        get_checkpoint_dir(
            make_fake_session(master, {CHECKPOINT_DIR: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(make_fake_session(master, {}))


def test_local_mode_reuses_one_temporary_checkpoint_dir():
    session = make_fake_session("local[4]", {})
    assert (
        get_checkpoint_dir(session)
        == get_checkpoint_dir(session)
        == session.sparkContext.getCheckpointDir()
    )
