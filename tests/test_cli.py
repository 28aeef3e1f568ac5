"""The command line runs the report job and single queries."""

from __future__ import annotations

import os

from conftest import data_dir, rows_of
from crashlens import jobs
from crashlens.__main__ import main
from crashlens.plans.report import REPORTS


def test_query_command_writes_parquet(spark, scratch):
    path = data_dir("sf0.001")
    out = os.path.join(scratch, "q")
    assert main(["query", "speeding_makes", "--input_dir", path, "--output_dir", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(jobs.speeding_makes(spark, path))


def test_unknown_query_is_refused(spark, scratch):
    assert main(["query", "_units", "--input_dir", data_dir("sf0.001")]) == 2
    assert main(["query", "no_such_query", "--input_dir", data_dir("sf0.001")]) == 2


def test_report_command_writes_eight_folders(spark, scratch):
    out = os.path.join(scratch, "reports")
    assert main(["report", "--input_dir", data_dir("sf0.001"), "--output_dir", out]) == 0
    assert sorted(os.listdir(out)) == sorted(REPORTS)
    again = os.path.join(scratch, "reports-again")
    assert main(["report", "--input_dir", data_dir("sf0.001"), "--output_dir", again,
                 "--parallel", "1", "--persist_inputs"]) == 0
    assert sorted(os.listdir(again)) == sorted(REPORTS)


def test_stream_command_updates_its_table(spark, scratch):
    import shutil

    path = data_dir("sf0.001")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    shutil.copy(os.path.join(path, "crash_persons.parquet"), os.path.join(landing, "a.parquet"))
    table, ck = os.path.join(scratch, "table"), os.path.join(scratch, "ck")
    args = ["stream", "male_fatal_crash_count", "--landing", landing, "--table", table,
            "--checkpoint", ck]
    assert main(args) == 0
    assert rows_of(spark.read.parquet(table)) == rows_of(jobs.male_fatal_crashes(spark, path))


def test_summary_command_writes_then_merges(spark, scratch):
    from crashlens.plans import summary

    path = data_dir("sf0.001")
    table = os.path.join(scratch, "summary")
    assert main(["summary", "--input_dir", path, "--table", table + "-1"]) == 0
    assert main(["summary", "--input_dir", path, "--table", table,
                 "--previous", table + "-1"]) == 0
    assert rows_of(summary.read_summary(spark, table)) == rows_of(jobs.crash_summary_table(spark, path))


def test_supplement_command_writes_tables_and_reports(spark, scratch):
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "reports")
    assert main(["supplement", "--input_dir", data_dir("sf0.001"), "--tables_dir", tables,
                 "--output_dir", out]) == 0
    assert len(os.listdir(tables)) == 6
    assert sorted(os.listdir(out)) == sorted(REPORTS)
