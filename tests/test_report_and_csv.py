"""CSV scan and sink, and the report job with its rerun after a stop."""

from __future__ import annotations

import os

from conftest import data_dir, rows_of
from crashlens import jobs
from crashlens.plans import analyses, report
from crashlens.sources.catalog import CHARGES_SCHEMA
from crashlens.sources.csv import read_csv, write_single_csv


def _csv_files(folder):
    return [f for f in os.listdir(folder) if f.endswith(".csv") and not f.startswith(".")]


def test_read_binds_by_position_and_nulls_bad_fields(spark, scratch):
    # Made-up charges file: wrong header names, a short, a long and a malformed line.
    path = os.path.join(scratch, "charges.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d,e\n"
                '1,2,3,"SPEEDING, 12 OVER",C1\n'
                "2,3\n"
                "3,4,5,six,seven,8,9\n"
                "4,X,1,ok,c\n"
                "5,,1, lead ,\n")
    got = read_csv(spark, path, CHARGES_SCHEMA).collect()
    assert [tuple(r) for r in got] == [
        (1, 2, 3, "SPEEDING, 12 OVER", "C1"),
        (2, 3, None, None, None),
        (3, 4, 5, "six", "seven"),
        (4, None, 1, "ok", "c"),
        (5, None, 1, " lead ", None),
    ]


def test_sink_writes_one_file_replaces_and_round_trips(spark, scratch):
    schema = "a string, b bigint"
    # Made-up labels with a comma, a double space, outer spaces and a quote.
    rows = [("PASSENGER CAR, 4-DOOR", 1), ("x  y", None), (" lead ", 2), (None, 3),
            ('q"uote', 4), ("two\nlines", 5)]
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(scratch, "out")
    write_single_csv(df, folder)
    write_single_csv(df, folder)
    assert len(_csv_files(folder)) == 1
    assert rows_of(read_csv(spark, folder, df.schema, multiLine="true")) == rows_of(df)
    empty = os.path.join(scratch, "empty")
    write_single_csv(spark.createDataFrame([], schema), empty)
    (name,) = _csv_files(empty)
    assert open(os.path.join(empty, name)).read() == "a,b\n"


def test_write_report_csv_equals_q5(spark):
    path = data_dir("sf0.01")
    back = jobs.write_report_csv(spark, path)
    assert rows_of(back) == rows_of(jobs.top_ethnicity_by_style(spark, path))


def test_report_job_writes_eight_folders_and_rerun_repairs(spark, scratch):
    path = data_dir("odd")
    out = os.path.join(scratch, "reports")
    tables = report.cleaned_tables(spark, path)
    # A stopped run: three reports written, a stale part file left in a fourth folder.
    report.write_reports(tables, out, list(report.REPORTS)[:3])
    stale = os.path.join(out, "top5VehicleMakeIds-q8")
    os.makedirs(stale)
    with open(os.path.join(stale, "part-00000-stale.csv"), "w") as f:
        f.write("veh_make_id,speeding_offences\nOLD,1\n")
    first = {r.report: r.rows for r in report.run_report_job(spark, path, out).collect()}
    second = {r.report: r.rows for r in report.run_report_job(spark, path, out).collect()}
    assert first == second
    assert set(first) == set(report.REPORTS)
    for name, build in report.REPORTS.items():
        folder = os.path.join(out, name)
        (csv_name,) = _csv_files(folder)
        expected = build(tables)
        assert first[name] == expected.count()
        with open(os.path.join(folder, csv_name)) as f:
            assert f.readline().rstrip("\n") == ",".join(expected.columns)
        assert rows_of(report.read_report(spark, out, name, tables)) == rows_of(expected)
    assert not os.path.exists(os.path.join(stale, "part-00000-stale.csv"))
    q1 = report.read_report(spark, out, "malesKilled-q1", tables).collect()[0][0]
    assert q1 == analyses.male_fatal_crashes(tables.persons).collect()[0][0]


def test_report_job_reads_csv_tables_like_parquet(spark, scratch):
    from crashlens.sources.catalog import load_crash_tables

    path = data_dir("sf0.01")
    tables_dir = os.path.join(scratch, "tables")
    for name, df in load_crash_tables(spark, path).by_name().items():
        write_single_csv(df.toDF(*[f"col{i}" for i in range(len(df.columns))]),
                         os.path.join(tables_dir, f"{name}.csv"))
    from_csv = report.run_report_job(spark, tables_dir, os.path.join(scratch, "from-csv"), fmt="csv")
    from_parquet = report.run_report_job(spark, path, os.path.join(scratch, "from-parquet"))
    assert rows_of(from_csv) == rows_of(from_parquet)
    csv_tables = report.cleaned_tables(spark, tables_dir, "csv")
    parquet_tables = report.cleaned_tables(spark, path)
    for name in report.REPORTS:
        assert rows_of(report.read_report(spark, os.path.join(scratch, "from-csv"), name, csv_tables)) \
            == rows_of(report.read_report(spark, os.path.join(scratch, "from-parquet"), name,
                                          parquet_tables))


def test_persisted_inputs_give_the_same_reports(spark, scratch):
    path = data_dir("odd")
    plain = report.run_report_job(spark, path, os.path.join(scratch, "plain"))
    cached = report.run_report_job(spark, path, os.path.join(scratch, "cached"), persist_inputs=True)
    assert rows_of(plain) == rows_of(cached)
    tables = report.cleaned_tables(spark, path)
    for name in report.REPORTS:
        assert rows_of(report.read_report(spark, os.path.join(scratch, "cached"), name, tables)) \
            == rows_of(report.read_report(spark, os.path.join(scratch, "plain"), name, tables))
    assert not [rdd for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()]


def test_jobs_that_write_into_the_work_folder(spark):
    from conftest import assert_same_as_sql, duck
    from crashlens.plans import quality

    path = data_dir("sf0.001")
    con = duck(path)
    assert_same_as_sql(jobs.crash_report_job(spark, path), con, report.REPORT_ROW_COUNTS_SQL)
    assert_same_as_sql(jobs.dedup_crash_tables(spark, path), con, quality.DEDUP_CRASH_TABLES_SQL)
