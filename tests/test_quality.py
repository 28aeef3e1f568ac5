"""Table loading report, distinct crashes, orphans, conflicting units and deduplication."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, data_dir, duck
from crashlens import jobs
from crashlens.plans import quality
from crashlens.sources.catalog import TABLE_NAMES, load_crash_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_report(spark, folder):
    path = data_dir(folder)
    assert_same_as_sql(jobs.load_crash_tables(spark, path), duck(path),
                       quality.LOAD_CRASH_TABLES_SQL)
    cols = {r.table: r.columns for r in jobs.load_crash_tables(spark, path).collect()}
    assert [cols[t] for t in TABLE_NAMES] == [37, 32, 5, 2, 3, 3]


def test_missing_table_fails(spark, scratch):
    from pyspark.errors import AnalysisException

    with pytest.raises(AnalysisException):
        load_crash_tables(spark, scratch)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.distinct_crashes_per_table, quality.DISTINCT_CRASHES_PER_TABLE_SQL),
    (jobs.orphan_child_rows, quality.ORPHAN_CHILD_ROWS_SQL),
    (jobs.conflicting_unit_versions, quality.CONFLICTING_UNIT_VERSIONS_SQL),
], ids=["distinct_crashes_per_table", "orphan_child_rows", "conflicting_unit_versions"])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_as_sql(job(spark, path), duck(path), sql)


def test_dedup_counts_and_idempotence(spark, scratch):
    path = data_dir("odd")
    con = duck(path)
    result = quality.write_deduplicated_tables(load_crash_tables(spark, path), scratch)
    assert_same_as_sql(result, con, quality.DEDUP_CRASH_TABLES_SQL)
    counts = {r.table: (r.rows_in, r.rows_out) for r in result.collect()}
    for name in TABLE_NAMES:
        rows_in = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        rows_out = con.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {name})").fetchall()[0][0]
        assert counts[name] == (rows_in, rows_out)
        assert rows_out < rows_in  # the odd tables hold repeated rows
    again = quality.write_deduplicated_tables(load_crash_tables(spark, scratch), scratch + "/again")
    for r in again.collect():
        assert r.rows_in == r.rows_out == counts[r.table][1]


def test_dedup_keeps_rows_differing_in_case_or_space(spark):
    # Made-up rows: two charges differing only in case and spacing, one exact copy.
    df = spark.createDataFrame(
        [(1, 1, 1, "SPEEDING", None), (1, 1, 1, "speeding", None), (1, 1, 1, " SPEEDING", None),
         (1, 1, 1, "SPEEDING", None), (2, None, None, None, None), (2, None, None, None, None)],
        "crash_id bigint, unit_nbr int, prsn_nbr int, charge string, citation_nbr string")
    assert quality.deduplicate(df).count() == 4


def test_dedup_compares_a_bounded_number_of_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(quality, "TASK_ROWS", 100)
    df = spark.createDataFrame([(i % 900, f"FENCE {i % 9}") for i in range(1000)],
                               "crash_id bigint, damaged_property string")
    sizes = quality.deduplicate(df).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 8 and max(row["count"] for row in sizes) < 200
    wide = df.select("*", *[F.lit(i).alias(f"more_{i}") for i in range(quality.NARROW)])
    assert quality.deduplicate(wide).count() == sum(row["count"] for row in sizes) == 900


def test_counts_over_empty_tables_are_zero(spark):
    from conftest import table
    from crashlens.sources.catalog import CrashTables

    empty = CrashTables(*[table(spark, name, []) for name in TABLE_NAMES])
    assert [tuple(r) for r in quality.distinct_crashes_per_table(empty).collect()] == \
        [(name, 0, 0) for name in TABLE_NAMES]
    assert [tuple(r) for r in quality.orphan_child_rows(empty).collect()] == \
        [(name, 0, 0) for name in TABLE_NAMES if name != "crash_units"]
    assert [r.rows for r in quality.loaded_table_report(empty).collect()] == [0] * 6
