"""The per-crash summary table and merging a later batch into it."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import assert_same_as_sql, data_dir, duck, rows_of
from crashlens import jobs
from crashlens.plans import summary
from crashlens.sources.catalog import CrashTables, load_crash_tables


def test_summary_matches_sql(spark):
    path = data_dir("odd")
    assert_same_as_sql(jobs.crash_summary_table(spark, path), duck(path), summary.CRASH_SUMMARY_SQL)


def _batch(tables: CrashTables, remainders) -> CrashTables:
    keep = F.pmod(F.col("crash_id"), F.lit(4)).isin(*remainders)
    return CrashTables(*[df.where(keep) for df in tables.by_name().values()])


def test_merge_replaces_resubmitted_crashes_and_is_idempotent(spark, scratch):
    tables = load_crash_tables(spark, data_dir("odd"))
    full = rows_of(summary.summarise_crashes(tables))
    table = scratch + "/summary"
    summary.write_summary(summary.summarise_crashes(_batch(tables, [0, 1, 2])), table)
    later = summary.summarise_crashes(_batch(tables, [2, 3]))
    before = rows_of(summary.read_summary(spark, table))
    summary.merge_summary(spark, table, later, table + "-2")
    assert rows_of(summary.read_summary(spark, table)) == before
    merged = summary.read_summary(spark, table + "-2")
    assert merged.count() == merged.select("crash_id").distinct().count()
    assert rows_of(merged) == full
    summary.merge_summary(spark, table + "-2", later, table + "-3")
    assert rows_of(summary.read_summary(spark, table + "-3")) == full


def test_merge_takes_the_batch_row_wholly(spark, scratch):
    # Made-up summary rows.
    cols = "crash_id bigint, " + ", ".join(f"{c} bigint" for c in summary.SUMMARY_COLUMNS)
    first = spark.createDataFrame([(1, 1, 1, 1, 1, 1, 1, 1), (2, 2, 2, 2, 2, 2, 2, 2)], cols)
    later = spark.createDataFrame([(2, 9, 0, 0, 0, 0, 0, 0), (3, 3, 3, 3, 3, 3, 3, 3)], cols)
    table = scratch + "/summary"
    summary.write_summary(first, table)
    summary.merge_summary(spark, table, later, table + "-2")
    assert rows_of(summary.read_summary(spark, table + "-2")) == [
        (1, 1, 1, 1, 1, 1, 1, 1), (2, 9, 0, 0, 0, 0, 0, 0), (3, 3, 3, 3, 3, 3, 3, 3)]
