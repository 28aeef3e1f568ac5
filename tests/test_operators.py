"""Operators checked against brute force on small made-up inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from conftest import data_dir, rows_of
from crashlens.operators.crash_pairs import Side, pair_counts
from crashlens.operators.ranking import (
    best_per_group,
    keep_values_in,
    number_rows,
    rank_band,
    ranking_order,
    top_k,
)
from crashlens.plans.approximate import approx_top_driver_zips
from crashlens.sources.catalog import TABLE_NAMES, load_crash_tables
from crashlens.sources.csv import write_single_csv


def _python_order(rows):
    """Measure descending with NULL last, then key ascending with NULL last."""
    return sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0] is None, r[0] or ""))


def _made_up(spark, n=500, seed=11):
    rnd = random.Random(seed)
    rows = [(f"k{i:04d}", rnd.choice([None, *range(20)])) for i in range(n)] + [(None, 7)]
    return rows, spark.createDataFrame(rows, "key string, measure bigint")


def test_number_rows_matches_python_sort_across_partitions(spark):
    rows, df = _made_up(spark)
    numbered = number_rows(df.repartition(13), ranking_order("measure", "key"))
    got = sorted(((r.key, r.measure, r.position) for r in numbered.collect()), key=lambda r: r[2])
    expected = _python_order(rows)
    assert [(k, m) for k, m, _ in got] == expected
    assert [p for *_, p in got] == list(range(1, len(rows) + 1))


def test_top_k_and_band_follow_the_same_order(spark):
    rows, df = _made_up(spark)
    expected = _python_order(rows)
    assert [tuple(r) for r in top_k(df.repartition(9), "measure", "key", 10).collect()] == expected[:10]
    band = rank_band(df.repartition(9), "measure", "key", 5, 15).collect()
    assert [tuple(r) for r in band] == expected[4:15]
    assert rank_band(df.limit(4), "measure", "key", 5, 15).count() == 0


def test_best_per_group_keeps_ties_and_null_groups(spark):
    df = spark.createDataFrame(
        [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), (None, "x", 2), (None, "y", 5), ("b", "x", 0)],
        "g string, v string, n bigint")
    assert rows_of(best_per_group(df, "g", "n")) == [("a", "x", 3), ("a", "y", 3), ("b", "x", 0),
                                                     (None, "y", 5)]


def test_keep_values_in_ignores_null_slot(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",), ("c",)], "c string")
    chosen = spark.createDataFrame([(None,), ("a",), ("c",)], "c string")
    assert rows_of(keep_values_in(df, "c", chosen)) == [("a",), ("c",)]


def test_pair_counts_equal_the_materialised_join(spark):
    rnd = random.Random(5)
    left = spark.createDataFrame([(rnd.randint(1, 30), rnd.choice("ABC")) for _ in range(300)],
                                 "crash_id bigint, g string")
    right = spark.createDataFrame([(rnd.randint(1, 40), rnd.choice(["x", "y", None])) for _ in range(300)],
                                  "crash_id bigint, h string")
    fast = pair_counts([Side(left, ["g"]), Side(right, ["h"], counted=F.col("h"))], "n")
    slow = left.join(right, "crash_id").groupBy("g", "h").agg(F.count("h").alias("n"))
    assert rows_of(fast) == rows_of(slow)
    outer = pair_counts([Side(left, ["g"]), Side(right, ["h"])], "n", keep_unmatched_first=True)
    slow_outer = (left.join(right.withColumn("_m", F.lit(1)), "crash_id", "left")
                      .groupBy("g", "h").agg(F.count("_m").alias("n")))
    assert rows_of(outer) == rows_of(slow_outer)


def test_busiest_zips_among_very_many(spark):
    # Made-up ZIPs: twenty stand out barely from 100,000 others.
    usual = spark.range(100_000).select(F.col("id").cast("string").alias("drvr_zip"))
    top = spark.range(20).select(F.concat(F.lit("top"), "id").alias("drvr_zip"))
    persons = usual.crossJoin(spark.range(5)).unionAll(top.crossJoin(spark.range(12))).drop("id")
    got = approx_top_driver_zips(persons).collect()
    assert {r.drvr_zip for r in got} == {f"top{i}" for i in range(20)}
    assert {r.est_persons for r in got} == {12.0}


def test_positions_have_no_gaps_with_further_columns(spark):
    rows = spark.range(200_000).select(
        F.xxhash64("id").alias("key"), F.concat(F.lit("text "), "id").alias("more"))
    numbered = number_rows(rows, [F.col("key"), F.col("more")])
    got = numbered.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert tuple(got) == (1, 200_000, 200_000)


def test_csv_copies_of_all_tables_load_like_parquet(spark, scratch):
    path = data_dir("odd")
    parquet = load_crash_tables(spark, path)
    for name, df in parquet.by_name().items():
        # Header names that differ from the schema: columns bind by position.
        write_single_csv(df.toDF(*[f"c{i}" for i in range(len(df.columns))]), f"{scratch}/{name}.csv")
    csv = load_crash_tables(spark, scratch, fmt="csv")
    for name in TABLE_NAMES:
        # An empty string and NULL are both an empty field in CSV; both read back as NULL.
        df = parquet.by_name()[name]
        expected = df.select(*[F.when(F.col(c) != "", F.col(c)) if t == "string" else F.col(c)
                               for c, t in df.dtypes])
        assert rows_of(csv.by_name()[name]) == rows_of(expected)


def test_approx_distinct_on_a_million_ids(spark):
    from crashlens.operators.sketches import approx_distinct

    # Generated ids: one million distinct values, each present three times, in 16 partitions.
    ids = spark.range(0, 3_000_000, numPartitions=16).select((F.col("id") % 1_000_000).alias("v"))
    estimate = ids.agg(approx_distinct("v")).collect()[0][0]
    assert abs(estimate - 1_000_000) <= 0.03 * 1_000_000


def test_number_rows_with_more_partitions_than_rows(spark):
    rows, df = _made_up(spark, n=30)
    numbered = number_rows(df, ranking_order("measure", "key"), partitions=200)
    got = sorted(((r.key, r.measure, r.position) for r in numbered.collect()), key=lambda r: r[2])
    assert [(k, m) for k, m, _ in got] == _python_order(rows)
    assert [p for *_, p in got] == list(range(1, len(rows) + 1))
