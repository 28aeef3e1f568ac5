"""One summary row per crash, written as a table that later batches merge into.

The summary is built without joins: each table is projected to the summary's
columns (its own counts, zeros elsewhere), the six projections are stacked,
and one aggregation by ``crash_id`` adds them up. Spark aggregates each
table partially before the single shuffle, so a pile-up crash with many rows
moves as a handful of partial rows.

Merging a later batch writes a new table and leaves the old one as it is: the
crashes of the batch take the batch's summary wholly, withdrawn crashes go, and
the others keep theirs.
A merge that fails has changed nothing, and merging the same batch again gives
the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_killed
from crashlens.sources.catalog import CrashTables

SUMMARY_COLUMNS = ("units", "persons", "charges", "damages", "killed_persons", "injuries", "deaths")


def _project(df: DataFrame, **values) -> DataFrame:
    cols = [F.col("crash_id")]
    for name in SUMMARY_COLUMNS:
        cols.append(values.get(name, F.lit(None)).cast("bigint").alias(name))
    return df.select(*cols)


def summarise_crashes(tables: CrashTables) -> DataFrame:
    """One row per crash id found in any of the six tables, with its counts and sums.

    Row counts include repeated rows and are 0 for a table without the
    crash; ``injuries`` and ``deaths`` skip NULL counts and are 0 when
    nothing is left.
    """
    one = F.lit(1)
    stacked = reduce(DataFrame.unionAll, [
        _project(tables.units, units=one, injuries=F.col("tot_injry_cnt"),
                 deaths=F.col("death_cnt")),
        _project(tables.persons, persons=one,
                 killed_persons=F.when(is_killed(), 1).otherwise(0)),
        _project(tables.charges, charges=one),
        _project(tables.damages, damages=one),
        _project(tables.endorsements),
        _project(tables.restrictions),
    ])
    return stacked.groupBy("crash_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMMARY_COLUMNS])


CRASH_SUMMARY_SQL = """
WITH ids AS (
  SELECT crash_id FROM crash_units UNION SELECT crash_id FROM crash_persons
  UNION SELECT crash_id FROM crash_charges UNION SELECT crash_id FROM crash_damages
  UNION SELECT crash_id FROM crash_endorsements UNION SELECT crash_id FROM crash_restrictions),
u AS (SELECT crash_id, count(*) AS units, sum(tot_injry_cnt) AS injuries, sum(death_cnt) AS deaths
      FROM crash_units GROUP BY crash_id),
p AS (SELECT crash_id, count(*) AS persons,
             count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed_persons
      FROM crash_persons GROUP BY crash_id),
c AS (SELECT crash_id, count(*) AS charges FROM crash_charges GROUP BY crash_id),
d AS (SELECT crash_id, count(*) AS damages FROM crash_damages GROUP BY crash_id)
SELECT ids.crash_id,
       coalesce(u.units, 0) AS units, coalesce(p.persons, 0) AS persons,
       coalesce(c.charges, 0) AS charges, coalesce(d.damages, 0) AS damages,
       coalesce(p.killed_persons, 0) AS killed_persons,
       CAST(coalesce(u.injuries, 0) AS BIGINT) AS injuries,
       CAST(coalesce(u.deaths, 0) AS BIGINT) AS deaths
FROM ids LEFT JOIN u USING (crash_id) LEFT JOIN p USING (crash_id)
LEFT JOIN c USING (crash_id) LEFT JOIN d USING (crash_id)
"""


def write_summary(summary: DataFrame, path: str) -> None:
    """Write a summary as a new table at ``path``, which must not exist yet."""
    summary.write.mode("errorifexists").parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary table at ``path``."""
    return spark.read.parquet(path)


def merge_summary(spark: SparkSession, previous: str, batch: DataFrame, path: str,
                  notices: DataFrame | None = None) -> None:
    """Write the table at ``previous``, updated by the summary of a later batch, to ``path``.

    ``path`` must not exist yet; point readers to it once this returns.
    ``notices`` lists crashes (``crash_id``, repeats allowed) that the batch
    speaks for: one without a row in the batch is withdrawn, and its row goes.
    """
    old = read_summary(spark, previous).select("crash_id", F.struct(*SUMMARY_COLUMNS).alias("_old"))
    new = batch.select("crash_id", F.struct(*SUMMARY_COLUMNS).alias("_new"))
    if notices is None:
        new = new.withColumn("_listed", F.lit(None).cast("boolean"))
    else:
        listed = notices.select("crash_id").distinct().withColumn("_listed", F.lit(True))
        new = new.join(listed, "crash_id", "full_outer")
    withdrawn = F.col("_listed").isNotNull() & F.col("_new").isNull()
    merged = old.join(new, "crash_id", "full_outer").where(~withdrawn).select(
        "crash_id", F.coalesce("_new", "_old").alias("_row"))
    write_summary(merged.select("crash_id", "_row.*"), path)
