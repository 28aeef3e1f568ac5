"""Data-quality checks and repairs over the six crash tables.

The tables carry no declared key, repeat rows, file some units more than once
with corrected contents, and hold child rows whose crash has no unit. These
jobs measure that, and write deduplicated copies. Counts that cover several
tables are built as one union of per-table aggregations, so a single Spark
job answers them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored
from crashlens.sources.catalog import SCHEMAS, TABLE_NAMES, CrashTables

NARROW = 5  # columns of a table whose rows are compared whole
BROADCAST_HASHES = 2_000_000  # as many fit easily beside a task's rows
TASK_ROWS = 500_000  # rows or hashes of rows that a task compares; stored they are tiny


def _rows():
    return F.count(F.lit(1))


def loaded_table_report(tables: CrashTables, columns: dict[str, int] | None = None) -> DataFrame:
    """One row per table: its name, rows read and number of columns.

    ``columns`` gives the numbers found in the files; without it, those of the
    declared schema are reported.
    """
    columns = columns or {name: len(df.columns) for name, df in tables.by_name().items()}
    parts = [df.agg(_rows().alias("rows"))
               .select(F.lit(name).alias("table"), "rows",
                       F.lit(columns[name]).cast("int").alias("columns"))
             for name, df in tables.by_name().items()]
    return reduce(DataFrame.unionAll, parts)


def rows_per_crash(tables: CrashTables) -> DataFrame:
    """One row per crash id found in any table, with its row count in each table.

    The six tables' crash ids are stacked and counted in one aggregation by
    crash (partial counts inside each task first), so questions about which
    tables mention a crash need no joins: a pile-up crash arrives at its
    reducer as a few partial rows.
    """
    stacked = reduce(DataFrame.unionAll, [
        df.select("crash_id", F.lit(i).alias("_table")) for i, df in enumerate(tables.by_name().values())])
    return stacked.groupBy("crash_id").agg(
        *[F.count_if(F.col("_table") == i).alias(name) for i, name in enumerate(TABLE_NAMES)])


def _one_row_per_table(wide: DataFrame, names, fields) -> DataFrame:
    """Turn one wide row of per-table columns ``<field>_<i>`` into one row per table."""
    per_table = F.array(*[
        F.struct(F.lit(name).alias("table"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, name in enumerate(names)])
    return wide.select(F.inline(per_table))


def distinct_crashes_per_table(tables: CrashTables) -> DataFrame:
    """One row per table: distinct crash ids and total rows.

    Computed from :func:`rows_per_crash` with one global aggregation, so the
    six tables share a single shuffle by crash.
    """
    per_crash = rows_per_crash(tables)
    aggs = []
    for i, name in enumerate(TABLE_NAMES):
        aggs += [F.count_if(F.col(name) > 0).alias(f"crashes_{i}"),
                 F.coalesce(F.sum(F.col(name)), F.lit(0)).alias(f"rows_{i}")]
    return _one_row_per_table(per_crash.agg(*aggs), TABLE_NAMES, ["crashes", "rows"])


DISTINCT_CRASHES_PER_TABLE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(DISTINCT crash_id) AS crashes, count(*) AS rows "
    f"FROM {name}" for name in TABLE_NAMES)

LOAD_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS rows, CAST({len(SCHEMAS[name])} AS INTEGER) AS columns "
    f"FROM {name}" for name in TABLE_NAMES)


def orphan_child_rows(tables: CrashTables) -> DataFrame:
    """Per child table: rows and distinct crashes whose crash has no unit row.

    Uses the per-crash row counts of :func:`rows_per_crash`: a crash is an
    orphan where its unit count is 0. No join and one shuffle by crash.
    """
    children = [n for n in TABLE_NAMES if n != "crash_units"]
    orphans = rows_per_crash(tables).where(F.col("crash_units") == 0)
    aggs = []
    for i, name in enumerate(children):
        aggs += [F.coalesce(F.sum(F.col(name)), F.lit(0)).alias(f"orphan_rows_{i}"),
                 F.count_if(F.col(name) > 0).alias(f"orphan_crashes_{i}")]
    return _one_row_per_table(orphans.agg(*aggs), children, ["orphan_rows", "orphan_crashes"])


ORPHAN_CHILD_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS orphan_rows, count(DISTINCT crash_id) AS orphan_crashes "
    f"FROM {name} WHERE crash_id NOT IN (SELECT crash_id FROM crash_units)"
    for name in TABLE_NAMES if name != "crash_units")


def conflicting_unit_versions(units: DataFrame) -> DataFrame:
    """Units (crash, unit number) filed with two or more different contents.

    A row's contents are compared by their SHA-256 digest. Exact copies collapse
    first (inside each task, before any shuffle), so a unit repeated many times
    costs no more than the digests of its distinct versions.
    """
    contents = F.sha2(F.to_json(F.struct(*units.columns)), 256).alias("_digest")
    versions = (units.where(F.col("unit_nbr").isNotNull())
                     .select("crash_id", "unit_nbr", contents).distinct())
    return (versions.groupBy("crash_id", "unit_nbr").agg(_rows().alias("versions"))
                    .where(F.col("versions") >= 2))


CONFLICTING_UNIT_VERSIONS_SQL = """
SELECT crash_id, unit_nbr, count(*) AS versions
FROM (SELECT DISTINCT * FROM crash_units WHERE unit_nbr IS NOT NULL)
GROUP BY crash_id, unit_nbr HAVING count(*) >= 2
"""


def deduplicate(df: DataFrame) -> DataFrame:
    """Rows equal in every column (NULL equal to NULL) kept once; all others kept.

    Equal rows have equal hashes. So of a wide table only the hashes are brought
    together, and then the whole rows of those that occur more than once. Rows of a few
    columns are hardly larger than their hashes and are compared at once, as are all rows if very
    many are repeated.

    Few rows are repeated, so looking for repeats before rows are brought together would save
    little, and would take memory for all rows that a task reads. They are dealt out first, over
    as many tasks as their number asks for.
    """
    tasks = 1 + df.count() // TASK_ROWS
    together = df.repartition(tasks, *df.columns)
    if len(df.columns) <= NARROW:
        return together.distinct()
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = stored(hashed.select("_hash").repartition(tasks, "_hash")
                            .groupBy("_hash").agg(_rows().alias("_times"))
                            .where(F.col("_times") > 1).select("_hash"), "repeated-rows")
    if repeated.count() > BROADCAST_HASHES:
        return together.distinct()
    known = F.broadcast(repeated)
    return (hashed.join(known, "_hash", "left_anti").select(df.columns)
                  .unionAll(hashed.join(known, "_hash", "left_semi").select(df.columns).distinct()))


def write_deduplicated_tables(tables: CrashTables, folder: str, parallel: int = 3) -> DataFrame:
    """Write each table without exact repeats to ``<folder>/<table>.parquet``.

    ``folder`` must not hold these tables yet; nothing there is replaced.
    The six writes are independent, so up to ``parallel`` run as concurrent
    Spark jobs. Returns one row per table with the rows read and the rows
    written; the written counts are read back from the new files. Running
    it again on its own output writes the same rows.
    """
    spark = tables.units.sparkSession
    paths = {name: f"{folder.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES}

    def write(name: str) -> None:
        deduplicate(tables.by_name()[name]).write.mode("errorifexists").parquet(paths[name])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(write, name) for name in TABLE_NAMES]
        wait(futures)
    for f in futures:
        f.result()
    parts = []
    for name, df in tables.by_name().items():
        written = spark.read.schema(SCHEMAS[name]).parquet(paths[name])
        parts.append(df.agg(_rows().alias("rows_in"))
                       .select(F.lit(name).alias("table"), "rows_in", F.lit(0).alias("rows_out")))
        parts.append(written.agg(_rows().alias("rows_out"))
                            .select(F.lit(name).alias("table"), F.lit(0).alias("rows_in"), "rows_out"))
    counts = reduce(DataFrame.unionAll, parts)
    return counts.groupBy("table").agg(F.sum("rows_in").alias("rows_in"),
                                       F.sum("rows_out").alias("rows_out"))


DEDUP_CRASH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS rows_out"
    for name in TABLE_NAMES)
