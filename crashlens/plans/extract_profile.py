"""Profile every column of the crash tables, to judge a new extract before using it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.catalog import SCHEMAS, CrashTables


def column_profile(name: str, rows: DataFrame) -> DataFrame:
    """Rows, missing, different and most frequent values of each column of a table.

    Values are counted within each task first, so only different values are
    shuffled, once for each task that holds them. Of equally frequent values the smallest counts.
    """
    columns = F.array(*[F.lit(c) for c in rows.columns])
    values = rows.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in rows.columns]))
                          .alias("place", "value"))
    counted = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    there = F.col("value").isNotNull()
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    top = F.min(F.when(there, F.struct((-F.col("n")).alias("fewer"), "value")))
    found = counted.groupBy("place").agg(
        F.sum("n").alias("rows"), total(~there).alias("null_values"),
        total(F.col("value") == "NA").alias("na_values"), F.count("value").alias("distinct_values"),
        top.alias("top"))
    every = rows.sparkSession.range(len(rows.columns)).select(F.col("id").cast("int").alias("place"))
    number = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return every.join(found, "place", "left").select(
        F.lit(name).alias("table"), columns[F.col("place")].alias("column"),
        *map(number, ["rows", "null_values", "na_values", "distinct_values"]),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.fewer"), F.lit(0)).alias("top_rows"))


def extract_profile(tables: CrashTables) -> DataFrame:
    """The profile of all columns of the six tables; an empty table's columns have 0 rows."""
    return reduce(DataFrame.unionAll, [column_profile(n, t) for n, t in tables.by_name().items()])


def _column_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS "table", '{column}' AS "column", (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(*) FROM {table} WHERE {column} IS NULL) AS null_values,
       (SELECT count(*) FROM {table} WHERE CAST({column} AS VARCHAR) = 'NA') AS na_values,
       (SELECT count(DISTINCT {column}) FROM {table}) AS distinct_values, top.value AS top_value,
       coalesce(top.n, 0) AS top_rows
FROM (SELECT 1) LEFT JOIN (
  SELECT CAST({column} AS VARCHAR) AS value, count(*) AS n FROM {table}
  WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY n DESC, value LIMIT 1) AS top ON true"""


EXTRACT_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_sql(table, column) for table, schema in SCHEMAS.items() for column in schema.names)
