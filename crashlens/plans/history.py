"""Keep the crash tables as they were after each delivery.

A history is a folder to which every delivery is added and in which nothing is
rewritten. It holds the delivered rows of the six tables, and which crashes each
delivery covers. A crash's rows at any time are those of the last delivery until
then that covers it; if that one holds no rows for it, the crash is withdrawn.
So replaced and withdrawn rows stay, and taking in a delivery costs as much as
the delivery is large.

A delivery counts once its line in ``deliveries`` is written, which comes last. What a
stopped attempt has left is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import pairing_updates, report, supplements
from crashlens.session import stored
from crashlens.sources.catalog import SCHEMAS, TABLE_NAMES, CrashTables, table_path

_DELIVERIES = "delivery int, batch string"


def deliveries(spark: SparkSession, history: str) -> dict[int, str]:
    """The deliveries taken in so far, by number, with the name of their batch of rows."""
    path = table_path(history, "deliveries")
    try:
        rows = spark.read.schema(_DELIVERIES).parquet(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {row.delivery: row.batch for row in sorted(rows, reverse=True)}


def take_in(spark: SparkSession, history: str, delivery: int, tables: CrashTables,
            notices: DataFrame | None = None, parallel: int = 3) -> bool:
    """Add a delivery to the history; False if one of this number is there already.

    Deliveries count in the order of their numbers, also when one comes late.
    A delivery covers every crash in its tables and those that ``notices``
    lists. One job at a time may write to a history.
    """
    if delivery in deliveries(spark, history):
        return False
    batch = uuid.uuid4().hex
    parts = [*tables.by_name().values(), *([notices] if notices is not None else [])]
    covered = reduce(DataFrame.unionAll, [p.select("crash_id") for p in parts]).distinct()
    writes = {**tables.by_name(), "covered_crashes": covered}

    def write(name: str) -> None:
        writes[name].write.parquet(f"{table_path(history, name)}/batch={batch}")

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, writes))
    (spark.createDataFrame([(delivery, batch)], _DELIVERIES).coalesce(1)
          .write.mode("append").parquet(table_path(history, "deliveries")))
    return True


def _delivered(spark: SparkSession, history: str, name: str, schema: str,
               batches: dict[str, int]) -> DataFrame:
    """Rows of one stored table from the given batches, with the number of their delivery."""
    numbers = F.create_map(*[F.lit(x) for item in batches.items() for x in item])
    found = spark.read.schema(f"{schema}, batch string").parquet(table_path(history, name))
    return (found.where(F.col("batch").isin(*batches))  # reads only the folders of these batches
                 .withColumn("delivery", numbers[F.col("batch")]).drop("batch"))


def tables_after(spark: SparkSession, history: str, delivery: int,
                 since: int | None = None) -> CrashTables:
    """The six tables as they were after a delivery.

    With ``since``, only the rows that deliveries after that one have brought.
    """
    batches = {batch: n for n, batch in deliveries(spark, history).items()
               if n <= delivery and (since is None or n > since)}
    if not batches:
        raise ValueError(f"the history holds nothing up to delivery {delivery}"
                         + ("" if since is None else f" after delivery {since}"))
    declared = {name: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name])
                for name in TABLE_NAMES}
    tables = {name: _delivered(spark, history, name, schema, batches)
              for name, schema in declared.items()}
    first = min(batches.values())
    if len(batches) > 1:  # nothing is replaced by the first delivery
        later = (_delivered(spark, history, "covered_crashes", "crash_id bigint", batches)
                 .where(F.col("delivery") > first)
                 .groupBy(F.col("crash_id").alias("_crash")).agg(F.max("delivery").alias("_last")))
        replaced = (F.col("crash_id") == F.col("_crash")) & (F.col("delivery") < F.col("_last"))
        tables = {name: df.join(later, replaced, "left_anti") for name, df in tables.items()}
    return CrashTables(*[df.select(SCHEMAS[name].names) for name, df in tables.items()])


def changes_between(spark: SparkSession, history: str, earlier: int,
                    later: int) -> supplements.Supplement:
    """What leads from the state after one delivery to that after a later one, as one supplement."""
    batches = {batch: n for n, batch in deliveries(spark, history).items() if earlier < n <= later}
    return supplements.Supplement(
        tables_after(spark, history, later, since=earlier),
        _delivered(spark, history, "covered_crashes", "crash_id bigint", batches))


def compare_reports(before: CrashTables, after: CrashTables,
                    changes: supplements.Supplement | None = None) -> DataFrame:
    """The answers of the eight analyses on two states of the tables, side by side.

    One row for each answer found in either: its report and values, its measure
    in each state, and whether it was ``added``, ``removed``, ``changed`` or is the ``same``.
    Where ``changes`` gives the supplement between the two states, rows that share a crash
    are paired once for the first state and anew only in the crashes that it covers.
    """
    def answers(tables: CrashTables, state: str) -> DataFrame:
        names = [name for name in report.REPORTS
                 if changes is None or name not in pairing_updates.PAIRING_REPORTS]
        of: Callable[[str], DataFrame] = lambda name: supplements.report_values(
            name, report.REPORTS[name](tables))
        return reduce(DataFrame.unionAll, map(of, names)).withColumn("state", F.lit(state))

    found_rows = answers(before, "before").unionAll(answers(after, "after"))
    if changes is not None:
        counts = stored(pairing_updates.summed(pairing_updates.pairing_counts(before)),
                        "pairing-counts")
        updated = stored(pairing_updates.updated_counts(counts, before, changes), "pairing-counts")
        for state, pairs in (("before", counts), ("after", updated)):
            found_rows = found_rows.unionAll(
                pairing_updates.pairing_reports(pairs).withColumn("state", F.lit(state)))
    measure = lambda state: F.max(F.when(F.col("state") == state, F.col("measure")))
    found = lambda state: F.bool_or(F.col("state") == state)
    both = (found_rows.groupBy("report", "value_1", "value_2")
            .agg(measure("before").alias("measure_before"), measure("after").alias("measure_after"),
                 found("before").alias("was"), found("after").alias("is")))
    change = (F.when(~F.col("was"), "added").when(~F.col("is"), "removed")
               .when(F.col("measure_before").eqNullSafe(F.col("measure_after")), "same")
               .otherwise("changed"))
    return both.select("report", "value_1", "value_2", "measure_before", "measure_after",
                       change.alias("change"))


DELIVERY_CHANGE_SQL = f"""
WITH b AS (SELECT *, true AS was FROM ({supplements.report_values_sql()})),
a AS (SELECT *, true AS now FROM ({supplements.SUPPLEMENT_REPORT_SQL}))
SELECT coalesce(b.report, a.report) AS report, coalesce(b.value_1, a.value_1) AS value_1,
       coalesce(b.value_2, a.value_2) AS value_2, b.measure AS measure_before,
       a.measure AS measure_after,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed'
            WHEN b.measure IS NOT DISTINCT FROM a.measure THEN 'same' ELSE 'changed' END AS change
FROM b FULL JOIN a ON b.report = a.report AND b.value_1 IS NOT DISTINCT FROM a.value_1
                  AND b.value_2 IS NOT DISTINCT FROM a.value_2
"""
