"""Apply a later delivery of corrected, new and withdrawn crashes.

A supplement has the same six tables as an extract, named ``supp_units`` and so
on, and ``supp_crashes``, which lists crashes it speaks for. It covers every
crash found in any of the seven. A covered crash is replaced wholly by its rows
in the supplement; one with no rows there is withdrawn. Applying a supplement
again therefore changes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crashlens.plans import report, summary
from crashlens.session import stored
from crashlens.sources.catalog import (
    SCHEMAS,
    TABLE_NAMES,
    CrashTables,
    load_crash_tables,
    table_path,
)


@dataclass(frozen=True)
class Supplement:
    """The six tables of a later delivery, and the crashes it lists."""

    tables: CrashTables
    notices: DataFrame

    def covered(self) -> DataFrame:
        """Every crash that the supplement replaces or withdraws, once."""
        parts = [*self.tables.by_name().values(), self.notices]
        return reduce(DataFrame.unionAll, [p.select("crash_id") for p in parts]).distinct()


def load_supplement(spark: SparkSession, location: str) -> Supplement:
    """The supplement below ``location``, under the schemas of the crash tables."""
    frames = [spark.read.schema(SCHEMAS[name]).parquet(
                  table_path(location, name.replace("crash_", "supp_"))) for name in TABLE_NAMES]
    return Supplement(CrashTables(*frames),
                      spark.read.parquet(table_path(location, "supp_crashes")))


def current_tables(tables: CrashTables, supplement: Supplement) -> CrashTables:
    """The tables after the supplement; repeated rows are kept.

    The covered crashes are written once, so all six joins read a plain table
    of known size, and a crash with very many rows can be split.
    """
    covered = stored(supplement.covered(), "covered-crashes")
    later = supplement.tables.by_name()
    return CrashTables(*[df.join(covered, "crash_id", "left_anti").select(*df.columns)
                           .unionAll(later[name]) for name, df in tables.by_name().items()])


def write_tables(tables: CrashTables, folder: str, parallel: int = 3) -> None:
    """Write the six tables to ``folder``, which must not hold them yet."""
    def write(item: tuple[str, DataFrame]) -> None:
        item[1].write.mode("errorifexists").parquet(table_path(folder, item[0]))

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(write, tables.by_name().items()))


def report_values(name: str, rows: DataFrame) -> DataFrame:
    """A report's rows in the columns that all reports share.

    ``value_1`` and ``value_2`` are its text columns in order, ``measure`` is its
    number; what it lacks is NULL.
    """
    texts = [f.name for f in rows.schema if isinstance(f.dataType, StringType)]
    numbers = [c for c in rows.columns if c not in texts]
    values = [F.col(c) for c in texts] + [F.lit(None).cast("string")] * (2 - len(texts))
    measure = F.col(numbers[0]) if numbers else F.lit(None)
    return rows.select(F.lit(name).alias("report"), values[0].alias("value_1"),
                       values[1].alias("value_2"), measure.cast("bigint").alias("measure"))


def report_rows(spark: SparkSession, output_folder: str, tables: CrashTables) -> DataFrame:
    """The rows of all written reports in one table."""
    return reduce(DataFrame.unionAll, [
        report_values(name, report.read_report(spark, output_folder, name, tables))
        for name in report.REPORTS])


def supplement_report_job(spark: SparkSession, location: str, tables_folder: str,
                          reports_folder: str) -> DataFrame:
    """Write the current tables and the eight reports on them; return the reports' rows."""
    updated = current_tables(load_crash_tables(spark, location), load_supplement(spark, location))
    write_tables(updated, tables_folder)
    tables = report.cleaned_tables(spark, tables_folder)
    report.write_reports(tables, reports_folder)
    return report_rows(spark, reports_folder, tables)


def merge_supplement(spark: SparkSession, previous: str, supplement: Supplement,
                     path: str) -> None:
    """Write the crash summary at ``previous``, updated by the supplement, to ``path``."""
    summary.merge_summary(spark, previous, summary.summarise_crashes(supplement.tables), path,
                          notices=supplement.notices)


# The six tables after the supplement, under their own names; put a query behind it.
CURRENT_TABLES_SQL = (
    "WITH covered AS ("
    + " UNION ".join(f"SELECT crash_id FROM {name.replace('crash_', 'supp_')}"
                     for name in (*TABLE_NAMES, "crash_crashes"))
    + "),\n"
    + ",\n".join(
        f"{name} AS (SELECT * FROM main.{name} WHERE crash_id NOT IN (SELECT crash_id FROM covered)"
        f" UNION ALL SELECT * FROM {name.replace('crash_', 'supp_')})" for name in TABLE_NAMES)
    + "\n")

# For each report, what its result gives as value_1, value_2 and measure.
_REPORT_VALUES = {
    "malesKilled-q1": "NULL, NULL, crashes_count",
    "twoWheelersCrashed-q2": "NULL, NULL, motorcycle_crash_count",
    "accidentProneStateWomen-q3": "drvr_lic_state_id, NULL, NULL",
    "top5to15thVehMakeIds-q4": "veh_make_id, NULL, Sum_injury",
    "bodyStyleTopEthnicGroup-q5": "veh_body_styl_id, prsn_ethnicity_id, crashes",
    "accidentDueToAlcoholTop5Zip-q6": "drvr_zip, NULL, NULL",
    "crashesWithoutDamage-q7": "NULL, NULL, Count_distinct_crashes",
    "top5VehicleMakeIds-q8": "veh_make_id, NULL, speeding_offences",
}


def report_values_sql() -> str:
    """All reports as :func:`report_values` gives them."""
    rows = "\nUNION ALL\n".join(f"SELECT '{name}', {values} FROM ({report.REPORT_SQL[name]})"
                                for name, values in _REPORT_VALUES.items())
    return f"SELECT * FROM ({rows}) AS r(report, value_1, value_2, measure)"


SUPPLEMENT_REPORT_SQL = CURRENT_TABLES_SQL + report_values_sql()

CURRENT_SUMMARY_SQL = f"{CURRENT_TABLES_SQL} SELECT * FROM ({summary.CRASH_SUMMARY_SQL})"
