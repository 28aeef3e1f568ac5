"""Approximate crash statistics: distinct crashes, busiest driver ZIPs, age quartiles.

Distinct crashes and quartiles trade a bounded error for not shuffling every
key: each task builds a fixed-size sketch and only the sketches move. ZIPs are
few enough to count exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import clean_int
from crashlens.operators.ranking import top_k
from crashlens.operators.sketches import approx_distinct, approx_quantiles
from crashlens.sources.catalog import CrashTables


def approx_distinct_crashes(tables: CrashTables, relative_error: float = 0.01) -> DataFrame:
    """Per table, an estimate of its distinct crash ids (standard error about 1%)."""
    parts = [df.agg(approx_distinct("crash_id", relative_error).alias("crashes_estimate"))
               .select(F.lit(name).alias("table"), "crashes_estimate")
             for name, df in tables.by_name().items()]
    return reduce(DataFrame.unionAll, parts)


def approx_top_driver_zips(persons: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` driver ZIPs with the most person rows, with their exact person counts.

    Rows are counted inside each task first, so at most one row per ZIP and
    task is shuffled. A sketch could miss every true top ZIP where very many
    ZIPs are almost equally common.
    """
    counted = (persons.where(F.col("drvr_zip").isNotNull()).groupBy("drvr_zip")
                      .agg(F.count(F.lit(1)).cast("double").alias("est_persons")))
    return top_k(counted, "est_persons", "drvr_zip", k)


def approx_age_quartiles(persons: DataFrame) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile of cleaned age per injury severity."""
    return approx_quantiles(persons, "prsn_injry_sev_id", clean_int("prsn_age"),
                            [0.25, 0.5, 0.75], ["p25", "p50", "p75"])


# The exact top twenty, ties by ZIP ascending.
APPROX_TOP_DRIVER_ZIPS_SQL = """
SELECT drvr_zip, CAST(count(*) AS DOUBLE) AS est_persons
FROM crash_persons WHERE drvr_zip IS NOT NULL
GROUP BY drvr_zip
ORDER BY est_persons DESC, drvr_zip ASC
LIMIT 20
"""
