"""Contributing factors that crashes often have together, in sets of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_killed
from crashlens.plans.profiles import FACTOR_COLUMNS
from crashlens.session import stored


def deadly_factor_sets(units: DataFrame, persons: DataFrame, one_in: int = 1000) -> DataFrame:
    """Every set of factors that at least one crash in ``one_in`` has, and how deadly it is.

    Sets grow by one factor a round, always by a later one in the alphabet.
    Crashes that have a set and the same later factors go on as one row, and a
    set that is too rare isn't grown further, as no larger one can be more
    frequent. A crash with very many factors takes part only in sets that are
    listed anyway.
    """
    factor = F.explode_outer(F.array_compact(F.array(*FACTOR_COLUMNS))).alias("factor")
    fatal = (units.where(F.col("death_cnt") > 0).select("crash_id")
                  .unionAll(persons.where(is_killed()).select("crash_id")).distinct())
    crashes = units.select("crash_id", factor).groupBy("crash_id").agg(
        F.array_sort(F.collect_set("factor")).alias("later"))
    counts = [F.sum("crashes").alias("crashes"), F.sum("fatal_crashes").alias("fatal_crashes")]
    one = crashes.join(fatal.withColumn("fatal", F.lit(1)), "crash_id", "left").select(
        F.array().cast("array<string>").alias("factors"), "later", F.lit(1).alias("crashes"),
        F.coalesce("fatal", F.lit(0)).alias("fatal_crashes"))
    level = stored(one.groupBy("factors", "later").agg(*counts), "factor-sets")
    total = level.agg(F.sum("crashes")).first()[0] or 0
    found = [level.limit(0).select("factors", *[c for c in level.columns if "crashes" in c])]
    while True:
        at = level.select("*", F.posexplode("later").alias("place", "factor"))
        grown = at.select(F.array_append("factors", F.col("factor")).alias("factors"),
                          F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
                          "crashes", "fatal_crashes").groupBy("factors", "later").agg(*counts)
        grown = stored(grown, "factor-sets")
        frequent = stored(grown.groupBy("factors").agg(*counts)
                               .where(F.col("crashes") * one_in >= total), "frequent-sets")
        if frequent.isEmpty():
            break
        found.append(frequent)
        level = grown.join(frequent.select("factors"), "factors", "left_semi").where(
            F.size("later") > 0)
    return reduce(DataFrame.unionAll, found).withColumn(
        "fatal_share", F.col("fatal_crashes") / F.col("crashes"))
