"""Distinct crashes for every mix of make, plate state and body style."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = {"veh_make_id": "all_makes", "veh_lic_state_id": "all_states",
              "veh_body_styl_id": "all_styles"}

_MAKE, _STATE, _STYLE = DIMENSIONS
#: What a slice fixes, and what it leaves free; in this order, three sorts serve all seven.
_SLICES = {(): (_MAKE, _STATE, _STYLE), (_MAKE,): (_STATE, _STYLE), (_MAKE, _STATE): (_STYLE,),
           (_STATE,): (_STYLE, _MAKE), (_STATE, _STYLE): (_MAKE,),
           (_STYLE,): (_MAKE, _STATE), (_STYLE, _MAKE): (_STATE,)}


#: Units that a task sorts at once. Sorting takes about 1 KB for each, though stored they are tiny.
TASK_UNITS = 250_000


def _marks(fixed: Sequence[str]) -> str:
    """The column that marks a crash's first unit in each slice that fixes these."""
    return "_first_" + "_".join(fixed)


def marked_units(units: DataFrame) -> DataFrame:
    """Alike units of a crash as one row with their number and, for each slice, their mark.

    Crashes are dealt over as many tasks as the number of units asks for, so a task
    sorts no more of a large table than of a small one.
    """
    names = list(DIMENSIONS)
    marked = (units.groupBy("crash_id", *names).agg(F.count(F.lit(1)).alias("_units"))
                   .repartition(1 + units.count() // TASK_UNITS, "crash_id"))
    for fixed, free in _SLICES.items():
        alike = Window.partitionBy("crash_id", *fixed).orderBy(*free)
        marked = marked.withColumn(_marks(fixed), (F.row_number().over(alike) == 1).cast("long"))
    return marked.withColumn(_marks(names), F.lit(1).cast("long"))


def crash_cube(units: DataFrame) -> DataFrame:
    """Units and distinct crashes of every slice that holds a unit.

    A slice fixes any of the three dimensions and takes all values of the
    others, for which its ``all_`` flag is true and the column NULL. Where the
    flag is false, NULL is a value like any other. Distinct crashes can't be
    added up, so each slice has its own count, and a dashboard looks it up.

    Units of a crash that are alike in all three are counted before the slices
    are formed. A pile-up therefore costs no more than its different units.

    A crash counts once in a slice. So of its units that are in the same slice, one
    is marked as the first, and the slice's crashes are its marks. Marks, unlike distinct
    crashes, can be added up: they are summed for each mix of the three values, and
    all slices are formed from these sums. No task has to remember the crashes of a slice.
    """
    names = list(DIMENSIONS)
    sums = ["_units", *map(_marks, [*_SLICES, names])]
    slices = (marked_units(units).groupBy(*names).agg(*[F.sum(c).alias(c) for c in sums])
                                 .cube(*names).agg(*[(F.grouping(c) == 1).alias(flag)
                                                     for c, flag in DIMENSIONS.items()],
                                                   *[F.sum(c).alias(c) for c in sums]))
    crashes = F.col(_marks(names))
    for fixed in _SLICES:
        same = [F.col(flag) == F.lit(c not in fixed) for c, flag in DIMENSIONS.items()]
        crashes = F.when(same[0] & same[1] & same[2], F.col(_marks(fixed))).otherwise(crashes)
    return slices.select(*names, *DIMENSIONS.values(), F.col("_units").alias("units"),
                         crashes.alias("crashes"))


CRASH_CUBE_SQL = """
SELECT veh_make_id, veh_lic_state_id, veh_body_styl_id, grouping(veh_make_id) = 1 AS all_makes,
       grouping(veh_lic_state_id) = 1 AS all_states, grouping(veh_body_styl_id) = 1 AS all_styles,
       count(*) AS units, count(DISTINCT crash_id) AS crashes
FROM crash_units GROUP BY CUBE (veh_make_id, veh_lic_state_id, veh_body_styl_id)
"""


def write_cube(units: DataFrame, path: str) -> None:
    """Write the slices as a new table, those of the same make close together."""
    crash_cube(units).sort("veh_make_id", "veh_lic_state_id").write.parquet(path)
