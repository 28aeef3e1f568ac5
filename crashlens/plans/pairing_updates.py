"""Keep the reports that pair tables up to date without pairing all crashes again.

Three reports count pairs of rows that share a crash: ethnicities by body style,
ZIPs of alcohol crashes, and makes with speeding charges. All pairs lie within a
crash, and a later delivery replaces crashes wholly. So the pairs of the replaced
crashes are taken off the stored counts and those of their new rows are added.
Only replaced crashes are looked up in the old tables; the others are neither
shuffled nor paired.

The stored counts are finer than the reports. Which colours and plate states are
among the most common may change with a delivery, so speeding charges are counted
for every colour, state and make.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.crash_pairs import Side, pair_counts
from crashlens.operators.ranking import best_per_group, keep_values_in, top_k
from crashlens.plans.analyses import alcohol_units, licensed_drivers, speeding_charges
from crashlens.plans.supplements import SUPPLEMENT_REPORT_SQL, Supplement, report_values
from crashlens.session import stored
from crashlens.sources.catalog import CrashTables

_VALUES = ("value_1", "value_2", "value_3")

PAIRING_REPORTS = ("bodyStyleTopEthnicGroup-q5", "accidentDueToAlcoholTop5Zip-q6",
                   "top5VehicleMakeIds-q8")


def _counted(kind: str, df: DataFrame, groups: list[str], counted: Column | None = None) -> DataFrame:
    """Counts in ``rows`` per group, in the columns that all kinds share."""
    values = [F.col(g) for g in groups] + [F.lit(None).cast("string")] * (3 - len(groups))
    return df.select(F.lit(kind).alias("kind"), *[v.alias(n) for v, n in zip(values, _VALUES)],
                     "rows", (F.col("rows") if counted is None else counted).alias("counted"))


def pairing_counts(tables: CrashTables) -> DataFrame:
    """Everything that the three reports count, as ``kind``, three values, ``rows`` and ``counted``.

    ``rows`` tells whether a group exists, ``counted`` is what it is ranked by: a
    unit without persons, or a charge without text, makes a group but adds 0. A
    group may come in several rows, which are to be summed.
    """
    units, persons, charges = tables.units, tables.persons, tables.charges
    style, colour, state = "veh_body_styl_id", "veh_color_id", "veh_lic_state_id"
    alone = units.join(persons.select("crash_id").distinct(), "crash_id", "left_anti")
    count = F.count(F.lit(1)).alias("rows")
    named = charges.select("crash_id", F.col("charge").isNotNull().alias("named"))
    speeding = speeding_charges(charges)
    # Few crashes have such a charge: the units of all others are left out before any is counted.
    sped = units.join(speeding.select("crash_id").distinct(), "crash_id", "left_semi")
    parts = [
        _counted("ethnicity", pair_counts(
            [Side(units, [style]), Side(persons, ["prsn_ethnicity_id"])], "rows"),
            [style, "prsn_ethnicity_id"]),
        _counted("ethnicity", alone.groupBy(style).agg(count), [style], F.lit(0).cast("long")),
        _counted("zip", pair_counts(
            [Side(alcohol_units(units)),
             Side(persons.where(F.col("drvr_zip").isNotNull()), ["drvr_zip"])], "rows"),
            ["drvr_zip"]),
        _counted("colour", units.groupBy(colour).agg(count), [colour]),
        _counted("state", pair_counts([Side(units, [state]), Side(named, ["named"])], "rows"),
                 [state], F.when(F.col("named"), F.col("rows")).otherwise(0)),
        _counted("speeding", pair_counts(
            [Side(speeding), Side(licensed_drivers(persons)),
             Side(sped, [colour, state, "veh_make_id"])], "rows"),
            [colour, state, "veh_make_id"]),
    ]
    return reduce(DataFrame.unionAll, parts)


def summed(counts: DataFrame) -> DataFrame:
    """One row for each group that exists."""
    return (counts.groupBy("kind", *_VALUES)
                  .agg(F.sum("rows").alias("rows"), F.sum("counted").alias("counted"))
                  .where(F.col("rows") > 0))


def updated_counts(counts: DataFrame, tables: CrashTables, supplement: Supplement) -> DataFrame:
    """``counts`` of ``tables`` after the supplement; ``tables`` are those before it."""
    covered = stored(supplement.covered(), "covered-crashes")
    replaced = CrashTables(*[df.join(covered, "crash_id", "left_semi").select(*df.columns)
                             for df in tables.by_name().values()])
    gone = pairing_counts(replaced).withColumns({c: -F.col(c) for c in ("rows", "counted")})
    return summed(counts.unionByName(gone).unionByName(pairing_counts(supplement.tables)))


def pairing_reports(counts: DataFrame) -> DataFrame:
    """The three reports from summed counts, in the columns that all reports share."""
    def part(kind: str, measure: str, *names: str) -> DataFrame:
        return counts.where(F.col("kind") == kind).select(
            *[F.col(v).alias(n) for v, n in zip(_VALUES, names)], F.col("counted").alias(measure))

    styles = best_per_group(part("ethnicity", "crashes", "veh_body_styl_id", "prsn_ethnicity_id"),
                            "veh_body_styl_id", "crashes")
    zips = top_k(part("zip", "pairs", "drvr_zip"), "pairs", "drvr_zip", 5).select("drvr_zip")
    speeding = part("speeding", "n", "veh_color_id", "veh_lic_state_id", "veh_make_id")
    for kind, column, k in (("colour", "veh_color_id", 10), ("state", "veh_lic_state_id", 25)):
        speeding = keep_values_in(speeding, column, top_k(part(kind, "n", column), "n", column, k))
    makes = top_k(speeding.groupBy("veh_make_id").agg(F.sum("n").alias("speeding_offences")),
                  "speeding_offences", "veh_make_id", 5)
    return reduce(DataFrame.unionAll, [
        report_values(name, rows) for name, rows in zip(PAIRING_REPORTS, (styles, zips, makes))])


PAIRING_REPORTS_SQL = f"""
SELECT * FROM ({SUPPLEMENT_REPORT_SQL})
WHERE report IN {PAIRING_REPORTS}
"""
