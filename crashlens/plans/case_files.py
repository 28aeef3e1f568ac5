"""Each crash as one nested record, for a case viewer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERSON = ("prsn_nbr", "prsn_type_id", "prsn_injry_sev_id", "charges")
#: The lists of a record, and the fields of their entries.
LISTS = {"units": ("unit_nbr", "veh_make_id", "veh_body_styl_id", "death_cnt", "persons"),
         "other_persons": ("unit_nbr", *PERSON),
         "other_charges": ("unit_nbr", "prsn_nbr", "charge"),
         "damages": ("damaged_property",)}
_NUMBERS = ("crash_id", "unit_nbr", "prsn_nbr")

#: Rows that a task puts together. Nesting them takes about 1 KB for each, though stored they are
#: tiny.
TASK_ROWS = 250_000


def _entry(table: DataFrame, *fields: str) -> Column:
    """The fields of a row that records show, and what else tells it from other rows.

    Several other columns are taken as one digest of 16 bytes, so that wide rows needn't be moved.
    """
    others = [c for c in table.columns if c not in (*_NUMBERS, *fields)]
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*others)), 256)), 1, 16).alias("others")
    return F.struct(*fields, *([digest] if len(others) > 1 else others))


def _all(lists: str) -> Column:
    """The entries of all lists of a group."""
    return F.flatten(F.collect_list(lists)).alias(lists)


def crash_case_files(units: DataFrame, persons: DataFrame, charges: DataFrame,
                     damages: DataFrame) -> DataFrame:
    """One record per crash: units with their persons, persons with their charges, damages.

    Rows equal in every column count once. Persons belong to the units of their
    number, charges to the persons of their numbers; a NULL number matches nothing.
    What belongs to none is listed beside the units. Lists may be empty but are never NULL.

    The rows of all tables are brought together by crash once, over as many tasks as their number
    asks for. Persons, units and records are then put together where the rows are.
    """
    tables = {"unit": (units, _entry(units, *LISTS["units"][1:-1])),
              "person": (persons, _entry(persons, *PERSON[1:-1])),
              "charge": (charges, _entry(charges, "charge")),
              "damage": (damages, _entry(damages, "damaged_property"))}
    tasks = 1 + sum(table.count() for table, _ in tables.values()) // TASK_ROWS
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        table.select(*[c for c in _NUMBERS if c in table.columns], entry.alias(name))
        for name, (table, entry) in tables.items()]).repartition(tasks, "crash_id").distinct()
    unit, person = F.col("unit_nbr"), F.col("prsn_nbr")
    numbered = unit.isNotNull() & person.isNotNull()
    none = F.array()

    texts = F.transform(F.sort_array("charges"), lambda x: x["charge"])
    people = (rows.groupBy(*_NUMBERS)
                  .agg(*[F.collect_list(name).alias(f"{name}s") for name in tables])
                  .withColumn("charges", texts)
                  .select("crash_id", "unit_nbr", "units", "damages",
                          F.transform("persons", lambda x: F.struct(
                              unit, person, *[x[c].alias(c) for c in PERSON[1:-1]],
                              F.when(numbered, F.col("charges")).otherwise(none).alias("charges")))
                           .alias("other_persons"),
                          F.when(numbered & (F.size("persons") > 0), none).otherwise(
                              F.transform("charges", lambda x: F.struct(unit, person,
                                                                        x.alias("charge"))))
                           .alias("other_charges")))
    riders = F.sort_array(F.transform("other_persons",
                                      lambda x: F.struct(*[x[c].alias(c) for c in PERSON])))
    manned = (people.groupBy("crash_id", "unit_nbr").agg(*map(_all, LISTS))
                    .withColumn("riders", F.when(unit.isNotNull(), riders).otherwise(none))
                    .select("crash_id", "other_charges", "damages",
                            F.transform("units", lambda x: F.struct(
                                unit, *[x[c].alias(c) for c in LISTS["units"][1:-1]],
                                F.col("riders").alias("persons"))).alias("units"),
                            F.when(unit.isNotNull() & (F.size("units") > 0), none)
                             .otherwise(F.col("other_persons")).alias("other_persons")))
    records = manned.groupBy("crash_id").agg(*[F.sort_array(_all(name)).alias(name)
                                               for name in LISTS])
    return records.withColumn("damages", F.transform("damages", lambda x: x["damaged_property"]))
