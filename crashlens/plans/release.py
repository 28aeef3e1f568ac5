"""Publish person records so that nobody stands out.

A released row carries no crash, unit or person number. Persons who share their
age band, gender, ethnicity and licence state with too few others are withheld.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import age_band, clean_int
from crashlens.plans.profiles import age_band_sql, clean_int_sql

TRAITS = ("age_band", "prsn_gndr_id", "prsn_ethnicity_id", "drvr_lic_state_id")
RELEASED = (*TRAITS, "prsn_type_id", "prsn_injry_sev_id")
SMALLEST_GROUP = 5


def public_persons(persons: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """The releasable persons, one row each.

    Rows equal in every column are one person (compared by the digest of the
    row). NULL traits are equal to each other. The traits are short lists of
    labels, so there are few groups, however many persons.
    """
    digest = F.sha2(F.to_json(F.struct(*persons.columns)), 256)
    people = (persons.withColumns({"_digest": digest, "_age": clean_int("prsn_age")})
                     .withColumn("age_band", age_band("_age"))
                     .select("_digest", *RELEASED).distinct())
    groups = (people.groupBy(*[F.col(c).alias(f"_{c}") for c in TRAITS])
                    .agg(F.count(F.lit(1)).alias("_persons"))
                    .where(F.col("_persons") >= smallest_group))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRAITS]
    return people.join(groups, same, "left_semi").select(*RELEASED)


def release_persons(persons: DataFrame, path: str) -> DataFrame:
    """Write the release as a new table at ``path``, which must not exist yet; return it."""
    public_persons(persons).write.mode("errorifexists").parquet(path)
    return persons.sparkSession.read.parquet(path)


PUBLIC_PERSONS_SQL = f"""
SELECT {", ".join(RELEASED)} FROM (
  SELECT *, count(*) OVER (PARTITION BY {", ".join(TRAITS)}) AS n
  FROM (SELECT *, {age_band_sql(clean_int_sql("prsn_age"))} AS age_band
        FROM (SELECT DISTINCT * FROM crash_persons)))
WHERE n >= {SMALLEST_GROUP}
"""
