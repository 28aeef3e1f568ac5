"""The eight crash analyses, their intermediate steps and the full tables behind them.

Each function takes lazy DataFrames of the crash tables (raw or cleaned; the
analyses read no cleaned column) and returns a lazy DataFrame; nothing here
starts a Spark job. Matching is case-sensitive and untrimmed, text such as
``NA`` is an ordinary value, and repeated rows are never removed.

Joins pair rows on ``crash_id`` alone, ignoring unit and person numbers, so a
crash with u units and p persons contributes u x p pairs. Where a ``key`` can be
given, ``UNIT_KEY`` pairs rows of the same unit only. Those counts are
computed from per-crash counts (:mod:`crashlens.operators.crash_pairs`), so a
pile-up crash never materialises its pairs.

Each ``*_SQL`` constant states the same result for DuckDB over views named
after the tables, written with plain joins, and serves as an independent check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.cleaning import first_digit
from crashlens.functions.predicates import (
    ALCOHOL_WORDS,
    MOTORCYCLE_STYLES,
    any_above,
    contains_any,
    is_killed,
    is_licensed_driver,
)
from crashlens.operators.crash_pairs import CRASH_KEY, Side, pair_counts
from crashlens.operators.ranking import (
    best_per_group,
    keep_values_in,
    number_rows,
    ranking_order,
    rank_band,
    top_k,
)

# --- fatalities and motorcycles ---------------------------------------------


def male_fatal_crashes(persons: DataFrame) -> DataFrame:
    """Number of distinct crashes in which a male person was killed (one row)."""
    return (persons.where(is_killed() & (F.col("prsn_gndr_id") == "MALE"))
                   .agg(F.count_distinct("crash_id").alias("crashes_count")))


MALE_FATAL_CRASHES_SQL = """
SELECT count(DISTINCT crash_id) AS crashes_count
FROM crash_persons
WHERE prsn_injry_sev_id = 'KILLED' AND prsn_gndr_id = 'MALE'
"""


def motorcycle_crashes(units: DataFrame) -> DataFrame:
    """Number of distinct crashes with a motorcycle or police motorcycle unit (one row)."""
    return (units.where(F.col("veh_body_styl_id").isin(*MOTORCYCLE_STYLES))
                 .agg(F.count_distinct("crash_id").alias("motorcycle_crash_count")))


MOTORCYCLE_CRASHES_SQL = """
SELECT count(DISTINCT crash_id) AS motorcycle_crash_count
FROM crash_units
WHERE veh_body_styl_id IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

# --- licence state of crashes with a female person ----------------------------


def female_crashes_by_state(persons: DataFrame) -> DataFrame:
    """Distinct crashes involving a female person, per licence state (NULL a group)."""
    return (persons.where(F.col("prsn_gndr_id") == "FEMALE")
                   .groupBy("drvr_lic_state_id")
                   .agg(F.count_distinct("crash_id").alias("crashes")))


FEMALE_CRASHES_BY_STATE_SQL = """
SELECT drvr_lic_state_id, count(DISTINCT crash_id) AS crashes
FROM crash_persons
WHERE prsn_gndr_id = 'FEMALE'
GROUP BY drvr_lic_state_id
"""


def top_state_female(persons: DataFrame) -> DataFrame:
    """The licence state with the most crashes involving a female person (at most one row)."""
    return top_k(female_crashes_by_state(persons), "crashes", "drvr_lic_state_id", 1) \
        .select("drvr_lic_state_id")


TOP_STATE_FEMALE_SQL = f"""
SELECT drvr_lic_state_id FROM ({FEMALE_CRASHES_BY_STATE_SQL})
ORDER BY crashes DESC NULLS LAST, drvr_lic_state_id ASC NULLS LAST
LIMIT 1
"""

# --- injuries plus deaths per make -----------------------------------------------


def make_casualty_totals(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per vehicle make, as a 64-bit sum.

    A row with either count NULL adds nothing, and a make with no complete
    row gets NULL. The counts are widened before they are added, so the sum
    cannot wrap around.
    """
    casualties = F.col("tot_injry_cnt").cast("bigint") + F.col("death_cnt").cast("bigint")
    return units.groupBy("veh_make_id").agg(F.sum(casualties).alias("Sum_injury"))


MAKE_CASUALTY_TOTALS_SQL = """
SELECT veh_make_id,
       CAST(sum(CAST(tot_injry_cnt AS BIGINT) + CAST(death_cnt AS BIGINT)) AS BIGINT) AS Sum_injury
FROM crash_units
GROUP BY veh_make_id
"""


def make_casualty_band(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by injuries plus deaths, in rank order."""
    return rank_band(make_casualty_totals(units), "Sum_injury", "veh_make_id", first, last)


MAKE_CASUALTY_BAND_SQL = f"""
SELECT veh_make_id, Sum_injury FROM ({MAKE_CASUALTY_TOTALS_SQL})
ORDER BY Sum_injury DESC NULLS LAST, veh_make_id ASC NULLS LAST
LIMIT 11 OFFSET 4
"""


def make_casualty_ranking(units: DataFrame) -> DataFrame:
    """Every make with its position by injuries plus deaths (1, 2, ... without gaps)."""
    totals = make_casualty_totals(units)
    return number_rows(totals, ranking_order("Sum_injury", "veh_make_id"), "position")


MAKE_CASUALTY_RANKING_SQL = f"""
SELECT veh_make_id, Sum_injury,
       CAST(row_number() OVER (ORDER BY Sum_injury DESC NULLS LAST,
                                        veh_make_id ASC NULLS LAST) AS INTEGER) AS position
FROM ({MAKE_CASUALTY_TOTALS_SQL})
"""

# --- ethnicity per body style ---------------------------------------------------------


def style_ethnicity_pair_counts(units: DataFrame, persons: DataFrame,
                                key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Unit-person pairs of the same crash per body style and ethnicity.

    Every unit pairs with every person of its crash. A unit whose crash has
    no person row stays as one unpaired row with a NULL ethnicity and adds 0,
    so a group made only of such units has a count of 0.
    """
    return pair_counts(
        [Side(units, ["veh_body_styl_id"]), Side(persons, ["prsn_ethnicity_id"])],
        "crashes",
        key,
        keep_unmatched_first=True,
    )


STYLE_ETHNICITY_PAIR_COUNTS_SQL = """
SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, count(p.crash_id) AS crashes
FROM crash_persons p RIGHT JOIN crash_units u ON p.crash_id = u.crash_id
GROUP BY u.veh_body_styl_id, p.prsn_ethnicity_id
"""


def top_ethnicity_by_style(units: DataFrame, persons: DataFrame,
                           key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """For each body style, every ethnicity with the style's highest pair count.

    Ties all stay. Rows come ordered by count, highest first; equal counts
    are ordered by style and then ethnicity, NULL last.
    """
    best = best_per_group(style_ethnicity_pair_counts(units, persons, key), "veh_body_styl_id",
                          "crashes")
    return (best.orderBy(*ranking_order("crashes", ["veh_body_styl_id", "prsn_ethnicity_id"]))
                .select("veh_body_styl_id", "prsn_ethnicity_id", "crashes"))


TOP_ETHNICITY_BY_STYLE_SQL = f"""
SELECT veh_body_styl_id, prsn_ethnicity_id, crashes FROM (
  SELECT *, max(crashes) OVER (PARTITION BY veh_body_styl_id) AS best
  FROM ({STYLE_ETHNICITY_PAIR_COUNTS_SQL}))
WHERE crashes = best
ORDER BY crashes DESC
"""

# --- alcohol ----------------------------------------------------------------------------

ALCOHOL_FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id")


def alcohol_units(units: DataFrame) -> DataFrame:
    """Units whose first or second contributing factor contains ALCOHOL or DRINKING."""
    return (units.where(contains_any(ALCOHOL_FACTOR_COLUMNS, ALCOHOL_WORDS))
                 .select("crash_id", "unit_nbr", *ALCOHOL_FACTOR_COLUMNS))


_ALCOHOL_UNIT_FILTER = """
  (contains(contrib_factr_1_id, 'ALCOHOL') OR contains(contrib_factr_1_id, 'DRINKING')
   OR contains(contrib_factr_2_id, 'ALCOHOL') OR contains(contrib_factr_2_id, 'DRINKING'))
"""

ALCOHOL_UNITS_SQL = f"""
SELECT crash_id, unit_nbr, contrib_factr_1_id, contrib_factr_2_id
FROM crash_units WHERE {_ALCOHOL_UNIT_FILTER}
"""


def alcohol_zip_counts(units: DataFrame, persons: DataFrame, k: int = 5,
                       key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """The ``k`` driver ZIPs with the most (alcohol unit, person) pairs, with their pairs.

    Persons without a ZIP are left out; the third contributing factor is not read.
    """
    pairs = pair_counts(
        [Side(alcohol_units(units)),
         Side(persons.where(F.col("drvr_zip").isNotNull()), ["drvr_zip"])],
        "pairs",
        key,
    )
    return top_k(pairs, "pairs", "drvr_zip", k)


def alcohol_zips(units: DataFrame, persons: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` driver ZIPs with the most (alcohol unit, person) pairs of the same crash."""
    return alcohol_zip_counts(units, persons, k).select("drvr_zip")


ALCOHOL_ZIPS_SQL = f"""
SELECT drvr_zip FROM (
  SELECT p.drvr_zip, count(*) AS pairs
  FROM ({ALCOHOL_UNITS_SQL}) u JOIN crash_persons p ON u.crash_id = p.crash_id
  WHERE p.drvr_zip IS NOT NULL
  GROUP BY p.drvr_zip)
ORDER BY pairs DESC, drvr_zip ASC NULLS LAST
LIMIT 5
"""

# --- severe damage without property damage ------------------------------------------------

def unit_damage_digits(units: DataFrame) -> DataFrame:
    """The damage level of each unit read from its two damage-scale labels."""
    return units.select("crash_id", "unit_nbr",
                        first_digit("veh_dmag_scl_1_id").alias("dmag_1"),
                        first_digit("veh_dmag_scl_2_id").alias("dmag_2"))


_FIRST_DIGIT_SQL = "TRY_CAST(NULLIF(regexp_extract({c}, '[0-9]'), '') AS INTEGER)"

UNIT_DAMAGE_DIGITS_SQL = f"""
SELECT crash_id, unit_nbr,
       {_FIRST_DIGIT_SQL.format(c='veh_dmag_scl_1_id')} AS dmag_1,
       {_FIRST_DIGIT_SQL.format(c='veh_dmag_scl_2_id')} AS dmag_2
FROM crash_units
"""


def severe_insured_units(units: DataFrame, min_level: int = 4) -> DataFrame:
    """Units with an insurance-type financial responsibility and a damage level above ``min_level``."""
    return (units.where(F.col("fin_resp_type_id").contains("INSURANCE"))
                 .select("crash_id", "unit_nbr", "fin_resp_type_id",
                         first_digit("veh_dmag_scl_1_id").alias("dmag_1"),
                         first_digit("veh_dmag_scl_2_id").alias("dmag_2"))
                 .where(any_above(["dmag_1", "dmag_2"], min_level)))


SEVERE_INSURED_UNITS_SQL = f"""
SELECT crash_id, unit_nbr, fin_resp_type_id, dmag_1, dmag_2 FROM (
  SELECT crash_id, unit_nbr, fin_resp_type_id,
         {_FIRST_DIGIT_SQL.format(c='veh_dmag_scl_1_id')} AS dmag_1,
         {_FIRST_DIGIT_SQL.format(c='veh_dmag_scl_2_id')} AS dmag_2
  FROM crash_units WHERE contains(fin_resp_type_id, 'INSURANCE'))
WHERE dmag_1 > 4 OR dmag_2 > 4
"""


def damaged_crash_ids(damages: DataFrame) -> DataFrame:
    """Distinct crashes with any damaged-property row, whatever its text."""
    return damages.select("crash_id").distinct()


DAMAGED_CRASH_IDS_SQL = "SELECT DISTINCT crash_id FROM crash_damages"


def insured_severe_crashes_without_property(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Distinct crashes with a severe insured unit and no damaged-property row.

    Both sides are reduced to distinct crash ids first, so the anti join
    compares one row per crash and reuses the partitioning of those
    distincts; a crash with many damage rows costs no more than one.
    """
    crashes = severe_insured_units(units).select("crash_id").distinct()
    return crashes.join(damaged_crash_ids(damages), "crash_id", "left_anti")


INSURED_SEVERE_CRASHES_WITHOUT_PROPERTY_SQL = f"""
SELECT DISTINCT crash_id FROM ({SEVERE_INSURED_UNITS_SQL})
WHERE crash_id NOT IN (SELECT crash_id FROM crash_damages)
"""


def severe_no_property(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Number of crashes with a severe insured unit and no damaged property (one row)."""
    return insured_severe_crashes_without_property(units, damages) \
        .agg(F.count(F.lit(1)).alias("Count_distinct_crashes"))


SEVERE_NO_PROPERTY_SQL = f"""
SELECT count(*) AS Count_distinct_crashes FROM ({INSURED_SEVERE_CRASHES_WITHOUT_PROPERTY_SQL})
"""

# --- speeding makes and its steps ----------------------------------------------------------


def colour_unit_counts(units: DataFrame) -> DataFrame:
    """Units per colour over all units (NULL a group)."""
    return units.groupBy("veh_color_id").agg(F.count(F.lit(1)).alias("units"))


COLOUR_UNIT_COUNTS_SQL = """
SELECT veh_color_id, count(*) AS units FROM crash_units GROUP BY veh_color_id
"""


def top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common unit colours; a NULL colour may take a slot."""
    return top_k(colour_unit_counts(units), "units", "veh_color_id", k)


TOP_COLOURS_SQL = f"""
SELECT * FROM ({COLOUR_UNIT_COUNTS_SQL})
ORDER BY units DESC, veh_color_id ASC NULLS LAST LIMIT 10
"""


def plate_state_offence_counts(units: DataFrame, charges: DataFrame,
                               key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Non-NULL charges paired with units of the same crash, per plate state."""
    return pair_counts(
        [Side(units, ["veh_lic_state_id"]), Side(charges, counted=F.col("charge"))],
        "offences",
        key,
    )


PLATE_STATE_OFFENCE_COUNTS_SQL = """
SELECT u.veh_lic_state_id, count(c.charge) AS offences
FROM crash_units u JOIN crash_charges c ON u.crash_id = c.crash_id
GROUP BY u.veh_lic_state_id
"""


def top_offence_states(units: DataFrame, charges: DataFrame, k: int = 25,
                       key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """The ``k`` plate states with the most charges over crash-level unit and charge pairs."""
    return top_k(plate_state_offence_counts(units, charges, key), "offences", "veh_lic_state_id", k)


TOP_OFFENCE_STATES_SQL = f"""
SELECT * FROM ({PLATE_STATE_OFFENCE_COUNTS_SQL})
ORDER BY offences DESC, veh_lic_state_id ASC NULLS LAST LIMIT 25
"""


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charges whose text contains SPEED (case-sensitive)."""
    return charges.where(F.col("charge").contains("SPEED"))


SPEEDING_CHARGES_SQL = """
SELECT crash_id, unit_nbr, prsn_nbr, charge, citation_nbr
FROM crash_charges WHERE contains(charge, 'SPEED')
"""


def licensed_drivers(persons: DataFrame) -> DataFrame:
    """Persons who are drivers with a licence (see :func:`is_licensed_driver`)."""
    return (persons.where(is_licensed_driver())
                   .select("crash_id", "unit_nbr", "prsn_type_id", "drvr_lic_type_id",
                           "drvr_lic_cls_id"))


_LICENSED_DRIVER_FILTER = """
  contains(prsn_type_id, 'DRIVER')
  AND drvr_lic_type_id NOT IN ('UNLICENSED', 'NA', 'UNKNOWN')
  AND drvr_lic_cls_id NOT IN ('UNLICENSED')
"""

LICENSED_DRIVERS_SQL = f"""
SELECT crash_id, unit_nbr, prsn_type_id, drvr_lic_type_id, drvr_lic_cls_id
FROM crash_persons WHERE {_LICENSED_DRIVER_FILTER}
"""


def units_in_top_colours_and_states(units: DataFrame, charges: DataFrame,
                                    n_colours: int = 10, n_states: int = 25,
                                    key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """Units with a top colour and a top offence plate state, by plain equality."""
    kept = keep_values_in(units, "veh_color_id", top_colours(units, n_colours))
    states = top_offence_states(units, charges, n_states, key)
    kept = keep_values_in(kept, "veh_lic_state_id", states)
    return kept.select("crash_id", "unit_nbr", "veh_color_id", "veh_lic_state_id", "veh_make_id")


UNITS_IN_TOP_COLOURS_AND_STATES_SQL = f"""
SELECT crash_id, unit_nbr, veh_color_id, veh_lic_state_id, veh_make_id
FROM crash_units
WHERE veh_color_id IN (SELECT veh_color_id FROM ({TOP_COLOURS_SQL}))
  AND veh_lic_state_id IN (SELECT veh_lic_state_id FROM ({TOP_OFFENCE_STATES_SQL}))
"""


def speeding_makes(units: DataFrame, persons: DataFrame, charges: DataFrame,
                   k: int = 5, key: Sequence[str] = CRASH_KEY) -> DataFrame:
    """The ``k`` makes with the most (unit, licensed driver, speeding charge) triples.

    Units are limited to the top colours and top offence plate states; the
    three sets are paired on the crash alone unless ``key`` says more. The few
    speeding charges are joined first.
    """
    triples = pair_counts(
        [Side(speeding_charges(charges)),
         Side(licensed_drivers(persons)),
         Side(units_in_top_colours_and_states(units, charges, key=key), ["veh_make_id"])],
        "speeding_offences",
        key,
    )
    return top_k(triples, "speeding_offences", "veh_make_id", k)


SPEEDING_MAKES_SQL = f"""
SELECT u.veh_make_id, count(*) AS speeding_offences
FROM ({UNITS_IN_TOP_COLOURS_AND_STATES_SQL}) u
JOIN ({LICENSED_DRIVERS_SQL}) d ON u.crash_id = d.crash_id
JOIN ({SPEEDING_CHARGES_SQL}) s ON u.crash_id = s.crash_id
GROUP BY u.veh_make_id
ORDER BY speeding_offences DESC, u.veh_make_id ASC NULLS LAST
LIMIT 5
"""
