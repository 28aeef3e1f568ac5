"""Descriptive crash profiles: fatality rates, severity mixes, casualty totals.

Every profile is one or two grouped aggregations over a single table (or a
join on a unique-per-side key), so Spark plans each as a partial aggregation
before one shuffle on the group key; a group that holds a third of all rows
is collapsed inside each task before it moves. Values are grouped as stored:
NULL and the text ``NA`` are groups of their own. Counts include repeated
rows unless a profile counts distinct crashes.

Each ``*_SQL`` constant states the same result for DuckDB over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.cleaning import (
    age_band,
    clean_float,
    clean_int,
    exact_decimal,
    normalised_text,
    trimmed,
)
from crashlens.functions.predicates import (
    ALCOHOL_WORDS,
    SEVERITY_ORDER,
    contains_any_ignore_case,
    is_killed,
)
from crashlens.operators.ranking import top_k



def _rows():
    """Row count, repeated rows included."""
    return F.count(F.lit(1))


FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")

# The clean int and clean float rules, and the age bands, written for DuckDB.
_WS_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_NUMBER_SQL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"


def clean_int_sql(c: str) -> str:
    return f"TRY_CAST(trunc({_exact_decimal_sql(c)}) AS INTEGER)"


def _exact_decimal_sql(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({c}, {_WS_SQL}), {_NUMBER_SQL}) "
            f"THEN TRY_CAST(regexp_replace(trim({c}, {_WS_SQL}), '([.][0-9]{{10}})[0-9]+$', '\\1') "
            "AS DECIMAL(38,10)) END)")


def age_band_sql(age: str) -> str:
    return f"""(CASE WHEN {age} <= 14 THEN '<15' WHEN {age} <= 20 THEN '15-20'
       WHEN {age} <= 24 THEN '21-24' WHEN {age} <= 34 THEN '25-34' WHEN {age} <= 44 THEN '35-44'
       WHEN {age} <= 54 THEN '45-54' WHEN {age} <= 64 THEN '55-64' WHEN {age} >= 65 THEN '65+' END)"""

# --- fatality rates ----------------------------------------------------------------


def fatality_rate(persons: DataFrame, by: str) -> DataFrame:
    """Persons, killed persons and their ratio per value of ``by``."""
    return (persons.groupBy(by)
                   .agg(_rows().alias("persons"), F.count_if(is_killed()).alias("killed"))
                   .withColumn("fatality_rate", F.col("killed") / F.col("persons")))


def _fatality_rate_sql(by: str, where: str = "TRUE") -> str:
    return f"""
SELECT {by}, count(*) AS persons,
       count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed,
       CAST(count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS DOUBLE) / count(*) AS fatality_rate
FROM crash_persons WHERE {where}
GROUP BY {by}
"""


MOTORCYCLE_RIDER = "DRIVER OF MOTORCYCLE TYPE VEHICLE"


def motorcycle_helmet_fatality(persons: DataFrame) -> DataFrame:
    """Fatality rate of motorcycle drivers by helmet use."""
    riders = persons.where(F.col("prsn_type_id") == MOTORCYCLE_RIDER)
    return fatality_rate(riders, "prsn_helmet_id")


MOTORCYCLE_HELMET_FATALITY_SQL = _fatality_rate_sql(
    "prsn_helmet_id", f"prsn_type_id = '{MOTORCYCLE_RIDER}'")


def restraint_fatality_rate(persons: DataFrame) -> DataFrame:
    """Fatality rate by restraint use."""
    return fatality_rate(persons, "prsn_rest_id")


RESTRAINT_FATALITY_RATE_SQL = _fatality_rate_sql("prsn_rest_id")


def ejection_fatality_rate(persons: DataFrame) -> DataFrame:
    """Fatality rate by ejection from the vehicle."""
    return fatality_rate(persons, "prsn_ejct_id")


EJECTION_FATALITY_RATE_SQL = _fatality_rate_sql("prsn_ejct_id")


def airbag_severity_counts(persons: DataFrame) -> DataFrame:
    """Persons per airbag deployment and injury severity."""
    return persons.groupBy("prsn_airbag_id", "prsn_injry_sev_id").agg(_rows().alias("persons"))


AIRBAG_SEVERITY_COUNTS_SQL = """
SELECT prsn_airbag_id, prsn_injry_sev_id, count(*) AS persons
FROM crash_persons GROUP BY prsn_airbag_id, prsn_injry_sev_id
"""


def fatal_crashes_by_gender(persons: DataFrame) -> DataFrame:
    """Killed persons and the distinct crashes they died in, per recorded gender."""
    return (persons.where(is_killed())
                   .groupBy("prsn_gndr_id")
                   .agg(_rows().alias("killed_persons"),
                        F.count_distinct("crash_id").alias("crashes")))


FATAL_CRASHES_BY_GENDER_SQL = """
SELECT prsn_gndr_id, count(*) AS killed_persons, count(DISTINCT crash_id) AS crashes
FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED' GROUP BY prsn_gndr_id
"""


def severity_by_person_type(persons: DataFrame) -> DataFrame:
    """Injury severity mix within each person type, as counts and shares.

    The per-type total comes from a window over the already aggregated
    (type, severity) rows, so the raw rows are shuffled once.
    """
    counts = persons.groupBy("prsn_type_id", "prsn_injry_sev_id").agg(_rows().alias("persons"))
    total = F.sum("persons").over(Window.partitionBy("prsn_type_id"))
    return counts.withColumn("share", F.col("persons") / total)


SEVERITY_BY_PERSON_TYPE_SQL = """
SELECT prsn_type_id, prsn_injry_sev_id, persons,
       CAST(persons AS DOUBLE) / sum(persons) OVER (PARTITION BY prsn_type_id) AS share
FROM (SELECT prsn_type_id, prsn_injry_sev_id, count(*) AS persons
      FROM crash_persons GROUP BY prsn_type_id, prsn_injry_sev_id)
"""

# --- charges -------------------------------------------------------------------------------


def top_charge_texts(charges: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent charge texts, trimmed and upper-cased."""
    counts = (charges.where(F.col("charge").isNotNull())
                     .groupBy(normalised_text("charge").alias("charge_text"))
                     .agg(_rows().alias("charges")))
    return top_k(counts, "charges", "charge_text", k)


TOP_CHARGE_TEXTS_SQL = """
SELECT upper(trim(charge, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS charge_text,
       count(*) AS charges
FROM crash_charges WHERE charge IS NOT NULL
GROUP BY 1 ORDER BY charges DESC, charge_text ASC NULLS LAST LIMIT 20
"""


def charges_per_person_histogram(charges: DataFrame) -> DataFrame:
    """How many persons (crash, unit, person number) carry 1, 2, 3, ... charges."""
    per_person = (charges.groupBy("crash_id", "unit_nbr", "prsn_nbr")
                         .agg(_rows().alias("n_charges")))
    return per_person.groupBy("n_charges").agg(_rows().alias("persons"))


CHARGES_PER_PERSON_HISTOGRAM_SQL = """
SELECT n_charges, count(*) AS persons FROM (
  SELECT count(*) AS n_charges FROM crash_charges GROUP BY crash_id, unit_nbr, prsn_nbr)
GROUP BY n_charges
"""


def speeding_charges_by_licence_state(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Speeding charges (any case) matched to the charged person, per licence state.

    Charges and persons match on crash, unit and person number. Both sides
    are counted per person first, so a person filed many times does not
    multiply rows inside the join.
    """
    keys = ["crash_id", "unit_nbr", "prsn_nbr"]
    speeding = (charges.where(F.upper(F.col("charge")).contains("SPEED"))
                       .groupBy(*keys).agg(_rows().alias("_c")))
    people = persons.groupBy(*keys, "drvr_lic_state_id").agg(_rows().alias("_p"))
    joined = speeding.join(people, keys)
    return joined.groupBy("drvr_lic_state_id").agg(F.sum(F.col("_c") * F.col("_p")).alias("charges"))


SPEEDING_CHARGES_BY_LICENCE_STATE_SQL = """
SELECT p.drvr_lic_state_id, count(*) AS charges
FROM crash_charges c JOIN crash_persons p
  ON c.crash_id = p.crash_id AND c.unit_nbr = p.unit_nbr AND c.prsn_nbr = p.prsn_nbr
WHERE contains(upper(c.charge), 'SPEED')
GROUP BY p.drvr_lic_state_id
"""

# --- drivers and licences ------------------------------------------------------------


def unlicensed_driver_crashes(persons: DataFrame) -> DataFrame:
    """Crashes with an unlicensed driver, and unlicensed drivers killed (one row)."""
    unlicensed = persons.where(
        F.col("prsn_type_id").contains("DRIVER")
        & ((F.col("drvr_lic_type_id") == "UNLICENSED") | (F.col("drvr_lic_cls_id") == "UNLICENSED")))
    return unlicensed.agg(F.count_distinct("crash_id").alias("crashes"),
                          F.count_if(is_killed()).alias("killed_drivers"))


UNLICENSED_DRIVER_CRASHES_SQL = """
SELECT count(DISTINCT crash_id) AS crashes,
       count(*) FILTER (WHERE prsn_injry_sev_id = 'KILLED') AS killed_drivers
FROM crash_persons
WHERE contains(prsn_type_id, 'DRIVER')
  AND (drvr_lic_type_id = 'UNLICENSED' OR drvr_lic_cls_id = 'UNLICENSED')
"""


def positive_bac_by_licence_state(persons: DataFrame, limit: str = "0.080") -> DataFrame:
    """Persons with a blood-alcohol result, and those at or above ``limit``, per licence state.

    The limit is compared with the exact decimal value of the text, not with
    the float it is stored as after cleaning. A number too long for a decimal is
    above the limit unless it is negative.
    """
    tested = persons.where(clean_float("prsn_bac_test_rslt").isNotNull())
    positive = F.coalesce(
        exact_decimal("prsn_bac_test_rslt") >= F.lit(limit).cast("decimal(38,10)"),
        ~trimmed("prsn_bac_test_rslt").startswith("-"))
    return (tested.groupBy("drvr_lic_state_id")
                  .agg(_rows().alias("tested"), F.count_if(positive).alias("positive"))
                  .withColumn("share", F.col("positive") / F.col("tested")))


POSITIVE_BAC_BY_LICENCE_STATE_SQL = f"""
SELECT drvr_lic_state_id, count(*) AS tested, count(*) FILTER (WHERE positive) AS positive,
       CAST(count(*) FILTER (WHERE positive) AS DOUBLE) / count(*) AS share
FROM (SELECT drvr_lic_state_id,
             COALESCE({_exact_decimal_sql('prsn_bac_test_rslt')} >= 0.080,
                      NOT starts_with(trim(prsn_bac_test_rslt, {_WS_SQL}), '-')) AS positive
      FROM crash_persons
      WHERE regexp_full_match(trim(prsn_bac_test_rslt, {_WS_SQL}), {_NUMBER_SQL}))
GROUP BY drvr_lic_state_id
"""

# --- ages ---------------------------------------------------------------------------


def with_age(persons: DataFrame) -> DataFrame:
    """Persons with the cleaned age as column ``_age``.

    Bands refer to the age several times; keeping the cleaned value in its
    own column stops the cleaning expression being repeated in each test.
    """
    return persons.withColumn("_age", clean_int("prsn_age"))


def bac_by_age_band(persons: DataFrame) -> DataFrame:
    """Tested persons, mean and highest blood alcohol per age band."""
    bac = clean_float("prsn_bac_test_rslt").cast("double")
    return (with_age(persons)
            .select(age_band("_age").alias("age_band"), bac.alias("_bac"))
                   .where(F.col("_bac").isNotNull())
                   .groupBy("age_band")
                   .agg(_rows().alias("tested"), F.avg("_bac").alias("mean_bac"),
                        F.max("_bac").alias("max_bac")))


def severity_by_age_band(persons: DataFrame) -> DataFrame:
    """Persons per age band and injury severity."""
    return (with_age(persons)
            .groupBy(age_band("_age").alias("age_band"), "prsn_injry_sev_id")
                   .agg(_rows().alias("persons")))


SEVERITY_BY_AGE_BAND_SQL = f"""
SELECT {age_band_sql(clean_int_sql('prsn_age'))} AS age_band, prsn_injry_sev_id, count(*) AS persons
FROM crash_persons GROUP BY 1, 2
"""

# --- crashes ---------------------------------------------------------------------------

NO_KNOWN_SEVERITY = "NO KNOWN SEVERITY"


def crash_worst_severity(persons: DataFrame) -> DataFrame:
    """Crashes classed by the worst known injury of any of their persons."""
    rank = F.lit(None).cast("int")
    for i, label in reversed(list(enumerate(SEVERITY_ORDER))):
        rank = F.when(F.col("prsn_injry_sev_id") == label, F.lit(i)).otherwise(rank)
    worst = persons.groupBy("crash_id").agg(F.min(rank).alias("_worst"))
    label = F.lit(NO_KNOWN_SEVERITY)
    for i, severity in reversed(list(enumerate(SEVERITY_ORDER))):
        label = F.when(F.col("_worst") == i, F.lit(severity)).otherwise(label)
    return (worst.select(label.alias("worst_severity"))
                 .groupBy("worst_severity").agg(_rows().alias("crashes")))


CRASH_WORST_SEVERITY_SQL = """
SELECT coalesce(CASE w WHEN 0 THEN 'KILLED' WHEN 1 THEN 'INCAPACITATING INJURY'
                       WHEN 2 THEN 'NON-INCAPACITATING INJURY' WHEN 3 THEN 'POSSIBLE INJURY'
                       WHEN 4 THEN 'NOT INJURED' END, 'NO KNOWN SEVERITY') AS worst_severity,
       count(*) AS crashes
FROM (SELECT crash_id,
             min(CASE prsn_injry_sev_id WHEN 'KILLED' THEN 0 WHEN 'INCAPACITATING INJURY' THEN 1
                 WHEN 'NON-INCAPACITATING INJURY' THEN 2 WHEN 'POSSIBLE INJURY' THEN 3
                 WHEN 'NOT INJURED' THEN 4 END) AS w
      FROM crash_persons GROUP BY crash_id)
GROUP BY 1
"""


def units_per_crash_histogram(units: DataFrame) -> DataFrame:
    """How many crashes have 0, 1, 2, ... distinct non-NULL unit numbers."""
    per_crash = units.groupBy("crash_id").agg(
        F.count_distinct("unit_nbr").cast("int").alias("n_units"))
    return per_crash.groupBy("n_units").agg(_rows().alias("crashes"))


UNITS_PER_CRASH_HISTOGRAM_SQL = """
SELECT CAST(n AS INTEGER) AS n_units, count(*) AS crashes
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS n FROM crash_units GROUP BY crash_id)
GROUP BY 1
"""


def alcohol_fatal_crashes(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes with an alcohol factor (any of three, any case), and how many were fatal.

    A crash is fatal when it has a killed person or a unit with deaths. The
    alcohol crashes and fatal crashes are each reduced to distinct crash ids
    before they are joined, so the join is one-to-one.
    """
    flags = units.groupBy("crash_id").agg(
        F.bool_or(contains_any_ignore_case(FACTOR_COLUMNS, ALCOHOL_WORDS)).alias("_alcohol"),
        F.bool_or(F.col("death_cnt") > 0).alias("_unit_death"))
    alcohol = flags.where(F.col("_alcohol"))
    killed = (persons.where(is_killed()).select("crash_id").distinct()
                     .withColumn("_killed", F.lit(True)))
    fatal = F.coalesce(F.col("_unit_death"), F.lit(False)) | F.col("_killed").isNotNull()
    return (alcohol.join(killed, "crash_id", "left")
                   .agg(_rows().alias("alcohol_crashes"),
                        F.count_if(fatal).alias("fatal_alcohol_crashes")))


ALCOHOL_FATAL_CRASHES_SQL = """
WITH a AS (
  SELECT DISTINCT crash_id FROM crash_units
  WHERE contains(upper(contrib_factr_1_id), 'ALCOHOL') OR contains(upper(contrib_factr_1_id), 'DRINKING')
     OR contains(upper(contrib_factr_2_id), 'ALCOHOL') OR contains(upper(contrib_factr_2_id), 'DRINKING')
     OR contains(upper(contrib_factr_p1_id), 'ALCOHOL') OR contains(upper(contrib_factr_p1_id), 'DRINKING'))
SELECT count(*) AS alcohol_crashes,
       count(*) FILTER (WHERE crash_id IN (SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED')
                           OR crash_id IN (SELECT crash_id FROM crash_units WHERE death_cnt > 0))
         AS fatal_alcohol_crashes
FROM a
"""

# --- vehicles --------------------------------------------------------------------------


def hit_and_run_by_plate_state(units: DataFrame) -> DataFrame:
    """Hit-and-run units and the distinct crashes they were in, per plate state."""
    return (units.where(F.col("veh_hnr_fl") == "Y")
                 .groupBy("veh_lic_state_id")
                 .agg(_rows().alias("units"), F.count_distinct("crash_id").alias("crashes")))


HIT_AND_RUN_BY_PLATE_STATE_SQL = """
SELECT veh_lic_state_id, count(*) AS units, count(DISTINCT crash_id) AS crashes
FROM crash_units WHERE veh_hnr_fl = 'Y' GROUP BY veh_lic_state_id
"""


def _casualty_sums(units: DataFrame, by) -> DataFrame:
    return units.groupBy(by).agg(
        _rows().alias("units"),
        F.sum(F.col("tot_injry_cnt").cast("bigint")).alias("injuries"),
        F.sum(F.col("death_cnt").cast("bigint")).alias("deaths"))


def model_year_casualties(units: DataFrame) -> DataFrame:
    """Units, injuries and deaths per vehicle model year (cleaned to int)."""
    return _casualty_sums(units, clean_int("veh_mod_year").alias("model_year"))


def casualties_by_body_style(units: DataFrame) -> DataFrame:
    """Units, injuries and deaths per vehicle body style."""
    return _casualty_sums(units, F.col("veh_body_styl_id"))


MODEL_YEAR_CASUALTIES_SQL = f"""
SELECT {clean_int_sql('veh_mod_year')} AS model_year, count(*) AS units,
       CAST(sum(tot_injry_cnt) AS BIGINT) AS injuries, CAST(sum(death_cnt) AS BIGINT) AS deaths
FROM crash_units GROUP BY 1
"""


CASUALTIES_BY_BODY_STYLE_SQL = """
SELECT veh_body_styl_id, count(*) AS units,
       CAST(sum(tot_injry_cnt) AS BIGINT) AS injuries, CAST(sum(death_cnt) AS BIGINT) AS deaths
FROM crash_units GROUP BY veh_body_styl_id
"""


def deaths_by_make(units: DataFrame) -> DataFrame:
    """Deaths and distinct fatal crashes per vehicle make."""
    fatal_crash = F.when(F.col("death_cnt") > 0, F.col("crash_id"))
    return units.groupBy("veh_make_id").agg(
        F.sum(F.col("death_cnt").cast("bigint")).alias("deaths"),
        F.count_distinct(fatal_crash).alias("fatal_crashes"))


DEATHS_BY_MAKE_SQL = """
SELECT veh_make_id, CAST(sum(death_cnt) AS BIGINT) AS deaths,
       count(DISTINCT CASE WHEN death_cnt > 0 THEN crash_id END) AS fatal_crashes
FROM crash_units GROUP BY veh_make_id
"""


def repeat_crash_vehicles(units: DataFrame) -> DataFrame:
    """VINs seen in at least two distinct crashes, with their crash and unit counts."""
    return (units.where(F.col("vin").isNotNull())
                 .groupBy("vin")
                 .agg(F.count_distinct("crash_id").alias("crashes"), _rows().alias("units"),
                      F.min("crash_id").alias("first_crash_id"))
                 .where(F.col("crashes") >= 2))


REPEAT_CRASH_VEHICLES_SQL = """
SELECT vin, count(DISTINCT crash_id) AS crashes, count(*) AS units, min(crash_id) AS first_crash_id
FROM crash_units WHERE vin IS NOT NULL GROUP BY vin HAVING count(DISTINCT crash_id) >= 2
"""


def contributing_factor_counts(units: DataFrame) -> DataFrame:
    """Mentions, units and crashes per contributing factor across the three factor columns.

    Each unit row is expanded to its distinct factors with a generator, so
    the table is read once and no row identity is needed: ``units`` counts
    the expanded rows, and ``mentions`` adds how often the factor occurs in
    its row (a factor named twice on one row is two mentions, one unit).
    """
    factors = F.array(*[F.col(c) for c in FACTOR_COLUMNS])
    expanded = (units.select("crash_id", factors.alias("_factors"))
                     .select("crash_id", "_factors",
                             F.explode(F.array_distinct("_factors")).alias("factor"))
                     .where(F.col("factor").isNotNull()))
    in_row = F.size(F.filter("_factors", lambda x: x == F.col("factor")))
    return expanded.groupBy("factor").agg(
        F.sum(in_row).cast("bigint").alias("mentions"), _rows().alias("units"),
        F.count_distinct("crash_id").alias("crashes"))


CONTRIBUTING_FACTOR_COUNTS_SQL = """
WITH u AS (SELECT row_number() OVER () AS r, * FROM crash_units),
m AS (SELECT r, crash_id, contrib_factr_1_id AS factor FROM u
      UNION ALL SELECT r, crash_id, contrib_factr_2_id FROM u
      UNION ALL SELECT r, crash_id, contrib_factr_p1_id FROM u)
SELECT factor, count(*) AS mentions, count(DISTINCT r) AS units, count(DISTINCT crash_id) AS crashes
FROM m WHERE factor IS NOT NULL GROUP BY factor
"""


def death_hour_distribution(persons: DataFrame) -> DataFrame:
    """Deaths per hour of day of a well-formed ``HH:MM`` time of death."""
    time = F.col("prsn_death_time")
    # The length test matters: Java's "$" also matches before a final line break.
    well_formed = (F.length(time) == 5) & time.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    return (persons.where(is_killed() & well_formed)
                   .groupBy(F.substring("prsn_death_time", 1, 2).cast("int").alias("hour"))
                   .agg(_rows().alias("deaths")))


DEATH_HOUR_DISTRIBUTION_SQL = """
SELECT CAST(substr(prsn_death_time, 1, 2) AS INTEGER) AS hour, count(*) AS deaths
FROM crash_persons
WHERE prsn_injry_sev_id = 'KILLED'
  AND regexp_full_match(prsn_death_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY 1
"""

# --- licence endorsements and restrictions ----------------------------------------


def _unit_outcome_by_label(children: DataFrame, label: str, units: DataFrame,
                           outcome, outcome_name: str) -> DataFrame:
    """Distinct crashes per label, and those whose own unit had ``outcome``.

    Only units with the outcome are shuffled, one row for each (crash, unit),
    so repeated or corrected unit rows never multiply child rows. A label and
    crash then have one flag, which leaves nothing to count distinctly.
    """
    unit_flag = (units.where(F.col("unit_nbr").isNotNull() & outcome)
                      .select("crash_id", "unit_nbr").distinct().withColumn("_hit", F.lit(True)))
    # Repeated child rows collapse inside each task before the join.
    labelled = children.select(label, "crash_id", "unit_nbr").distinct()
    joined = labelled.join(unit_flag, ["crash_id", "unit_nbr"], "left")
    per_crash = joined.groupBy(label, "crash_id").agg(F.count("_hit").alias("_hits"))
    return per_crash.groupBy(label).agg(_rows().alias("crashes"),
                                        F.count_if(F.col("_hits") > 0).alias(outcome_name))


def endorsement_fatal_crashes(endorsements: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes and fatal crashes (the endorsement's own unit had deaths) per endorsement."""
    return _unit_outcome_by_label(endorsements, "drvr_lic_endors_id", units,
                                  F.col("death_cnt") > 0, "fatal_crashes")


ENDORSEMENT_FATAL_CRASHES_SQL = """
SELECT e.drvr_lic_endors_id, count(DISTINCT e.crash_id) AS crashes,
       count(DISTINCT CASE WHEN u.death_cnt > 0 THEN e.crash_id END) AS fatal_crashes
FROM crash_endorsements e LEFT JOIN crash_units u
  ON e.crash_id = u.crash_id AND e.unit_nbr = u.unit_nbr
GROUP BY e.drvr_lic_endors_id
"""


def restriction_injury_crashes(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes and injury crashes (the restriction's own unit had injuries) per restriction."""
    return _unit_outcome_by_label(restrictions, "drvr_lic_restric_id", units,
                                  F.col("tot_injry_cnt") > 0, "injury_crashes")


RESTRICTION_INJURY_CRASHES_SQL = """
SELECT r.drvr_lic_restric_id, count(DISTINCT r.crash_id) AS crashes,
       count(DISTINCT CASE WHEN u.tot_injry_cnt > 0 THEN r.crash_id END) AS injury_crashes
FROM crash_restrictions r LEFT JOIN crash_units u
  ON r.crash_id = u.crash_id AND r.unit_nbr = u.unit_nbr
GROUP BY r.drvr_lic_restric_id
"""

# --- damaged property --------------------------------------------------------------


def property_kind(col) -> F.Column:
    """Kind of damaged property.

    The text is trimmed and upper-cased, cut before the first `` AT `` or
    ``;``, and trimmed again.
    """
    head = F.element_at(F.split(normalised_text(col), " AT |;", 2), 1)
    return trimmed(head)


def damaged_property_kinds(damages: DataFrame) -> DataFrame:
    """Damage rows and distinct crashes per kind of damaged property."""
    return (damages.where(F.col("damaged_property").isNotNull())
                   .groupBy(property_kind(F.col("damaged_property")).alias("property_kind"))
                   .agg(_rows().alias("rows"), F.count_distinct("crash_id").alias("crashes")))


DAMAGED_PROPERTY_KINDS_SQL = f"""
SELECT trim(split_part(split_part(upper(trim(damaged_property, {_WS_SQL})), ' AT ', 1), ';', 1),
            {_WS_SQL}) AS property_kind,
       count(*) AS rows, count(DISTINCT crash_id) AS crashes
FROM crash_damages WHERE damaged_property IS NOT NULL GROUP BY 1
"""

# --- crash outcomes ---------------------------------------------------------------------


def speeding_crash_fatality(units: DataFrame, persons: DataFrame,
                            charges: DataFrame) -> DataFrame:
    """Crashes with and without a speeding charge, and the share of each that was fatal.

    The crashes are those with a unit row. A crash is speeding-charged when
    any of its charges mentions speed (any case), and fatal when it has a
    killed person or a unit with deaths. Units are read once, reduced to one
    row per crash with its unit-death flag; persons and charges are reduced
    to distinct crash ids; the joins on the crash are then one-to-one.
    """
    crashes = units.groupBy("crash_id").agg(F.bool_or(F.col("death_cnt") > 0).alias("_unit_death"))
    speeding = (charges.where(F.upper(F.col("charge")).contains("SPEED"))
                       .select("crash_id").distinct().withColumn("_speeding", F.lit(True)))
    killed = (persons.where(is_killed()).select("crash_id").distinct()
                     .withColumn("_killed", F.lit(True)))
    flagged = crashes.join(speeding, "crash_id", "left").join(killed, "crash_id", "left")
    fatal = F.coalesce(F.col("_unit_death"), F.lit(False)) | F.col("_killed").isNotNull()
    return (flagged.groupBy(F.col("_speeding").isNotNull().alias("speeding_charged"))
                   .agg(_rows().alias("crashes"), F.count_if(fatal).alias("fatal_crashes"))
                   .withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes")))


SPEEDING_CRASH_FATALITY_SQL = """
WITH crashes AS (SELECT DISTINCT crash_id FROM crash_units),
speeding AS (SELECT DISTINCT crash_id FROM crash_charges WHERE contains(upper(charge), 'SPEED')),
fatal AS (SELECT crash_id FROM crash_units WHERE death_cnt > 0
          UNION SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED')
SELECT c.crash_id IN (SELECT crash_id FROM speeding) AS speeding_charged,
       count(*) AS crashes,
       count(*) FILTER (WHERE c.crash_id IN (SELECT crash_id FROM fatal)) AS fatal_crashes,
       CAST(count(*) FILTER (WHERE c.crash_id IN (SELECT crash_id FROM fatal)) AS DOUBLE) / count(*)
         AS fatal_share
FROM crashes c GROUP BY 1
"""


def crash_size_severity(units: DataFrame) -> DataFrame:
    """Crashes, fatal crashes, injuries and deaths by the number of units in the crash.

    The number of units is the count of distinct non-NULL unit numbers, as
    in the units-per-crash histogram; casualty sums skip NULL counts.
    """
    per_crash = units.groupBy("crash_id").agg(
        F.count_distinct("unit_nbr").cast("int").alias("n_units"),
        F.sum(F.col("tot_injry_cnt").cast("bigint")).alias("_injuries"),
        F.sum(F.col("death_cnt").cast("bigint")).alias("_deaths"))
    return per_crash.groupBy("n_units").agg(
        _rows().alias("crashes"),
        F.count_if(F.col("_deaths") > 0).alias("fatal_crashes"),
        F.coalesce(F.sum("_injuries"), F.lit(0)).alias("injuries"),
        F.coalesce(F.sum("_deaths"), F.lit(0)).alias("deaths"))


CRASH_SIZE_SEVERITY_SQL = """
SELECT CAST(n AS INTEGER) AS n_units, count(*) AS crashes,
       count(*) FILTER (WHERE d > 0) AS fatal_crashes,
       CAST(coalesce(sum(i), 0) AS BIGINT) AS injuries, CAST(coalesce(sum(d), 0) AS BIGINT) AS deaths
FROM (SELECT crash_id, count(DISTINCT unit_nbr) AS n, sum(tot_injry_cnt) AS i, sum(death_cnt) AS d
      FROM crash_units GROUP BY crash_id)
GROUP BY 1
"""


def make_fatal_involvement(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Per vehicle make: units, units in fatal crashes, and their share.

    A crash is fatal when it has a killed person or a unit reporting deaths.
    Units are counted per crash and make before the fatal crashes are joined, so
    a pile-up moves as a few counts. Repeated unit rows count each time.
    """
    fatal = (units.where(F.col("death_cnt") > 0).select("crash_id")
                  .unionAll(persons.where(is_killed()).select("crash_id"))
                  .distinct().withColumn("_fatal", F.lit(True)))
    counted = units.groupBy("crash_id", "veh_make_id").agg(_rows().alias("_units"))
    fatal_units = F.when(F.col("_fatal"), F.col("_units")).otherwise(0)
    return (counted.join(fatal, "crash_id", "left").groupBy("veh_make_id")
                   .agg(F.sum("_units").alias("units"),
                        F.sum(fatal_units).alias("fatal_crash_units"))
                   .withColumn("fatal_share", F.col("fatal_crash_units") / F.col("units")))


MAKE_FATAL_INVOLVEMENT_SQL = """
WITH fatal AS (SELECT crash_id FROM crash_units WHERE death_cnt > 0
               UNION SELECT crash_id FROM crash_persons WHERE prsn_injry_sev_id = 'KILLED')
SELECT veh_make_id, count(*) AS units,
       count(*) FILTER (WHERE crash_id IN (SELECT crash_id FROM fatal)) AS fatal_crash_units,
       CAST(count(*) FILTER (WHERE crash_id IN (SELECT crash_id FROM fatal)) AS DOUBLE) / count(*)
         AS fatal_share
FROM crash_units GROUP BY veh_make_id
"""


def make_expected_deaths(units: DataFrame) -> DataFrame:
    """Deaths per make beside those that its mix of body styles would lead one to expect.

    Each unit with a death count is expected to have the mean of its body style
    over all makes. ``ratio`` is deaths by expected deaths, NULL when nothing is
    expected. NULL makes and styles are groups of their own.
    """
    counts = (units.where(F.col("death_cnt").isNotNull())
                   .groupBy("veh_make_id", "veh_body_styl_id")
                   .agg(_rows().alias("_units"), F.sum("death_cnt").alias("_deaths")))
    styles = (counts.groupBy(F.col("veh_body_styl_id").alias("_style"))
                    .agg((F.sum("_deaths") / F.sum("_units")).alias("_mean")))
    joined = counts.join(styles, F.col("veh_body_styl_id").eqNullSafe(F.col("_style")))
    return (joined.groupBy("veh_make_id")
                  .agg(F.sum("_units").alias("units"), F.sum("_deaths").alias("deaths"),
                       F.sum(F.col("_units") * F.col("_mean")).alias("expected_deaths"))
                  .withColumn("ratio", F.try_divide("deaths", "expected_deaths")))


MAKE_EXPECTED_DEATHS_SQL = """
WITH u AS (SELECT veh_make_id, death_cnt,
                  avg(death_cnt) OVER (PARTITION BY veh_body_styl_id) AS expected
           FROM crash_units WHERE death_cnt IS NOT NULL)
SELECT veh_make_id, count(*) AS units, CAST(sum(death_cnt) AS BIGINT) AS deaths,
       sum(expected) AS expected_deaths, sum(death_cnt) / nullif(sum(expected), 0) AS ratio
FROM u GROUP BY veh_make_id
"""


def factor_pair_lift(units: DataFrame) -> DataFrame:
    """How much more often two contributing factors share a crash than by chance.

    A crash has each factor of any of its units once. Crashes with the same set of
    factors are counted together before the pairs are formed, so the work
    after the first shuffle grows with the different sets, not with the crashes.
    """
    factor = F.explode_outer(F.array_compact(F.array(*FACTOR_COLUMNS))).alias("_factor")
    sets = (units.select("crash_id", factor).groupBy("crash_id")
                 .agg(F.array_sort(F.collect_set("_factor")).alias("_set"))
                 .groupBy("_set").agg(_rows().alias("_crashes")))

    def single(name: str) -> DataFrame:
        return (sets.select(F.explode("_set").alias(f"factor_{name}"), "_crashes")
                    .groupBy(f"factor_{name}").agg(F.sum("_crashes").alias(f"_with_{name}")))

    first = sets.select("_set", "_crashes", F.posexplode("_set").alias("_at", "factor_a"))
    later = F.slice("_set", F.col("_at") + 2, F.size("_set"))
    pairs = (first.select("factor_a", F.explode(later).alias("factor_b"), "_crashes")
                  .groupBy("factor_a", "factor_b").agg(F.sum("_crashes").alias("crashes")))
    everything = sets.agg(F.sum("_crashes")).scalar()
    by_chance = F.col("_with_a").cast("double") * F.col("_with_b")
    return (pairs.join(single("a"), "factor_a").join(single("b"), "factor_b")
                 .select("factor_a", "factor_b", "crashes",
                         (F.col("crashes").cast("double") * everything / by_chance)
                         .alias("lift")))


FACTOR_PAIR_LIFT_SQL = """
WITH f AS (SELECT crash_id, contrib_factr_1_id AS factor FROM crash_units
           UNION SELECT crash_id, contrib_factr_2_id FROM crash_units
           UNION SELECT crash_id, contrib_factr_p1_id FROM crash_units),
n AS (SELECT factor, count(*) AS crashes FROM f WHERE factor IS NOT NULL GROUP BY factor),
pairs AS (SELECT a.factor AS factor_a, b.factor AS factor_b, count(*) AS crashes
          FROM f a JOIN f b ON a.crash_id = b.crash_id AND a.factor < b.factor GROUP BY 1, 2)
SELECT factor_a, factor_b, pairs.crashes,
       CAST(pairs.crashes AS DOUBLE) * (SELECT count(DISTINCT crash_id) FROM crash_units)
         / (CAST(a.crashes AS DOUBLE) * b.crashes) AS lift
FROM pairs JOIN n a ON a.factor = factor_a JOIN n b ON b.factor = factor_b
"""
