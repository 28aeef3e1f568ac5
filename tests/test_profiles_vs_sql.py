"""Each descriptive profile equals its SQL statement on the same Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql, data_dir, duck, rows_of, table
from crashlens import jobs
from crashlens.plans import profiles as p
from crashlens.plans import cube, extract_profile, history, pairing_updates, release
from crashlens.plans import supplements, unit_matched

CASES = [
    (jobs.motorcycle_helmet_fatality, p.MOTORCYCLE_HELMET_FATALITY_SQL),
    (jobs.restraint_fatality_rate, p.RESTRAINT_FATALITY_RATE_SQL),
    (jobs.ejection_fatality_rate, p.EJECTION_FATALITY_RATE_SQL),
    (jobs.airbag_severity_counts, p.AIRBAG_SEVERITY_COUNTS_SQL),
    (jobs.fatal_crashes_by_gender, p.FATAL_CRASHES_BY_GENDER_SQL),
    (jobs.severity_by_person_type, p.SEVERITY_BY_PERSON_TYPE_SQL),
    (jobs.top_charge_texts, p.TOP_CHARGE_TEXTS_SQL),
    (jobs.charges_per_person_histogram, p.CHARGES_PER_PERSON_HISTOGRAM_SQL),
    (jobs.speeding_charges_by_licence_state, p.SPEEDING_CHARGES_BY_LICENCE_STATE_SQL),
    (jobs.unlicensed_driver_crashes, p.UNLICENSED_DRIVER_CRASHES_SQL),
    (jobs.positive_bac_by_licence_state, p.POSITIVE_BAC_BY_LICENCE_STATE_SQL),
    (jobs.severity_by_age_band, p.SEVERITY_BY_AGE_BAND_SQL),
    (jobs.crash_worst_severity, p.CRASH_WORST_SEVERITY_SQL),
    (jobs.units_per_crash_histogram, p.UNITS_PER_CRASH_HISTOGRAM_SQL),
    (jobs.alcohol_fatal_crashes, p.ALCOHOL_FATAL_CRASHES_SQL),
    (jobs.hit_and_run_by_plate_state, p.HIT_AND_RUN_BY_PLATE_STATE_SQL),
    (jobs.model_year_casualties, p.MODEL_YEAR_CASUALTIES_SQL),
    (jobs.casualties_by_body_style, p.CASUALTIES_BY_BODY_STYLE_SQL),
    (jobs.deaths_by_make, p.DEATHS_BY_MAKE_SQL),
    (jobs.repeat_crash_vehicles, p.REPEAT_CRASH_VEHICLES_SQL),
    (jobs.contributing_factor_counts, p.CONTRIBUTING_FACTOR_COUNTS_SQL),
    (jobs.death_hour_distribution, p.DEATH_HOUR_DISTRIBUTION_SQL),
    (jobs.endorsement_fatal_crashes, p.ENDORSEMENT_FATAL_CRASHES_SQL),
    (jobs.restriction_injury_crashes, p.RESTRICTION_INJURY_CRASHES_SQL),
    (jobs.damaged_property_kinds, p.DAMAGED_PROPERTY_KINDS_SQL),
    (jobs.speeding_crash_fatality, p.SPEEDING_CRASH_FATALITY_SQL),
    (jobs.crash_size_severity, p.CRASH_SIZE_SEVERITY_SQL),
    (jobs.make_fatal_involvement, p.MAKE_FATAL_INVOLVEMENT_SQL),
    (jobs.make_expected_deaths, p.MAKE_EXPECTED_DEATHS_SQL),
    (jobs.factor_pair_lift, p.FACTOR_PAIR_LIFT_SQL),
    (jobs.unit_matched_report, unit_matched.UNIT_MATCHED_REPORT_SQL),
    (jobs.persons_public_release, release.PUBLIC_PERSONS_SQL),
    (jobs.supplement_report_job, supplements.SUPPLEMENT_REPORT_SQL),
    (jobs.updated_pairing_reports, pairing_updates.PAIRING_REPORTS_SQL),
    (jobs.supplemented_crash_summary, supplements.CURRENT_SUMMARY_SQL),
    (jobs.delivery_change_report, history.DELIVERY_CHANGE_SQL),
    (jobs.crash_cube, cube.CRASH_CUBE_SQL),
    (jobs.extract_profile_report, extract_profile.EXTRACT_PROFILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_as_sql(job(spark, path), duck(path), sql)


def test_blood_alcohol_of_any_length_is_compared_with_the_limit(spark):
    texts = ["0.080", "0.0799999999999", "1" * 35, "-" + "1" * 35, "0" * 40 + ".01", "NA", None]
    persons = table(spark, "crash_persons", [{"prsn_bac_test_rslt": t} for t in texts])
    assert rows_of(p.positive_bac_by_licence_state(persons)) == [(None, 5, 2, 0.4)]


BAC_BY_AGE_BAND_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(prsn_age), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(trunc(TRY_CAST(trim(prsn_age) AS DECIMAL(38,10))) AS INTEGER) END AS age,
         CAST(CAST(trim(prsn_bac_test_rslt) AS FLOAT) AS DOUBLE) AS bac
  FROM crash_persons
  WHERE regexp_full_match(trim(prsn_bac_test_rslt), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'))
SELECT CASE WHEN age <= 14 THEN '<15' WHEN age <= 20 THEN '15-20' WHEN age <= 24 THEN '21-24'
            WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54'
            WHEN age <= 64 THEN '55-64' WHEN age >= 65 THEN '65+' END AS age_band,
       count(*) AS tested, avg(bac) AS mean_bac, max(bac) AS max_bac
FROM t GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bac_by_age_band_close_to_sql(spark, folder):
    """Means may differ in the last bits with summation order, so compare with a tolerance."""
    path = data_dir(folder)
    got = {r.age_band: r for r in jobs.bac_by_age_band(spark, path).collect()}
    want = {r[0]: r for r in duck(path).sql(BAC_BY_AGE_BAND_SQL).fetchall()}
    assert set(got) == set(want)
    for band, (_, tested, mean_bac, max_bac) in want.items():
        assert got[band].tested == tested
        assert got[band].mean_bac == pytest.approx(mean_bac, rel=1e-12)
        assert got[band].max_bac == max_bac


def test_cube_sorts_a_bounded_number_of_units_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(cube, "TASK_UNITS", 100)
    units = table(spark, "crash_units", [
        {"crash_id": i // 2, "veh_make_id": "AB"[i % 2], "veh_body_styl_id": "XYZ"[i % 3]}
        for i in range(1000)])
    sizes = cube.marked_units(units).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 5 and max(row["count"] for row in sizes) < 250
    slices = {tuple(row)[:6]: tuple(row)[6:] for row in cube.crash_cube(units).collect()}
    assert slices[None, None, None, True, True, True] == (1000, 500)
    assert slices["A", None, None, False, True, True] == (500, 500)
