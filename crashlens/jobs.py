"""Runnable queries: each takes a Spark session and the folder of the crash tables.

Every function here reads the tables it needs from ``data_dir`` (Parquet files
named after the tables) and returns the lazy result of one plan from
:mod:`crashlens.plans` or :mod:`crashlens.streaming`. Jobs that write output
(reports, summaries, deduplicated copies) put it in a fresh folder below the
session's shared work folder; see :func:`crashlens.session.work_folder`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.plans import (
    analyses,
    approximate,
    case_files,
    cleaning,
    cube,
    extract_profile,
    factor_sets,
    history,
    intervals,
    linkage,
    matching,
    models,
    pairing_updates,
    profiles,
    quality,
    release,
    report,
    summary,
    supplements,
    unit_matched,
)
from crashlens.session import stored, work_folder
from crashlens.sources.catalog import load_crash_tables as _load_all
from crashlens.sources.catalog import TABLE_NAMES, read_table, stored_columns
from crashlens.sources.csv import read_written_csv, write_single_csv


def _units(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_units")


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_persons")


def _charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_charges")


def _damages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_damages")


def _endorsements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_endorsements")


def _restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crash_restrictions")


# --- the eight analyses and their steps ---------------------------------------


def male_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct crashes in which a male person was killed (one row)."""
    return analyses.male_fatal_crashes(_persons(spark, data_dir))


def motorcycle_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct crashes with a motorcycle or police motorcycle unit (one row)."""
    return analyses.motorcycle_crashes(_units(spark, data_dir))


def top_state_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence state with the most crashes involving a female person (at most one row)."""
    return analyses.top_state_female(_persons(spark, data_dir))


def female_crashes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes involving a female person, per licence state (NULL a group)."""
    return analyses.female_crashes_by_state(_persons(spark, data_dir))


def make_casualty_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked 5th to 15th by injuries plus deaths, in rank order."""
    return analyses.make_casualty_band(_units(spark, data_dir))


def make_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries plus deaths per vehicle make, as a 64-bit sum."""
    return analyses.make_casualty_totals(_units(spark, data_dir))


def make_casualty_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make with its position by injuries plus deaths (1, 2, ... without gaps)."""
    return analyses.make_casualty_ranking(_units(spark, data_dir))


def top_ethnicity_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each body style, every ethnicity with the style's highest pair count."""
    return analyses.top_ethnicity_by_style(_units(spark, data_dir), _persons(spark, data_dir))


def style_ethnicity_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-person pairs of the same crash per body style and ethnicity."""
    return analyses.style_ethnicity_pair_counts(_units(spark, data_dir),
                                                _persons(spark, data_dir))


def alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five driver ZIPs with the most (alcohol unit, person) pairs of the same crash."""
    return analyses.alcohol_zips(_units(spark, data_dir), _persons(spark, data_dir))


def alcohol_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose first or second contributing factor contains ALCOHOL or DRINKING."""
    return analyses.alcohol_units(_units(spark, data_dir))


def severe_no_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of crashes with a severe insured unit and no damaged property (one row)."""
    return analyses.severe_no_property(_units(spark, data_dir), _damages(spark, data_dir))


def unit_damage_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damage level of each unit read from its two damage-scale labels."""
    return analyses.unit_damage_digits(_units(spark, data_dir))


def severe_insured_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with an insurance-type financial responsibility and a damage level above 4."""
    return analyses.severe_insured_units(_units(spark, data_dir))


def damaged_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with any damaged-property row, whatever its text."""
    return analyses.damaged_crash_ids(_damages(spark, data_dir))


def insured_severe_crashes_without_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with a severe insured unit and no damaged-property row."""
    return analyses.insured_severe_crashes_without_property(_units(spark, data_dir),
                                                            _damages(spark, data_dir))


def top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most common unit colours; a NULL colour may take a slot."""
    return analyses.top_colours(_units(spark, data_dir))


def colour_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per colour over all units (NULL a group)."""
    return analyses.colour_unit_counts(_units(spark, data_dir))


def top_offence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 plate states with the most charges over crash-level unit and charge pairs."""
    return analyses.top_offence_states(_units(spark, data_dir), _charges(spark, data_dir))


def plate_state_offence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL charges paired with units of the same crash, per plate state."""
    return analyses.plate_state_offence_counts(_units(spark, data_dir),
                                               _charges(spark, data_dir))


def licensed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons who are drivers with a licence (see :func:`is_licensed_driver`)."""
    return analyses.licensed_drivers(_persons(spark, data_dir))


def speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges whose text contains SPEED (case-sensitive)."""
    return analyses.speeding_charges(_charges(spark, data_dir))


def units_in_top_colours_and_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with a top colour and a top offence plate state, by plain equality."""
    return analyses.units_in_top_colours_and_states(_units(spark, data_dir),
                                                    _charges(spark, data_dir))


def speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five makes with the most (unit, licensed driver, speeding charge) triples."""
    return analyses.speeding_makes(_units(spark, data_dir), _persons(spark, data_dir),
                                   _charges(spark, data_dir))


# --- descriptive profiles ---------------------------------------------------------


def motorcycle_helmet_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rate of motorcycle drivers by helmet use."""
    return profiles.motorcycle_helmet_fatality(_persons(spark, data_dir))


def restraint_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rate by restraint use."""
    return profiles.restraint_fatality_rate(_persons(spark, data_dir))


def ejection_fatality_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rate by ejection from the vehicle."""
    return profiles.ejection_fatality_rate(_persons(spark, data_dir))


def airbag_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per airbag deployment and injury severity."""
    return profiles.airbag_severity_counts(_persons(spark, data_dir))


def fatal_crashes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed persons and the distinct crashes they died in, per recorded gender."""
    return profiles.fatal_crashes_by_gender(_persons(spark, data_dir))


def severity_by_person_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injury severity mix within each person type, as counts and shares."""
    return profiles.severity_by_person_type(_persons(spark, data_dir))


def unlicensed_driver_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with an unlicensed driver, and unlicensed drivers killed (one row)."""
    return profiles.unlicensed_driver_crashes(_persons(spark, data_dir))


def positive_bac_by_licence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with a blood-alcohol result, and those at or above 0.080, per licence state."""
    return profiles.positive_bac_by_licence_state(_persons(spark, data_dir))


def bac_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tested persons, mean and highest blood alcohol per age band."""
    return profiles.bac_by_age_band(_persons(spark, data_dir))


def severity_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per age band and injury severity."""
    return profiles.severity_by_age_band(_persons(spark, data_dir))


def crash_worst_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes classed by the worst known injury of any of their persons."""
    return profiles.crash_worst_severity(_persons(spark, data_dir))


def death_hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per hour of day of a well-formed ``HH:MM`` time of death."""
    return profiles.death_hour_distribution(_persons(spark, data_dir))


def hit_and_run_by_plate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hit-and-run units and the distinct crashes they were in, per plate state."""
    return profiles.hit_and_run_by_plate_state(_units(spark, data_dir))


def model_year_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, injuries and deaths per vehicle model year (cleaned to int)."""
    return profiles.model_year_casualties(_units(spark, data_dir))


def casualties_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, injuries and deaths per vehicle body style."""
    return profiles.casualties_by_body_style(_units(spark, data_dir))


def deaths_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths and distinct fatal crashes per vehicle make."""
    return profiles.deaths_by_make(_units(spark, data_dir))


def units_per_crash_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many crashes have 0, 1, 2, ... distinct non-NULL unit numbers."""
    return profiles.units_per_crash_histogram(_units(spark, data_dir))


def repeat_crash_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs seen in at least two distinct crashes, with their crash and unit counts."""
    return profiles.repeat_crash_vehicles(_units(spark, data_dir))


def contributing_factor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, units and crashes per contributing factor across the three factor columns."""
    return profiles.contributing_factor_counts(_units(spark, data_dir))


def top_charge_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent charge texts, trimmed and upper-cased."""
    return profiles.top_charge_texts(_charges(spark, data_dir))


def charges_per_person_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many persons (crash, unit, person number) carry 1, 2, 3, ... charges."""
    return profiles.charges_per_person_histogram(_charges(spark, data_dir))


def speeding_charges_by_licence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeding charges (any case) matched to the charged person, per licence state."""
    return profiles.speeding_charges_by_licence_state(_charges(spark, data_dir),
                                                      _persons(spark, data_dir))


def alcohol_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with an alcohol factor (any of three, any case), and how many were fatal."""
    return profiles.alcohol_fatal_crashes(_units(spark, data_dir), _persons(spark, data_dir))


def speeding_crash_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with and without a speeding charge, and the share of each that was fatal."""
    return profiles.speeding_crash_fatality(_units(spark, data_dir), _persons(spark, data_dir),
                                            _charges(spark, data_dir))


def make_fatal_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle make: units, units in fatal crashes, and their share."""
    return profiles.make_fatal_involvement(_units(spark, data_dir), _persons(spark, data_dir))


def crash_size_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes, fatal crashes, injuries and deaths by the number of units in the crash."""
    return profiles.crash_size_severity(_units(spark, data_dir))


def endorsement_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes (the endorsement's own unit had deaths) per endorsement."""
    return profiles.endorsement_fatal_crashes(_endorsements(spark, data_dir),
                                              _units(spark, data_dir))


def restriction_injury_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and injury crashes (the restriction's own unit had injuries) per restriction."""
    return profiles.restriction_injury_crashes(_restrictions(spark, data_dir),
                                               _units(spark, data_dir))


def damaged_property_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage rows and distinct crashes per kind of damaged property."""
    return profiles.damaged_property_kinds(_damages(spark, data_dir))


# --- loading, cleaning and data quality -------------------------------------------


def load_crash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each of the six tables, loaded under their declared schemas."""
    found = {name: len(stored_columns(spark, data_dir, name)) for name in TABLE_NAMES}
    return quality.loaded_table_report(_load_all(spark, data_dir), found)


def clean_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """crash_units with its three numeric text columns cleaned to int."""
    return cleaning.clean_units(_units(spark, data_dir))


def clean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """crash_persons with age cleaned to int and blood alcohol to float."""
    return cleaning.clean_persons(_persons(spark, data_dir))


def numeric_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric text column: rows, NULL, ``NA``, usable and rejected values."""
    return cleaning.numeric_field_audit(_units(spark, data_dir), _persons(spark, data_dir))


def quarantine_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bad numeric values to a new quarantine table and return it."""
    path = work_folder(spark, "quarantine")
    return cleaning.quarantine_bad_numbers(_units(spark, data_dir), _persons(spark, data_dir),
                                           path)


def distinct_crashes_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per table: distinct crash ids and total rows."""
    return quality.distinct_crashes_per_table(_load_all(spark, data_dir))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows and distinct crashes whose crash has no unit row."""
    return quality.orphan_child_rows(_load_all(spark, data_dir))


def conflicting_unit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units (crash, unit number) filed with two or more different contents."""
    return quality.conflicting_unit_versions(_units(spark, data_dir))


def dedup_crash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated copies of the six tables to a new folder; return the counts."""
    folder = work_folder(spark, "deduplicated")
    return quality.write_deduplicated_tables(_load_all(spark, data_dir), folder)


# --- crash summary table --------------------------------------------------------------


def crash_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-crash summary as a new table and return the table."""
    path = work_folder(spark, "crash-summary")
    summary.write_summary(summary.summarise_crashes(_load_all(spark, data_dir)), path)
    return summary.read_summary(spark, path)


# --- the report job ---------------------------------------------------------------------


def crash_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job into a new output folder; rows written per report."""
    return report.run_report_job(spark, data_dir, work_folder(spark, "reports"))


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top-ethnicity report twice into one folder and read the folder back."""
    result = analyses.top_ethnicity_by_style(_units(spark, data_dir), _persons(spark, data_dir))
    folder = work_folder(spark, "report-csv")
    write_single_csv(result, folder)
    write_single_csv(result, folder)
    return read_written_csv(spark, folder, result.schema)


# --- approximate statistics, linkage and models ----------------------------------------


def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, an estimate of its distinct crash ids (standard error about 1%)."""
    return approximate.approx_distinct_crashes(_load_all(spark, data_dir))


def approx_top_driver_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty driver ZIPs with the most person rows, with their person counts."""
    return approximate.approx_top_driver_zips(_persons(spark, data_dir))


def approx_age_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 25th, 50th and 75th percentile of cleaned age per injury severity."""
    return approximate.approx_age_quartiles(_persons(spark, data_dir))


def vin_linked_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of crashes connected, directly or through a chain, by a shared VIN."""
    return linkage.vin_linked_crash_groups(_units(spark, data_dir))


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on persons outside the holdout; score every holdout person with P(killed)."""
    return models.fatality_risk_model(_persons(spark, data_dir), _units(spark, data_dir))


def injury_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a five-level severity classifier outside the holdout; predict each holdout person."""
    return models.injury_severity_model(_persons(spark, data_dir), _units(spark, data_dir))


def injury_severity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recorded and the predicted severity level of every held-out person."""
    predicted = models.injury_severity_model(_persons(spark, data_dir), _units(spark, data_dir))
    return (predicted.withColumnRenamed("prsn_injry_sev_id", "severity")
                     .select("crash_id", "unit_nbr", "prsn_nbr", "severity", "predicted_severity"))


# --- by unit, against expectation, for publication ----------------------------------------


def unit_matched_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pairing analyses with persons and charges matched to their own unit."""
    return unit_matched.unit_matched_report(_units(spark, data_dir), _persons(spark, data_dir),
                                            _charges(spark, data_dir))


def make_expected_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per make beside those expected from its mix of body styles."""
    return profiles.make_expected_deaths(_units(spark, data_dir))


def factor_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of contributing factors: shared crashes, and how far that is above chance."""
    return profiles.factor_pair_lift(_units(spark, data_dir))


def persons_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write person records without those in small groups as a new table and return it."""
    return release.release_persons(_persons(spark, data_dir), work_folder(spark, "public-persons"))


def crash_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct crashes of every mix of make, plate state and style; return the table."""
    path = work_folder(spark, "crash-cube")
    cube.write_cube(_units(spark, data_dir), path)
    return spark.read.parquet(path)


def extract_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing, different and most frequent values of every column of the six tables."""
    return extract_profile.extract_profile(_load_all(spark, data_dir))


def crash_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested record per crash, and return the records."""
    path, t = work_folder(spark, "case-files"), _load_all(spark, data_dir)
    case_files.crash_case_files(t.units, t.persons, t.charges, t.damages).write.parquet(path)
    return spark.read.parquet(path)


def deadly_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of factors that one crash in a thousand has, and the share of fatal ones."""
    return factor_sets.deadly_factor_sets(_units(spark, data_dir), _persons(spark, data_dir))


def fatality_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rates by restraint, ejection and helmet use, with their 95% intervals."""
    return intervals.fatality_rate_intervals(_persons(spark, data_dir))


def helmet_matched_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders without a helmet, each paired with a comparable one who wore one."""
    return matching.helmet_matched_riders(_persons(spark, data_dir))


# --- later deliveries -----------------------------------------------------------------------


def supplement_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplement to the six tables, write them and the eight reports anew."""
    return supplements.supplement_report_job(
        spark, data_dir, work_folder(spark, "current-tables"), work_folder(spark, "reports"))


def supplemented_crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crash summary, then merge the supplement into a new one and return that."""
    first, merged = work_folder(spark, "crash-summary"), work_folder(spark, "crash-summary")
    summary.write_summary(summary.summarise_crashes(_load_all(spark, data_dir)), first)
    supplements.merge_supplement(spark, first, supplements.load_supplement(spark, data_dir), merged)
    return summary.read_summary(spark, merged)


def updated_pairing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the pair counts of the six tables, bring them up to date, and report from those."""
    tables = _load_all(spark, data_dir)
    before = stored(pairing_updates.pairing_counts(tables), "pairing-counts")
    after = pairing_updates.updated_counts(before, tables,
                                           supplements.load_supplement(spark, data_dir))
    return pairing_updates.pairing_reports(stored(after, "pairing-counts"))


def delivery_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take both deliveries into a new history; compare the reports before and after the second."""
    folder, supplement = work_folder(spark, "history"), supplements.load_supplement(spark, data_dir)
    history.take_in(spark, folder, 1, _load_all(spark, data_dir))
    history.take_in(spark, folder, 2, supplement.tables, supplement.notices)
    return history.compare_reports(history.tables_after(spark, folder, 1),
                                   history.tables_after(spark, folder, 2),
                                   history.changes_between(spark, folder, 1, 2))
