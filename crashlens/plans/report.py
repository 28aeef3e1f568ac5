"""The batch report job: load, clean, answer the eight analyses, write eight CSV reports.

Given an input location holding the six crash tables and an output folder,
the job reads every table under its declared schema (a missing table fails
the run before anything is written), cleans the five numeric text columns,
and writes each analysis as one CSV file with a header into its own folder
below the output folder. Each write replaces its folder completely, so a run
that stopped part way is repaired by running the job again: every folder is
rewritten, and no file of the stopped run survives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses
from crashlens.plans.cleaning import clean_persons, clean_units
from crashlens.sources.catalog import CrashTables, load_crash_tables
from crashlens.sources.csv import read_written_csv, write_single_csv

# Report folder name and the analysis written into it, in run order.
REPORTS: dict[str, Callable[[CrashTables], DataFrame]] = {
    "malesKilled-q1": lambda t: analyses.male_fatal_crashes(t.persons),
    "twoWheelersCrashed-q2": lambda t: analyses.motorcycle_crashes(t.units),
    "accidentProneStateWomen-q3": lambda t: analyses.top_state_female(t.persons),
    "top5to15thVehMakeIds-q4": lambda t: analyses.make_casualty_band(t.units),
    "bodyStyleTopEthnicGroup-q5": lambda t: analyses.top_ethnicity_by_style(t.units, t.persons),
    "accidentDueToAlcoholTop5Zip-q6": lambda t: analyses.alcohol_zips(t.units, t.persons),
    "crashesWithoutDamage-q7": lambda t: analyses.severe_no_property(t.units, t.damages),
    "top5VehicleMakeIds-q8": lambda t: analyses.speeding_makes(t.units, t.persons, t.charges),
}

# Columns the eight reports read, per table (used when the inputs are persisted).
REPORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "units": ("crash_id", "unit_nbr", "veh_body_styl_id", "veh_make_id", "tot_injry_cnt", "death_cnt",
              "contrib_factr_1_id", "contrib_factr_2_id", "fin_resp_type_id",
              "veh_dmag_scl_1_id", "veh_dmag_scl_2_id", "veh_color_id", "veh_lic_state_id"),
    "persons": ("crash_id", "unit_nbr", "prsn_injry_sev_id", "prsn_gndr_id", "drvr_lic_state_id",
                "prsn_ethnicity_id", "drvr_zip", "prsn_type_id", "drvr_lic_type_id",
                "drvr_lic_cls_id"),
}


def cleaned_tables(spark: SparkSession, input_location: str, fmt: str = "parquet") -> CrashTables:
    """The six tables with units and persons cleaned; nothing else changes."""
    raw = load_crash_tables(spark, input_location, fmt)
    return CrashTables(clean_units(raw.units), clean_persons(raw.persons), raw.charges,
                       raw.damages, raw.endorsements, raw.restrictions)


def persisted_report_inputs(tables: CrashTables) -> CrashTables:
    """Units and persons cut to the report columns, and charges, persisted (memory, then disk).

    The eight reports read units seven times and persons five times; with
    the inputs persisted, each is decoded from the files once. Lost blocks
    are recomputed from the files. Release them with :func:`release`.
    """
    def keep(df: DataFrame, columns) -> DataFrame:
        return df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)

    return CrashTables(keep(tables.units, REPORT_COLUMNS["units"]),
                       keep(tables.persons, REPORT_COLUMNS["persons"]),
                       tables.charges.persist(StorageLevel.MEMORY_AND_DISK),
                       tables.damages, tables.endorsements, tables.restrictions)


def release(tables: CrashTables) -> None:
    """Drop any persisted blocks of the tables."""
    for df in tables.by_name().values():
        df.unpersist()


def report_path(output_folder: str, report: str) -> str:
    return f"{output_folder.rstrip('/')}/{report}"


def write_reports(tables: CrashTables, output_folder: str,
                  reports: Sequence[str] | None = None, parallel: int = 4) -> list[str]:
    """Write the chosen reports (all by default), each replacing its folder.

    The analyses are independent, so up to ``parallel`` of them run as
    concurrent Spark jobs; their small final stages then overlap instead
    of leaving the cluster idle one after another. Every write still
    finishes or fails on its own: a failure is raised once the other
    writes are done, and rerunning the job replaces every folder.
    """
    names = list(reports or REPORTS)

    def write(name: str) -> str:
        write_single_csv(REPORTS[name](tables), report_path(output_folder, name))
        return name

    if parallel <= 1:
        return [write(name) for name in names]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write, name) for name in names]
        wait(futures)
    return [f.result() for f in futures]


def read_report(spark: SparkSession, output_folder: str, report: str,
                tables: CrashTables) -> DataFrame:
    """Read one written report back under the schema of its analysis."""
    schema = REPORTS[report](tables).schema
    return read_written_csv(spark, report_path(output_folder, report), schema)


def report_row_counts(spark: SparkSession, output_folder: str, tables: CrashTables) -> DataFrame:
    """One row per report folder: its name and the data rows it holds, read back in one job."""
    parts = [read_report(spark, output_folder, name, tables)
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name in REPORTS]
    return reduce(DataFrame.unionAll, parts)


def run_report_job(spark: SparkSession, input_location: str, output_folder: str,
                   fmt: str = "parquet", parallel: int = 4,
                   persist_inputs: bool = False) -> DataFrame:
    """Run the whole job and return the data rows written per report folder.

    With ``persist_inputs`` the columns the reports read are persisted for
    the run and released afterwards (see :func:`persisted_report_inputs`);
    worth it when executors have room for them, since the reports read the
    same tables many times. The returned counts are read back from the
    written files, so they describe what a reader of the folders will find.
    """
    tables = cleaned_tables(spark, input_location, fmt)
    inputs = persisted_report_inputs(tables) if persist_inputs else tables
    try:
        write_reports(inputs, output_folder, parallel=parallel)
    finally:
        if persist_inputs:
            release(inputs)
    return report_row_counts(spark, output_folder, tables)


# The SQL of each report's analysis, in run order.
REPORT_SQL = {
    "malesKilled-q1": analyses.MALE_FATAL_CRASHES_SQL,
    "twoWheelersCrashed-q2": analyses.MOTORCYCLE_CRASHES_SQL,
    "accidentProneStateWomen-q3": analyses.TOP_STATE_FEMALE_SQL,
    "top5to15thVehMakeIds-q4": analyses.MAKE_CASUALTY_BAND_SQL,
    "bodyStyleTopEthnicGroup-q5": analyses.TOP_ETHNICITY_BY_STYLE_SQL,
    "accidentDueToAlcoholTop5Zip-q6": analyses.ALCOHOL_ZIPS_SQL,
    "crashesWithoutDamage-q7": analyses.SEVERE_NO_PROPERTY_SQL,
    "top5VehicleMakeIds-q8": analyses.SPEEDING_MAKES_SQL,
}

REPORT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in REPORT_SQL.items())
