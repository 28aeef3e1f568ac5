"""The six crash tables: their declared schemas and how to load them.

A crash has no table of its own; it exists only as the ``crash_id`` shared by
the six tables. No key is declared or enforced, every column is nullable, and
rows may repeat. Schemas are fixed here and applied on read, so nothing is
inferred and a missing or misnamed column is caught at load time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, IntegerType, StringType, StructField, StructType


def _schema(spec: str) -> StructType:
    """Build a flat, all-nullable schema from ``"name type, name type, ..."``."""
    types = {"bigint": LongType(), "int": IntegerType(), "string": StringType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


UNITS_SCHEMA = _schema(
    "crash_id bigint, unit_nbr int, unit_desc_id string, veh_parked_fl string, veh_hnr_fl string,"
    " veh_lic_state_id string, vin string, veh_mod_year string, veh_color_id string,"
    " veh_make_id string, veh_mod_id string, veh_body_styl_id string, emer_respndr_fl string,"
    " ownr_zip string, fin_resp_proof_id string, fin_resp_type_id string,"
    " veh_dmag_area_1_id string, veh_dmag_scl_1_id string, force_dir_1_id string,"
    " veh_dmag_area_2_id string, veh_dmag_scl_2_id string, force_dir_2_id string,"
    " veh_inventoried_fl string, veh_transp_name string, veh_transp_dest string,"
    " contrib_factr_1_id string, contrib_factr_2_id string, contrib_factr_p1_id string,"
    " veh_trvl_dir_id string, first_harm_evt_inv_id string, incap_injry_cnt int,"
    " nonincap_injry_cnt int, poss_injry_cnt int, non_injry_cnt int, unkn_injry_cnt int,"
    " tot_injry_cnt int, death_cnt int"
)

PERSONS_SCHEMA = _schema(
    "crash_id bigint, unit_nbr int, prsn_nbr int, prsn_type_id string, prsn_occpnt_pos_id string,"
    " prsn_injry_sev_id string, prsn_age string, prsn_ethnicity_id string, prsn_gndr_id string,"
    " prsn_ejct_id string, prsn_rest_id string, prsn_airbag_id string, prsn_helmet_id string,"
    " prsn_sol_fl string, prsn_alc_spec_type_id string, prsn_alc_rslt_id string,"
    " prsn_bac_test_rslt string, prsn_drg_spec_type_id string, prsn_drg_rslt_id string,"
    " drvr_drg_cat_1_id string, prsn_death_time string, incap_injry_cnt int,"
    " nonincap_injry_cnt int, poss_injry_cnt int, non_injry_cnt int, unkn_injry_cnt int,"
    " tot_injry_cnt int, death_cnt int, drvr_lic_type_id string, drvr_lic_state_id string,"
    " drvr_lic_cls_id string, drvr_zip string"
)

CHARGES_SCHEMA = _schema(
    "crash_id bigint, unit_nbr int, prsn_nbr int, charge string, citation_nbr string"
)

DAMAGES_SCHEMA = _schema("crash_id bigint, damaged_property string")

ENDORSEMENTS_SCHEMA = _schema("crash_id bigint, unit_nbr int, drvr_lic_endors_id string")

RESTRICTIONS_SCHEMA = _schema("crash_id bigint, unit_nbr int, drvr_lic_restric_id string")

# Table name -> declared schema, in the order the tables are reported.
SCHEMAS: dict[str, StructType] = {
    "crash_units": UNITS_SCHEMA,
    "crash_persons": PERSONS_SCHEMA,
    "crash_charges": CHARGES_SCHEMA,
    "crash_damages": DAMAGES_SCHEMA,
    "crash_endorsements": ENDORSEMENTS_SCHEMA,
    "crash_restrictions": RESTRICTIONS_SCHEMA,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Numeric columns that arrive as text, with the type they are cleaned to.
NUMERIC_TEXT_COLUMNS: dict[str, dict[str, str]] = {
    "crash_persons": {"prsn_age": "int", "prsn_bac_test_rslt": "float"},
    "crash_units": {"fin_resp_proof_id": "int", "force_dir_1_id": "int", "force_dir_2_id": "int"},
}


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of one table below ``location``: ``<location>/<name>.<fmt>``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Lazily scan one crash table under its declared schema.

    Parquet binds columns by name; CSV (with a header line) binds them by
    position, as :func:`crashlens.sources.csv.read_csv` describes. The scan is
    lazy, so later filters and projections reach the file reader.
    """
    schema = SCHEMAS[name]
    path = table_path(location, name, fmt)
    if fmt == "csv":
        from crashlens.sources.csv import read_csv

        return read_csv(spark, path, schema, **options)
    return spark.read.schema(schema).options(**options).format(fmt).load(path)


def stored_columns(spark: SparkSession, location: str, name: str) -> list[str]:
    """The columns in a Parquet table's files; an error if a declared one is missing.

    A scan under the declared schema would read a missing or renamed column as
    NULL without a word.
    """
    found = spark.read.parquet(table_path(location, name)).columns
    missing = [c for c in SCHEMAS[name].names if c not in found]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")
    return found


@dataclass(frozen=True)
class CrashTables:
    """The six crash tables as lazy DataFrames."""

    units: DataFrame
    persons: DataFrame
    charges: DataFrame
    damages: DataFrame
    endorsements: DataFrame
    restrictions: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """The tables keyed by their table names, in reporting order."""
        return dict(zip(TABLE_NAMES, (self.units, self.persons, self.charges, self.damages,
                                      self.endorsements, self.restrictions)))


def load_crash_tables(spark: SparkSession, location: str, fmt: str = "parquet",
                      **options: str) -> CrashTables:
    """Bind all six tables below ``location``.

    Every table is resolved now, so a missing one fails here even when no
    later analysis reads it. No row is filtered or deduplicated.
    """
    frames = [read_table(spark, location, name, fmt, **options) for name in TABLE_NAMES]
    return CrashTables(*frames)
