"""Cleaning rules, in-place cleaning of the tables, the audit and the quarantine."""

from __future__ import annotations

from conftest import assert_same_as_sql, data_dir, duck
from crashlens import jobs
from crashlens.functions.cleaning import age_band, clean_float, clean_int, first_digit
from crashlens.plans import cleaning
from crashlens.sources.catalog import NUMERIC_TEXT_COLUMNS, PERSONS_SCHEMA, UNITS_SCHEMA


def test_clean_int_examples(spark):
    cases = {
        "34": 34, "NA": None, "12.5": 12, " 7 ": 7, "99999999999": None, "UNK": None, "": None,
        "1": 1, " 1": 1, "2.0": 2, "9.5": 9, "NR": None, "X": None, "-3.9": -3, "+.5": 0,
        ".": None, "1e3": None, "2147483647": 2147483647, "2147483648": None, "\t41\n": 41,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", clean_int("s").alias("v")).collect())
    assert got == cases


def test_clean_float_examples(spark):
    df = spark.createDataFrame([("0.080",), (" 0.15 ",), ("NA",), ("abc",), (None,), ("1e3",)],
                               "s string")
    got = dict(df.select("s", clean_float("s").alias("v")).collect())
    assert got["NA"] is None and got["abc"] is None and got[None] is None and got["1e3"] is None
    assert abs(got["0.080"] - 0.08) < 1e-7 and abs(got[" 0.15 "] - 0.15) < 1e-7


def test_first_digit(spark):
    cases = {"DAMAGED 12": 1, "DAMAGED 7 HIGHEST": 7, "NO DAMAGE": None, "NA": None,
             "INVALID VALUE": None, None: None, "DAMAGED 4": 4}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert dict(df.select("s", first_digit("s").alias("d")).collect()) == cases


def test_age_band_edges(spark):
    ages = {None: None, -1: "<15", 14: "<15", 15: "15-20", 20: "15-20", 21: "21-24",
            24: "21-24", 25: "25-34", 64: "55-64", 65: "65+", 130: "65+"}
    df = spark.createDataFrame([(k,) for k in ages], "a int")
    assert dict(df.select("a", age_band("a").alias("b")).collect()) == ages


def test_clean_tables_keep_names_order_and_rows(spark):
    path = data_dir("odd")
    units, persons = jobs.clean_units(spark, path), jobs.clean_persons(spark, path)
    assert units.columns == UNITS_SCHEMA.names and persons.columns == PERSONS_SCHEMA.names
    types = dict(units.dtypes) | dict(persons.dtypes)
    for cols in NUMERIC_TEXT_COLUMNS.values():
        for c, kind in cols.items():
            assert types[c] == kind
    assert units.count() == jobs._units(spark, path).count()
    assert persons.count() == jobs._persons(spark, path).count()


def test_audit_matches_sql_and_adds_up(spark):
    path = data_dir("odd")
    audit = jobs.numeric_field_audit(spark, path)
    assert_same_as_sql(audit, duck(path), cleaning.NUMERIC_FIELD_AUDIT_SQL)
    for r in audit.collect():
        assert r.null_values + r.na_values + r.parsed + r.rejected == r.rows


def test_quarantine_counts_equal_rejected(spark):
    path = data_dir("odd")
    rejected = {(r.table, r.column): r.rejected
                for r in jobs.numeric_field_audit(spark, path).collect()}
    bad = jobs.quarantine_bad_numbers(spark, path)
    got = {(r.table, r.column): r["count"]
           for r in bad.groupBy("table", "column").count().collect()}
    assert got == {k: v for k, v in rejected.items() if v}
    # Raw text is kept with its white space.
    assert bad.where("raw_value = 'NA' OR raw_value IS NULL").count() == 0
