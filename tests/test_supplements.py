"""A later delivery, unit matching, factor pairs and the public release on small made-up rows."""

from __future__ import annotations

import pytest

from conftest import data_dir, rows_of, table
from crashlens.plans import pairing_updates, profiles, release, summary, supplements, unit_matched
from crashlens.sources.catalog import TABLE_NAMES, CrashTables, load_crash_tables
from crashlens.sources.csv import write_single_csv
from crashlens.sources.extract import EXTRACT_FILES, import_extract


def _tables(spark, **rows) -> CrashTables:
    return CrashTables(*[table(spark, name, rows.get(name.replace("crash_", ""), []))
                         for name in TABLE_NAMES])


def test_supplement_replaces_adds_and_withdraws(spark, scratch):
    old = _tables(spark, units=[{"crash_id": c, "unit_nbr": u} for c in (1, 2, 3) for u in (1, 2)],
                  charges=[{"crash_id": 1, "charge": "OLD"}, {"crash_id": 3, "charge": "STAYS"}])
    later = _tables(spark, units=[{"crash_id": 1, "unit_nbr": 1}, {"crash_id": 4, "unit_nbr": 1}])
    # Crash 2 is listed without rows, so it is withdrawn; crash 9 never existed.
    notices = spark.createDataFrame([(1,), (2,), (2,), (9,)], "crash_id bigint")
    supplement = supplements.Supplement(later, notices)
    now = supplements.current_tables(old, supplement)
    assert rows_of(now.units.select("crash_id", "unit_nbr")) == [(1, 1), (3, 1), (3, 2), (4, 1)]
    assert rows_of(now.charges.select("crash_id", "charge")) == [(3, "STAYS")]
    again = supplements.current_tables(now, supplement)
    assert all(rows_of(a) == rows_of(b)
               for a, b in zip(now.by_name().values(), again.by_name().values()))

    summary.write_summary(summary.summarise_crashes(old), f"{scratch}/1")
    supplements.merge_supplement(spark, f"{scratch}/1", supplement, f"{scratch}/2")
    supplements.merge_supplement(spark, f"{scratch}/2", supplement, f"{scratch}/3")
    merged = rows_of(summary.read_summary(spark, f"{scratch}/2"))
    assert merged == rows_of(summary.summarise_crashes(now))
    assert merged == rows_of(summary.read_summary(spark, f"{scratch}/3"))


def test_updated_pair_counts_equal_a_full_count(spark):
    unit = {"veh_body_styl_id": "CAR", "veh_color_id": "RED", "veh_lic_state_id": "TX",
            "veh_make_id": "FAST", "contrib_factr_1_id": "ALCOHOL"}
    driver = {"prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE",
              "drvr_lic_cls_id": "CLASS C", "prsn_ethnicity_id": "A", "drvr_zip": "1"}
    on = lambda row, *crashes: [{**row, "crash_id": c} for c in crashes]
    # Crash 3 has no persons, crash 2 a charge without text, and some rows no crash.
    old = _tables(spark, units=on(unit, 1, 1, 2, 3, None), persons=on(driver, 1, 1, 2, 5, None),
                  charges=on({"charge": "SPEEDING"}, 1, 1, 3) + on({}, 2))
    later = _tables(spark, units=on({**unit, "veh_make_id": None}, 1, 4, None),
                    persons=on({**driver, "drvr_zip": None}, 3, 4), charges=on({"charge": "SPEED"}, 4))
    supplement = supplements.Supplement(
        later, spark.createDataFrame([(2,), (2,), (9,)], "crash_id bigint"))
    nothing = supplements.Supplement(_tables(spark), spark.createDataFrame([], "crash_id bigint"))
    tables, counts = old, pairing_updates.pairing_counts(old)
    for _ in range(2):  # rows without a crash can't be replaced: both ways add them again
        counts = pairing_updates.updated_counts(counts, tables, supplement)
        tables = supplements.current_tables(tables, supplement)
        full = pairing_updates.updated_counts(pairing_updates.pairing_counts(tables), tables, nothing)
        assert rows_of(counts) == rows_of(full)


def test_a_make_answers_only_for_its_own_driver(spark):
    units = table(spark, "crash_units", [
        {"crash_id": 1, "unit_nbr": 1, "veh_make_id": "FAST", "veh_color_id": "RED",
         "veh_lic_state_id": "TX", "veh_body_styl_id": "CAR"},
        {"crash_id": 1, "unit_nbr": 2, "veh_make_id": "SLOW", "veh_color_id": "RED",
         "veh_lic_state_id": "TX", "veh_body_styl_id": "VAN"}])
    driver = {"crash_id": 1, "prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE",
              "drvr_lic_cls_id": "CLASS C", "prsn_ethnicity_id": "A"}
    persons = table(spark, "crash_persons", [{**driver, "unit_nbr": 1}, {**driver, "unit_nbr": None}])
    charges = table(spark, "crash_charges", [{"crash_id": 1, "unit_nbr": 1, "charge": "SPEEDING"}])
    assert rows_of(unit_matched.unit_matched_report(units, persons, charges)) == [
        ("q5", "CAR", "A", 1), ("q5", "VAN", None, 0), ("q8", "FAST", None, 1)]


def test_lift_counts_a_factor_once_for_each_crash(spark):
    rows = [{"crash_id": 1, "contrib_factr_1_id": "A", "contrib_factr_2_id": "B"},
            {"crash_id": 1, "contrib_factr_1_id": "B", "contrib_factr_p1_id": "A"},
            {"crash_id": 2, "contrib_factr_1_id": "A"}, {"crash_id": 3}, {"crash_id": 4}]
    got = rows_of(profiles.factor_pair_lift(table(spark, "crash_units", rows)))
    assert got == [("A", "B", 1, 1 * 4 / (2 * 1))]
    assert rows_of(profiles.factor_pair_lift(table(spark, "crash_units", []))) == []


def test_release_withholds_small_groups_and_ignores_repeats(spark):
    people = [{"crash_id": c, "prsn_age": "30", "prsn_gndr_id": "MALE"} for c in range(5)]
    few = [{"crash_id": 9, "prsn_age": "30", "prsn_gndr_id": "FEMALE"}] * 8
    got = rows_of(release.public_persons(table(spark, "crash_persons", people + people + few)))
    assert got == [("25-34", "MALE", None, None, None, None)] * 5


def test_extract_keeps_line_breaks_and_needs_every_file(spark, scratch):
    tables = load_crash_tables(spark, data_dir("sf0.001")).by_name()
    tables["crash_damages"] = table(spark, "crash_damages", [
        {"crash_id": 1, "damaged_property": "FENCE\nGATE"}, {"crash_id": 1}])
    files = list(EXTRACT_FILES.items())
    for file, name in files[:-1]:
        write_single_csv(tables[name], f"{scratch}/in/{file}")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        import_extract(spark, f"{scratch}/in", f"{scratch}/out")
    write_single_csv(tables[files[-1][1]], f"{scratch}/in/{files[-1][0]}")
    counts = {r.table: r for r in import_extract(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert (counts["crash_damages"].rows, counts["crash_damages"].crashes) == (2, 1)
    assert counts["crash_units"].rows == tables["crash_units"].count()
    kept = spark.read.parquet(f"{scratch}/out/crash_damages.parquet")
    assert rows_of(kept) == [(1, "FENCE\nGATE"), (1, None)]
    assert dict(spark.read.parquet(f"{scratch}/out/crash_persons.parquet").dtypes)["prsn_age"] == "int"
