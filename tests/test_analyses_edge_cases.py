"""Hand-built cases for the eight analyses: fan-out, ties, NULLs, empty inputs.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of, table
from crashlens import jobs
from crashlens.plans import analyses as a
from crashlens.sources.catalog import read_table


def units(spark, rows):
    return table(spark, "crash_units", rows)


def persons(spark, rows):
    return table(spark, "crash_persons", rows)


def charges(spark, rows):
    return table(spark, "crash_charges", rows)


def damages(spark, rows):
    return table(spark, "crash_damages", rows)


KILLED_MALE = {"prsn_injry_sev_id": "KILLED", "prsn_gndr_id": "MALE"}


def test_q1_counts_crashes_not_people(spark):
    p = persons(spark, [{"crash_id": 1, **KILLED_MALE}, {"crash_id": 1, **KILLED_MALE},
                        {"crash_id": 2, "prsn_injry_sev_id": "KILLED", "prsn_gndr_id": "FEMALE"},
                        {"crash_id": 3, "prsn_injry_sev_id": "killed", "prsn_gndr_id": "MALE"},
                        {"crash_id": 4, "prsn_injry_sev_id": None, "prsn_gndr_id": "MALE"}])
    assert a.male_fatal_crashes(p).collect()[0][0] == 1


def test_counts_give_one_zero_row_when_nothing_matches(spark):
    p = persons(spark, [{"crash_id": 1, "prsn_gndr_id": "FEMALE"}])
    u = units(spark, [{"crash_id": 1, "veh_body_styl_id": "VAN"}])
    d = damages(spark, [])
    assert a.male_fatal_crashes(p).collect()[0][0] == 0
    assert a.motorcycle_crashes(u).collect()[0][0] == 0
    assert a.severe_no_property(u, d).collect()[0][0] == 0


def test_q2_distinct_crashes(spark):
    u = units(spark, [{"crash_id": 1, "veh_body_styl_id": "MOTORCYCLE"},
                      {"crash_id": 1, "veh_body_styl_id": "MOTORCYCLE"},
                      {"crash_id": 2, "veh_body_styl_id": "POLICE MOTORCYCLE"},
                      {"crash_id": 3, "veh_body_styl_id": "motorcycle"}])
    assert a.motorcycle_crashes(u).collect()[0][0] == 2


def test_q3_counts_distinct_crashes_and_breaks_ties_by_state(spark):
    female = {"prsn_gndr_id": "FEMALE"}
    p = persons(spark, [{"crash_id": 1, "drvr_lic_state_id": "A", **female}] * 3
                + [{"crash_id": 2, "drvr_lic_state_id": "B", **female},
                   {"crash_id": 3, "drvr_lic_state_id": "B", **female}])
    assert [tuple(r) for r in a.top_state_female(p).collect()] == [("B",)]
    tie = persons(spark, [{"crash_id": 1, "drvr_lic_state_id": "B", **female},
                          {"crash_id": 2, "drvr_lic_state_id": "A", **female},
                          {"crash_id": 3, "drvr_lic_state_id": None, **female}])
    assert [tuple(r) for r in a.top_state_female(tie).collect()] == [("A",)]
    assert a.top_state_female(persons(spark, [{"crash_id": 1, "prsn_gndr_id": "MALE"}])).count() == 0


def test_q4_null_addend_and_band_sizes(spark):
    u = units(spark, [{"crash_id": 1, "veh_make_id": "M", "tot_injry_cnt": 2, "death_cnt": None},
                      {"crash_id": 2, "veh_make_id": "M", "tot_injry_cnt": 1, "death_cnt": 1},
                      {"crash_id": 3, "veh_make_id": "N", "tot_injry_cnt": None, "death_cnt": 1}])
    assert dict(a.make_casualty_totals(u).collect()) == {"M": 2, "N": None}
    for makes, rows in ((20, 11), (7, 3), (4, 0)):
        u = units(spark, [{"crash_id": i, "veh_make_id": f"M{i:02d}", "tot_injry_cnt": i,
                           "death_cnt": 0} for i in range(makes)])
        band = a.make_casualty_band(u).collect()
        assert len(band) == rows
        if rows:
            assert band[0].Sum_injury == makes - 5


def test_q4_sum_does_not_wrap(spark):
    big = 2_000_000_000
    u = units(spark, [{"crash_id": 1, "veh_make_id": "M", "tot_injry_cnt": big, "death_cnt": big}])
    assert a.make_casualty_totals(u).collect()[0].Sum_injury == 2 * big


def test_q5_fan_out_ties_and_unpaired_units(spark):
    u = units(spark, [{"crash_id": 1, "veh_body_styl_id": "VAN"},
                      {"crash_id": 1, "veh_body_styl_id": "BUS"},
                      {"crash_id": 2, "veh_body_styl_id": "TRUCK"}])
    p = persons(spark, [{"crash_id": 1, "prsn_ethnicity_id": "A"},
                        {"crash_id": 1, "prsn_ethnicity_id": "B"}])
    got = rows_of(a.top_ethnicity_by_style(u, p))
    assert got == [("BUS", "A", 1), ("BUS", "B", 1), ("TRUCK", None, 0), ("VAN", "A", 1),
                   ("VAN", "B", 1)]


def test_q6_fan_out_and_third_factor_ignored(spark):
    u = units(spark, [{"crash_id": 1, "contrib_factr_1_id": "UNDER INFLUENCE - ALCOHOL"},
                      {"crash_id": 1, "contrib_factr_2_id": "HAD BEEN DRINKING"},
                      {"crash_id": 2, "contrib_factr_p1_id": "UNDER INFLUENCE - ALCOHOL"},
                      {"crash_id": 3, "contrib_factr_1_id": "under influence - alcohol"}])
    p = persons(spark, [{"crash_id": 1, "drvr_zip": "X"}, {"crash_id": 1, "drvr_zip": "Y"},
                        {"crash_id": 1, "drvr_zip": None}, {"crash_id": 2, "drvr_zip": "Z"},
                        {"crash_id": 3, "drvr_zip": "W"}])
    assert [r.drvr_zip for r in a.alcohol_zips(u, p).collect()] == ["X", "Y"]


def test_q7_threshold_first_digit_and_damage_rows(spark):
    ins = {"fin_resp_type_id": "LIABILITY INSURANCE POLICY"}
    u = units(spark, [{"crash_id": 1, "veh_dmag_scl_1_id": "DAMAGED 4", **ins},
                      {"crash_id": 2, "veh_dmag_scl_1_id": "DAMAGED 5", **ins},
                      {"crash_id": 3, "veh_dmag_scl_1_id": "DAMAGED 12", **ins},
                      {"crash_id": 4, "veh_dmag_scl_1_id": "NO DAMAGE", **ins},
                      {"crash_id": 5, "veh_dmag_scl_2_id": "DAMAGED 7 HIGHEST", **ins},
                      {"crash_id": 6, "veh_dmag_scl_1_id": "DAMAGED 6",
                       "fin_resp_type_id": "insurance"},
                      {"crash_id": 7, "veh_dmag_scl_1_id": "DAMAGED 6", **ins}])
    d = damages(spark, [{"crash_id": 5, "damaged_property": "NONE"},
                        {"crash_id": 7, "damaged_property": None}])
    assert a.severe_no_property(u, d).collect()[0][0] == 1
    assert rows_of(a.insured_severe_crashes_without_property(u, d)) == [(2,)]


def test_q8_triple_product_null_colour_and_licences(spark):
    u = units(spark, [{"crash_id": 1, "unit_nbr": n, "veh_make_id": "M", "veh_color_id": "BLK",
                       "veh_lic_state_id": "S"} for n in (1, 2)])
    drivers = [{"crash_id": 1, "prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE",
                "drvr_lic_cls_id": c} for c in ("CLASS C", "UNKNOWN")]
    others = [{"crash_id": 1, "prsn_type_id": "DRIVER", "drvr_lic_type_id": "DRIVER LICENSE",
               "drvr_lic_cls_id": None},
              {"crash_id": 1, "prsn_type_id": "DRIVER", "drvr_lic_type_id": "UNKNOWN",
               "drvr_lic_cls_id": "CLASS C"}]
    p = persons(spark, drivers + others)
    c = charges(spark, [{"crash_id": 1, "charge": "SPEEDING"}] * 3 + [{"crash_id": 1, "charge": "DWI"}])
    assert rows_of(a.speeding_makes(u, p, c)) == [("M", 12)]
    assert a.licensed_drivers(p).count() == 2


def test_q8_null_colour_takes_a_slot_but_matches_nothing(spark):
    rows = [{"crash_id": 100 + i, "veh_color_id": None} for i in range(20)]
    for i, colour in enumerate(f"C{n:02d}" for n in range(10)):
        rows += [{"crash_id": i, "veh_color_id": colour, "veh_lic_state_id": "S"}] * (10 - i)
    u = units(spark, rows)
    c = charges(spark, [{"crash_id": i, "charge": "X"} for i in range(10)])
    top = a.top_colours(u).collect()
    assert top[0].veh_color_id is None and len(top) == 10
    kept = a.units_in_top_colours_and_states(u, c)
    assert sorted({r.veh_color_id for r in kept.collect()}) == [f"C{n:02d}" for n in range(9)]


def test_results_do_not_depend_on_partitioning(spark):
    path = data_dir("odd")
    t = {n: read_table(spark, path, n) for n in ("crash_units", "crash_persons", "crash_charges")}
    shuffled = {n: df.repartition(7, F.rand(5)) for n, df in t.items()}
    for build in (lambda x: a.top_state_female(x["crash_persons"]),
                  lambda x: a.make_casualty_band(x["crash_units"]),
                  lambda x: a.speeding_makes(x["crash_units"], x["crash_persons"], x["crash_charges"]),
                  lambda x: a.top_ethnicity_by_style(x["crash_units"], x["crash_persons"])):
        assert [tuple(r) for r in build(t).collect()] == [tuple(r) for r in build(shuffled).collect()]


def test_duplicating_every_row_scales_measures(spark):
    path = data_dir("sf0.01")
    t = {n: read_table(spark, path, n) for n in ("crash_units", "crash_persons", "crash_charges",
                                                 "crash_damages")}
    twice = {n: df.unionAll(df) for n, df in t.items()}
    same = [lambda x: a.male_fatal_crashes(x["crash_persons"]),
            lambda x: a.motorcycle_crashes(x["crash_units"]),
            lambda x: a.top_state_female(x["crash_persons"]),
            lambda x: a.severe_no_property(x["crash_units"], x["crash_damages"])]
    for build in same:
        assert build(t).collect() == build(twice).collect()
    q4 = dict(a.make_casualty_totals(t["crash_units"]).collect())
    q4_twice = dict(a.make_casualty_totals(twice["crash_units"]).collect())
    assert q4_twice == {k: None if v is None else 2 * v for k, v in q4.items()}
    q5 = {(r[0], r[1]): r[2] for r in a.style_ethnicity_pair_counts(t["crash_units"], t["crash_persons"]).collect()}
    q5_twice = {(r[0], r[1]): r[2] for r in a.style_ethnicity_pair_counts(
        twice["crash_units"], twice["crash_persons"]).collect()}
    assert q5_twice == {k: 4 * v for k, v in q5.items()}
    q8 = dict(a.speeding_makes(t["crash_units"], t["crash_persons"], t["crash_charges"], k=1000).collect())
    q8_twice = dict(a.speeding_makes(twice["crash_units"], twice["crash_persons"],
                                     twice["crash_charges"], k=1000).collect())
    assert q8_twice == {k: 8 * v for k, v in q8.items()}


def test_plans_have_no_python_or_cartesian_nodes_and_start_no_job(spark):
    path = data_dir("sf0.001")
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup())
    built = [jobs.male_fatal_crashes(spark, path), jobs.motorcycle_crashes(spark, path),
             jobs.top_state_female(spark, path), jobs.make_casualty_band(spark, path),
             jobs.top_ethnicity_by_style(spark, path), jobs.alcohol_zips(spark, path),
             jobs.severe_no_property(spark, path), jobs.speeding_makes(spark, path),
             jobs.crash_worst_severity(spark, path)]
    assert len(tracker.getJobIdsForGroup()) == before
    for df in built:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                     "BroadcastNestedLoopJoin"):
            assert node not in plan


def test_pile_up_crash_is_counted_without_building_pairs(spark):
    # A made-up pile-up: 3000 units, 3000 licensed drivers and 3000 speeding charges in one
    # crash, next to an ordinary crash. Materialising the triples would take 2.7e10 rows.
    n = 3000
    base = spark.range(n)
    u = table(spark, "crash_units", [{"crash_id": 2, "veh_make_id": "B", "veh_color_id": "BLK",
                                     "veh_lic_state_id": "S"}]).unionByName(
        table(spark, "crash_units", []).unionByName(
            base.select(F.lit(1).cast("bigint").alias("crash_id"),
                        F.col("id").cast("int").alias("unit_nbr"),
                        F.lit("A").alias("veh_make_id"), F.lit("BLK").alias("veh_color_id"),
                        F.lit("S").alias("veh_lic_state_id")),
            allowMissingColumns=True))
    p = base.select(F.lit(1).cast("bigint").alias("crash_id"),
                    F.lit("DRIVER").alias("prsn_type_id"),
                    F.lit("DRIVER LICENSE").alias("drvr_lic_type_id"),
                    F.lit("CLASS C").alias("drvr_lic_cls_id"),
                    F.lit("X").alias("prsn_ethnicity_id"))
    p = table(spark, "crash_persons", [{"crash_id": 2, "prsn_type_id": "DRIVER",
                                        "drvr_lic_type_id": "DRIVER LICENSE",
                                        "drvr_lic_cls_id": "CLASS C"}]).unionByName(
        p, allowMissingColumns=True)
    c = table(spark, "crash_charges", [{"crash_id": 2, "charge": "SPEEDING"}]).unionByName(
        base.select(F.lit(1).cast("bigint").alias("crash_id"), F.lit("SPEEDING").alias("charge")),
        allowMissingColumns=True)
    assert rows_of(a.speeding_makes(u, p, c)) == [("A", n ** 3), ("B", 1)]
    pairs = dict(((r[0], r[1]), r[2]) for r in a.style_ethnicity_pair_counts(u, p).collect())
    assert pairs[(None, "X")] == n * n


def test_death_hours_need_exactly_hh_mm(spark):
    from crashlens.plans.profiles import death_hour_distribution

    killed = {"prsn_injry_sev_id": "KILLED"}
    p = persons(spark, [{"crash_id": 1, "prsn_death_time": t, **killed}
                        for t in ("00:00", "23:59", "12:30\n", " 12:30", "24:00", "7:05", "NA", None,
                                  "12:60", "23:05")]
                + [{"crash_id": 2, "prsn_death_time": "23:10"}])
    assert rows_of(death_hour_distribution(p)) == [(0, 1), (23, 2)]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"], ids=["small", "large"])
def test_pairing_analyses_shuffle_only_pre_aggregated_rows(spark, broadcast_limit):
    """Every hash shuffle in these plans moves aggregates, never raw rows.

    With automatic broadcasts off, the joins plan as they would on large
    tables (sort-merge joins, each side shuffled by crash).
    """
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    try:
        _check_pre_aggregated_shuffles(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _check_pre_aggregated_shuffles(spark):
    path = data_dir("sf0.001")
    built = {
        "style_ethnicity_pair_counts": jobs.style_ethnicity_pair_counts(spark, path),
        "alcohol_zips": jobs.alcohol_zips(spark, path),
        "plate_state_offence_counts": jobs.plate_state_offence_counts(spark, path),
        "speeding_makes": jobs.speeding_makes(spark, path),
        "crash_summary": jobs.distinct_crashes_per_table(spark, path),
    }
    for name, df in built.items():
        lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges, name
        for i in exchanges:
            assert "HashAggregate" in lines[i + 1], (name, lines[i], lines[i + 1])
