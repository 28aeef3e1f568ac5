"""Case files, factor sets, mistyped VINs, matched riders, rate intervals and sessions.

Each is compared with a plain Python version, on made-up rows or the small test tables.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of, table
from crashlens import jobs
from crashlens.plans import case_files, factor_sets, intervals, linkage, matching
from crashlens.sources.catalog import load_crash_tables

NULL_FIRST = lambda x: tuple((v is not None, NULL_FIRST(v) if isinstance(v, (tuple, list)) else v)
                             for v in x)


def plain(value):
    """Rows and lists as tuples and lists."""
    if isinstance(value, list):
        return [plain(v) for v in value]
    return tuple(plain(v) for v in value) if isinstance(value, tuple) else value


def expected_case_files(units, persons, charges, damages):
    units, persons, charges, damages = map(lambda t: set(t.collect()), (units, persons, charges, damages))
    ordered = lambda entries: sorted(entries, key=NULL_FIRST)
    found, used, placed = defaultdict(lambda: [[], [], [], []]), set(), set()

    def of(p):
        mine = [c for c in charges if (c.crash_id, c.unit_nbr, c.prsn_nbr) == (p.crash_id, p.unit_nbr, p.prsn_nbr)
                and None not in (p.unit_nbr, p.prsn_nbr)]
        used.update(mine)
        texts = [x for (x,) in ordered([(c.charge,) for c in mine])]
        return p.prsn_nbr, p.prsn_type_id, p.prsn_injry_sev_id, texts

    people = {p: of(p) for p in persons}
    for u in units:
        mine = [p for p in persons if (p.crash_id, p.unit_nbr) == (u.crash_id, u.unit_nbr)
                and u.unit_nbr is not None]
        placed.update(mine)
        found[u.crash_id][0].append((u.unit_nbr, u.veh_make_id, u.veh_body_styl_id, u.death_cnt,
                                     ordered([people[p] for p in mine])))
    for p in persons - placed:
        found[p.crash_id][1].append((p.unit_nbr, *people[p]))
    for c in charges - used:
        found[c.crash_id][2].append((c.unit_nbr, c.prsn_nbr, c.charge))
    for d in damages:
        found[d.crash_id][3].append((d.damaged_property,))
    return {c: [ordered(x) for x in lists[:3]] + [[d for (d,) in ordered(lists[3])]]
            for c, lists in found.items()}


def test_case_files_hold_every_row_once(spark):
    t = load_crash_tables(spark, data_dir("odd"))
    some = [df.where("crash_id % 20 = 0") for df in (t.units, t.persons, t.charges, t.damages)]
    odd = [table(spark, "crash_units", [{"crash_id": 5, "unit_nbr": 1}, {"crash_id": 5}]),
           table(spark, "crash_persons", [{"crash_id": 5, "unit_nbr": 1}, {"crash_id": 5, "prsn_nbr": 1}]),
           table(spark, "crash_charges", [{"crash_id": 5, "unit_nbr": 1}, {"crash_id": 5, "charge": "B"}]),
           table(spark, "crash_damages", [{"crash_id": 5}, {"crash_id": 5, "damaged_property": "X"}])]
    tables = [a.unionAll(b).unionAll(b) for a, b in zip(some, odd)]
    found = {r.crash_id: [plain(x) for x in tuple(r)[1:]]
             for r in case_files.crash_case_files(*tables).collect()}
    assert found == expected_case_files(*tables)


def test_case_files_put_a_bounded_number_of_rows_together_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(case_files, "TASK_ROWS", 100)
    units = table(spark, "crash_units", [{"crash_id": i, "unit_nbr": 1} for i in range(1000)])
    others = [table(spark, name, []) for name in ("crash_persons", "crash_charges", "crash_damages")]
    records = case_files.crash_case_files(units, *others)
    sizes = records.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 5 and sum(row["count"] for row in sizes) == 1000


def test_factor_sets_of_any_size(spark):
    draw = random.Random(8)
    labels = ["NA", "A", "B", "C", "D", "E", None]
    units = [{"crash_id": draw.randrange(60), **{f"contrib_factr_{c}_id": draw.choice(labels) for c in ("1", "2", "p1")},
              "death_cnt": draw.choice([0, 0, 1, None])} for _ in range(100)]
    units += [{"crash_id": 99, "contrib_factr_1_id": f"F{i:02}"} for i in range(40)]  # a pile-up
    persons = [{"crash_id": c, "prsn_injry_sev_id": "KILLED"} for c in (1, 2, 777)]
    held, fatal = defaultdict(set), {1, 2, 777}
    for u in units:
        held[u["crash_id"]] |= {u.get(f"contrib_factr_{c}_id") for c in ("1", "2", "p1")} - {None}
        fatal |= {u["crash_id"]} if u.get("death_cnt") else set()
    counts, deadly = Counter(), Counter()
    for crash, factors in held.items():
        for n in range(1, 7):
            for some in combinations(sorted(factors) if crash != 99 else [], n):
                counts[some] += 1
                deadly[some] += crash in fatal
    expected = {(some, n, deadly[some]) for some, n in counts.items() if 20 * n >= len(held)}
    found = factor_sets.deadly_factor_sets(table(spark, "crash_units", units),
                                           table(spark, "crash_persons", persons), one_in=20).collect()
    assert {(tuple(r.factors), r.crashes, r.fatal_crashes) for r in found} == expected
    assert len(found) == len(expected) and max(len(r.factors) for r in found) > 2
    assert all(r.fatal_share == r.fatal_crashes / r.crashes for r in found)
    none = factor_sets.deadly_factor_sets(table(spark, "crash_units", []), table(spark, "crash_persons", []))
    assert none.count() == 0


def test_texts_that_differ_in_one_character(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice("AB0é🚗") for _ in range(draw.randrange(6))) for _ in range(300)] + [None]
    found = linkage.one_character_pairs(spark.createDataFrame([(t,) for t in texts], "vin string"), "vin")
    expected = set()
    for a, b in combinations(sorted({t for t in texts if t}), 2):
        places = [i for i, (x, y) in enumerate(zip(a, b), 1) if x != y]
        if len(a) == len(b) and len(places) == 1:
            expected.add((a, b, places[0]))
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)


def most_pairs(bare, worn, apart=3):
    """The greatest number of pairs, by augmenting paths."""
    partner = {}

    def place(i, tried):
        for j, age in enumerate(worn):
            if abs(age - bare[i]) <= apart and j not in tried:
                tried.add(j)
                if j not in partner or place(partner[j], tried):
                    partner[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(bare)))


def test_as_many_riders_are_matched_as_possible(spark):
    draw = random.Random(5)
    rider = lambda i: {
        "crash_id": i, "unit_nbr": 1, "prsn_nbr": 1, "prsn_type_id": "DRIVER OF MOTORCYCLE TYPE VEHICLE",
        "prsn_gndr_id": draw.choice(["MALE", "MALE", "FEMALE", None]), "drvr_lic_cls_id": draw.choice("AC"),
        "prsn_age": draw.choice([str(draw.randrange(16, 80)), "NA", " 41", "23.5"]),
        "prsn_injry_sev_id": draw.choice(["KILLED", "NA", None]),
        "prsn_helmet_id": draw.choice(["NOT WORN", "WORN, DAMAGED", "WORN, NOT DAMAGED", "NA", None])}
    rows = [rider(i) for i in range(700)]
    pairs = matching.helmet_matched_riders(table(spark, "crash_persons", rows + rows[:50])).collect()
    by_id = {r["crash_id"]: r for r in rows}
    sides = defaultdict(lambda: ([], []))
    for r in rows:
        age = {"NA": None, " 41": 41, "23.5": 23}.get(r["prsn_age"], r["prsn_age"])
        if r["prsn_gndr_id"] and age and r["prsn_helmet_id"] not in ("NA", None):
            sides[r["prsn_gndr_id"], r["drvr_lic_cls_id"]][r["prsn_helmet_id"] != "NOT WORN"].append(int(age))
    assert len(pairs) == sum(most_pairs(*s) for s in sides.values()) > 50
    ids = [p.bare_crash_id for p in pairs] + [p.worn_crash_id for p in pairs]
    assert len(ids) == len(set(ids))
    for p in pairs:
        a, b = by_id[p.bare_crash_id], by_id[p.worn_crash_id]
        assert a["prsn_helmet_id"] == "NOT WORN" and b["prsn_helmet_id"].startswith("WORN")
        assert all(a[c] == b[c] for c in ("prsn_gndr_id", "drvr_lic_cls_id"))
        assert abs(p.bare_age - p.worn_age) <= 3
        assert (p.bare_killed, p.worn_killed) == tuple(x["prsn_injry_sev_id"] == "KILLED" for x in (a, b))


def test_intervals_match_redrawing_crash_by_crash(spark):
    persons = load_crash_tables(spark, data_dir("sf0.1")).persons.select(
        "crash_id", "prsn_ejct_id", "prsn_injry_sev_id", "prsn_rest_id", "prsn_helmet_id", "prsn_type_id")
    found = intervals.fatality_rate_intervals(persons).collect()
    assert all(0 <= r.low <= r.high <= 1 for r in found)
    large = [r for r in found if r.attribute == "prsn_ejct_id" and r.killed >= 100]
    assert large
    rows = persons.toPandas()
    codes, crashes = rows["crash_id"].factorize()
    random_ = np.random.default_rng(1)
    weights = np.stack([np.bincount(random_.integers(0, len(crashes), len(crashes)), minlength=len(crashes))
                        for _ in range(1500)])
    for r in large:
        group = (rows["prsn_ejct_id"].isna() if r.value is None else rows["prsn_ejct_id"] == r.value).to_numpy()
        people = np.bincount(codes[group], minlength=len(crashes))
        dead = np.bincount(codes[group & (rows["prsn_injry_sev_id"] == "KILLED").to_numpy()], minlength=len(crashes))
        low, high = np.quantile((weights @ dead) / (weights @ people), [0.025, 0.975])
        assert abs(r.low - low) < 0.15 * (high - low) > abs(r.high - high)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rerun_of_matching_agrees(spark, folder):
    assert rows_of(jobs.helmet_matched_riders(spark, data_dir(folder))) == rows_of(
        jobs.helmet_matched_riders(spark, data_dir(folder)))
