"""A history of deliveries gives back every state, on small made-up rows."""

from __future__ import annotations

import pytest

from conftest import rows_of, table
from crashlens.plans import history
from crashlens.sources.catalog import TABLE_NAMES, CrashTables


def _tables(spark, units) -> CrashTables:
    return CrashTables(*[table(spark, name, [dict(zip(("crash_id", "unit_nbr", "veh_make_id"), u))
                                             for u in units] if name == "crash_units" else [])
                         for name in TABLE_NAMES])


def _units(spark, folder, delivery):
    units = history.tables_after(spark, folder, delivery).units
    return rows_of(units.select("crash_id", "unit_nbr", "veh_make_id"))


def test_every_state_comes_back(spark, scratch):
    folder = f"{scratch}/history"
    notices = spark.createDataFrame([(2,), (2,), (8,)], "crash_id bigint")
    first = [(1, 1, "A"), (1, 1, "A"), (2, 1, "B"), (3, None, "C")]
    assert history.take_in(spark, folder, 10, _tables(spark, first))
    assert _units(spark, folder, 10) == first
    # The second delivery corrects crash 1, withdraws 2 and adds 4; the third files 2 again.
    assert history.take_in(spark, folder, 20, _tables(spark, [(1, 2, "X"), (4, 1, "D")]), notices)
    assert history.take_in(spark, folder, 30, _tables(spark, [(2, 5, "B")]))
    second, third = [(1, 2, "X"), (3, None, "C"), (4, 1, "D")], (2, 5, "B")
    assert _units(spark, folder, 10) == _units(spark, folder, 19) == first
    assert _units(spark, folder, 20) == second
    assert _units(spark, folder, 99) == sorted([*second, third])
    # Again under its number: nothing is added. A late delivery counts at its place.
    assert not history.take_in(spark, folder, 20, _tables(spark, []), notices)
    assert history.take_in(spark, folder, 15, _tables(spark, [(3, 1, "L"), (1, 9, "L")]))
    assert _units(spark, folder, 15) == [(1, 9, "L"), (2, 1, "B"), (3, 1, "L")]
    assert _units(spark, folder, 20) == [(1, 2, "X"), (3, 1, "L"), (4, 1, "D")]
    with pytest.raises(ValueError, match="nothing up to delivery 9"):
        history.tables_after(spark, folder, 9)


def test_rows_of_a_stopped_attempt_are_not_read(spark, scratch):
    folder = f"{scratch}/history"
    history.take_in(spark, folder, 1, _tables(spark, [(1, 1, "A")]))
    broken = _tables(spark, [(1, 1, "B")]).units
    broken.write.parquet(f"{folder}/crash_units.parquet/batch=stopped")
    assert _units(spark, folder, 1) == [(1, 1, "A")]


def test_same_tables_give_the_same_answers(spark):
    tables = _tables(spark, [(1, 1, "A"), (2, 1, None)])
    found = history.compare_reports(tables, tables).collect()
    assert found and {r.change for r in found} == {"same"}


def test_changes_between_states_lead_to_the_same_comparison(spark, scratch):
    def delivered(crashes, ethnicity, zip_code):
        rows = {
            "crash_units": [{"crash_id": c, "unit_nbr": n, "veh_body_styl_id": style,
                             "veh_make_id": f"M{c}", "veh_color_id": "RED", "veh_lic_state_id": "TX",
                             "contrib_factr_1_id": "HAD BEEN DRINKING"}
                            for c in crashes for n, style in enumerate(("VAN", None))],
            "crash_persons": [{"crash_id": c, "unit_nbr": 0, "prsn_ethnicity_id": ethnicity,
                               "drvr_zip": zip_code, "prsn_type_id": "DRIVER",
                               "drvr_lic_type_id": "DRIVER LICENSE", "drvr_lic_cls_id": "CLASS C"}
                              for c in crashes if c != 5],
            "crash_charges": [{"crash_id": c, "unit_nbr": 0, "charge": "SPEEDING"} for c in crashes]}
        return CrashTables(*[table(spark, name, rows.get(name, [])) for name in TABLE_NAMES])

    folder = f"{scratch}/history"
    notices = spark.createDataFrame([(3,)], "crash_id bigint")
    history.take_in(spark, folder, 1, delivered([1, 2, 2, 3, 5], "WHITE", "1"))
    history.take_in(spark, folder, 2, delivered([2, 4], "BLACK", "2"), notices)
    history.take_in(spark, folder, 3, delivered([4, 4, 6], "ASIAN", None))
    states = [history.tables_after(spark, folder, n) for n in (1, 3)]
    changes = history.changes_between(spark, folder, 1, 3)
    found = rows_of(history.compare_reports(*states, changes))
    assert found == rows_of(history.compare_reports(*states))
    assert {"added", "changed"} <= {row[-1] for row in found}
