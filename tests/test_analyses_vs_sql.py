"""Each analysis equals its SQL statement, run by DuckDB on the same Parquet tables.

The SQL builds the many-to-many pairs with plain joins, so it checks the
per-crash counting that the Spark plans use instead.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_as_sql, data_dir, duck
from crashlens import jobs
from crashlens.plans import analyses as a

CASES = [
    (jobs.male_fatal_crashes, a.MALE_FATAL_CRASHES_SQL),
    (jobs.motorcycle_crashes, a.MOTORCYCLE_CRASHES_SQL),
    (jobs.top_state_female, a.TOP_STATE_FEMALE_SQL),
    (jobs.female_crashes_by_state, a.FEMALE_CRASHES_BY_STATE_SQL),
    (jobs.make_casualty_band, a.MAKE_CASUALTY_BAND_SQL),
    (jobs.make_casualty_totals, a.MAKE_CASUALTY_TOTALS_SQL),
    (jobs.make_casualty_ranking, a.MAKE_CASUALTY_RANKING_SQL),
    (jobs.top_ethnicity_by_style, a.TOP_ETHNICITY_BY_STYLE_SQL),
    (jobs.style_ethnicity_pair_counts, a.STYLE_ETHNICITY_PAIR_COUNTS_SQL),
    (jobs.alcohol_zips, a.ALCOHOL_ZIPS_SQL),
    (jobs.alcohol_units, a.ALCOHOL_UNITS_SQL),
    (jobs.severe_no_property, a.SEVERE_NO_PROPERTY_SQL),
    (jobs.unit_damage_digits, a.UNIT_DAMAGE_DIGITS_SQL),
    (jobs.severe_insured_units, a.SEVERE_INSURED_UNITS_SQL),
    (jobs.damaged_crash_ids, a.DAMAGED_CRASH_IDS_SQL),
    (jobs.insured_severe_crashes_without_property, a.INSURED_SEVERE_CRASHES_WITHOUT_PROPERTY_SQL),
    (jobs.top_colours, a.TOP_COLOURS_SQL),
    (jobs.colour_unit_counts, a.COLOUR_UNIT_COUNTS_SQL),
    (jobs.top_offence_states, a.TOP_OFFENCE_STATES_SQL),
    (jobs.plate_state_offence_counts, a.PLATE_STATE_OFFENCE_COUNTS_SQL),
    (jobs.licensed_drivers, a.LICENSED_DRIVERS_SQL),
    (jobs.speeding_charges, a.SPEEDING_CHARGES_SQL),
    (jobs.units_in_top_colours_and_states, a.UNITS_IN_TOP_COLOURS_AND_STATES_SQL),
    (jobs.speeding_makes, a.SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    path = data_dir(folder)
    assert_same_as_sql(job(spark, path), duck(path), sql)
