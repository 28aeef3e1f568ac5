"""The three pairing analyses with persons and charges matched to their own unit.

The core analyses pair rows of the same crash, so a make is also credited with
the persons and charges of the other vehicles. Here rows must agree in the
unit number too, and a make answers only for its own driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.crash_pairs import UNIT_KEY
from crashlens.plans import analyses


def unit_matched_report(units: DataFrame, persons: DataFrame, charges: DataFrame) -> DataFrame:
    """Top ethnicity per style (q5), alcohol ZIPs (q6) and speeding makes (q8) by unit.

    One row for each result row: ``value_1`` is the style, ZIP or make,
    ``value_2`` the ethnicity, ``measure`` the pairs or triples counted.
    """
    def part(name: str, result: DataFrame, value_1: str, measure: str,
             value_2: str | None = None) -> DataFrame:
        second = F.col(value_2) if value_2 else F.lit(None).cast("string")
        return result.select(F.lit(name).alias("analysis"), F.col(value_1).alias("value_1"),
                             second.alias("value_2"), F.col(measure).alias("measure"))

    ethnicity = analyses.top_ethnicity_by_style(units, persons, UNIT_KEY)
    zips = analyses.alcohol_zip_counts(units, persons, key=UNIT_KEY)
    makes = analyses.speeding_makes(units, persons, charges, key=UNIT_KEY)
    return (part("q5", ethnicity, "veh_body_styl_id", "crashes", "prsn_ethnicity_id")
            .unionAll(part("q6", zips, "drvr_zip", "pairs"))
            .unionAll(part("q8", makes, "veh_make_id", "speeding_offences")))


UNIT_MATCHED_REPORT_SQL = f"""
WITH ethnicity AS (
  SELECT u.veh_body_styl_id, p.prsn_ethnicity_id, count(p.crash_id) AS n
  FROM crash_units u LEFT JOIN crash_persons p
    ON p.crash_id = u.crash_id AND p.unit_nbr = u.unit_nbr
  GROUP BY 1, 2),
zips AS (
  SELECT p.drvr_zip, count(*) AS n
  FROM ({analyses.ALCOHOL_UNITS_SQL}) u JOIN crash_persons p USING (crash_id, unit_nbr)
  WHERE p.drvr_zip IS NOT NULL
  GROUP BY 1 ORDER BY n DESC, p.drvr_zip LIMIT 5),
states AS (
  SELECT u.veh_lic_state_id, count(c.charge) AS n
  FROM crash_units u JOIN crash_charges c USING (crash_id, unit_nbr)
  GROUP BY 1 ORDER BY n DESC, u.veh_lic_state_id ASC NULLS LAST LIMIT 25),
makes AS (
  SELECT u.veh_make_id, count(*) AS n
  FROM crash_units u
  JOIN ({analyses.LICENSED_DRIVERS_SQL}) d USING (crash_id, unit_nbr)
  JOIN ({analyses.SPEEDING_CHARGES_SQL}) s USING (crash_id, unit_nbr)
  WHERE u.veh_color_id IN (SELECT veh_color_id FROM ({analyses.TOP_COLOURS_SQL}))
    AND u.veh_lic_state_id IN (SELECT veh_lic_state_id FROM states)
  GROUP BY 1 ORDER BY n DESC, u.veh_make_id ASC NULLS LAST LIMIT 5)
SELECT 'q5' AS analysis, veh_body_styl_id AS value_1, prsn_ethnicity_id AS value_2, n AS measure
FROM (SELECT *, max(n) OVER (PARTITION BY veh_body_styl_id) AS best FROM ethnicity) WHERE n = best
UNION ALL SELECT 'q6', drvr_zip, NULL, n FROM zips
UNION ALL SELECT 'q8', veh_make_id, NULL, n FROM makes
"""
