"""How certain fatality rates are, as persons of one crash share its circumstances.

A rate's interval comes from redrawing whole crashes with replacement. For that
it is enough to know how many crashes have so many persons of a group and so many killed
among them. Spark counts these combinations; the redrawing then works on a
short list, however many crashes there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_killed
from crashlens.plans.profiles import MOTORCYCLE_RIDER

DRAWS = 10_000
_RATES = ("attribute string, value string, persons long, killed long, fatality_rate double, "
          "low double, high double")


def redrawn_rates(persons: np.ndarray, killed: np.ndarray, crashes: np.ndarray, others: int,
                  draws: int = DRAWS, seed: int = 0) -> np.ndarray:
    """Rates of killed persons in ``draws`` redrawn samples, without those that hold no person.

    ``crashes`` have so many ``persons`` and so many ``killed``; ``others`` have none.
    """
    random, total = np.random.default_rng(seed), int(crashes.sum()) + others
    people, dead = np.zeros(draws), np.zeros(draws)
    left, rest = np.full(draws, total), total
    for p, k, n in zip(persons, killed, crashes):  # a multinomial draw, one combination after another
        times = random.binomial(left, n / rest)
        left, rest = left - times, rest - int(n)
        people += times * p
        dead += times * k
    return dead[people > 0] / people[people > 0]


def _interval(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["persons", "killed"])
    persons, killed, crashes = (group[c].to_numpy(np.int64) for c in ("persons", "killed", "crashes"))
    others = int(group["all_crashes"].iloc[0]) - int(crashes.sum())
    low, high = np.quantile(redrawn_rates(persons, killed, crashes, others), [0.025, 0.975])
    people, dead = int(persons @ crashes), int(killed @ crashes)
    return pd.DataFrame({"attribute": group["attribute"].iloc[:1], "value": group["value"].iloc[:1],
                         "persons": people, "killed": dead, "fatality_rate": dead / people,
                         "low": low, "high": high})


def fatality_rate_intervals(persons: DataFrame) -> DataFrame:
    """Fatality rates by restraint, ejection and helmet use, with their 95% intervals.

    Helmets are judged among motorcycle drivers. NULL is a value of its own. The same data
    always give the same intervals.
    """
    rows = {"prsn_rest_id": persons, "prsn_ejct_id": persons,
            "prsn_helmet_id": persons.where(F.col("prsn_type_id") == MOTORCYCLE_RIDER)}

    def combinations(attribute: str) -> DataFrame:
        held = rows[attribute].groupBy(F.col(attribute).alias("value"), "crash_id").agg(
            F.count(F.lit(1)).alias("persons"), F.count_if(is_killed()).alias("killed"))
        every = rows[attribute].agg(F.count_distinct("crash_id")).scalar()
        return (held.groupBy("value", "persons", "killed").agg(F.count(F.lit(1)).alias("crashes"))
                    .select(F.lit(attribute).alias("attribute"), "*", every.alias("all_crashes")))

    listed = reduce(DataFrame.unionAll, map(combinations, rows))
    return listed.groupBy("attribute", "value").applyInPandas(_interval, _RATES)
