"""Pair people who differ in one respect with others who are alike otherwise."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.cleaning import clean_int
from crashlens.functions.predicates import is_killed
from crashlens.plans.profiles import MOTORCYCLE_RIDER

STRATUM = ["prsn_gndr_id", "drvr_lic_cls_id"]
PARTS = 64  # tasks that the riders of one age and stratum are numbered in
_SPANS = ("prsn_gndr_id string, drvr_lic_cls_id string, bare boolean, age int, part int, "
          "first long, last long, shift long")


def matched_spans(bare: list[tuple[int, int]], worn: list[tuple[int, int]],
                  apart: int) -> Iterator[tuple[int, int, int]]:
    """Match two lists of (age, number of riders), ascending by age, with as many pairs as possible.

    Yields (rank in ``bare``, rank in ``worn``, number of pairs) for riders
    ranked by age. The youngest rider left takes the youngest partner within
    ``apart`` years; no other choice could leave more partners for the rest.
    """
    i = j = rank_a = rank_b = 0
    left_a, left_b = bare[0][1] if bare else 0, worn[0][1] if worn else 0
    while i < len(bare) and j < len(worn):
        gap = worn[j][0] - bare[i][0]
        n = min(left_a, left_b) if abs(gap) <= apart else 0
        if n:
            yield rank_a, rank_b, n
        skip_a, skip_b = (n, n) if n else (left_a, 0) if gap > 0 else (0, left_b)
        rank_a, rank_b, left_a, left_b = rank_a + skip_a, rank_b + skip_b, left_a - skip_a, left_b - skip_b
        if not left_a:
            i += 1
            left_a = bare[i][1] if i < len(bare) else 0
        if not left_b:
            j += 1
            left_b = worn[j][1] if j < len(worn) else 0


def _spans(apart: int):
    """For a stratum's counts, which numbers of riders are paired, and the pair they belong to."""
    def spans(counts: pd.DataFrame) -> pd.DataFrame:
        out = []
        sides = {side: counts[counts["bare"] == side].sort_values(["age", "part"]) for side in (True, False)}
        ages = {side: list(rows.groupby("age")["riders"].sum().items()) for side, rows in sides.items()}
        matched = list(matched_spans(ages[True], ages[False], apart))
        for side, rows in sides.items():
            starts = [(pair[0] if side else pair[1], pair[2]) for pair in matched]
            pairs, sofar = [], 0
            for start, n in starts:
                pairs.append((start, start + n, sofar))
                sofar += n
            begin = at = 0
            for age, part, riders in zip(rows["age"], rows["part"], rows["riders"]):
                end = begin + riders
                while at < len(pairs) and pairs[at][1] <= begin:
                    at += 1
                k = at
                while k < len(pairs) and pairs[k][0] < end:
                    start, stop, pair = pairs[k]
                    first, last = max(start, begin), min(stop, end)
                    # Rider number r of this part (from 1) belongs to pair r + shift.
                    out.append((side, age, part, first - begin + 1, last - begin,
                                pair + begin - start - 1))
                    k += 1
                begin = end
        found = pd.DataFrame(out, columns=["bare", "age", "part", "first", "last", "shift"])
        for c in STRATUM:
            found[c] = counts[c].iloc[0]
        return found[[*STRATUM, "bare", "age", "part", "first", "last", "shift"]]

    return spans


def helmet_matched_riders(persons: DataFrame, apart: int = 3) -> DataFrame:
    """Pairs of motorcycle drivers without and with a helmet, alike otherwise.

    Both have the same gender and licence class, and ages at most ``apart``
    years apart. Nobody is in two pairs, and there are as many pairs as
    possible. Repeated rows are one rider. Who is paired with whom goes by age and by
    a hash of the riders' numbers, never by what happened to them.

    Only counts by age are matched. Riders are then numbered within their
    age, in several parts, and join their pair by number.
    """
    helmet = (F.when(F.col("prsn_helmet_id") == "NOT WORN", True)
               .when(F.col("prsn_helmet_id").isin("WORN, DAMAGED", "WORN, NOT DAMAGED"), False))
    draw = F.xxhash64("crash_id", "unit_nbr", "prsn_nbr")
    riders = (persons.where(F.col("prsn_type_id") == MOTORCYCLE_RIDER).distinct()
              .select("crash_id", "unit_nbr", "prsn_nbr", *STRATUM, helmet.alias("bare"),
                      clean_int("prsn_age").alias("age"),
                      F.coalesce(is_killed(), F.lit(False)).alias("killed"),
                      draw.alias("draw"), F.pmod(draw, F.lit(PARTS)).cast("int").alias("part"))
              .dropna(subset=[*STRATUM, "bare", "age"]))
    cell = [*STRATUM, "bare", "age", "part"]
    spans = (riders.groupBy(*cell).agg(F.count(F.lit(1)).alias("riders"))
                   .groupBy(*STRATUM).applyInPandas(_spans(apart), _SPANS))
    numbered = riders.withColumn("number", F.row_number().over(Window.partitionBy(*cell).orderBy("draw")))
    paired = (numbered.join(spans, cell)
                      .where(F.col("number").between(F.col("first"), F.col("last")))
                      .withColumn("pair", F.col("number") + F.col("shift")))

    def side(bare: bool, name: str) -> DataFrame:
        return paired.where(F.col("bare") == bare).select(
            *STRATUM, "pair", *[F.col(c).alias(f"{name}_{c}")
                                for c in ("crash_id", "unit_nbr", "prsn_nbr", "age", "killed")])

    return side(True, "bare").join(side(False, "worn"), [*STRATUM, "pair"]).drop(*STRATUM, "pair")
