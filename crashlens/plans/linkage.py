"""Crashes linked through vehicles: the same VIN filed in more than one crash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components

PIECE = 6  # characters of a text that are taken out at once


def vin_linked_crash_groups(units: DataFrame) -> DataFrame:
    """Groups of crashes connected, directly or through a chain, by a shared VIN.

    One row per crash that shares a VIN (compared exactly) with another
    crash: its group's smallest crash id and the group's number of crashes.
    Only VINs seen in two or more crashes can link anything, so the graph is
    cut down to those before the iterations start.
    """
    edges = units.where(F.col("vin").isNotNull()).select("crash_id", "vin").distinct()
    shared = (edges.groupBy("vin").agg(F.count(F.lit(1)).alias("_crashes"))
                   .where(F.col("_crashes") >= 2).select("vin"))
    linked = edges.join(shared, "vin", "left_semi")
    groups = connected_components(linked, "crash_id", "vin")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_crashes"))
    return (groups.join(sizes, "component")
                  .select("crash_id", F.col("component").alias("group_id"), "group_crashes"))


# Reachability over crash pairs that share a VIN, closed recursively; fine for
# checking small tables, where components are small.
VIN_LINKED_CRASH_GROUPS_SQL = """
WITH RECURSIVE
edges AS (SELECT DISTINCT crash_id, vin FROM crash_units WHERE vin IS NOT NULL),
pairs AS (SELECT a.crash_id AS a, b.crash_id AS b
          FROM edges a JOIN edges b ON a.vin = b.vin AND a.crash_id <> b.crash_id),
reach(node, other) AS (
  SELECT a, b FROM pairs
  UNION
  SELECT r.node, p.b FROM reach r JOIN pairs p ON r.other = p.a),
groups AS (SELECT node AS crash_id, least(node, min(other)) AS group_id FROM reach GROUP BY node)
SELECT crash_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_crashes FROM groups
"""


def one_character_pairs(texts: DataFrame, text_col: str) -> DataFrame:
    """All pairs of texts of equal length that differ in exactly one character.

    Returns ``text_a`` (the smaller by code point), ``text_b`` and ``place``
    (from 1), each pair once, however often a text is repeated. NULL has no partner.

    Two texts differ at one place only if they are equal once that character is
    taken out. Then they are also equal without the whole piece of text around it. So
    every text is first filed under each of its pieces, with a hash of the rest, and most are
    alone there. Only those that aren't are filed with the rest of the text under each place
    of that piece where they differ, without moving them again. Texts filed together are pairs. Such
    a file holds at most one text for each character that may stand at its place, and
    nothing is compared in vain.
    """
    places = differing_places(texts.select(F.col(text_col).alias("text")))
    before, after = F.expr("left(text, place - 1)"), F.expr("substr(text, place + 1)")
    filed = (places.groupBy("piece", "rest", "place", before.alias("before"), after.alias("after"))
                   .agg(F.array_sort(F.collect_list("text")).alias("texts"))
                   .where(F.size("texts") > 1))
    firsts = filed.select("place", "texts", F.posexplode("texts").alias("at", "text_a"))
    later = F.slice("texts", F.col("at") + 2, F.size("texts"))
    return firsts.select("text_a", F.explode(later).alias("text_b"), "place")


def differing_places(texts: DataFrame) -> DataFrame:
    """Each ``text`` and ``piece`` with every ``place`` of that piece where texts differ.

    Compared are the texts with the same ``rest``: all but the piece. A text that is alone has none.
    """
    texts = texts.where(F.length("text") > 0).distinct()
    pieces = texts.select("text", F.explode(F.sequence(F.lit(1), F.length("text"), F.lit(PIECE)))
                                   .alias("piece"))
    rest = F.xxhash64(F.expr("left(text, piece - 1)"), F.expr(f"substr(text, piece + {PIECE})"))
    # Moved and sorted before single characters are taken out, which would travel along.
    filed = (pieces.withColumn("rest", rest).repartition("piece", "rest")
                   .sortWithinPartitions("piece", "rest"))
    together = Window.partitionBy("piece", "rest")
    codes = [F.ascii(F.expr(f"substr(text, piece + {i}, 1)")) for i in range(PIECE)]
    differ = F.array(*[F.when(F.min(c).over(together) < F.max(c).over(together), F.col("piece") + i)
                       for i, c in enumerate(codes)])
    return (filed.withColumn("places", F.array_compact(differ))
                 .select("piece", "rest", "text", F.explode("places").alias("place"))
                 .where(F.col("place") <= F.length("text")))
