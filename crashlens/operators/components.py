"""Connected components of large graphs, as iterated DataFrame joins.

In each round every node points at the first of itself and its neighbours in some
order, and follows that node's pointer one step further. Then each link is moved
to what its ends point at, and links whose ends have become one are dropped. What is left is
a smaller graph with the same components. A component is done when it has no links left,
so later rounds handle only what is still open.

The first rounds take nodes in their own order, which settles links to a common smallest
node at once. A chain of rising nodes would hardly shrink that way. Later rounds
therefore take a random order, so their number is logarithmic for a graph of any
shape. Two rounds share an order, as a node with many neighbours takes two to settle.

Every round is written to the session's shared folder, so the plan does not grow with
the number of rounds and a lost executor recomputes one round, not the whole history.
The joins on a node are between plain stored rows, which lets adaptive execution split the
rows of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored

OWN_ORDER = 4  # rounds that take nodes in their own order


def pair_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Label each node named in ``pairs`` with the smallest node of its component.

    ``pairs`` links ``left`` with ``right``, in either direction, both of one
    orderable type. Returns ``node`` and ``component``. Pairs with a NULL end
    are ignored; a node paired with itself is its own component.
    """
    a, b = F.col(left), F.col(right)
    links = stored(pairs.where(a.isNotNull() & b.isNotNull())
                        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct(),
                   "links")
    rounds = []
    while not rounds or not links.isEmpty():
        turn = len(rounds)
        rounds.append(_pointers(links, lambda node: (
            node if turn < OWN_ORDER else F.xxhash64(node, F.lit(turn // 2)))))
        links = _moved(links, rounds[-1])
    smallest = len(rounds) <= OWN_ORDER
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("top"), F.col("top").alias("_last"))
        found = stored(rounds.pop().join(later, "top", "left")
                             .select("node", F.coalesce("_last", "top").alias("top")), "components")
    if smallest:
        return found.select("node", F.col("top").alias("component"))
    lowest = found.groupBy("top").agg(F.min("node").alias("component"))
    return stored(found.join(lowest, "top").select("node", "component"), "components")


def _pointers(links: DataFrame, order) -> DataFrame:
    """Each node of ``links`` and, as ``top``, what the first node around it points at."""
    def offer(node: str, other: str) -> DataFrame:
        return links.select(F.col(node).alias("node"), F.col(other).alias("up"))

    first: Column = F.min(F.struct(order(F.col("up")).alias("order"), "up"))["up"]
    ups = stored(offer("a", "b").unionByName(offer("b", "a")).unionByName(offer("a", "a"))
                 .unionByName(offer("b", "b")).groupBy("node").agg(first.alias("up")), "pointers")
    targets = ups.select(F.col("node").alias("up"), F.col("up").alias("top"))
    return stored(ups.join(targets, "up").select("node", "top"), "pointers")


def _moved(links: DataFrame, pointers: DataFrame) -> DataFrame:
    """``links`` between what their ends point at, without those that lead nowhere else."""
    ends = [pointers.select(F.col("node").alias(end), F.col("top").alias(f"_{end}")) for end in "ab"]
    return stored(links.join(ends[0], "a").join(ends[1], "b").where(F.col("_a") != F.col("_b"))
                       .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                       .distinct(), "links")


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label each node of ``edges`` (node, link pairs) with the smallest node of its component.

    Nodes (for example crashes) are linked through shared values of ``link``
    (for example VINs). Returns ``node`` and ``component``. ``node`` values
    must be orderable; pairs with a NULL node or link are ignored.

    A link's nodes are all paired with the smallest of them, so a link shared
    by a third of all nodes adds one pair per node.
    """
    held = stored(edges.where(F.col(link).isNotNull() & F.col(node).isNotNull())
                       .select(F.col(node).alias("_node"), F.col(link).alias("_link"))
                       .distinct(), "held-links")
    lowest = stored(held.groupBy("_link").agg(F.min("_node").alias("_lowest")), "lowest-nodes")
    pairs = held.join(lowest, "_link").select("_node", "_lowest")
    return pair_components(pairs, "_node", "_lowest").withColumnRenamed("node", node)
