"""Counts over many-to-many joins on the crash key, without building the pairs.

Several analyses pair every row of one table with every row of another that
shares a ``crash_id`` (and, where asked, the unit number) and then only count
the pairs per group. Building those pairs costs the product of the row counts of each
crash, which explodes for a pile-up crash with many units, persons and
charges. Here each side is first counted per crash and group value (a
partial aggregation that also collapses a hot crash before it is shuffled),
the counts are joined on the crash, and the products are summed. The result
equals the count over the full pairing, including repeated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CRASH_KEY = ("crash_id",)
UNIT_KEY = ("crash_id", "unit_nbr")


@dataclass
class Side:
    """One table taking part in a pairing.

    ``groups`` are its columns that the result is grouped by. ``counted``
    decides which of its rows count: by default every row does, and a column
    or expression makes only rows where it is not NULL count (a row that
    does not count still makes its crash match, as in a join followed by
    ``count(column)``).
    """

    df: DataFrame
    groups: Sequence[str] = field(default_factory=tuple)
    counted: Column | None = None


def per_key_counts(side: Side, key: Sequence[str], weight_name: str) -> DataFrame:
    """Rows of one side counted per key and group value."""
    weight = F.count(F.lit(1)) if side.counted is None else F.count(side.counted)
    return side.df.groupBy(*key, *side.groups).agg(weight.alias(weight_name))


def pair_counts(sides: Sequence[Side], name: str, key: Sequence[str] = CRASH_KEY,
                keep_unmatched_first: bool = False) -> DataFrame:
    """Count the row combinations of ``sides`` that share ``key``, per group.

    The result has the group columns of every side, in order, and ``name``.
    With ``keep_unmatched_first``, key values of the first side that no other
    side has still form groups (their other group columns are NULL) with a
    count of 0, like a right outer join counting a column of the other side.
    A NULL in any key column pairs with nothing.
    """
    if len(sides) < 2:
        raise ValueError("need at least two sides")
    weights = [f"_w{i}" for i in range(len(sides))]
    counted = [per_key_counts(s, key, w) for s, w in zip(sides, weights)]
    how = "left" if keep_unmatched_first else "inner"
    joined = reduce(lambda acc, df: acc.join(df, list(key), how), counted)
    product = reduce(lambda a, b: a * b, (F.col(w) for w in weights))
    groups = [g for s in sides for g in s.groups]
    return joined.groupBy(*groups).agg(F.coalesce(F.sum(product), F.lit(0)).alias(name))
