"""Deterministic ranking: top-k, rank bands, best per group, global positions.

Rankings order by a measure, highest first with NULL last, and break ties by
the group value, lowest first with NULL last. That makes every result
independent of partitioning and of row order in the input.

None of these operators gathers its input in one task. A top-k or a band is
planned as ``TakeOrderedAndProject`` (each task keeps its best rows, then the
winners are merged); best-per-group is a window over a hash partitioning of
the group; global positions use a range partitioning and per-partition
offsets instead of a window without a partition key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import stored


def ranking_order(measure: str, keys: str | Sequence[str]) -> list[Column]:
    """Measure descending (NULL last), then each key ascending (NULL last)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def top_k(df: DataFrame, measure: str, keys: str | Sequence[str], k: int) -> DataFrame:
    """The ``k`` best rows by ``measure``, ties broken by ``keys``."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def rank_band(df: DataFrame, measure: str, keys: str | Sequence[str], first: int,
              last: int) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, both included), in rank order."""
    if first < 1 or last < first:
        raise ValueError(f"bad band {first}..{last}")
    return df.orderBy(*ranking_order(measure, keys)).offset(first - 1).limit(last - first + 1)


def best_per_group(df: DataFrame, groups: str | Sequence[str], measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the highest in their group; ties all stay.

    NULL group values form a group. Spark turns the rank filter into a
    per-partition group limit, so only the leaders of each task are shuffled
    further than the window's own exchange.
    """
    groups = [groups] if isinstance(groups, str) else list(groups)
    window = Window.partitionBy(*groups).orderBy(F.col(measure).desc_nulls_last())
    return (df.withColumn("_rank", F.dense_rank().over(window))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position",
                partitions: int | None = None) -> DataFrame:
    """Append 1-based positions of the rows in ``order``, without gaps.

    ``order`` must be a total order (end it with a unique key) for the
    numbering to be reproducible. Instead of a window over one partition,
    rows are range-partitioned and sorted within partitions; each row's
    index inside its partition comes from ``monotonically_increasing_id``,
    and the start of each partition comes from a small table of partition
    sizes (one row per partition), which is broadcast back.

    The range partitioning samples its input, and could cut it differently
    when run twice. So the partitioned rows are written once, with their row
    ids, when this is called, and both readers take them from there.
    """
    order = list(order)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("_row_id", F.monotonically_increasing_id()))
    ranged = stored(ranged, "ranked-rows")
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)
    ranged = ranged.withColumn("_part", part).withColumn("_local", local)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so a window over it is tiny.
    starts = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_start"),
    )
    return (ranged.join(F.broadcast(starts), "_part")
                  .withColumn(name, (F.col("_start") + F.col("_local") + 1).cast("int"))
                  .drop("_row_id", "_part", "_local", "_start"))


def keep_values_in(df: DataFrame, col: str, chosen: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals a value in ``chosen[col]``.

    Plain equality, so a NULL in ``chosen`` matches nothing. ``chosen`` must
    be bounded (a top-k list), which is what makes broadcasting it safe.
    """
    return df.join(F.broadcast(chosen.select(col)), col, "left_semi")
