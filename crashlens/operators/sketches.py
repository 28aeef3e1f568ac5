"""Mergeable sketches for counts that must not shuffle every distinct key.

Each sketch is built per task and merged, so the data moved is a fixed-size
summary per partition, however many distinct values the column holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hll_log_k(relative_error: float) -> int:
    """Register-count exponent of an HLL sketch whose standard error is ``relative_error``."""
    return max(4, min(21, math.ceil(math.log2((1.04 / relative_error) ** 2))))


def approx_distinct(col: str, relative_error: float = 0.01) -> Column:
    """HyperLogLog estimate of the distinct non-NULL values of ``col``, as a double.

    Uses the Apache DataSketches HLL sketch (``hll_sketch_agg``), sized so its
    standard error is at most ``relative_error`` (2^14 registers for 1%).
    Each task builds one sketch and the sketches are merged, so no distinct
    value is shuffled; the same binary sketches can also be stored and
    combined later with ``hll_union_agg``.
    """
    sketch = F.hll_sketch_agg(col, hll_log_k(relative_error))
    return F.hll_sketch_estimate(sketch).cast("double")


def approx_quantiles(df: DataFrame, group: str, value: Column, probabilities: list[float],
                     names: list[str], accuracy: int = 10_000) -> DataFrame:
    """Per group, approximate quantiles of ``value`` (NULL values ignored).

    Uses Spark's Greenwald-Khanna based ``percentile_approx``; a rank error
    of at most ``1 / accuracy`` of the group's size.
    """
    q = F.percentile_approx(value, probabilities, accuracy).alias("_q")
    out = df.where(value.isNotNull()).groupBy(group).agg(q)
    return out.select(group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
