"""Read the text and vector tables of a data folder, and carry their rows along.

Operators that add working columns pack the caller's columns into one struct
first, so that names can't clash.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drawn(share: float, seed: int, *keys: Column | str) -> Column:
    """Whether a row is among a ``share`` of all rows, by a hash of its keys.

    The whole hash is compared, so the smallest shares of the largest tables still hold rows.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(F.lit(seed), *keys) < int(share * 2.0 ** 64) - 2 ** 63


def packed(df: DataFrame, without: Collection[str] = ()) -> Column:
    """All columns of ``df`` but ``without``, as one struct column ``row``."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in without]).alias("row")


def unpacked(df: DataFrame, *more: Column | str) -> DataFrame:
    """The columns inside ``row``, followed by ``more``."""
    names = df.schema["row"].dataType.names
    return df.select(*[F.col("row")[c].alias(c) for c in names], *more)
