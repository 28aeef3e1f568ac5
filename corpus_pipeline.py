"""Prepare a folder's documents for training: filter, deduplicate, clean, mix and shard.

``STAGES`` are applied in order to the table ``documents``. Each stage takes
(spark, documents, folder), reads what its predecessor wrote, and returns the
documents it keeps with their columns unchanged, whatever they are called; the last one adds
the shard.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.contamination import find_benchmark, is_contaminated
from crashlens.llm.mixing import mix_sources, repeated
from crashlens.llm.near_copies import without_near_copies
from crashlens.llm.quality import is_accepted, judge_documents
from crashlens.llm.sharding import assign_shards
from crashlens.llm.tables import table
from crashlens.session import stored


#: Columns that the stages read. All others are only carried along.
READ = ("doc_id", "text", "lang", "source")


def _unchanged(documents: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` with all further columns in one struct, where no name can clash."""
    further = [c for c in documents.columns if c not in READ]
    carried = [F.struct(*[F.col(f"`{c}`") for c in further]).alias("further")] if further else []
    rows = stage(documents.select(*READ, *carried))
    return rows.select([F.col(c) if c in READ else F.col("further")[c].alias(c)
                        for c in documents.columns])


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents judged to be of good quality and not toxic."""
    labels = table(spark, folder, "labels")
    return _unchanged(documents, lambda rows: judge_documents(rows, labels).where(is_accepted()))


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies (similarity 0.8 or more)."""
    return _unchanged(documents, without_near_copies)


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    benchmark = table(spark, folder, "benchmark")
    return _unchanged(documents,
                      lambda rows: find_benchmark(rows, benchmark).where(~is_contaminated()))


def mix(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Sources in their target shares; a document comes once for each time it is taken."""
    return _unchanged(documents,
                      lambda rows: repeated(mix_sources(rows, F.array("source"), ["doc_id"])))


def shard(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard of bounded size."""
    return assign_shards(documents, ["doc_id", "text"])


STAGES = [
    ("quality classifier", keep_good),
    ("near-copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the one before has written."""
    documents = table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
