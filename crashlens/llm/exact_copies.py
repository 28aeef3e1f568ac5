"""Find exact copies of texts by sorting them.

Texts are equal if they are the same after every run of white space has become
one blank. They are sorted by their content over all tasks:

1. splitters from a sample cut the order of all texts into ranges of about
   equally many rows, one for each task,
2. each task sorts its range, on disk where it has to, which puts equal texts
   side by side, and
3. every text is compared with its neighbour in full. Of a run of equal texts,
   the first row holds the smallest id.

The order goes by a text's opening, a hash of the whole text, the text itself
and the id. Splitters therefore stay small for texts of any length, and a text
that a third of all rows share is cut into as many ranges as its rows need.
Runs that reach the edge of a range are joined by their SHA-256; there are at
most two of them for each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.tables import packed, table, unpacked
from crashlens.session import stored

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
OPENING = 32  # characters of a text that splitters hold
ROWS = 50_000  # rows handed on at once


def normalised(text_col: str) -> Column:
    """The text with one blank for each run of white space; null counts as empty."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return F.regexp_replace(text, WHITE_SPACE, " ")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids, texts and digests: each row with the first id and the length of its run.

    The last run of a batch may go on in the next one. Only its ids are kept.
    """
    stretch = TaskContext.get().partitionId()
    held: list[pa.Array] = []  # ids of the run that is still open
    text = digest = None  # its text and digest
    edge = True  # whether it is the first run of the range

    def finished(ids: list[pa.Array], starts: np.ndarray, digests: pa.Array,
                 edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = pa.concat_arrays(ids)
        sizes = np.diff(starts, append=len(ids))
        run = np.repeat(np.arange(len(starts)), sizes)
        for begin in range(0, len(ids), ROWS):
            of = run[begin:begin + ROWS]
            yield pa.record_batch({
                "id": ids[begin:begin + ROWS], "keep_id": ids.take(pa.array(starts[of])),
                "group_size": pa.array(sizes[of], pa.int64()),
                "first": pa.array(starts[of] == np.arange(begin, begin + len(of))),
                "edge": pa.array(edges[of]), "stretch": pa.array(np.full(len(of), stretch), pa.int32()),
                "text_sha256": digests.take(pa.array(of))})

    for batch in batches:
        ids, texts, digests = batch.columns
        if not len(ids):
            continue
        starts = np.flatnonzero(pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)) + 1
        if held and texts[0].as_py() != text:
            starts = np.concatenate([[0], starts])
        if not held:
            digest = digests[0]
        if len(starts):
            before, last = sum(map(len, held)), int(starts[-1])
            begun = np.concatenate([[0], starts[:-1] + before]).astype(np.int64)
            yield from finished(
                [*held, ids[:last]], begun,
                pa.concat_arrays([pa.array([digest.as_py()], digests.type),
                                  digests.take(pa.array(starts[:-1]))]),
                np.arange(len(begun)) < edge)
            held, digest, edge = [], digests[last], False
            ids = ids[last:]
        held.append(ids)
        text = texts[-1].as_py()
    if held:
        yield from finished(held, np.zeros(1, np.int64), pa.array([digest.as_py()]), np.ones(1, bool))


def exact_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, the row with the same text that stays.

    Returns one row per row of ``documents``: the id under its own name,
    ``keep_id`` (the smallest id among the rows with this text),
    ``group_size`` (how many there are, this one included), ``kept`` and
    ``text_sha256`` (of the normalised text in UTF-8, lower-case hex). Null
    texts are empty texts, and all empty texts are equal. Ids may be of any
    type that can be sorted; null ids come last. Of rows that share both id
    and text, one is kept. Other columns take no part.
    """
    opening, whole = F.left("text", F.lit(OPENING)), F.xxhash64("text")
    named = documents.select(F.col(f"`{id_col}`").alias("id"), normalised(text_col).alias("text"))
    order = ["opening", "whole", F.col("id").asc_nulls_last()]
    ranges = (named.withColumns({"opening": opening, "whole": whole})
                   .repartitionByRange(*order)
                   .sortWithinPartitions("opening", "whole", "text", order[-1]))
    kind = documents.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("id", kind), T.StructField("keep_id", kind),
        T.StructField("group_size", T.LongType()), T.StructField("first", T.BooleanType()),
        T.StructField("edge", T.BooleanType()), T.StructField("stretch", T.IntegerType()),
        T.StructField("text_sha256", T.StringType())])
    rows = stored(ranges.select("id", "text", F.sha2("text", 256)).mapInArrow(_runs, schema),
                  "text-runs")
    across = rows.where("edge").groupBy("text_sha256").agg(
        F.min("keep_id").alias("lowest"), F.min("stretch").alias("begins"),
        F.sum(F.when(F.col("first"), F.col("group_size"))).alias("rows"))
    joined = rows.join(F.broadcast(across), "text_sha256", "left")  # two rows a task at most
    return joined.select(
        F.col("id").alias(id_col),
        F.when(F.col("begins").isNull(), F.col("keep_id")).otherwise(F.col("lowest")).alias("keep_id"),
        F.coalesce("rows", "group_size").alias("group_size"),
        (F.col("first") & (F.col("stretch") == F.coalesce("begins", "stretch"))).alias("kept"),
        "text_sha256")


def without_exact_copies(documents: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``documents`` with one row for each text, the one with the smallest id."""
    kept = exact_copies(documents, id_col, text_col).where("kept").select(
        F.col(f"`{id_col}`").alias("keep"), F.col("text_sha256").alias("digest"))
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), packed(documents),
                            F.sha2(normalised(text_col), 256).alias("text_sha256"))
    same = F.col("id").eqNullSafe(F.col("keep")) & (F.col("text_sha256") == F.col("digest"))
    return unpacked(rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_sha256"]))


def document_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents."""
    return exact_copies(table(spark, folder, "documents"))
