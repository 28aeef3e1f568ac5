"""Read large CSV files with line breaks inside quotes in many tasks.

A reader that starts in the middle of a file can't tell whether the next line
break ends a record. Counting quotes tells: a line break ends a record if the
number of quotes before it in the file is even.

1. Every block of a file counts its quotes. Summed up in order, they say which
   blocks begin inside quotes.
2. Every block then joins its own lines to records. Only what reaches over its
   edges, two pieces at most, is joined to the pieces of other blocks.
3. Spark parses the records.

Most files have no line break within a text. Each of their lines is a record, which
one look at the quotes tells; Spark's own reader takes them without these steps.

Files must follow RFC 4180: a text with a quote is quoted, and the quote in it
is doubled. A stray quote would turn the rest of its file inside out; read such
files with ``multiLine``, one task for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.sources.csv import CSV_READ_OPTIONS, read_csv

_PIECES = "record string, file string, block long, begins boolean, header boolean"


class _Block:
    """The lines of one block, read in order and joined to records."""

    def __init__(self, file: str, start: int, inside: bool):
        self.file, self.start = file, start
        self.quotes = int(inside)  # so far, even or odd
        self.begins = not inside  # whether the open record begins in this block
        self.lines: list[str] = []
        self.header = start == 0  # the file's first record is still to come

    def read(self, lines: pa.Array, quotes: np.ndarray) -> Iterator[pa.RecordBatch]:
        before = (self.quotes + np.cumsum(quotes) - quotes) % 2
        whole = (before == 0) & (quotes % 2 == 0)
        if self.header and len(lines):
            whole[0] = False
        yield self._records(lines.filter(pa.array(whole)))
        for i in np.flatnonzero(~whole):
            if before[i] == 0:
                self.begins = True
            self.lines.append(lines[i].as_py())
            if (before[i] + quotes[i]) % 2 == 0:
                yield self._piece() if not self.begins else self._joined()
                self.lines, self.begins, self.header = [], True, False
        self.quotes = int(self.quotes + quotes.sum()) % 2

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.lines:
            yield self._piece()

    def _joined(self) -> pa.RecordBatch:
        return self._records(pa.array([] if self.header else ["\n".join(self.lines)], pa.string()))

    def _records(self, records: pa.Array) -> pa.RecordBatch:
        none = lambda kind: pa.nulls(len(records), kind)
        return pa.record_batch({"record": records, "file": none(pa.string()), "block": none(pa.int64()),
                                "begins": none(pa.bool_()), "header": none(pa.bool_())})

    def _piece(self) -> pa.RecordBatch:
        return pa.record_batch({"record": ["\n".join(self.lines)], "file": [self.file],
                                "block": [self.start], "begins": [self.begins],
                                "header": [self.header]})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that lie within a block, and pieces of those that don't (with ``file`` set)."""
    block = None
    for batch in batches:
        lines, files, starts, inside, quotes = batch.columns
        starts, quotes = starts.to_numpy(), quotes.to_numpy()
        codes = files.dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((np.diff(starts) != 0) | (np.diff(codes) != 0)) + 1
        for low, high in zip([0, *edges], [*edges, len(starts)]):
            if low == high:
                continue
            key = (files[low].as_py(), int(starts[low]))
            if block is None or (block.file, block.start) != key:
                if block is not None:
                    yield from block.rest()
                block = _Block(*key, inside[low].as_py())
            yield from block.read(lines[low:high], quotes[low:high])
    if block is not None:
        yield from block.rest()


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files, with their file, their block and the number of their quotes."""
    text = F.col("value")
    return spark.read.option("lineSep", "\n").text(path).select(
        text, F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        (F.length(text) - F.length(F.replace(text, F.lit('"')))).cast("long").alias("quotes"))


def files_to_join(spark: SparkSession, path: str) -> list[str]:
    """The CSV files in which a line may not be a record: with a text over several lines,
    a carriage return within a line, or a blank line."""
    text = F.col("value")
    returns = text.contains("\r") & text.rlike("(?s)\r.")
    whole = (F.col("quotes") % 2 == 0) & ~returns & text.rlike(r"[^\x00-\x20]")
    return [row.file for row in _lines(spark, path).where(~whole).select("file").distinct().collect()]


def csv_records(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """The records of CSV files as texts in a column ``record``, without the header.

    ``files`` names those below ``path`` to read; without it, all are.
    """
    lines = _lines(spark, path)
    if files is not None:
        lines = lines.where(F.col("file").isin(files))
    counted = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    inside = (counted.withColumn("inside", F.sum("quotes").over(earlier) % 2 == 1)
                     .where("inside").select("file", "block", "inside"))
    pieces = (lines.join(F.broadcast(inside), ["file", "block"], "left")  # one row a block at most
                   .select("value", "file", "block", F.coalesce("inside", F.lit(False)), "quotes")
                   .mapInArrow(_pieces, _PIECES))
    order = Window.partitionBy("file").orderBy("block", "begins")
    owner = F.last(F.when(F.col("begins"), F.col("block")), ignorenulls=True).over(order)
    across = (pieces.where(F.col("file").isNotNull()).withColumn("owner", owner)
                    .groupBy("file", "owner")
                    .agg(F.array_sort(F.collect_list(F.struct("block", "begins", "record")))
                          .alias("parts"), F.bool_or("header").alias("header"))
                    .where(~F.col("header"))
                    .select(F.array_join(F.transform("parts", lambda x: x["record"]), "\n")
                             .alias("record")))
    return (pieces.where(F.col("file").isNull()).select("record").unionAll(across)
                  .select(F.regexp_replace("record", "\r\\z", "").alias("record"))
                  .where(F.col("record") != ""))


def read_csv_records(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Like :func:`crashlens.sources.csv.read_csv` with ``multiLine``, in many tasks for each file."""
    joined = files_to_join(spark, path)
    plain = read_csv(spark, path, schema, **options)
    if not joined:
        return plain
    parsed = F.from_csv("record", schema.simpleString(), {**CSV_READ_OPTIONS, **options})
    return (plain.where(~F.col("_metadata.file_path").isin(joined)).select(schema.names)
                 .unionAll(csv_records(spark, path, joined).select(parsed.alias("row")).select("row.*")))
