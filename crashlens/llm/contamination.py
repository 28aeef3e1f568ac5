"""Find benchmark texts inside documents.

A benchmark item is cut into windows of consecutive words. A document word is
hit if it lies in an occurrence of some item's window.

Finding them is a prefix-filtered set join. Every window is a set of word
shingles, and a document that contains the window contains all of them. So it
is enough to look up one shingle for each window, and the rarest one brings
the fewest candidates:

1. all documents are read once to count how often each of the items' shingles
   occurs; a window with a shingle that never occurs is dropped,
2. each remaining window is filed under its rarest shingle, and
3. documents are read again: where a filed shingle stands, the window must fit
   into the text around it, and all its words must match.

Document texts are never shuffled. What is sent to the tasks are blocks of
windows of a fixed size; a larger benchmark takes more blocks, one after the
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import table
from crashlens.llm.words import ALPHANUMERIC, Finder, lists, words_of
from crashlens.session import stored

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
BLOCK_WINDOWS = 1_000_000

_WINDOWS = "hash long, length int, shingles array<long>, items array<string>"
_FOUND = "struct<words: long, hit: array<int>, items: array<string>>"


def item_windows(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """The distinct windows of all items, with their shingles in order and the items' ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for words in words_of(batch.column(1), ALPHANUMERIC):
                firsts = np.searchsorted(words.text, np.arange(words.texts + 1))
                rows = []
                for i, (begin, end) in enumerate(zip(firsts[:-1], firsts[1:])):
                    length = min(window, end - begin)
                    for at in range(begin, end - length + 1 if length else begin):
                        k = min(SHINGLE_WORDS, length)
                        places = np.arange(at, at + length - k + 1)
                        rows.append((int(words.runs(length, np.array([at])).view(np.int64)[0]),
                                     length, words.runs(k, places).view(np.int64).tolist(),
                                     names[words.first + i]))
                if rows:
                    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(
                        zip(*rows), (pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.string()))],
                        ["hash", "length", "shingles", "item"])

    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("string"))
    cuts = rows.mapInArrow(cut, "hash long, length int, shingles array<long>, item string")
    return (cuts.groupBy("hash", "length")
                .agg(F.first("shingles").alias("shingles"), F.collect_set("item").alias("items")))


def _shingle_counts(texts: DataFrame, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each shingle, given by its number of words, occurs in all texts."""
    finders = texts.sparkSession.sparkContext.broadcast(
        {k: Finder(hashes) for k, hashes in shingles.items()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(f.keys), np.int64) for k, f in finders.value.items()}
        for batch in batches:
            for words in words_of(batch.column(0), ALPHANUMERIC):
                for k, finder in finders.value.items():
                    at, key = finder.find(words.runs(k))
                    key = key[words.text[at] == words.text[at + k - 1]]
                    totals[k] += np.bincount(key, minlength=len(finder.keys))
        for k, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"k": pa.array(np.full(len(seen), k, np.int32)),
                                   "key": pa.array(seen, pa.int64()),
                                   "n": pa.array(total[seen])})

    sums = (texts.mapInArrow(count, "k int, key long, n long")
                 .groupBy("k", "key").agg(F.sum("n").alias("n")).toArrow())
    k, key, n = (sums.column(c).to_numpy() for c in ("k", "key", "n"))
    counts = {size: np.zeros(len(f.keys), np.int64) for size, f in finders.value.items()}
    for size, total in counts.items():
        total[key[k == size]] = n[k == size]
    return counts


def _filed_windows(texts: DataFrame, windows: DataFrame) -> pa.Table:
    """Windows that may occur: hash, length, items, and the rarest shingle with its place.

    They stay in Arrow and NumPy columns, which take a small part of the memory of rows.
    """
    rows = windows.select("hash", "length", "shingles", "items").toArrow()
    held = rows["shingles"].combine_chunks()
    shingles = held.flatten().to_numpy().view(np.uint64)
    counts = held.value_lengths().to_numpy()
    firsts = np.cumsum(counts) - counts
    sizes = np.minimum(SHINGLE_WORDS, rows["length"].to_numpy())
    size = np.repeat(sizes, counts)
    hashes = {int(k): np.unique(shingles[size == k]) for k in np.unique(sizes)}
    often = np.zeros(len(shingles), np.int64)
    for k, total in _shingle_counts(texts, hashes).items():
        often[size == k] = total[np.searchsorted(hashes[k], shingles[size == k])]
    lowest = np.minimum.reduceat(often, firsts) if len(firsts) else often
    places = np.where(often == np.repeat(lowest, counts), np.arange(len(often)), len(often))
    rarest = np.minimum.reduceat(places, firsts) if len(firsts) else places
    filed = rows.select(["hash", "length", "items"])
    for name, values in (("size", sizes), ("shingle", shingles[rarest]), ("place", rarest - firsts)):
        filed = filed.append_column(name, pa.array(values))
    return filed.filter(pa.array(lowest > 0))


class Index:
    """Windows filed under one shingle each."""

    def __init__(self, filed: pa.Table):
        self.hashes = filed["hash"].to_numpy().view(np.uint64)
        self.lengths = filed["length"].to_numpy().astype(np.int64)
        self.items = filed["items"].combine_chunks()
        self.places = filed["place"].to_numpy()
        self.files = {}
        sizes, shingles = filed["size"].to_numpy(), filed["shingle"].to_numpy()
        for k in np.unique(sizes).tolist():
            mine = np.flatnonzero(sizes == k)
            keys = shingles[mine]
            order = np.argsort(keys, kind="stable")
            finder = Finder(keys)
            firsts = np.searchsorted(keys[order], finder.keys)
            ends = np.searchsorted(keys[order], finder.keys, side="right")
            self.files[k] = (finder, mine[order], firsts, ends)

    def occurrences(self, words) -> tuple[np.ndarray, np.ndarray]:
        """First words and numbers of all windows that occur in the texts."""
        starts, found = [], []
        for k, (finder, filed, firsts, ends) in self.files.items():
            at, key = finder.find(words.runs(k))
            each = ends[key] - firsts[key]
            within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
            window = filed[np.repeat(firsts[key], each) + within]
            start = np.repeat(at, each) - self.places[window]
            last = start + self.lengths[window] - 1
            fits = (start >= 0) & (last < len(words.text))
            start, last, window = start[fits], last[fits], window[fits]
            fits = words.text[start] == words.text[last]
            start, window = start[fits], window[fits]
            for length in np.unique(self.lengths[window]):
                some = self.lengths[window] == length
                same = words.runs(int(length), start[some]) == self.hashes[window[some]]
                starts.append(start[some][same])
                found.append(window[some][same])
        if not starts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate(starts), np.concatenate(found)


def _finder_of_hits(index):
    """A column function: text and what was found before give what is found by now."""
    def find(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        windows = index.value
        for texts, before in columns:
            totals, n_hits, hits = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), []
            items = [set(x["items"]) if x else set() for x in before.to_pylist()] \
                if before.null_count < len(before) else [set() for _ in range(len(texts))]
            for words in words_of(texts, ALPHANUMERIC):
                counts = words.counts()
                start, window = windows.occurrences(words)
                edges = np.zeros(len(words.text) + 1, np.int64)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + windows.lengths[window], -1)
                hit = np.cumsum(edges[:-1]) > 0
                firsts = np.cumsum(counts) - counts
                if before.null_count < len(before):
                    for i in range(words.texts):
                        old = before[words.first + i]["hit"].values
                        if old is not None and len(old):
                            hit[firsts[i] + old.to_numpy()] = True
                at = np.flatnonzero(hit)
                hits.append(at - firsts[words.text[at]])
                here = slice(words.first, words.first + words.texts)
                totals[here] = counts
                n_hits[here] = np.bincount(words.text[at], minlength=words.texts)
                pairs = np.unique(np.stack([words.text[start], window], axis=1), axis=0)
                for text, w in pairs.tolist():
                    items[words.first + text].update(windows.items[w].as_py())
            listed = [sorted(x) for x in items]
            yield pa.StructArray.from_arrays(
                [pa.array(totals), lists(np.concatenate(hits) if hits else [], n_hits, pa.int32()),
                 pa.array(listed, pa.list_(pa.string()))], ["words", "hit", "items"])

    # Otherwise a filter on what was found would search all texts a second time.
    return F.arrow_udf(find, _FOUND).asNondeterministic()


def find_benchmark(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   window: int = WINDOW_WORDS, block: int = BLOCK_WINDOWS) -> DataFrame:
    """Append ``benchmark``: a struct of each document's ``words``, ``hit`` words and ``items``.

    Words are runs of ASCII letters and digits and of non-ASCII characters,
    compared without ASCII case. A window is ``window`` consecutive words of
    an item; an item with fewer words is one window, an item without words
    none. ``words`` is the document's number of words, ``hit`` lists the places
    (from 0) of those inside a window's occurrence, and ``items`` the ids, as
    text and in order, of the items with a window that occurs. Null texts have
    no words. Items without an id mark words but aren't listed; repeated items
    count once. Every row of ``documents`` stays; a column ``benchmark`` is
    replaced.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(text_col).cast("string"))
    windows = stored(item_windows(benchmark, item_col, item_text_col, window), "windows")
    blocks = max(1, math.ceil(windows.count() / block))
    filed: list[pa.Table] = []
    rows = documents.withColumn("benchmark", F.lit(None).cast(_FOUND))
    for k in range(blocks):
        filed.append(_filed_windows(texts, windows.where(F.pmod("hash", F.lit(blocks)) == k)))
        if sum(map(len, filed)) < block and k < blocks - 1:
            continue  # few windows are left of most blocks: search for those of several at once
        index = context.broadcast(Index(pa.concat_tables(filed)))
        rows = rows.withColumn("benchmark", _finder_of_hits(index)(
            F.col(text_col).cast("string"), F.col("benchmark")))
        filed = []
        if k < blocks - 1:
            rows = stored(rows, "searched-documents")
    return rows


def is_contaminated(found: str = "benchmark"):
    """Whether hit words make up at least a twentieth of a document's words."""
    hits = F.size(f"{found}.hit")
    return (hits > 0) & (20 * hits >= F.col(f"{found}.words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its words that repeat the benchmark, and the items they come from."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark(documents, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", F.col("benchmark.words").alias("n_words"),
        F.size("benchmark.hit").cast("long").alias("n_hit"),
        F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"))
