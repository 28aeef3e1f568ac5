"""Group near-copies of texts with an LSH forest.

A text is the set of its runs of five words (shingles). Its signature holds
the smallest shingle under each of 128 hash functions; two texts agree in
about as many of them as their sets overlap (Jaccard similarity).

Texts with equal sets are one class, and only classes go on. The forest reads
the signatures in several orders. In each order, signatures that start with
the same values stand together and form a region. How many values must be
equal depends on the region: where many classes share the first ones, further
values divide them, until a region is small enough to be compared in one task.
With 13 orders that start at three values, a link of similarity 0.85 is missed
about once in 100,000.

Within a region, signatures pick out the classes that may be linked, and their
full shingle sets then decide. These are compared a bounded number of shingles
at a time, so long texts need no more memory than short ones. A region hands on
one link per class, not one per pair, and the links of all regions make up the
components.

Further values also part some classes that are linked. So where the first ones
were shared by too many, the classes are compared a second time, block against
block in separate tasks, and only those that aren't in one component yet. In a
large group of near-copies these are few; where many groups share most of
their text, the work grows with the square of their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import packed, table, unpacked
from crashlens.llm.words import NOT_SPACE, mix, words_of
from crashlens.operators.components import pair_components
from crashlens.session import stored

SHINGLE_WORDS = 5
HASHES = 128
FIRST_DEPTH = 3
MISSED = 1e-5  # share of links, at the lowest similarity, that no order may bring together
REGION = 1000  # classes compared in one task
AT_ONCE = 1 << 20  # shingles that are compared at once, about
BROADCAST_IDS = 2_000_000

_PRINT = "struct<n: long, low: long, high: long, signature: binary>"

_FACTORS = np.random.default_rng(11).integers(1 << 62, 1 << 63, HASHES, dtype=np.uint64) * 2 + 1
_ORDER = np.random.default_rng(13).permutation(HASHES)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For stretches of texts: the first text's index, each set's size, and all shingles.

    A set's shingles are distinct and in order. A text of one to four words
    has its whole sequence as its one shingle, one without words has none.
    """
    for words in words_of(texts, NOT_SPACE):
        counts = words.counts()
        whole = words.whole(SHINGLE_WORDS)
        text, shingles = words.text[:len(whole)][whole], words.runs(SHINGLE_WORDS)[whole]
        firsts = np.cumsum(counts) - counts
        for length in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(counts == length)
            if len(short):
                text = np.concatenate([text, short])
                shingles = np.concatenate([shingles, words.runs(length, firsts[short])])
        order = np.lexsort((shingles, text))
        text, shingles = text[order], shingles[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
        yield words.first, np.bincount(text[new], minlength=words.texts), shingles[new]


def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A text's number of shingles, a 128-bit digest of their set, and its signature."""
    for batch in texts:
        n = np.zeros(len(batch), np.int64)
        digests = np.zeros((2, len(batch)), np.uint64)
        signatures = np.zeros((len(batch), HASHES), np.uint16)
        for first, sizes, shingles in shingle_sets(batch):
            n[first:first + len(sizes)] = sizes
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            firsts = (np.cumsum(sizes) - sizes)[full]
            at = first + full
            digests[0, at] = np.add.reduceat(shingles, firsts)
            digests[1, at] = np.add.reduceat(mix(shingles + np.uint64(1)), firsts)
            for k, factor in enumerate(_FACTORS):
                lowest = np.minimum.reduceat(shingles * factor, firsts)
                signatures[at, k] = mix(lowest).astype(np.uint16)
        low, high = digests.view(np.int64)
        blobs = pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(2 * HASHES), len(batch), [None, pa.py_buffer(signatures.tobytes())])
        yield pa.StructArray.from_arrays(
            [pa.array(n), pa.array(low), pa.array(high), blobs.cast(pa.binary())],
            ["n", "low", "high", "signature"])


def _prefix_keys(orders: int, depth: int):
    """A column function: one key per order, from the first ``depth`` values in that order."""
    @F.arrow_udf("array<long>")
    def keys(signatures: pa.Array) -> pa.Array:
        data = np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(-1, HASHES)
        out = np.zeros((len(data), orders), np.uint64)
        for k in range(orders):
            places = np.roll(_ORDER, -k * (HASHES // orders))[:depth]
            value = np.full(len(data), k + 1, np.uint64)
            for place in places:
                value = mix(value * np.uint64(0x10001) + data[:, place])
            out[:, k] = value
        offsets = pa.array(np.arange(len(data) + 1, dtype=np.int32) * orders)
        return pa.ListArray.from_arrays(offsets, pa.array(out.view(np.int64).ravel()))

    return keys


def regions(classes: DataFrame, orders: int,
            largest: int = REGION) -> tuple[DataFrame, DataFrame | None]:
    """Which classes (``node``, ``signature``) to compare: ``region`` and ``node``.

    No region has more than ``largest`` nodes, none has only one. The second
    result holds the regions that were larger at first, whole, if there are any.
    """
    found, depth, crowded, whole = None, FIRST_DEPTH, None, None
    while True:
        keys = F.posexplode(_prefix_keys(orders, depth)("signature")).alias("turn", "region")
        if crowded is None:
            entries = classes.select("node", keys)
        else:  # only where the region one level up was too large
            entries = (classes.join(crowded, "node")
                              .select("node", "turns", keys)
                              .where(F.array_contains("turns", F.col("turn"))).drop("turns"))
        entries = stored(entries, "region-entries")
        sizes = stored(entries.groupBy("region").agg(F.count(F.lit(1)).alias("size"),
                                                     F.min("node").alias("head"))
                              .where(F.col("size") > 1), "region-sizes")
        full = F.col("size") > largest
        fitting = entries.join(sizes.where(~full), "region").select("region", "node")
        found = fitting if found is None else found.unionByName(fitting)
        overfull = sizes.where(full)
        if overfull.isEmpty():
            return found, whole
        members = entries.join(overfull, "region")
        if whole is None:
            whole = members.select("region", "node")
        if depth == HASHES:  # equal signatures: blocks that all hold the region's first node
            blocks = F.ceil(F.col("size") / (largest // 2))
            part = F.xxhash64("region", F.pmod(F.xxhash64("node"), blocks)).alias("region")
            parts = members.select(part, "node", "head")
            heads = parts.select("region", F.col("head").alias("node"))
            return (found.unionByName(parts.select("region", "node")).unionByName(heads)
                         .distinct(), whole)
        crowded = members.groupBy("node").agg(F.collect_set("turn").alias("turns"))
        depth = min(2 * depth, HASHES)


def open_pairs(whole: DataFrame, components: DataFrame, largest: int = REGION) -> DataFrame:
    """Regions of at most about ``largest`` nodes for all pairs in different components.

    ``whole`` has the ``region`` and ``node`` of regions of any size. Larger ones are cut
    into blocks, and every two blocks make a region of the result, except two
    blocks of the region's largest component. Returns ``region``, ``node`` and
    ``component``.
    """
    known = stored(whole.join(components, "node", "left")
                        .select("region", "node",
                                F.coalesce("component", "node").alias("component")),
                   "crowded-regions")
    held, most = F.col("held"), F.col("most")
    blocks = lambda count: F.ceil(count / (largest // 2)).cast("long")
    sizes = (known.groupBy("region", "component").agg(F.count(F.lit(1)).alias("held"))
                  .groupBy("region").agg(F.max_by("component", F.struct("held", "component"))
                                          .alias("main"),
                                         F.max("held").alias("most"), F.sum("held").alias("held"))
                  .where(most < held)
                  .select("region", F.when(held > largest, F.col("main")).alias("main"),
                          F.when(held > largest, blocks(most)).otherwise(0).alias("first"),
                          F.when(held > largest, blocks(held - most)).otherwise(1).alias("more")))
    first, last = F.col("first"), F.col("first") + F.col("more") - 1
    in_main, spread = F.col("component") == F.col("main"), F.xxhash64("node")
    block = F.when(in_main, F.pmod(spread, F.greatest(first, F.lit(1)))).otherwise(
        first + F.pmod(spread, F.col("more")))
    partners = F.sequence(F.when(in_main, first).otherwise(F.lit(0).cast("long")), last)
    return (known.join(sizes, "region")
                 .select("region", "node", "component", block.alias("block"),
                         F.explode(partners).alias("partner"))
                 .select(F.xxhash64("region", F.least("block", "partner"),
                                    F.greatest("block", "partner")).alias("region"),
                         "node", "component"))


def _joined(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first member of each member's component."""
    labels = np.arange(len(linked))
    while True:
        lowest = np.where(linked, labels, len(linked)).min(axis=1)
        lowest = np.minimum(lowest, labels)
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _likely_groups(floor: float, at_once: int):
    """Per region, the groups of nodes whose signatures agree in ``floor`` of their values.

    Nodes of one component aren't compared with each other. ``slices`` is the number
    (a power of 2) of parts in which the group's shingles are about ``at_once`` or fewer.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, nodes, slices = [], [], []
        for _, members in groupby(_rows(batches), itemgetter(0)):
            members = sorted(members, key=itemgetter(1))
            data = np.frombuffer(b"".join(m[2] for m in members), np.uint16).reshape(-1, HASHES)
            agree = np.zeros((len(data), len(data)), np.uint8)
            for k in range(HASHES):
                agree += data[:, k, None] == data[:, k]
            component = np.array([m[3] for m in members])
            first = _joined((agree >= floor * HASHES) & (component[:, None] != component))
            for label in np.flatnonzero(np.bincount(first) > 1):
                group = [members[i][1] for i in np.flatnonzero(first == label)]
                held = sum(members[i][4] for i in np.flatnonzero(first == label))
                key = int(mix(np.array([hash(tuple(group)) & (2 ** 64 - 1)], np.uint64))
                          .view(np.int64)[0])
                groups += [key] * len(group)
                nodes += group
                slices += [1 << ((held - 1) // at_once).bit_length()] * len(group)
            if len(nodes) > 10_000:
                yield pa.record_batch({"region": groups, "node": nodes, "slices": slices})
                groups, nodes, slices = [], [], []
        yield pa.record_batch({"region": pa.array(groups, pa.int64()),
                               "node": pa.array(nodes, pa.int64()),
                               "slices": pa.array(slices, pa.int64())})

    return compare


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """The number of shared elements of every two sets, a stretch of elements at a time."""
    elements = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(elements, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(sets), len(sets)))
    columns = int(column[-1]) + 1 if len(column) else 0
    width = min(width, columns) or 1  # most groups hold few different elements
    for begin in range(0, columns, width):
        low, high = np.searchsorted(column, [begin, begin + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[low:high], column[low:high] - begin] = 1
        shared += held @ held.T
    return shared


def _links(percent: int):
    """Per group, a link from each node to the first one of its component.

    A group's slices come one after another, each with the same members in the same order.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends, starts = [], []
        for _, members in groupby(_rows(batches), itemgetter(0)):
            sizes, shared = 0, 0
            for _, part in groupby(members, itemgetter(1)):
                nodes, sets = [], []
                for _, _, node, _, shingles in part:
                    nodes.append(node)
                    sets.append(np.frombuffer(shingles, np.uint64))
                sizes = sizes + np.array([len(s) for s in sets])
                shared = shared + overlaps(sets)
            union = sizes[:, None] + sizes - shared
            first = _joined(100 * shared >= percent * union)
            for i in np.flatnonzero(first != np.arange(len(first))):
                starts.append(nodes[i])
                ends.append(nodes[first[i]])
        yield pa.record_batch({"a": pa.array(starts, pa.int64()), "b": pa.array(ends, pa.int64())})

    return compare


def sliced_sets(texts: pa.Array, slices: pa.Array) -> pa.Array:
    """A text's full shingle set, eight bytes for each, in ``slices`` equal ranges of values."""
    wanted, sets = slices.to_pylist(), []
    for first, sizes, shingles in shingle_sets(texts):
        ends = np.cumsum(sizes)
        for i, (end, size) in enumerate(zip(ends, sizes)):
            own, parts = shingles[end - size:end], wanted[first + i]
            edges = np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // max(parts, 2))
            sets.append([part.tobytes() for part in np.split(own, np.searchsorted(own, edges))])
    return pa.array(sets, pa.list_(pa.binary()))


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                percent: int = 80, largest: int = REGION, at_once: int = AT_ONCE) -> DataFrame:
    """The component of near-copies of every document.

    Two documents are linked if their sets share at least ``percent`` of the
    shingles that either has. Words are runs of characters other than white
    space, compared without ASCII case. Returns one row per row of
    ``documents``: the id under its own name, ``n_shingles``, ``component_id``
    (the smallest id reachable over links) and ``kept`` (whether that is the
    document's own). Documents without words are linked with nothing, and
    neither are rows without an id, which are kept. Rows with equal ids count
    as one document. Ids are integers. At most about ``largest`` different
    documents are compared in one task, and about ``at_once`` shingles of them at once.
    """
    level = percent / 100
    orders = math.ceil(math.log(MISSED) / math.log(1 - level ** FIRST_DEPTH))
    floor = level - 4 * math.sqrt(level * (1 - level) / HASHES)
    source = documents.select(F.col(id_col).cast("long").alias("node"),
                              F.col(text_col).cast("string").alias("text"))
    printed = F.arrow_udf(fingerprints, _PRINT)("text").alias("f")
    prints = stored(source.select("node", printed).select("node", "f.*"), "fingerprints")
    classes = stored(prints.where((F.col("n") > 0) & F.col("node").isNotNull())
                           .groupBy("n", "low", "high")
                           .agg(F.min("node").alias("node"),
                                F.first("signature").alias("signature")), "classes")

    def links_in(near: DataFrame) -> DataFrame:
        likely = (near.join(classes.select("node", "signature", "n"), "node")
                      .select("region", "node", "signature", "component", "n")
                      .repartition("region").sortWithinPartitions("region")
                      .mapInArrow(_likely_groups(floor, at_once),
                                  "region long, node long, slices long").distinct())
        likely = stored(likely, "likely-copies")
        wanted = likely.select("node", "slices").distinct()
        if wanted.count() <= BROADCAST_IDS:
            wanted = F.broadcast(wanted)
        # Rows with one id may have different texts: ``copy`` tells them apart.
        cut = F.arrow_udf(sliced_sets, "array<binary>")("text", "slices")
        sets = source.join(wanted, "node").select(
            "node", "slices", F.xxhash64("text").alias("copy"),
            F.posexplode(cut).alias("slice", "shingles"))
        order = ["region", "slice", "node", "copy"]
        return stored(likely.join(sets, ["node", "slices"]).select(*order, "shingles")
                            .repartition("region").sortWithinPartitions(*order)
                            .mapInArrow(_links(percent), "a long, b long"), "links")

    near, whole = regions(classes.select("node", "signature"), orders, largest)
    links = links_in(near.withColumn("component", F.col("node")))
    components = pair_components(links, "a", "b")
    if whole is not None:
        more = links_in(open_pairs(whole, components, largest))
        if not more.isEmpty():
            components = pair_components(links.unionByName(more), "a", "b")
    found = stored(classes.join(components, "node")
                          .select("n", "low", "high", "component")
                          .unionByName(classes.join(components, "node", "left_anti")
                                              .select("n", "low", "high",
                                                      F.col("node").alias("component"))),
                   "class-components")
    component = F.coalesce("component", "node")
    return (prints.drop("signature").join(found, ["n", "low", "high"], "left")
                  .select(F.col("node").alias(id_col), F.col("n").alias("n_shingles"),
                          F.when(F.col("node").isNotNull(), component).alias("component_id"),
                          F.coalesce(component == F.col("node"), F.lit(True)).alias("kept")))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among all documents, at a similarity of 0.85 or more."""
    return near_copies(table(spark, folder, "documents"), percent=85)


def without_near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        percent: int = 80) -> DataFrame:
    """``documents`` with one document of each component: the one with the smallest id.

    Of rows with the same id and text, one is kept.
    """
    copies = near_copies(documents, id_col, text_col, percent)
    removed = stored(copies.where(~F.col("kept")).select(id_col), "removed-copies")
    if removed.count() <= BROADCAST_IDS:
        removed = F.broadcast(removed)
    left = documents.join(removed, id_col, "left_anti").select(documents.columns)
    several = stored(copies.where(F.col("kept") & F.col(id_col).isNotNull())
                           .groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"))
                           .where(F.col("rows") > 1).select(id_col), "repeated-ids")
    if several.isEmpty():
        return left
    once = (left.join(several, id_col, "left_semi").select(documents.columns)
                .groupBy(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
                .agg(F.first(packed(documents)).alias("row")))
    return (left.join(several, id_col, "left_anti").select(documents.columns)
                .unionByName(unpacked(once)))
