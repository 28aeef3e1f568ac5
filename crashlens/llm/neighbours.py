"""Find nearest neighbours of vectors with learned partitions.

The partitions follow the data's neighbourhoods instead of a fixed geometry:

1. the neighbour graph of a bounded sample is cut into equal parts, so that few
   edges run between parts,
2. a small classifier learns to tell the part from the vector, which sorts
   every vector into a partition, and
3. each query goes to its most probable partitions, whose vectors are all
   compared with it exactly.

How many partitions a query needs is measured on the sample, against its true
neighbours there: clustered vectors need few, evenly spread ones most of them.
Partitions are searched in blocks of a fixed number of vectors and queries, so
a partition of any size, also one full of equal vectors, spreads over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import drawn, table
from crashlens.session import stored

SAMPLE = 6000
PARTS = 32
NEIGHBOURS = 10
RECALL = 0.97  # share of the sample's neighbours that the partitions of a query must hold
BLOCK = 4096


def nearest_in_sample(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest others of each vector, by brute force in slices."""
    squares = (vectors ** 2).sum(axis=1)
    found = []
    for first in range(0, len(vectors), 512):
        some = slice(first, min(first + 512, len(vectors)))
        far = squares[some, None] + squares - 2 * vectors[some] @ vectors.T
        far[np.arange(far.shape[0]), np.arange(some.start, some.stop)] = np.inf
        found.append(np.argpartition(far, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int) -> np.ndarray:
    """Halve the neighbour graph again and again into ``parts`` (a power of 2) equal parts.

    Each half starts from the widest direction of its vectors. Then nodes with
    more neighbours on the other side swap places, equally many from each.
    """
    label = np.zeros(len(vectors), int)
    source = np.repeat(np.arange(len(near)), near.shape[1])
    target = near.ravel()
    for _ in range(parts.bit_length() - 1):
        side = np.zeros(len(vectors), int)
        for part in np.unique(label):
            members = np.flatnonzero(label == part)
            centred = vectors[members] - vectors[members].mean(axis=0)
            axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            side[members[np.argsort(centred @ axis, kind="stable")[len(members) // 2:]]] = 1
        together = label[source] == label[target]
        a, b = source[together], target[together]
        for _ in range(20):
            sign = np.where(side[a] == side[b], -1.0, 1.0)
            gain = np.bincount(a, sign, len(label)) + np.bincount(b, sign, len(label))
            swapped = 0
            for part in np.unique(label):
                members = np.flatnonzero(label == part)
                zero, one = (members[side[members] == s] for s in (0, 1))
                zero, one = zero[np.argsort(-gain[zero])], one[np.argsort(-gain[one])]
                n = min(len(zero), len(one))
                better = int((gain[zero[:n]] + gain[one[:n]] > 2).sum()) // 2
                side[zero[:better]], side[one[:better]] = 1, 0
                swapped += better
            if not swapped:
                break
        label = 2 * label + side
    return label


@dataclass
class Router:
    """A linear classifier from vectors to partitions, and how many of them a query visits."""

    weights: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All partitions of each vector, the most probable first."""
        scores = np.column_stack([vectors, np.ones(len(vectors))]) @ self.weights
        return np.argsort(-scores, axis=1, kind="stable")


def learn_router(vectors: np.ndarray, parts: int = PARTS, recall: float = RECALL) -> Router:
    """Cut the sample's neighbour graph and learn to route to its parts."""
    k = min(NEIGHBOURS, len(vectors) - 1)
    while parts > 1 and len(vectors) < 8 * parts:
        parts //= 2
    inputs = np.column_stack([vectors, np.ones(len(vectors))])
    if k < 1 or parts == 1:
        return Router(np.zeros((inputs.shape[1], 1)), 1)
    near = nearest_in_sample(vectors, k)
    label = cut_graph(vectors, near, parts)
    target = np.eye(parts)[label]
    weights = np.zeros((inputs.shape[1], parts))
    pace = 1.0 / max(np.linalg.eigvalsh(inputs.T @ inputs / len(inputs))[-1], 1e-12)
    speed = np.zeros_like(weights)
    for _ in range(300):  # softmax regression by gradient descent with momentum
        scores = inputs @ (weights + 0.9 * speed)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - pace * (inputs.T @ (chance - target) / len(inputs))
        weights += speed
    router = Router(weights, parts)
    order = router.ranked(vectors)
    place = np.argsort(order, axis=1)  # the rank of each partition
    ranks = place[np.arange(len(vectors))[:, None], order[:, 0][near]]
    reached = np.cumsum(np.bincount(ranks.ravel(), minlength=parts)) / ranks.size
    router.visits = int(np.searchsorted(reached, recall) + 1)
    return router


def _matrix(blobs: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(blobs), np.float64).reshape(len(blobs), -1)


def _search(k: int):
    """Within a block of candidates and queries, each query's ``k`` nearest."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, members in groupby(rows, itemgetter(0, 1, 2)):
            members = list(members)
            queries = [m for m in members if m[3]]
            others = [m for m in members if not m[3]]
            if not queries or not others:
                continue
            ids = np.array([m[4] for m in others])
            vectors = _matrix([m[5] for m in others])
            squares = (vectors ** 2).sum(axis=1)
            out = []
            for first in range(0, len(queries), 128):
                some = queries[first:first + 128]
                points = _matrix([m[5] for m in some])
                rough = (points ** 2).sum(axis=1)[:, None] + squares - 2 * points @ vectors.T
                for (*_, query, _), point, far in zip(some, points, rough):
                    far[ids == query] = np.inf
                    edge = np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1]
                    slack = 1e-9 * (1 + squares.max() + (point ** 2).sum())
                    close = np.flatnonzero((far <= edge + slack) & np.isfinite(far))
                    exact = np.sqrt(((vectors[close] - point) ** 2).sum(axis=1))
                    best = np.lexsort((ids[close], exact))[:k]
                    out.append((np.full(len(best), query), ids[close][best], exact[best]))
            query, vec, score = (np.concatenate(x) for x in zip(*out))
            yield pa.record_batch({"query_id": query.astype(np.int64),
                                   "vec_id": vec.astype(np.int64), "score": score})

    return search


def nearest(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id",
            vector_col: str = "embedding", k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, by Euclidean distance.

    Both hold an integer id and an array of numbers. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (the distance, in double
    precision); ties go to the smaller id. A query's own id is no neighbour of
    it. Vectors that are null or zero, hold a null or non-finite number, or
    differ in length from most take no part, and neither do rows without an
    id. Of repeated ids the nearest row counts.
    """
    def usable(df: DataFrame) -> DataFrame:
        numbers = F.col(vector_col).cast("array<double>")
        return df.select(F.col(id_col).cast("long").alias("id"), numbers.alias("v")).where(
            F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
            & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))

    def packed(arrays: pa.Array) -> pa.Array:
        return pa.array([a.values.to_numpy().tobytes() for a in arrays], pa.binary())

    spark = vectors.sparkSession
    lengths = usable(vectors).groupBy(F.size("v").alias("n")).count().orderBy(
        F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blob = F.arrow_udf(packed, "binary")("v").alias("v")
    points, asked = (usable(df).where(F.size("v") == lengths.n).select("id", blob)
                     for df in (vectors, queries))
    sample = points.where(drawn(SAMPLE / lengths["count"], 23, "id"))
    sampled = sorted(sample.collect(), key=lambda r: (r.id, bytes(r.v)))
    router = learn_router(_matrix([bytes(r.v) for r in sampled]) if sampled
                          else np.zeros((1, lengths.n)))
    shared = spark.sparkContext.broadcast(router)

    def partitions(first: int):
        def ranked(blobs: pa.Array) -> pa.Array:
            order = shared.value.ranked(_matrix(blobs.to_pylist()))[:, :first] if len(blobs) else []
            return pa.array(list(order), pa.list_(pa.int32()))

        return F.arrow_udf(ranked, "array<int>")("v")

    placed = stored(points.select("id", "v", partitions(1)[0].alias("part")), "placed-vectors")
    routed = stored(asked.select("id", "v", F.explode(partitions(router.visits)).alias("part")),
                    "routed-queries")
    count = lambda df, name: df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    blocks = F.broadcast(count(placed, "blocks").join(count(routed, "query_blocks"), "part"))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).alias("own")
    every = lambda n: F.explode(F.sequence(F.lit(1).cast("long"), n)).alias("other")
    candidates = placed.join(blocks, "part").select(
        "part", spread("blocks"), every(F.col("query_blocks")), "id", "v").select(
        "part", F.col("own").alias("block"), (F.col("other") - 1).alias("query_block"),
        F.lit(False).alias("query"), "id", "v")
    searching = routed.join(blocks, "part").select(
        "part", spread("query_blocks"), every(F.col("blocks")), "id", "v").select(
        "part", (F.col("other") - 1).alias("block"), F.col("own").alias("query_block"),
        F.lit(True).alias("query"), "id", "v")
    key = ["part", "block", "query_block"]
    found = (candidates.unionByName(searching).repartition(*key).sortWithinPartitions(*key)
                       .mapInArrow(_search(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one (ids divisible by 100)."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
