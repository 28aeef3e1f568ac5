"""Whiten vectors: project them on their principal components, each with variance 1.

Entries become fixed-point integers first, so that the covariance can be
computed without any rounding, however far the vectors lie from the origin:

1. of equal vectors only one is counted, so copies don't bend the components,
2. each task packs the bits of its vectors into words, one bit plane for each
   dimension and binary digit, 64 rows to a word. The AND of two planes has as
   many ones as rows have both bits, and these numbers, weighted by the digits'
   powers of two, add up to the exact products of all dimensions,
3. the sums of all tasks are centred as integers, and only then divided and
   split into eigenvectors.

What tasks hand on has one row for each dimension, at any number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import table

SCALE = 64  # steps of the fixed-point numbers between two integers
COMPONENTS = 16
CLEAR = 1e-8  # of the strongest component's variance: what one decomposition tells exactly enough
FAINTEST = 1e-20  # of the strongest component's variance: what counts as none
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, "
            "explained double, identity_error double")


def fixed_point(vector_col: str, scale: int = SCALE) -> tuple[Column, Column]:
    """The vector in steps of 1 / ``scale``, and whether it can be written that way."""
    numbers = F.col(f"`{vector_col}`").cast("array<double>")
    limit = 2.0 ** 62 / scale
    usable = F.col(f"`{vector_col}`").isNotNull() & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return F.transform(numbers, lambda x: F.floor(x * scale)), usable


def bit_plane_products(rows: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of each two columns, as exact integers.

    ``rows`` holds unsigned 64-bit integers. Small ones have few planes.
    """
    n, width = rows.shape
    digits = max(1, int(rows.max(initial=0)).bit_length())
    planes = np.zeros((digits, width, -(-n // 64) * 8), np.uint8)
    for digit in range(digits):
        ones = (rows.T >> np.uint64(digit)).astype(np.uint8) & 1
        planes[digit, :, :-(-n // 8)] = np.packbits(ones, axis=1)
    words = planes.view(np.uint64)
    exact = np.int64 if 2 * digits + n.bit_length() < 63 else object  # Python's integers never overflow
    powers = np.array([1 << digit for digit in range(digits)], exact)
    products = np.zeros((width, width), exact)
    for digit in range(digits):
        for column in range(width):
            both = np.bitwise_count(words & words[digit, column]).sum(axis=2, dtype=np.int64)
            products[column] += powers[digit] * (powers @ both.astype(exact))
    return products


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's number of vectors, sums and products, one row for each dimension."""
    count, sums, products = 0, 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = _matrix(batch.column(0))
        least = rows.min(axis=0)
        shifted = (rows - least).astype(np.uint64)  # few bits, wherever the vectors lie
        n, low = len(rows), least.astype(object)
        above = np.array([sum(column) for column in shifted.T.tolist()], object)
        count, sums = count + n, sums + above + n * low
        cross = np.outer(low, above)
        products = products + bit_plane_products(shifted) + cross + cross.T + n * np.outer(low, low)
    if count:
        yield _summed(range(len(sums)), [count] * len(sums), sums, products)


def _summed(dims, counts, sums, products) -> pa.RecordBatch:
    text = lambda numbers: [str(x) for x in numbers]
    return pa.record_batch({
        "dim": pa.array(dims, pa.int32()), "n": pa.array(counts, pa.int64()),
        "sum": pa.array(text(sums), pa.string()),
        "products": pa.array([text(row) for row in products], pa.list_(pa.string()))})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each dimension."""
    totals: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            more = [row["n"], int(row["sum"]), np.array([int(x) for x in row["products"]], object)]
            old = totals.get(row["dim"])
            totals[row["dim"]] = [a + b for a, b in zip(old, more)] if old else more
    if totals:
        yield _summed(totals, *zip(*totals.values()))


@dataclass
class Components:
    """What whitening needs: exact sums over ``n`` different vectors, and their components."""

    n: int
    sums: list[int]
    axes: np.ndarray  # one column for each component, scaled to variance 1
    explained: list[float]  # share of the variance
    identity_error: float  # largest difference of the whitened covariance from the identity


def principal_components(n: int, sums: list[int], products: np.ndarray, most: int) -> Components:
    """The ``most`` strongest components. Directions without variance have none.

    Weak components drown in the rounding of much stronger ones. Therefore
    those that come out clearly are taken out first, and the rest is computed
    from the exact sums again.
    """
    total = np.array(sums, object)
    centred = n * products - np.outer(total, total)

    def within(basis: np.ndarray) -> np.ndarray:
        """The covariance between directions, rounded only once."""
        whole = np.rint(basis * 2.0 ** 53).astype(np.int64).astype(object)
        return ((whole.T @ centred @ whole) / (n ** 2 * 2 ** 106)).astype(float)

    rest, values, axes = np.eye(len(sums)), [], np.zeros((len(sums), 0))
    covariance = (centred / n ** 2).astype(float)
    while len(values) < most and rest.shape[1]:
        strength, vectors = np.linalg.eigh(covariance)
        if strength[-1] <= FAINTEST * max(values, default=0):
            break
        clear = strength > CLEAR * strength[-1]
        values += strength[clear][::-1].tolist()
        axes = np.hstack([axes, rest @ vectors[:, clear][:, ::-1]])
        rest = rest @ vectors[:, ~clear]
        if len(values) < most:
            covariance = within(rest)
    values, axes = np.array(values[:most]), axes[:, :most]
    spread = np.trace(centred) / n ** 2
    scale = np.sqrt(values)
    error = np.abs(within(axes) / np.outer(scale, scale) - np.eye(len(values))).max(initial=0)
    return Components(n, sums, axes / scale, [float(x) / spread for x in values], float(error))


def learn_components(vectors: DataFrame, vector_col: str = "embedding", most: int = COMPONENTS,
                     scale: int = SCALE) -> Components | None:
    """Principal components of the different vectors of a table, or None if it has none."""
    numbers, usable = fixed_point(vector_col, scale)
    different = vectors.where(usable).select(numbers.alias("x")).distinct()
    length = _common_length(vectors.where(usable), vector_col)
    if not length:
        return None
    parts = different.where(F.size("x") == length).mapInArrow(
        _scatter, "dim int, n long, sum string, products array<string>")
    rows = parts.repartition("dim").mapInArrow(_added, parts.schema).orderBy("dim").collect()
    products = np.array([[int(x) for x in row.products] for row in rows], object)
    return principal_components(rows[0].n, [int(row.sum) for row in rows], products, most)


def _common_length(vectors: DataFrame, vector_col: str) -> int:
    lengths = vectors.groupBy(F.size(F.col(f"`{vector_col}`")).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), "length").first()
    return first.length if first else 0


def _project(learned: Components):
    def project(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct({"deviation": pa.int64(), "whitened": pa.list_(pa.float64())}))
        rows, sums = _matrix(vectors), learned.sums
        furthest = learned.n * max(abs(int(rows.max())), abs(int(rows.min()))) + max(map(abs, sums))
        exact = np.int64 if furthest ** 2 * len(sums) < 2 ** 63 else object
        away = learned.n * rows.astype(exact) - np.array(sums, exact)
        deviation = [x if x < 2 ** 63 else None for x in (away * away).sum(axis=1).tolist()]
        whitened = (away / learned.n).astype(float) @ learned.axes
        return pa.array([{"deviation": d, "whitened": w} for d, w in zip(deviation, whitened.tolist())],
                        pa.struct({"deviation": pa.int64(), "whitened": pa.list_(pa.float64())}))

    return project


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           most: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every vector's coordinates along the ``most`` strongest components.

    Returns one row for each vector and component: ``vec_id``, ``component``
    (from 1, the strongest first), ``n`` (different vectors that the components
    were learned from), ``deviation`` (the squared distance from the mean in
    steps of 1 / (``n`` * ``scale``); null if it has more than 63 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the
    identity at most).

    Entries are rounded down to steps of 1 / ``scale``. Vectors that are null,
    hold a null or non-finite number or one too large for 64 bits, or differ in
    length from most take no part. Repeated rows are all returned. Directions in which
    the vectors don't differ have no component, so a table of equal vectors gives no rows.
    """
    spark = vectors.sparkSession
    numbers, usable = fixed_point(vector_col, scale)
    learned = learn_components(vectors, vector_col, most, scale)
    if learned is None or not learned.explained:
        return spark.createDataFrame([], WHITENED)
    projected = F.arrow_udf(_project(learned), "deviation long, whitened array<double>")("x")
    shares = F.array(*map(F.lit, learned.explained))
    rows = (vectors.where(usable & (F.size(F.col(f"`{vector_col}`")) == len(learned.sums)))
                   .select(F.col(f"`{id_col}`").alias("vec_id"), numbers.alias("x"))
                   .select("vec_id", projected.alias("p")))
    return (rows.select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
                .select("vec_id", (F.col("place") + 1).alias("component"),
                        F.lit(learned.n).cast("long").alias("n"), "deviation", "whitened",
                        shares[F.col("place")].alias("explained"),
                        F.lit(learned.identity_error).alias("identity_error")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened embeddings."""
    return whiten(table(spark, folder, "embeddings"))
