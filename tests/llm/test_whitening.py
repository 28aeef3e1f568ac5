"""Whitening against NumPy on rows that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from crashlens.llm.tables import table
from crashlens.llm.whitening import bit_plane_products, embedding_components, whiten
from tests.conftest import data_dir


@pytest.mark.parametrize("bits", [1, 7, 33, 64])
def test_products_are_exact(bits):
    rows = np.random.default_rng(bits).integers(0, 2 ** bits, (131, 6), np.uint64)
    exact = rows.astype(object)
    assert (bit_plane_products(rows) == exact.T @ exact).all()


def assert_white(found, vectors, most=16):
    """``found`` holds every one of ``vectors`` (id to numbers), whitened over the different ones."""
    steps = {i: np.floor(64 * np.array(v, float)) for i, v in vectors.items()}
    different = np.unique(np.stack(list(steps.values())), axis=0)
    n = len(different)
    shares = np.linalg.eigvalsh(np.cov(different.T, bias=True))[::-1]
    shares = shares[:most] / shares.sum()
    rows = {}
    for r in found.collect():
        rows.setdefault(r.vec_id, {})[r.component] = r
    assert rows.keys() == steps.keys()
    for i, x in steps.items():
        assert set(rows[i]) == set(range(1, len(shares) + 1))
        for component, r in rows[i].items():
            assert (r.n, r.deviation) == (n, sum(int(y) ** 2 for y in n * x - different.sum(axis=0)))
            assert math.isclose(r.explained, shares[component - 1], rel_tol=1e-9)
            assert r.identity_error < 1e-9
    ids = [next(i for i, x in steps.items() if (x == y).all()) for y in different]
    white = np.array([[rows[i][c].whitened for c in range(1, len(shares) + 1)] for i in ids])
    assert np.allclose(white.T @ white / n, np.eye(len(shares)), atol=1e-6)
    assert np.allclose(white.mean(axis=0), 0, atol=1e-6)


def test_copies_do_not_count_and_far_vectors_stay_exact(spark):
    random = np.random.default_rng(3)
    points = (random.normal(size=(40, 5)) * [9, 4, 2, 1, 0.5] + 100_000).tolist()
    vectors = dict(enumerate(points + [points[0]] * 60))
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    assert_white(whiten(rows), vectors)
    assert_white(whiten(rows.repartition(7), most=2), vectors, 2)


def test_weak_components_beside_a_strong_one(spark):
    vectors = {1: [1.0, 2.0], 2: [4.0, 1.0], 3: [0.0, 0.0], 4: [-1e9, 5.0]}
    rows = whiten(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"))
    second = {r.vec_id: r for r in rows.where("component = 2").collect()}
    assert math.isclose(abs(second[1].whitened), math.sqrt(2), rel_tol=1e-6)
    assert abs(second[2].whitened) < 1e-6 and abs(second[4].whitened) < 1e-6
    assert second[1].identity_error < 1e-4 and second[1].deviation is None


def test_unusable_vectors_take_no_part(spark):
    vectors = {1: [1.0, 2.0], 2: [3.0, 5.0], 3: [0.0, 0.0]}
    odd = [(4, None, 0), (5, [None, 1.0], 0), (6, [math.nan, 1.0], 0), (7, [math.inf, 1.0], 0),
           (8, [1e30, 1.0], 0), (9, [1.0, 2.0, 3.0], 0), (10, [], 0)]
    rows = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + odd,
                                 "vec_id long, embedding array<double>, n int")
    assert_white(whiten(rows), vectors)
    assert whiten(rows.where("vec_id = 1")).count() == 0  # no variance, no component
    assert whiten(rows.where("vec_id in (4, 10)")).count() == whiten(rows.limit(0)).count() == 0


def test_all_embeddings(spark):
    rows = table(spark, data_dir("sf0.001"), "embeddings").collect()
    assert_white(embedding_components(spark, data_dir("sf0.001")), {r.vec_id: r.embedding for r in rows})
