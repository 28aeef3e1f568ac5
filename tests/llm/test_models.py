"""Learned operators on small rows: held-out accuracy, recall against brute force, odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from crashlens.llm.language import identify, train
from crashlens.llm.neighbours import nearest
from crashlens.llm.quality import is_accepted, judge_documents
from crashlens.llm.tables import drawn

SYLLABLES = {"aa": ["the", "ing", "wh", "and"], "bb": ["sch", "ung", "ein", "ö"],
             "cc": ["eau", "que", "é", "oi"]}


def sentence(language: str, seed: int, words: int = 40) -> str:
    """Made-up words from a made-up language's syllables."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(SYLLABLES[language], 3)) for _ in range(words))


def test_languages(spark):
    rows = [(i, sentence(x, i), x) for i, x in enumerate(list(SYLLABLES) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train(known, "text", "lang", "doc_id")
    fresh = [(i, sentence(x, 1000 + i), x) for i, x in enumerate(list(SYLLABLES) * 10)]
    odd = [(90, None, "und"), (91, "", "und"), (92, "12 + 3!", "und"), (93, "the " * 90_000, "aa")]
    found = identify(spark.createDataFrame(fresh + odd, "score long, text string, lang string"), model)
    assert found.columns == ["text", "lang", "lang_pred", "score"]
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found.collect())
    nothing = train(known.limit(0), "text", "lang", "doc_id")
    assert {r.lang_pred for r in identify(known, nothing).collect()} == {"und"}


def test_every_language_is_learned_from_a_table_of_any_size(spark):
    rows = spark.range(2_200_000).selectExpr(
        "id", "if(id % 22 = 0, 'de', 'en') lang", "if(id % 22 = 0, 'ein und', 'the and') text")
    model = train(rows, "text", "lang", "id", most=1)
    assert model.languages == ["de", "en"]
    found = rows.where(drawn(5e-6, 1, "id")).count()
    assert 2 <= found <= 25  # 11 are expected
    assert rows.where(drawn(1.0, 1, "id")).count() == rows.where(drawn(3.5, 1, "id")).count() == 2_200_000


def test_quality(spark):
    """Toxic texts hold made-up insults; bad ones end their words with signs."""
    def text(i):
        words = sentence("aa", i).split()
        if i % 5 == 1:
            words[i % 30] = "vileword"
        return " ".join(w + "%%%" for w in words) if i % 5 == 2 else " ".join(words)

    rows = [(i, text(i), f"s{i % 3}" if i % 4 else None, "aa", "x") for i in range(600)]
    rows += [(900, None, None, None, None), (901, "", "s1", None, None)]
    documents = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, own string")
    labels = spark.createDataFrame([(i, int(i % 5 != 2), int(i % 5 == 1)) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    found = judge_documents(documents, labels).withColumn("ok", is_accepted()).collect()
    assert len(found) == len(rows)
    held_out = [r for r in found if 400 <= r.doc_id < 600]
    assert np.mean([r.ok == (r.doc_id % 5 not in (1, 2)) for r in held_out]) > 0.97
    assert judge_documents(documents.limit(0), labels).count() == 0
    assert judge_documents(documents, labels.limit(0)).count() == len(rows)


def test_neighbours(spark):
    draw = np.random.default_rng(1)
    points = draw.normal(size=(1500, 16))
    points[200:700] = points[200]  # many equal vectors
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(2000, None), (2100, [0.0] * 16), (2200, [None] * 16), (2300, [float("nan")] * 16),
           (2400, [1.0, 2.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0)).collect()
    assert len(found) == 150
    hits = 0
    for query in range(0, 1500, 100):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(1500), far))[:10]
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], [far[r.vec_id] for r in mine], atol=1e-12)
        if query in (200, 300):
            assert [r.vec_id for r in mine] == best.tolist()
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits >= 0.9 * 150
    assert nearest(vectors.limit(0), vectors).count() == 0
