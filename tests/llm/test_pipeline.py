"""Every stage of the corpus pipeline keeps columns and clean documents; the texts are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

WORDS = "river stone house green walk light paper cloud train music garden window".split()
CLASHING = ["judged", "benchmark", "size", "copies", "source_sizes", "source_targets", "row", "further"]


def text(seed: int, n: int = 60) -> str:
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 12]}{seed * 97 + i}" for i in range(n)) + "."


@pytest.fixture
def folder(spark, scratch):
    """Documents with copies, a benchmark passage, nulls and columns named like the stages' own."""
    item = text(5000, 40)
    texts = [text(i) for i in range(60)] + [text(3), text(4) + " end", f"{text(70)} {item}", None, ""]
    rows = [(i, t, "en" if i % 9 else None, f"s{i % 2}" if i % 5 else None) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    documents = documents.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_columns_and_clean_documents(spark, folder):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"near-copies": {60, 61}, "benchmark decontamination": {62}}
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, given, folder)
        assert rows.columns[:len(given.columns)] == given.columns
        found = rows.collect()
        for r in found:
            assert all(r[c] == f"{c}{r.doc_id}" for c in CLASHING)
        if name != "source mixing":
            assert {r.doc_id for r in found} == set(range(65)) - gone.get(name, set())
            assert len(found) == 65 - len(gone.get(name, ()))
        assert {r.doc_id for r in stage(spark, given.limit(0), folder).collect()} == set()


def test_whole_pipeline(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert set(found.columns) > {*CLASHING, "doc_id", "text"}
    kept = {r.doc_id for r in found.select("doc_id").collect()}
    assert kept and not kept & {60, 61, 62}
