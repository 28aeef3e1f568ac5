"""Exact copies against grouping in plain Python, also where runs cross many ranges."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from crashlens.llm.exact_copies import document_exact_copies, exact_copies, without_exact_copies
from crashlens.llm.tables import table
from tests.conftest import data_dir


def expected(rows):
    """(id, keep_id, group_size, kept, digest) of rows with different ids."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return sorted((i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)


def test_copies_of_odd_texts(spark):
    texts = [None, "", " ", "\n\t ", " a", "a", "a ", "A", "a b", "a b", "a  b", "a\r\nb", "é" * 50,
             "x" * 300_000, "x" * 299_999 + "y", "x" * 300_000, *["the same"] * 500]
    rows = [(900 - i, text) for i, text in enumerate(texts)]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_ids_of_other_types_and_names_that_clash(spark):
    rows = spark.createDataFrame([("b", "t", 1, "x"), ("a", "t", 2, "x"), (None, "t", 3, "x")],
                                 "`doc.id` string, text string, keep_id int, stretch string")
    found = exact_copies(rows, "doc.id").collect()
    assert {(r[0], r.keep_id, r.group_size, r.kept) for r in found} == {
        ("a", "a", 3, True), ("b", "a", 3, False), (None, "a", 3, False)}
    assert [tuple(r) for r in without_exact_copies(rows, "doc.id").collect()] == [("a", "t", 2, "x")]


def test_repeated_rows_leave_one(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a  b"), (1, "c"), (None, "d"), (None, "d")],
                                 "doc_id long, text string")
    found = exact_copies(rows).collect()
    assert sorted(r.group_size for r in found) == [1, 2, 2, 2, 2]
    assert sum(r.kept for r in found) == 3
    assert without_exact_copies(rows).count() == 3


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_copies(none).count() == without_exact_copies(none).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_documents(spark, folder):
    documents = table(spark, data_dir(folder), "documents").select("doc_id", "text")
    found = document_exact_copies(spark, data_dir(folder))
    assert sorted(map(tuple, found.collect())) == expected(map(tuple, documents.collect()))
