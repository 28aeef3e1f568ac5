"""Operators over documents against brute force, on small rows that include odd ones."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.contamination import find_benchmark, is_contaminated
from crashlens.llm.licences import find_licences
from crashlens.llm.mixing import mix_sources, repeated, route, source_targets
from crashlens.llm.near_copies import near_copies, overlaps, without_near_copies
from crashlens.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, size string, node string, row string, hash string"


def numbered(first: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(first, first + n))


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", "  \n", "one", "One", "two words", numbered(0, 3000)]


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_brute_force(spark):
    texts = [*ODD, numbered(0, 100), numbered(0, 100), numbered(3, 100), numbered(6, 100),
             numbered(40, 100), numbered(0, 99) + " end", *[numbered(9, 80)] * 30]
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = min(label[i], label[j])
    for at_once in (1_000_000, 50):
        found = near_copies(frame(spark, texts), percent=85, at_once=at_once)
        assert [tuple(r) for r in found.orderBy("doc_id").collect()] == [
            (i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]
    left = without_near_copies(frame(spark, texts), percent=85)
    assert left.columns == frame(spark, []).columns
    assert {r.doc_id for r in left.collect()} == set(label)
    assert near_copies(frame(spark, [])).count() == 0


def test_repeated_rows_are_kept_once(spark):
    rows = frame(spark, [numbered(0, 30), numbered(500, 30)])
    unnamed = rows.withColumn("doc_id", F.lit(None).cast("long"))
    left = without_near_copies(rows.unionByName(rows.limit(1)).unionByName(unnamed))
    assert left.columns == rows.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["0", "1", "None", "None"]


def test_near_copies_are_found_among_many_that_share_a_template(spark):
    # 200 pairs: all share 170 words, each pair 10 more, and its two texts differ at the end.
    texts = [f"{numbered(0, 170)} {numbered(1000 * (i // 2 + 1), 10)} {numbered(10 ** 6 + 99 * i, 15)}"
             for i in range(400)]
    found = near_copies(frame(spark, texts), percent=85, largest=20).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == [i - i % 2 for i in range(400)]


def test_benchmark_words_match_brute_force(spark):
    items = [(1, numbered(0, 20)), (1, numbered(0, 20)), (2, "two words"), (3, None), (4, "!"),
             (None, numbered(500, 13)), (10, numbered(5, 14))]
    texts = [*ODD, "x " * 30 + numbered(4, 13), numbered(4, 12), "TWO, words; two words",
             "a " * 200 + "two words", numbered(495, 30)]
    windows = defaultdict(set)
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k:k + 13])].add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 4):
        found = find_benchmark(frame(spark, texts), benchmark, block=block)
        for row in found.withColumn("bad", is_contaminated()).collect():
            words, hit, listed = split(texts[row.doc_id]), set(), set()
            for window, ids in windows.items():
                for k in range(len(words) - len(window) + 1):
                    if tuple(words[k:k + len(window)]) == window:
                        hit.update(range(k, k + len(window)))
                        listed |= ids
            assert row.benchmark["words"] == len(words)
            assert row.benchmark["hit"] == sorted(hit)
            assert row.benchmark["items"] == sorted(str(i) for i in listed if i is not None)
            assert row.bad == (bool(hit) and 20 * len(hit) >= len(words))
    assert find_benchmark(frame(spark, texts), benchmark.limit(0)).where(
        F.size("benchmark.hit") > 0).count() == 0


def test_shards_fit_and_keep_every_row(spark):
    texts = [*ODD[:-1], *[numbered(i, i % 40) for i in range(400)], "x" * 5000]
    rows = frame(spark, texts).unionByName(
        spark.range(300).select(F.lit(None).cast("long").alias("doc_id"), F.lit("same").alias("text"),
                                *[F.lit("a").alias(c) for c in ("size", "node", "row", "hash")]))
    found = assign_shards(rows, ["doc_id", "text"], limit=1000)
    assert found.columns == [*rows.columns, "shard", "shard_bytes"]
    shards = defaultdict(list)
    for row in found.collect():
        shards[row.shard, row.shard_bytes].append(
            len(row.text or "") + (len(str(row.doc_id)) if row.doc_id is not None else 0))
    assert sum(map(len, shards.values())) == len(texts) + 300
    assert len({shard for shard, _ in shards}) == len(shards)
    for (_, total), sizes in shards.items():
        assert total == sum(sizes) and (total <= 1000 or len(sizes) == 1)
    assert assign_shards(frame(spark, []), ["doc_id", "text"]).count() == 0


def test_targets_and_flow():
    assert source_targets([10, 100, 100], [5, 2, 1], 315, 2) == pytest.approx([20, 196.6666667, 98.3333333])
    # The shared pattern serves the source that has nothing else; nothing is repeated.
    assert route([([0, 1], 10), ([0], 10)], [10, 10], 2) == [10, 10]
    assert route([([0], 10), ([1], 5)], [5, 10], 2) == [5, 10]


def test_mix_meets_targets_without_breaking_documents(spark):
    texts = [numbered(i, 1 + i % 30) for i in range(600)] + [None, ""]
    rows = frame(spark, texts).withColumn(
        "source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    mixed = mix_sources(rows, F.array("source"), ["doc_id"])
    got = mixed.collect()
    assert len(got) == len(texts) and set(mixed.columns) >= {*rows.columns}
    taken, target = Counter(), {}
    for row in got:
        assert row["size"] == len((row.text or "").split()) and 0 <= row.copies <= 2
        taken[row.source] += row["size"] * row.copies
        target[row.source] = row.source_targets[0]
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(r.copies for r in got) == sorted(
        r.copies for r in mix_sources(rows, F.array("source"), ["doc_id"]).collect())
    assert repeated(mixed).count() == sum(r.copies for r in got)
    assert mix_sources(rows.limit(0), F.array("source"), ["doc_id"]).count() == 0


def test_empty_documents_are_not_repeated_more_often_than_others(spark):
    rows = frame(spark, ["one two"] * 20 + [None, "", " "] * 40 + [numbered(0, 5000)]).withColumn(
        "source", F.when(F.col("doc_id") < 140, "small").otherwise("large"))
    copies = {r.copies for r in mix_sources(rows, F.array("source"), ["doc_id"]).collect()}
    assert max(copies) == 2


def test_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are "
           "permitted provided that the following conditions are met:\n\n"
           "1. Redistributions of source code must retain the above copyright notice, this\n"
           "list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice,\n"
           "this list of conditions and the following disclaimer in the documentation\n"
           "and/or other materials provided with the distribution.\n")
    cases = {
        "Text before\nReleased under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0.":
            ["CC-BY-NC-4.0", "Apache-2.0"],
        bsd: ["BSD-2-Clause"],
        "She has a driving license. He works under permission.": [],
    }
    texts = [*ODD, *cases]
    found = find_licences(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [[]] * len(ODD) + list(cases.values())


def test_licence_headers_as_they_stand_in_files(spark):
    gnu = ("This {0} is free software{1} you can redistribute it and/or modify\nit under the terms of "
           "the GNU {2}General Public\nLicense as published by the Free Software Foundation{3} either\n"
           "version {4} of the License, or (at your option) any later version.\n")
    apache = ('Licensed under the Apache License, Version 2.0 (the "License");\n'
              "you may not use this file except in compliance with the License.\n"
              "You may obtain a copy of the License at\n\n"
              "    http://www.apache.org/licenses/LICENSE-2.0\n")
    gpl = gnu.format("program", ":", "", ",", 3)
    cases = {
        apache: ["Apache-2.0"],
        "# " + apache.replace("\n", "\n# "): ["Apache-2.0"],
        gpl: ["GPL-3.0"],
        "/*\n * " + gpl.replace("\n", "\n * ") + "/": ["GPL-3.0"],
        gnu.format("program", ";", "", ";", 2): ["GPL-2.0"],
        gnu.format("library", ";", "Lesser ", ";", 2.1): ["LGPL-2.1"],
        gnu.format("program", ":", "Affero ", ",", 3): ["AGPL-3.0"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n"
        "License, v. 2.0. If a copy of the MPL was not distributed with this\n"
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nimport x": ["GPL-2.0"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
        "Copyright 2020 X, licensed under the MIT License": ["MIT"],
        "It is not licensed under the MIT License. Published under MIT supervision.": [],
    }
    found = find_licences(frame(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.licences for r in found] == list(cases.values())


def test_licences_with_names_numbers_and_other_words(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are\n"
           "permitted provided that the following conditions are met:\n\n"
           "{0} Redistributions of source code must retain the above copyright notice, this list of\n"
           "conditions and the following disclaimer.\n"
           "{1} Redistributions in binary form must reproduce the above copyright notice, this list\n"
           "of conditions and the following disclaimer in the documentation and/or other materials\n"
           "provided with the distribution.\n{2}")
    names = ("{0} Neither the name of {1} nor the names of its contributors may be used to endorse or\n"
             "promote products derived from this software without specific prior written permission.\n")
    cases = {
        bsd.format("1.", "2.", names.format("3.", "the University of Somewhere")): ["BSD-3-Clause"],
        bsd.format("*", "*", names.format("*", "Some Company Inc")): ["BSD-3-Clause"],
        bsd.format("(1)", "(2)", names.format("(3)", "the copyright holder")): ["BSD-3-Clause"],
        bsd.format("a)", "b)", "c) The name of the author may not be used to endorse or promote products "
                   "derived from this software without specific prior written permission."):
            ["BSD-3-Clause"],
        bsd.format("(1)", "(2)", ""): ["BSD-2-Clause"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.": ["CC-BY-SA-4.0"],
        "Available under the Creative Commons Attribution License, version 3.0.": ["CC-BY-3.0"],
        "It is licensed under the GPL-3.0 License.": ["GPL-3.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.": ["0BSD"],
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following "
        "restrictions:": ["Zlib"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file "
        "LICENSE_1_0.txt)": ["BSL-1.0"],
        "SPDX-License-Identifier: CC0-1.0": ["CC0-1.0"],
        "// SPDX-License-Identifier: EPL-2.0 OR BSL-1.0": ["EPL-2.0", "BSL-1.0"],
        "The name of the rose may not be used. Licensed under an oath.": [],
    }
    found = find_licences(frame(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.licences for r in found] == list(cases.values())
    assert find_licences(frame(spark, [])).count() == 0


def altered(words, rng):
    """The words with as many replaced as leave the similarity of five-word shingles at 0.8."""
    before, now = shingles(" ".join(words)), words
    while True:
        tried = list(now)
        tried[rng.randrange(len(tried))] = f"new{rng.random()}"
        after = shingles(" ".join(tried))
        if len(before & after) < 0.8 * len(before | after):
            return now
        now = tried


def test_overlaps_take_no_more_room_than_the_elements():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3], [2, 3, 4, 5], [9], [])]
    assert overlaps(sets, width=1 << 50).tolist() == [[3, 2, 0, 0], [2, 4, 0, 0],
                                                      [0, 0, 1, 0], [0, 0, 0, 0]]
