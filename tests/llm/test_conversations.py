"""Conversation repair against a search over all edits.

The conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from crashlens.llm.conversations import plan_edits, repair_conversations, repair_report

NAMES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(turns):
    """Cost, audit and result of (role, text, fault) turns, trying every edit by cost and audit."""
    waiting, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, done = heapq.heappop(waiting)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, done
        if (i, last) in seen:
            continue
        seen.add((i, last))
        awaited = "a" if last == "u" else "u"
        add = lambda more, edit, taken, role, line: heapq.heappush(
            waiting, (cost + more, audit + edit, i + taken, role, done + line))
        add(5, "I", 0, awaited, ((NAMES[awaited], ""),))
        if i < len(turns):
            role, text, fault = turns[i]
            add(2, "D", 1, last, ())
            if fault in "-t":
                more = 5 * (fault == "t")
                if role[:1] == awaited or (role[:1], last) == ("s", ""):
                    add(more, "K", 1, role[:1], ((role, text),))
                add(more + 1, "R", 1, awaited, ((NAMES[awaited], text),))


@pytest.mark.parametrize("seed", range(5))
def test_edits_are_cheapest_and_first_in_the_alphabet(seed):
    draw = random.Random(seed)
    for _ in range(300):
        turns = [(draw.choice("ssuuuaaao"), draw.choice("-----tbd")) for _ in range(draw.randrange(30))]
        cost, audit, _ = cheapest([(role, "", fault) for role, fault in turns])
        found, answers = plan_edits("".join(map("".join, turns)))
        plain = "".join(answers).translate(str.maketrans("uaUA", "IIRR"))
        assert (found, plain) == (cost, audit)


def test_long_conversations_are_planned():
    cost, answers = plan_edits("u-a-" * 100_000 + "u-")
    assert (cost, answers) == (2, ["K"] * 200_000 + ["D"])


def frame(spark, rows):
    """Turns with a further column whose name the operator uses itself."""
    return spark.createDataFrame([(*r, 0) for r in rows],
                                 "conv_id long, turn long, role string, text string, place int")


def judged(rows):
    seen, out = set(), []
    for _, role, text in rows:
        role, text = (" " if x is None else x for x in (role, text))
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        fault = "b" if not end else "d" if (role, text) in seen else "-" if end in ".!?" else "t"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_report_on_odd_conversations(spark):
    long = [(i, "ua"[i % 2], f"Turn {i}.") for i in range(1500)]
    conversations = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(None, "user", "Hi."), (3, "user", "Hi."), (7, "assistant", "no end")],
        3: [(0, None, "Who?"), (1, "tool", "x."), (2, "assistant", None), (4, "assistant", " \n")],
        4: [(0, "system", "Alone.")],
        5: [(0, "", "."), (1, "user", "line\n\x0b"), (2, "assistant", "a. ")],
        6: [(i, NAMES[role], text) for i, role, text in long if i % 97] + [(2000, "user", "Turn 2.")],
    }
    rows = [(c, *turn) for c, turns in conversations.items() for turn in turns]
    report = {r.conv_id: r for r in repair_report(frame(spark, rows).repartition(5)).collect()}
    assert report.keys() == conversations.keys()
    for c, turns in conversations.items():
        marked = judged(turns)
        cost, audit, done = cheapest(marked)
        numbers = [t for t, *_ in turns if t is not None]
        faults = [fault for *_, fault in marked]
        legal = [a[0][:1] + b[0][:1] in ("su", "ua", "au") for a, b in zip(marked, marked[1:])]
        text = "\n".join(f"{role}:{text}" for role, text in done)
        assert tuple(report[c]) == (
            c, max(numbers) - min(numbers) + 1 - len(set(numbers)), faults.count("b"),
            faults.count("d"), faults.count("t"), legal.count(False), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_repaired_turns_keep_their_order(spark):
    rows = [(1, 0, "user", "A."), (1, 1, "user", "B."), (1, 2, "assistant", "C."), (1, 3, "user", "D.")]
    _, repaired = repair_conversations(frame(spark, rows))
    found = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place", "inserted").collect():
        found[r.conv_id].append((r.turn, r.role, r.text, r.edit))
    assert found == {1: [(0, "user", "A.", "K"), (1, "assistant", "B.", "R"), (2, "user", "C.", "R"),
                         (3, "assistant", "D.", "R")]}


def test_conversations_without_turns(spark):
    none = frame(spark, [])
    ids = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    empty = hashlib.sha256().hexdigest()
    assert repair_report(none).count() == 0
    assert {tuple(r) for r in repair_report(none, ids).collect()} == {
        (c, 0, 0, 0, 0, 0, 0, "", empty) for c in (5, None)}
    unnamed = repair_report(frame(spark, [(None, 1, "user", "A."), (None, 1, "user", "A.")]), ids)
    assert {r.conv_id: (r.duplicate, r.cost, r.audit) for r in unnamed.collect()} == {
        5: (0, 0, ""), None: (1, 4, "DD")}
