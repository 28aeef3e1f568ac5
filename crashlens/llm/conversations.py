"""Repair the structure of conversations with the fewest edits.

A well-formed conversation is empty, or holds an optional system turn and then
user and assistant turns in alternation, the user first. Turns without text or
that repeat an earlier one have to go. Turns that break off may stay, at a
price. The cheapest edits are found by dynamic programming over four states:

1. backwards, each turn gets the cost of repairing what follows, for every
   state before it. Only every so many turns, about the square root of their
   number, are the four costs written down,
2. forwards, the costs between two such checkpoints are computed once more, and
   the repair takes any edit that keeps to them; of several, the first in the
   alphabet.

Turns are put in order over all tasks, and repeats are found by grouped sums,
so that also a conversation with a third of all turns spreads out. A task that
plans its edits gets two characters for each turn, about as much as the list of
edits that it returns. The edits are then joined to the turns by place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.session import stored

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5  # costs

#: States by what came last: nothing, the system's turn, the user's, the assistant's.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AWAITED = "uuau"  # whose turn is next, by state
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {"u": "user", "a": "assistant"}
ORDERED = ("su", "ua", "au")  # initials that may follow each other

Costs = tuple[int, ...]


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with a turn (initial and fault): edit, cost and next state, by alphabet.

    D deletes and K keeps; U and A make it the user's or the assistant's.
    """
    role, fault = turn
    ways = [("D", DELETE, state)]
    if fault in "-t":
        extra, awaited = (BROKEN_OFF if fault == "t" else 0), AWAITED[state]
        if role == awaited or role == "s" and state == NOTHING:
            ways.append(("K", KEEP + extra, AFTER[role]))
        ways.append((awaited.upper(), REROLE + extra, AFTER[awaited]))
    return ways


EDITS = {role + fault: [_edits(role + fault, state) for state in range(4)]
         for role in "suao" for fault in "-bdt"}


def _with_insertions(costs: list[float]) -> Costs:
    """Costs if turns may also be inserted before going on."""
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return (min(costs[NOTHING], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant)


def _before(turn: str, after: Costs) -> Costs:
    return _with_insertions([min(cost + after[to] for _, cost, to in ways) for ways in EDITS[turn]])


AT_END = _with_insertions([0, float("inf"), float("inf"), 0])


def plan_edits(turns: str) -> tuple[int, list[str]]:
    """The lowest cost, and what becomes of each turn.

    ``turns`` has two characters for each turn: its role's initial (s, u, a, or
    o for any other) and its fault (b blank, d duplicate, t truncated, or -).
    An answer is an edit as in ``_edits``, with u or a before (after, for the last turn) for
    each inserted turn.
    """
    n = len(turns) // 2
    if not n:
        return 0, []
    step = isqrt(n) + 1
    costs, checkpoints = AT_END, {n: AT_END}
    for i in range(n - 1, -1, -1):
        costs = _before(turns[2 * i:2 * i + 2], costs)
        if i % step == 0:
            checkpoints[i] = costs
    state, answers = NOTHING, []
    for begin in range(0, n, step):
        end = min(begin + step, n)
        block = [checkpoints[end]]
        for i in range(end - 1, begin - 1, -1):
            block.append(_before(turns[2 * i:2 * i + 2], block[-1]))
        for i in range(begin, end):
            here, after, answer = block[end - i], block[end - i - 1], ""
            ways = EDITS[turns[2 * i:2 * i + 2]]
            while True:
                fits = [(edit, to) for edit, cost, to in ways[state]
                        if cost + after[to] == here[state]]
                awaited = AWAITED[state]
                if not (fits and fits[0][0] == "D") and INSERT + here[AFTER[awaited]] == here[state]:
                    answer, state = answer + awaited, AFTER[awaited]
                    continue
                edit, state = fits[0]
                answers.append(answer + edit)
                break
    while AT_END[state]:
        answers[-1] += AWAITED[state]
        state = AFTER[AWAITED[state]]
    return int(costs[NOTHING]), answers


_short = lru_cache(50_000)(plan_edits)  # most conversations look like others
AUDIT = str.maketrans("uaUA", "IIRR")


def _planned(conversations: pa.Array) -> pa.Array:
    """Faults, cost and edits of conversations given as lists of pieces."""
    found = []
    for pieces in conversations.to_pylist():
        turns = "".join(piece["turns"] for piece in pieces)
        cost, answers = (_short if len(turns) < 100 else plan_edits)(turns)
        roles, faults = turns[::2], turns[1::2]
        edits, done = [], 0
        for piece in pieces:
            size = len(piece["turns"]) // 2
            edits.append({"begin": piece["begin"], "edits": " ".join(answers[done:done + size])})
            done += size
        found.append({
            "blank": faults.count("b"), "duplicate": faults.count("d"),
            "truncated": faults.count("t"), "cost": cost,
            "illegal": sum(a + b not in ORDERED for a, b in zip(roles, roles[1:])),
            "audit": "".join(answers).translate(AUDIT), "pieces": edits})
    return pa.array(found, pa.struct({
        **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), pa.int64()),
        "audit": pa.string(),
        "pieces": pa.list_(pa.struct({"begin": pa.int64(), "edits": pa.string()}))}))


PLAN = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "pieces array<struct<begin:long,edits:string>>")


def _marked(ordered: DataFrame) -> DataFrame:
    """Turns as two characters: the role's initial and the first fault."""
    repeated = (ordered.groupBy("digest").agg(F.min("place").alias("earliest"),
                                              F.count(F.lit(1)).alias("times"))
                       .where(F.col("times") > 1).select("digest", "earliest"))
    initial = F.left("role", F.lit(1))
    fault = (F.when(F.col("ending") == "", "b").when(F.col("place") > F.col("earliest"), "d")
              .when(~F.col("ending").isin(".", "!", "?"), "t").otherwise("-"))
    return (ordered.select("conv_id", "place", "role", "ending", "digest")
                   .join(repeated, "digest", "left")
                   .select("conv_id", "place", F.concat(
                       F.when(initial.isin("s", "u", "a"), initial).otherwise("o"), fault)
                       .alias("turn")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the repaired conversations.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other
    columns take no part. Turns are ordered by number, null first, and within a
    number by a hash of role and text. A null role or text counts as one blank,
    a null ``conv_id`` as a conversation of its own.

    The report has ``conv_id``, ``gaps`` (numbers missing between the lowest
    and the highest), ``blank``, ``duplicate`` and ``truncated`` (turns by
    their first fault: no text, role and text seen earlier in the conversation,
    no end of sentence), ``illegal`` (neighbours that are not system and user,
    user and assistant or assistant and user), ``cost``, and ``audit``: D for
    deleted, I for inserted, K for kept and R for turns whose role was changed.

    The repaired turns have ``conv_id``, ``place`` and ``inserted`` (to sort by),
    ``turn`` (null if inserted), ``role``, ``text`` and ``edit`` (I, K or R).
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    named = turns.select("conv_id", F.col("turn").cast("long"), blank("role"), blank("text"))
    owner = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    known = named.withColumns({
        "digest": F.sha2(F.concat_ws(":", F.length(owner), owner, F.length("role"), "role", "text"),
                         256),
        "ending": F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))})
    order = ["conv_id", "turn", "digest"]
    ordered = stored(known.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    pieces = (_marked(ordered).groupBy("conv_id", F.shiftright("place", 33))  # one task's turns
              .agg(F.min("place").alias("begin"),
                   F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "turn"))),
                                            lambda x: x["turn"]), "").alias("turns")))
    plans = stored(pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("begin", "turns"))).alias("pieces"))
        .select("conv_id", F.arrow_udf(_planned, PLAN)("pieces").alias("plan"))
        .select("conv_id", "plan.*"), "planned-edits")
    numbers = ordered.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    report = numbers.withColumnRenamed("conv_id", "id").join(
        plans.hint("merge"), F.col("id").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, _applied(ordered, plans)


def _applied(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain, changed as planned, and the inserted ones."""
    piece = plans.select(F.explode("pieces").alias("piece"))
    answers = piece.select("piece.begin", F.posexplode(F.split("piece.edits", " "))
                                           .alias("nth", "answer"))
    places = answers.select((F.col("begin") + F.col("nth")).alias("place"), "answer")
    # Edits are stored in far fewer bytes than they have in memory: no broadcast.
    each = (ordered.drop("digest", "ending").join(places.hint("merge"), "place")
                   .select("*", F.posexplode(F.split("answer", "")).alias("inserted", "does"))
                   .where(F.col("does") != "D"))
    new, kept = F.col("does").isin("u", "a"), F.col("does") == "K"
    role = F.when(kept, F.col("role")).when(F.lower("does") == "u", "user").otherwise("assistant")
    return each.select("conv_id", "place", "inserted", F.when(~new, F.col("turn")).alias("turn"),
                       role.alias("role"), F.when(new, "").otherwise(F.col("text")).alias("text"),
                       F.when(new, "I").when(kept, "K").otherwise("R").alias("edit"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the lines of each conversation, which come one after another."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    ids, digests = [], []
    for conversation, lines in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256()
        for i, (_, line) in enumerate(lines):
            digest.update(("\n" * (i > 0) + line).encode())
        ids.append(conversation)
        digests.append(digest.hexdigest())
    yield pa.record_batch({"id": pa.array(ids, pa.int64()), "repaired_sha256": pa.array(digests, pa.string())})


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The report of ``repair_conversations`` with a digest of each repaired conversation.

    ``repaired_sha256`` is taken of its turns as ``role:text``, one on a line.
    ``conversations`` may name further ids in ``conv_id``; those without turns
    have no faults, no edits and the digest of an empty text. Ids are integers.
    """
    report, repaired = repair_conversations(turns)
    lines = repaired.select(F.col("conv_id").cast("long"), "place", "inserted",
                            F.concat_ws(":", "role", "text").alias("line"))
    digests = (lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "inserted")
                    .select("conv_id", "line").mapInArrow(_digests, "id long, repaired_sha256 string"))
    found = report.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    if conversations is not None:
        every = conversations.select(F.col("conv_id").alias("id")).distinct()
        found = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop(
            "conv_id").withColumnRenamed("id", "conv_id")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    filled: dict[str, Column] = {name: F.coalesce(name, F.lit(0)).alias(name) for name in numbers}
    return found.select("conv_id", *filled.values(), F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest()))
                         .alias("repaired_sha256"))
