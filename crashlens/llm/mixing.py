"""Mix documents from weighted sources, repeating as little as possible.

Each source gets a target number of words. Documents may belong to several
sources; those with the same sources form one pattern. A minimum-cost flow
routes the patterns' words to the sources' targets. Reading a document once
more costs more than reading another one for the first time, so repetition
starts only where a source has nothing new left to give.

The flow runs over summed patterns, of which there are as many as distinct
combinations of sources. Its result says how many words each pattern gives.
Documents are then chosen in the order of a seeded hash until that number is
reached, which needs two passes over summed sizes and no global sort.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import packed, table, unpacked
from crashlens.llm.words import NOT_SPACE, word_count
from crashlens.session import stored

WEIGHTS = (5.0, 2.0, 1.0)
BUDGET = 1.5  # words of the mix for each word of the input
MOST_REPEATS = 2


def source_targets(sizes: Sequence[int], weights: Sequence[float], budget: float,
                   most: float) -> list[float]:
    """Share ``budget`` words by weight, no source getting over ``most`` times its size.

    What a full source can't take is shared again among the others.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = budget - sum(t for i, t in enumerate(targets) if i not in open_)
        total = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / total
        full = {i for i in open_ if targets[i] > most * sizes[i]}
        if not full:
            break
        for i in full:
            targets[i] = float(most * sizes[i])
        open_ -= full
    return targets


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int],
          most: int) -> list[int]:
    """Words that each pattern (its sources, its size) gives, at the lowest cost.

    The cost of a pattern's words rises with each repetition and is the same
    for all patterns, so the cheapest paths are found by opening one
    repetition after the other and filling the quotas as far as it allows.
    """
    sent = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    givers: list[set[int]] = [set() for _ in quotas]  # patterns that a source takes words from
    need, given = list(quotas), [0] * len(patterns)
    for _ in range(most):
        for p, (_, size) in enumerate(patterns):
            spare = size
            while spare > 0:
                path = _path(p, sent, givers, need)
                if not path:
                    break
                amount = min(spare, need[path[-1][1]],
                             *(sent[q][path[k][1]] for k, (q, _) in enumerate(path[1:])))
                for k, (q, s) in enumerate(path):
                    if k:  # q gives up words for the source before, and serves s with them
                        sent[q][path[k - 1][1]] -= amount
                        if not sent[q][path[k - 1][1]]:
                            givers[path[k - 1][1]].discard(q)
                    sent[q][s] += amount
                    givers[s].add(q)
                need[path[-1][1]] -= amount
                spare -= amount
                given[p] += amount
    return given


def _path(start: int, sent: list[dict[int, int]], givers: list[set[int]],
          need: list[int]) -> list[tuple[int, int]]:
    """Steps (pattern, source) from a pattern to a source in need, moving words on the way."""
    came: dict[int, tuple[int, int | None]] = {}
    waiting: deque[tuple[int, int | None]] = deque([(start, None)])
    seen = {start}
    while waiting:
        pattern, freed = waiting.popleft()
        for source in sent[pattern]:
            if source in came:
                continue
            came[source] = (pattern, freed)
            if need[source] > 0:
                steps, at = [], source
                while at is not None:
                    steps.append((came[at][0], at))
                    at = came[at][1]
                return steps[::-1]
            for other in givers[source] - seen:
                seen.add(other)
                waiting.append((other, source))
    return []


def mix_sources(documents: DataFrame, sources: Column, keys: Sequence[str], text_col: str = "text",
                weights: Sequence[float] = WEIGHTS, budget: float = BUDGET,
                most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """Append to every document how often the mix takes it.

    ``sources`` is an array with each document's sources; a null source
    is a source of its own, and no source at all (null or empty) counts as
    the null source. Sources in the order of their code points, null last,
    take the ``weights`` in turn. Appended are ``size`` (words between white
    space, 0 for null), ``copies`` (0 to ``most``), and the arrays
    ``source_sizes`` and ``source_targets`` in the order of the document's
    sorted sources. ``keys`` identify a document; with the ``seed`` they decide
    which are chosen. Rows with equal keys are taken together or not at all.
    Existing columns of the four names are replaced.
    """
    names = ["size", "copies", "source_sizes", "source_targets"]
    given = F.coalesce(sources, F.array())
    pattern = F.array_sort(F.array_distinct(
        F.when(F.size(given) == 0, F.array(F.lit(None).cast("string"))).otherwise(given)))
    measured = documents.select(
        packed(documents, names),
        word_count(NOT_SPACE)(F.col(text_col).cast("string")).alias("size"),
        F.to_json(pattern).alias("_pattern"), pattern.alias("_sources"),
        F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]).alias("_draw"))
    draws = stored(measured.select("_pattern", "_sources", "_draw", "size"), "draws")
    summed = (draws.groupBy("_pattern").agg(F.first("_sources").alias("sources"),
                                            F.sum("size").alias("size"))
                   .orderBy("_pattern").collect())
    plan = _plan(documents.sparkSession, summed, weights, budget, most)
    chosen = measured.join(F.broadcast(_with_last_draw(draws, plan)), "_pattern")
    extra = F.when((F.shiftright("_draw", 48) < F.col("_stretch"))
                   | (F.col("_draw") <= F.col("_within")), 1).otherwise(0)
    return unpacked(chosen, "size", F.least(F.col("_whole") + extra, F.lit(most)).alias("copies"),
                    "source_sizes", "source_targets")


def _plan(spark: SparkSession, summed, weights, budget: float, most: int) -> DataFrame:
    """For each pattern, how often it is taken whole and how many words come on top."""
    found = sorted({s for row in summed for s in row.sources}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(found)}
    sizes = [0] * len(found)
    for row in summed:
        for s in row.sources:
            sizes[place[s]] += row.size
    total = sum(row.size for row in summed)
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(found))],
                             budget * total, most)
    patterns = [([place[s] for s in row.sources], row.size) for row in summed]
    given = route(patterns, [round(t) for t in targets], most)
    rows = [(row._pattern, given[p] // row.size if row.size else 0,
             given[p] % row.size if row.size else 0,
             [sizes[i] for i in patterns[p][0]], [targets[i] for i in patterns[p][0]])
            for p, row in enumerate(summed)]
    return spark.createDataFrame(rows, "_pattern string, _whole int, _more long, "
                                       "source_sizes array<long>, source_targets array<double>")


def _with_last_draw(draws: DataFrame, plan: DataFrame) -> DataFrame:
    """Append the stretch and the last draw up to which ``_more`` is met most nearly.

    Sizes are summed by the draw's first 16 bits to find where each pattern's
    sum is reached, and then by whole draws inside that one stretch.
    """
    stretch = F.shiftright("_draw", 48).alias("_stretch")
    sums = draws.groupBy("_pattern", stretch).agg(F.sum("size").alias("_sum"))
    upto = F.sum("_sum").over(Window.partitionBy("_pattern").orderBy("_stretch"))
    edges = (sums.withColumn("_upto", upto).join(F.broadcast(plan), "_pattern")
                 .where((F.col("_upto") > F.col("_more"))
                        & (F.col("_upto") - F.col("_sum") <= F.col("_more")))
                 .select("_pattern", "_stretch", "_more", (F.col("_upto") - F.col("_sum"))
                         .alias("_before")))
    inside = (draws.withColumn("_stretch", F.shiftright("_draw", 48))
                   .join(F.broadcast(edges), ["_pattern", "_stretch"])
                   .groupBy("_pattern", "_stretch", "_before", "_more", "_draw")
                   .agg(F.sum("size").alias("_size")))
    sofar = F.sum("_size").over(Window.partitionBy("_pattern").orderBy("_draw"))
    fits = F.col("_before") + F.col("_sofar") - F.col("_size") / 2 <= F.col("_more")
    last = (inside.withColumn("_sofar", sofar)
                  .groupBy("_pattern", "_stretch")
                  .agg(F.max(F.when(fits, F.col("_draw"))).alias("_within")))
    return plan.join(last, "_pattern", "left").drop("_more")


def repeated(mixed: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document."""
    rows = packed(mixed, ["size", "copies", "source_sizes", "source_targets"])
    times = F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("time")
    return unpacked(mixed.select(rows, times))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each document that the mix takes, with its source's size and target."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    mixed = mix_sources(documents, F.array("source"), ["doc_id"])
    return mixed.select("doc_id", "size", F.col("source_sizes")[0].alias("source_size"),
                        F.col("source_targets")[0].alias("target"),
                        (F.col("size") * F.col("copies")).alias("taken"))
