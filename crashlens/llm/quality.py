"""Judge documents by their text and by the site they come from.

A text classifier gives each document's odds of a property, such as being of
good quality. Sites differ, so the share of such documents is estimated for
each site and for each path of it, from all their documents. The estimates
are hierarchical and empirical-Bayes: a path with few documents is drawn
towards its site, a site with few towards the whole collection, and how
strongly follows from how much sites really differ. A document's final
odds combine its own evidence with the share among its neighbours.

The classifier learns from a bounded number of labelled documents. The shares
are grouped sums over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import drawn, packed, table, unpacked
from crashlens.llm.words import ALPHANUMERIC, NOT_SPACE, words_of
from crashlens.session import stored

FEATURE_BITS = 18
TRAINING_TEXTS = 10_000
RAREST = 8  # training documents that must have a feature
PENALTY = 4e-4
ROUNDS = 200


def _hashed(numbers: np.ndarray) -> np.ndarray:
    """A quarter of the feature places for small numbers."""
    return ((numbers * 2654435761) & 0xFFFFFFFF) >> (34 - FEATURE_BITS)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For stretches of texts: first text, number of texts, and pairs of text and feature.

    Features are a text's distinct words, their first four bytes (stems), and
    the last three bytes of what stands between white space (endings, signs).
    """
    for plain, spaced in zip(words_of(texts, ALPHANUMERIC), words_of(texts, NOT_SPACE)):
        places = [(plain.text, plain.hashes >> np.uint64(65 - FEATURE_BITS), 0),
                  (plain.text, _hashed(plain.heads), 2), (spaced.text, _hashed(spaced.tails), 3)]
        pairs = np.concatenate([(text << FEATURE_BITS) + (part << (FEATURE_BITS - 2))
                                + place.astype(np.int64) for text, place, part in places])
        pairs = np.unique(pairs)
        yield plain.first, plain.texts, pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _listed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        parts = []
        for _, n, text, feature in features(batch):
            parts += np.split(feature, np.searchsorted(text, np.arange(1, n)))
        yield pa.array(parts, pa.list_(pa.int32()))


def fit(rows: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of a sparse logistic regression; the last one is the constant.

    The penalty on the weights' sum sets those of chance features to zero, so
    they don't add up in long texts.
    """
    doc = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows)
    common = np.bincount(feature, minlength=1 << FEATURE_BITS) >= RAREST
    number = np.cumsum(common) - 1
    doc, column = doc[common[feature]], number[feature[common[feature]]]
    width = int(common.sum())
    weights, constant = np.zeros(width), float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    ahead, ahead_constant, pace = weights, constant, 1.0
    step = 4 * len(rows) / max(1.0, float(np.bincount(doc, minlength=len(rows)).mean()) * 60)
    for _ in range(ROUNDS):
        odds = np.bincount(doc, weights=ahead[column], minlength=len(rows)) + ahead_constant
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(rows)
        slope = np.bincount(column, weights=error[doc], minlength=width)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
        new_constant = ahead_constant - error.sum()
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / faster * (new - weights)
        ahead_constant = new_constant + (pace - 1) / faster * (new_constant - constant)
        weights, constant, pace = new, new_constant, faster
    full = np.zeros((1 << FEATURE_BITS) + 1)
    full[:-1][common] = weights
    full[-1] = constant
    return full


def train(labelled: DataFrame, text_col: str, targets: Sequence[str], id_col: str,
          most: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """One classifier for each 0/1 column of ``targets``, from about ``most`` rows.

    Rows are chosen by a hash of their id; a null target leaves a row out for
    that target. With no rows at all, every text gets even odds.
    """
    total = labelled.count()
    chosen = labelled.where(drawn(most / max(total, 1), 17, id_col))
    listed = F.arrow_udf(_listed, "array<int>")(F.col(text_col).cast("string")).alias("_features")
    sample = chosen.select(*[F.col(t).cast("double").alias(t) for t in targets], listed).toArrow()
    models = {}
    for target in targets:
        label = sample.column(target).to_numpy()
        known = np.flatnonzero(~np.isnan(label))
        if not len(known):
            models[target] = np.zeros((1 << FEATURE_BITS) + 1)
            continue
        column = sample.column("_features").combine_chunks()
        rows = [column[int(i)].values.to_numpy() for i in known]
        models[target] = fit(rows, label[known])
    return models


def evidence(spark: SparkSession, models: dict[str, np.ndarray], text: Column) -> Column:
    """A struct with each classifier's probability for the text."""
    shared = spark.sparkContext.broadcast({k: v.astype(np.float32) for k, v in models.items()})

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            odds = {k: np.full(len(batch), w[-1], float) for k, w in shared.value.items()}
            for first, n, doc, feature in features(batch):
                for k, weights in shared.value.items():
                    odds[k][first:first + n] += np.bincount(doc, weights[feature], minlength=n)
            yield pa.StructArray.from_arrays(
                [pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for x in odds.values()],
                list(odds))

    kind = "struct<" + ", ".join(f"`{k}`: double" for k in models) + ">"
    # Otherwise a filter on the result would read all texts a second time.
    return F.arrow_udf(score, kind).asNondeterministic()(text.cast("string"))


def _spread(groups: DataFrame, above: Column) -> float:
    """Documents that a group's prior share counts as, from how much groups differ from it.

    ``groups`` has ``n``, ``total`` and ``squares`` (of the documents'
    probabilities) for each group; ``above`` is the share one level up.
    """
    share = F.col("total") / F.col("n")
    noise = F.greatest(F.col("squares") / F.col("n") - share * share, F.lit(0.0))
    row = groups.where(F.col("n") > 1).agg(
        F.sum(F.col("n") * (share - above) ** 2).alias("between"),
        F.sum(noise * F.col("n") / (F.col("n") - 1)).alias("chance"),
        F.sum("n").alias("n"), F.sum(noise * F.col("n")).alias("within")).first()
    if not row.n:
        return 1e6
    real = (row.between - row.chance) / row.n  # variance of the groups' true shares
    return min(max(row.within / row.n / real, 1.0), 1e6) if real > 0 else 1e6


def shares(scored: DataFrame, name: str) -> DataFrame:
    """For each site and path, the prior share for its documents.

    ``scored`` has ``site``, ``path`` and the probability ``name``. Returned
    are ``site``, ``path``, ``n``, ``total``, and the weight and share of the
    prior (``weight``, ``prior``), so that a document can leave itself out.
    """
    sums = stored(scored.groupBy("site", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(name).alias("total"),
        F.sum(F.col(name) * F.col(name)).alias("squares")), "path-sums")
    whole = sums.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    sites = sums.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    pull = _spread(sites, F.lit(whole))
    sites = sites.select(F.col("site").alias("_site"),
                         ((F.col("total") + pull * whole) / (F.col("n") + pull)).alias("prior"))
    paths = sums.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    weight = _spread(paths, F.col("prior"))
    return paths.select("site", "path", "n", "total", "prior", F.lit(weight).alias("weight"),
                        F.lit(whole).alias("whole"))


def judge(documents: DataFrame, models: dict[str, np.ndarray], site: Column, path: Column,
          text_col: str = "text", name: str = "judged", left_out: Sequence[str] = ()) -> DataFrame:
    """Append a struct ``name`` with the final probability for each classifier.

    The columns ``left_out`` aren't returned. If the text is one of them, each text is
    classified once and the short rows are stored until the groups' shares are known.
    Otherwise that would store all texts again, so they are classified a second time instead.
    Every row stays. Null sites and paths are groups like any other. Null and
    empty texts have the classifier's prior odds as their evidence.
    """
    own = evidence(documents.sparkSession, models, F.col(text_col)).alias("own")
    scored = documents.select(packed(documents, [name, *left_out]), site.alias("site"),
                              path.alias("path"), own)
    if text_col in left_out:
        scored = stored(scored, "evidence")
        narrow = scored.select("site", "path", "own.*")
    else:
        narrow = stored(scored.select("site", "path", "own.*"), "evidence")
    logit = lambda p: F.log(p / (1 - p))
    bounded = lambda p: F.least(F.greatest(p, F.lit(1e-9)), F.lit(1 - 1e-9))
    final = []
    for k, target in enumerate(models):
        groups = stored(shares(narrow, target), "shares").select(
            F.struct("site", "path").alias(f"key{k}"),
            F.struct("n", "total", "prior", "weight", "whole").alias(f"group{k}"))
        scored = scored.join(groups, F.struct("site", "path").eqNullSafe(F.col(f"key{k}")))
        g, own = F.col(f"group{k}"), F.col(f"own.{target}")
        near = (g.total - own + g.weight * g.prior) / (g.n - 1 + g.weight)  # without itself
        odds = logit(bounded(own)) + logit(bounded(near)) - logit(bounded(g.whole))
        final.append((1 / (1 + F.exp(-odds))).alias(target))
    return unpacked(scored, F.struct(*final).alias(name))


def is_accepted(name: str = "judged") -> Column:
    """Whether a document is more likely good than not, and not toxic."""
    return (F.col(f"{name}.quality") >= 0.5) & (F.col(f"{name}.toxic") < 0.5)


def judge_documents(documents: DataFrame, labels: DataFrame,
                    left_out: Sequence[str] = ()) -> DataFrame:
    """Judge documents (``doc_id``, ``text``, ``source``, ``lang``) by ``labels`` for some of them.

    A document's source is its site, and a source's documents in one language
    are a path of it.
    """
    known = documents.select("doc_id", "text").join(
        labels.select("doc_id", "quality", "toxic"), "doc_id")
    models = train(known, "text", ["quality", "toxic"], "doc_id")
    return judge(documents, models, F.col("source"), F.col("lang"), left_out=left_out)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the chances of good quality and of toxic content, and the verdict."""
    judged = judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"),
                             left_out=["text"])
    return judged.select("doc_id", F.col("judged.quality").alias("quality"),
                         F.col("judged.toxic").alias("toxic"), is_accepted().alias("accepted"))
