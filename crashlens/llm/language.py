"""Identify the language of texts with a string kernel.

A text is the set of its byte sequences of one to three bytes (a blended
spectrum), hashed into a fixed number of places. The kernel of two texts is
the share of places they have in common. A few training texts serve as
landmarks (Nyström's method): a text is described by its kernel with each of
them, and ridge regression on that description gives one score per language,
the language against all others.

Training takes a bounded number of labelled texts. Scoring reads whole texts
and is two matrix products for each batch of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import drawn, table
from crashlens.llm.words import LOWER, text_bytes

PLACES = 1 << 14
LONGEST = 3  # bytes
TRAINING_TEXTS = 4000
FEWEST = 20  # of each language
LANDMARKS = 160
RIDGE = 1e-2
ROWS = 64  # texts scored at once
_PIECE = 1 << 20  # bytes of a long text looked at in one go


def presence(data: np.ndarray, row: np.ndarray) -> None:
    """Set ``row`` to 1 at the places of all sequences in a text's bytes."""
    for begin in range(0, len(data), _PIECE):
        piece = LOWER[data[begin:begin + _PIECE + LONGEST - 1]].astype(np.uint32)
        codes = piece
        for length in range(1, LONGEST + 1):
            if length > 1:
                codes = (codes[:-1] << np.uint32(8)) | piece[length - 1:]
            spread = (codes + np.uint32(length << 24)) * np.uint32(2654435761)
            row[spread >> np.uint32(32 - PLACES.bit_length() + 1)] = 1


def _packed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's places as bits."""
    for batch in texts:
        content, ends = text_bytes(batch)
        rows = np.zeros((len(batch), PLACES), np.uint8)
        for i in range(len(batch)):
            presence(content[ends[i]:ends[i + 1]], rows[i])
        yield pa.array([r.tobytes() for r in np.packbits(rows, axis=1)], pa.binary())


@dataclass
class Model:
    """Landmarks, and how to turn kernels with them into a score for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """A share between 0 and 1 for each text and language."""
        raw = np.clip(_kernel(rows, self.landmarks) @ self.weights, 1e-6, None) ** 2
        return raw / raw.sum(axis=1, keepdims=True)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sizes = np.sqrt(np.maximum(a.sum(axis=1), 1))[:, None] * np.sqrt(np.maximum(b.sum(axis=1), 1))
    return (a @ b.T) / sizes


def fit(rows: np.ndarray, labels: list[str]) -> Model:
    """Ridge regression of each language against the others; languages weigh the same."""
    languages = sorted(set(labels))
    label = np.searchsorted(languages, labels)
    # Landmarks take turns among the languages.
    turn = np.zeros(len(label), int)
    for k in range(len(languages)):
        turn[label == k] = np.arange((label == k).sum())
    landmarks = rows[np.lexsort((label, turn))[:max(LANDMARKS, 4 * len(languages))]]
    values, vectors = np.linalg.eigh(_kernel(landmarks, landmarks).astype(np.float64))
    useful = values > 1e-6 * values[-1]
    root = vectors[:, useful] / np.sqrt(values[useful])
    described = _kernel(rows, landmarks) @ root
    weight = (len(label) / len(languages) / np.bincount(label))[label][:, None]
    normal = described.T @ (described * weight) + RIDGE * len(label) * 1e-2 * np.eye(root.shape[1])
    target = np.eye(len(languages))[label]
    solved = np.linalg.solve(normal, described.T @ (target * weight))
    return Model(languages, landmarks, (root @ solved).astype(np.float32))


def train(documents: DataFrame, text_col: str, language_col: str, id_col: str,
          most: int = TRAINING_TEXTS) -> Model | None:
    """Fit a model on about ``most`` labelled rows, as many of each language.

    Rows are chosen by a hash of their id. Each language gets ``FEWEST`` rows if
    it has them, also if that makes more than ``most`` in all. Rows without text or language
    don't count; None if there are no others.
    """
    usable = documents.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    counts = {r[0]: r[1] for r in usable.groupBy(F.col(language_col).cast("string")).count().collect()}
    if not counts:
        return None
    each = max(FEWEST, most // len(counts))
    wanted = F.lit(False)
    for language, n in counts.items():
        wanted |= (F.col(language_col) == language) & drawn(each / n, 3, id_col)
    packed = F.arrow_udf(_packed, "binary")(F.col(text_col).cast("string")).alias("places")
    sample = (usable.where(wanted).select(F.col(language_col).cast("string").alias("language"),
                                          F.xxhash64(F.lit(5), F.col(id_col)).alias("turn"), packed)
                    .toPandas().sort_values(["turn", "language"]))
    if sample.empty:
        return None
    bits = np.frombuffer(b"".join(sample["places"]), np.uint8).reshape(len(sample), -1)
    return fit(np.unpackbits(bits, axis=1).astype(np.float32), sample["language"].tolist())


def identify(documents: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) to every row, from its text alone.

    Texts that are null or hold no letter are ``und`` with score 0, and so is
    every text where there is no model. Existing columns of the two names are
    replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score")]
    nothing = F.struct(F.lit("und").alias("language"), F.lit(0.0).alias("score"))
    if model is None:
        found: Column = nothing
    else:
        shared = documents.sparkSession.sparkContext.broadcast(model)

        def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = np.array(shared.value.languages, object)
            for batch in texts:
                content, ends = text_bytes(batch)
                best, scores = [], []
                for first in range(0, len(batch), ROWS):
                    last = min(first + ROWS, len(batch))
                    rows = np.zeros((last - first, PLACES), np.float32)
                    for i in range(first, last):
                        presence(content[ends[i]:ends[i + 1]], rows[i - first])
                    shares = shared.value.scores(rows)
                    best.append(shares.argmax(axis=1))
                    scores.append(shares.max(axis=1))
                languages = names[np.concatenate(best)] if best else []
                yield pa.StructArray.from_arrays(
                    [pa.array(languages, pa.string()),
                     pa.array(np.concatenate(scores).astype(float) if scores else [], pa.float64())],
                    ["language", "score"])

        text = F.col(text_col).cast("string")
        scored = F.arrow_udf(score, "struct<language: string, score: double>")(text)
        found = F.when(text.rlike(r"\p{L}"), scored).otherwise(nothing)
    return (documents.select(*kept, found.alias("_found"))
                     .select(*kept, F.col("_found.language").alias("lang_pred"),
                             F.col("_found.score").alias("score")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document.

    A quarter of the documents, by a checksum of the id, is held out of the
    training, so that predictions can be judged on them.
    """
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    model = train(documents.where(~F.col("held_out")), "text", "lang", "doc_id")
    return identify(documents.drop("lang"), model).drop("text")
