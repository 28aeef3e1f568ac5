"""Count the tokens of texts, exactly as a given tokenizer would encode them.

A byte-level BPE tokenizer first splits a text into pre-tokens (words with
their leading blank, numbers, runs of signs) and encodes each on its own. A
text's token count is therefore a sum of pre-token lengths, and most
pre-tokens recur all the time. They are looked up in two tiers, inside the
task that reads the text:

1. a broadcast table with the lengths of frequent pre-tokens. Which ones are
   frequent is known before reading a text: the tokenizer's vocabulary was made
   of them. So the table has as many entries as the vocabulary at most,
2. a cache in each Python worker for the rest, filled by the tokenizer.

All texts are read once, and no pre-token ever leaves its task. Table and cache
affect speed alone, never a count.

Texts that the split can't be trusted with go to the tokenizer whole: those
holding one of its added tokens, and those with characters whose Unicode
class depends on the library's version. So do all texts where the tokenizer
isn't byte-level.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.tables import table

#: The pre-token pattern of byte-level BPE.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Latin, Greek, Cyrillic, punctuation, kana, common Han and Hangul: classes settled long ago.
SETTLED = regex.compile(
    "[\\x00-\\u036F\\u0400-\\u0527\\u1E00-\\u1EFF\\u2000-\\u2063\\u3041-\\u3096\\u30A0-\\u30FF"
    "\\u4E00-\\u9FA5\\uAC00-\\uD7A3]*+")

CACHED = 300_000  # entries of a worker's cache
LONGEST_CACHED = 64  # characters

_workers: dict[int, Lengths] = {}


class Tokenizer:
    """Token counts by one tokenizer file."""

    def __init__(self, content: bytes, kind: str):
        self.splits, self.added, self.vocabulary = False, [], list
        if kind == ".json":
            import tokenizers

            library = tokenizers.Tokenizer.from_str(content.decode())
            library.no_truncation()
            library.no_padding()
            self.whole = lambda text: len(library.encode(text, add_special_tokens=False).ids)
            settings = json.loads(content)
            split = settings.get("pre_tokenizer") or {}
            self.splits = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                           and not split.get("add_prefix_space") and not settings["normalizer"])
            self.added = [x["content"] for x in settings["added_tokens"]]
            self.vocabulary = lambda: library.decode_batch([[i] for i in range(library.get_vocab_size())])
        elif kind == ".model":
            import sentencepiece

            library = sentencepiece.SentencePieceProcessor(model_proto=content)
            self.whole = lambda text: len(library.encode(text))
        else:
            raise ValueError(f"unknown kind of tokenizer file: {kind!r}")

    def pre_tokens(self, text: str) -> list[str] | None:
        """The text's pre-tokens, or None if the tokenizer has to read it whole."""
        if (not self.splits or any(x in text for x in self.added)
                or not (text.isascii() or SETTLED.fullmatch(text))):
            return None
        return PRE_TOKEN.findall(text)

    def frequent(self) -> dict[str, int]:
        """Lengths of the pre-tokens that the vocabulary holds."""
        if not self.splits:
            return {}
        return {piece: self.whole(piece) for piece in set(self.vocabulary())
                if self.pre_tokens(piece) == [piece]}


class Lengths(dict):
    """Tokens of each pre-token: the frequent ones, and this worker's cache of others."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, tokenizer

    def __missing__(self, piece: str) -> int:
        n = self.tokenizer.whole(piece)
        if len(piece) <= LONGEST_CACHED:
            if len(self) >= len(self.frequent) + CACHED:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n


def _lengths(content: Broadcast, kind: str, frequent: Broadcast) -> Lengths:
    """The worker's lengths for a tokenizer file, kept from task to task."""
    key = hash((content.value, kind))
    if key not in _workers:
        _workers[key] = Lengths(frequent.value, Tokenizer(content.value, kind))
    return _workers[key]


def count_tokens(documents: DataFrame, tokenizer_file: str, text_col: str = "text",
                 name: str = "n_tokens") -> DataFrame:
    """Append each text's number of tokens, without begin, end or other added special tokens.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a
    ``.model`` file of sentencepiece, readable on the driver. Every row of
    ``documents`` stays, with all its columns; a column called ``name`` is
    replaced. Null and empty texts have 0 tokens. Texts are never cut.
    """
    context = documents.sparkSession.sparkContext
    kind = os.path.splitext(tokenizer_file)[1]
    with open(tokenizer_file, "rb") as file:
        data = file.read()
    content, frequent = context.broadcast(data), context.broadcast(Tokenizer(data, kind).frequent())

    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = _lengths(content, kind, frequent)
        tokenizer = lengths.tokenizer
        for batch in texts:
            counts = []
            for text in batch:
                text = text.as_py() or ""
                found = tokenizer.pre_tokens(text)
                counts.append(tokenizer.whole(text) if found is None
                              else sum(map(lengths.__getitem__, found)))
            yield pa.array(counts, pa.int64())

    return documents.withColumn(name, counted(F.col(text_col).cast("string")))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` defaults to the byte-level BPE file in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(table(spark, folder, "documents").select("doc_id", "text"),
                           tokenizer_file)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
