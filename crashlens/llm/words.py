"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

A column's texts lie one after another in one buffer. Words are found and
hashed for many texts at once, a bounded stretch of the buffer at a time, so
memory does not grow with the batch; a single text longer than the stretch is
taken whole. ASCII letters are lower-cased first. Equal words have equal
hashes; two different words share one with a chance of about 2 ** -64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

STRETCH_BYTES = 1 << 18

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Word bytes between white space (space and the ASCII controls tab to carriage return).
NOT_SPACE = (_BYTES != 32) & ((_BYTES < 9) | (_BYTES > 13))
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALPHANUMERIC = (((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122))
                | (_BYTES >= 128))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2 ** 64, at least ``size`` of each."""
    wanted = max(size, STRETCH_BYTES)
    if wanted > STRETCH_BYTES or "table" not in _powers:
        table = []
        for base in (_BASE, _INVERSE):
            factors = np.full(wanted, base, dtype=np.uint64)
            factors[0] = 1
            table.append(np.multiply.accumulate(factors))
        if wanted > STRETCH_BYTES:  # for one very long text: not kept
            return table[0], table[1]
        _powers["table"] = tuple(table)
    return _powers["table"]


@dataclass
class Words:
    """The words of ``texts`` consecutive texts, starting with text ``first`` of the column."""

    first: int
    texts: int
    hashes: np.ndarray  # one per word
    text: np.ndarray  # index of the word's text, counted from ``first``
    starts: np.ndarray  # first byte of the word within its text
    ends: np.ndarray  # byte after the word within its text
    heads: np.ndarray  # the first four bytes of the word as a number
    tails: np.ndarray  # the last three bytes of the word as a number

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.bincount(self.text, minlength=self.texts)

    def runs(self, length: int, at: np.ndarray | None = None) -> np.ndarray:
        """A hash for each run of ``length`` words, at each word or at the words ``at``.

        Runs may reach into the next text; see :meth:`whole`. Without ``at``,
        the last ``length - 1`` words have no run.
        """
        if at is None:
            n = max(0, len(self.hashes) - length + 1)
            steps = (self.hashes[k:k + n] for k in range(length))
        else:
            n = len(at)
            steps = (self.hashes[at + k] for k in range(length))
        total = np.full(n, length, np.uint64)
        for step in steps:
            total = total * _BASE + step
        return mix(total)

    def whole(self, length: int) -> np.ndarray:
        """For each run of :meth:`runs`, whether it lies within one text."""
        n = max(0, len(self.text) - length + 1)
        return self.text[:n] == self.text[length - 1:length - 1 + n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and the offset of each text in them; null counts as empty."""
    filled = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = filled.buffers()
    places = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    content = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return content, places


def stretches(places: np.ndarray, limit: int = STRETCH_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts of at most ``limit`` bytes, or of one longer text."""
    first, total = 0, len(places) - 1
    while first < total:
        last = int(np.searchsorted(places, places[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), total)
        yield first, last
        first = last


def words_of(texts: pa.Array, is_word: np.ndarray) -> Iterator[Words]:
    """The words of all texts of a column, a bounded stretch at a time."""
    content, places = text_bytes(texts)
    for first, last in stretches(places):
        begin = int(places[first])
        data = LOWER[content[begin:int(places[last])]]
        edges = places[first:last + 1] - begin
        inside = is_word[data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        heads = edges[:-1][np.diff(edges) > 0]  # first bytes of texts that aren't empty
        opens[heads] = inside[heads]
        closes[heads[1:] - 1] = inside[heads[1:] - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        powers, inverses = _power_table(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
        text = np.searchsorted(edges, starts, side="right") - 1
        heads, tails = np.zeros((2, len(ends)), np.int64)
        for ahead in range(4):
            at = starts + ahead
            heads = heads * 256 + np.where(at < ends, data[np.minimum(at, len(data) - 1)], 0)
        for back in (3, 2, 1):
            at = ends - back
            tails = tails * 256 + np.where(at >= starts, data[np.maximum(at, 0)], 0)
        yield Words(first, last - first, hashes, text, starts - edges[text], ends - edges[text],
                    heads, tails)


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from all values and the length of each list."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


class Finder:
    """Look up many 64-bit hashes in a fixed set of them.

    A bitmap by the first bits turns away most values that aren't in the set
    before the binary search.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(np.asarray(keys, np.uint64))
        bits = min(24, max(12, int(len(self.keys)).bit_length() + 4))
        self.shift = np.uint64(64 - bits)
        self.present = np.zeros(1 << bits, bool)
        self.present[(self.keys >> self.shift).astype(np.int64)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the values in the set, and which of its sorted keys each one is."""
        maybe = np.flatnonzero(self.present[(values >> self.shift).astype(np.int64)])
        if not len(maybe):
            return maybe, maybe
        key = np.minimum(np.searchsorted(self.keys, values[maybe]), len(self.keys) - 1)
        same = self.keys[key] == values[maybe]
        return maybe[same], key[same]


def word_count(is_word: np.ndarray):
    """A column function that counts the words of texts; null has none."""
    @F.arrow_udf("long")
    def counted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            content, places = text_bytes(batch)
            counts = np.zeros(len(batch), np.int64)
            for first, last in stretches(places):
                begin = int(places[first])
                inside = is_word[LOWER[content[begin:int(places[last])]]]
                opens = inside.copy()
                opens[1:] &= ~inside[:-1]
                edges = places[first:last + 1] - begin
                heads = edges[:-1][np.diff(edges) > 0]
                opens[heads] = inside[heads]
                before = np.zeros(len(opens) + 1, np.int64)
                np.cumsum(opens, out=before[1:])
                counts[first:last] = np.diff(before[edges])
            yield pa.array(counts)

    return counted
