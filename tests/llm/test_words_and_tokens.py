"""Word hashing and token counts against plain Python and the tokenizer itself."""

from __future__ import annotations

import os
import re

import pyarrow as pa
import pytest

from crashlens.llm.tokens import PRE_TOKEN, SETTLED, count_tokens
from crashlens.llm.words import ALPHANUMERIC, NOT_SPACE, words_of

TEXTS = [None, "", " \t\n", "One two", "one\ttwo\x0bthree", "é É à_b c3", "x", "a-b-c " * 50,
         "日本語 テキスト", "word " * 300_000]


@pytest.mark.parametrize("kind, pattern", [
    (NOT_SPACE, "[^\x20\x09-\x0d]+"), (ALPHANUMERIC, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")])
def test_words_are_those_of_the_pattern(kind, pattern):
    seen, got = {}, {}
    for words in words_of(pa.array(TEXTS, pa.string()), kind):
        for text, value in zip((words.first + words.text).tolist(), words.hashes.tolist()):
            got.setdefault(text, []).append(value)
    for i, text in enumerate(TEXTS):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        expected = re.findall(pattern, lower)
        assert len(expected) == len(got.get(i, []))
        for word, value in zip(expected, got.get(i, [])):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_token_counts_match_the_tokenizer(spark, tokenizer_file):
    from tokenizers import Tokenizer

    texts = [*TEXTS[:-1], "It's  we'll\n\n  x  ", "a<|endoftext|>b", "1234 567!?...", "՘ ꟎",
             "''s don''t", "long" * 5000, "tabs\t\tand  blanks   "]
    rows = spark.createDataFrame(list(enumerate(texts)), "n_tokens int, text string")
    counted = count_tokens(rows.withColumnRenamed("n_tokens", "i"), tokenizer_file).collect()
    library = Tokenizer.from_file(tokenizer_file)
    for row in counted:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids), row.text
    assert count_tokens(rows.limit(0), tokenizer_file).count() == 0


def test_pre_tokens_split_as_the_tokenizer_does(tokenizer_file):
    from tokenizers import Tokenizer

    splitter = Tokenizer.from_file(tokenizer_file).pre_tokenizer
    letters = [c for c in map(chr, range(0x3100)) if SETTLED.fullmatch(c)]
    text = "".join(f"a{c}a 1{c}1\n" for c in letters)
    assert [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)] == PRE_TOKEN.findall(text)
