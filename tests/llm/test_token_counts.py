"""Token counts from overlapping chunks against the tokenizers library over whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from iterlytics.llm import encoding, token_counts

#: Made-up stretches that are hard to cut: no spaces, long words, markers, contractions, odd white space.
PARTS = ["<|endoftext|>", " ", "   ", "\n\n", "word", " don't", "'re", "x" * 90, "漢字。", "é", "12,5", "!?", "<|endof", "text|>", "\x1c", "\xa0", "😀", " a1b"]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encode() -> encoding.Encoder:
    with open(encoding.default_vocabulary(), "rb") as f:
        return encoding.encoder(f.read())


def test_spliced_counts_equal_whole_texts(plain, encode):
    rng = np.random.default_rng(7)
    for k in range(600):
        pool = rng.choice(PARTS, 1 + k % 6)
        text = "".join(rng.choice(pool, 150))
        counter = token_counts.ChunkedCounter(encode, chunk=int(rng.integers(20, 120)), overlap=0)
        assert counter(text) == len(plain.encode(text, add_special_tokens=False).ids), text


@pytest.mark.parametrize("text", ["x" * 5000, " " * 5000, "<|endoftext|>" * 400, "漢" * 5000, "!" * 5000], ids=range(5))
def test_overlaps_widen_where_no_piece_ends(plain, encode, text):
    counter = token_counts.ChunkedCounter(encode, chunk=100, overlap=20)
    assert counter(text) == len(plain.encode(text, add_special_tokens=False).ids)


def test_table_with_odd_rows(spark, plain):
    texts = [None, "", " ", "a<|endoftext|>b", "Words, and more words. " * 9000, "é"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(5, "é", 2), (None, "a", 3)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs.repartition(3), encoding.default_vocabulary(), chunk=1000).collect()
    expected = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [*expected, expected[5], (None, 1, 1)]))
    assert token_counts.count_tokens(docs.limit(0), encoding.default_vocabulary()).count() == 0
