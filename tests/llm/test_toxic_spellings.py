"""Toxic words that the sample holds bare are found between punctuation, in compounds and in capitals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from iterlytics.llm import toxicity

#: Made-up words that stand for insults.
INSULTS = ["zorgblatter", "mivvenkrud", "quaddlefink", "brunsprottel"]
SPELLINGS = {
    "bare": str, "quoted": '"{}"'.format, "in brackets": "({}),".format, "second in a compound": "semi-{}".format, "shouted": str.upper,
}


def text(rng: np.random.Generator, words: list[str]) -> str:
    plain = [f"word{x}" for x in rng.integers(0, 3000, 60)]
    for word in words:
        plain[int(rng.integers(0, 60))] = word
    return " ".join(plain)


@pytest.fixture(scope="module")
def model() -> toxicity.Model:
    rng = np.random.default_rng(1)
    labels = np.arange(600) % 2
    return toxicity.train_model([text(rng, rng.choice(INSULTS, 3).tolist() if k else []) for k in labels], labels)


@pytest.mark.parametrize("name", SPELLINGS)
def test_spellings(model, name):
    rng = np.random.default_rng(2)
    texts = [text(rng, [SPELLINGS[name](w) for w in rng.choice(INSULTS, 3)]) for _ in range(60)]
    assert (model.score(pa.array(texts)) >= 0.5).mean() > 0.9


def test_clean_and_empty_texts(model):
    rng = np.random.default_rng(3)
    texts = [text(rng, []) for _ in range(200)] + [None, "", " ", "\n!?"]
    assert (model.score(pa.array(texts)) >= 0.5).mean() < 0.05
