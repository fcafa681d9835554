"""Paths of repeated word runs against a plain search, with the corpus dealt to one part and to many."""

from __future__ import annotations

import numpy as np
import pytest

from iterlytics.llm import spans


def made_up_texts() -> list[tuple[int, str]]:
    """Invented texts of shared passages that overlap, branch, begin and end anywhere, and run in rings."""
    rng = np.random.default_rng(5)
    source = [f"w{x}" for x in rng.integers(0, 900, 700)]
    rows = []
    for i in range(60):
        parts = []
        for _ in range(rng.integers(1, 5)):
            a = int(rng.integers(0, 650))
            parts += source[a : a + int(rng.integers(5, 200))] + [f"own{i}"] * int(rng.integers(0, 3))
        rows.append((i, " ".join(parts)))
    ring = "a b c d e f g " * 30
    return [*rows, (70, ring), (71, ring[4:]), (72, "z " * 90), (73, "y " + "z " * 40), (74, " ".join(source)), (74, " ".join(source)), (75, " ".join(source))]


@pytest.mark.parametrize("part_bytes", [10 << 20, 2_000])
def test_repeated_runs_match_plain_search(spark, part_bytes):
    rows = made_up_texts()
    first, expected = {}, set()
    for i, text in rows:
        words = text.split()
        for k in range(len(words) - 19):
            if first.setdefault(tuple(words[k : k + 20]), (i, k)) != (i, k):
                expected.add((i, k))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = spans.repeated_spans(docs, part_bytes).collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["start"], r["start"] + r["n"])} == expected
