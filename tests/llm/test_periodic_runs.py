"""Periodic runs against a search over all periods, on small made-up texts."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from iterlytics.llm import periodic_runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs: for each period, the longest stretches that repeat it."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def periodic(rng: np.random.Generator, letters: int, n: int) -> list[int]:
    words = rng.integers(0, letters, n).tolist()
    first, period = int(rng.integers(0, n)), int(rng.integers(1, 12))
    return [w if i < first else words[first + (i - first) % min(period, n - first)] for i, w in enumerate(words)]


def test_runs_of_many_small_blocks():
    rng = np.random.default_rng(2)
    for _ in range(400):
        docs = [periodic(rng, int(rng.integers(1, 5)), int(rng.integers(1, 70))) for _ in range(rng.integers(1, 5))]
        least = int(rng.integers(2, 14))
        found = periodic_runs.find_runs(np.concatenate(docs), np.repeat(np.arange(len(docs)), [len(d) for d in docs]), least)
        shifts = np.cumsum([0, *map(len, docs)])
        expected = [(s + shift, s + shift + n, p) for shift, d in zip(shifts, docs) for s, n, p in plain_runs(d, least)]
        assert list(zip(found.start, found.end, found.period)) == expected


def test_self_similar_words():
    """The parities of bit counts hold many squares and no cubes, and mislead sums modulo powers of two."""
    words = np.array([bin(i).count("1") % 2 for i in range(4096)])
    found = periodic_runs.find_runs(words, np.zeros(len(words), int))
    assert list(zip(found.start, found.end - found.start, found.period)) == plain_runs(words.tolist())


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up texts: odd and blank ones, one long run, runs that overlap, a repeated row, a long text."""
    rng = np.random.default_rng(3)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ha " * 12), (6, "ha  ha\n" * 5), (7, "a b c " * 8 + "é b c " * 8)]
    rows += [(i, " ".join(f"w{x}" for x in periodic(rng, 4, 60))) for i in range(10, 30)]
    rows += [(40, " ".join(map(str, rng.integers(0, 50, 30_000)))), (None, "x y " * 9), (7, "a b c " * 8 + "é b c " * 8)]
    return rows


def test_report_matches_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, runs string").repartition(3)
    expected = []
    for i, t in texts:
        words = (t or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        left = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        best = (longest[1], -longest[0], longest[2], 1000 * -longest[0] // longest[2]) if longest else (None,) * 4
        digest = sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        expected.append((i, len(runs), *best, digest, sha256(left).hexdigest()))
    got = periodic_runs.run_report(docs).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
