"""Vector codes against a plain Lloyd run that compares every part with every entry."""

from __future__ import annotations

import math

import numpy as np
import pytest

from iterlytics.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, codes string"


def plain_codes(rows: list[tuple], entries: int = 16, passes: int = 6, parts: int = 8):
    """{vec_id: (codes, error)} and the codebooks, by Python integers and full scans."""
    kept = [(i, [math.floor(4096 * float(x)) for x in np.float32(v)]) for i, v in rows]
    first, width = {}, len(kept[0][1]) // parts
    for i, v in sorted(kept):
        first.setdefault(i, v)
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    books = [list(book) for book in zip(*(cut(first[i]) for i in sorted(first)[:entries]))]

    def find(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(passes):
        for p, book in enumerate(books):
            members = {}
            for _, v in kept:
                members.setdefault(find(cut(v)[p], book)[1], []).append(cut(v)[p])
            for k, own in members.items():
                book[k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, [find(part, book) for part, book in zip(cut(v), books)]) for i, v in kept]
    return sorted((i, bytes(k for _, k in f), sum(d for d, _ in f)) for i, f in found), books


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up vectors around a few centres, on a coarse grid so that distances tie, with repeated rows."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [(int(i), np.round(centres[i % 6] + rng.normal(size=16) / 3, 1).tolist()) for i in rng.permutation(300)]
    return rows + rows[:7]


def test_codes_match_full_scans(spark, rows):
    odd = [(500, None), (501, [None] + [0.0] * 15), (502, [math.nan] * 16), (503, [math.inf] * 16), (504, []), (505, [1.0] * 8)]
    table = [(i, v, None if i % 5 == 0 else i % 5, "x") for i, v in rows + odd]
    codes, books = vector_codes.code_vectors(spark.createDataFrame(table, SCHEMA).repartition(5))
    expected, plain_books = plain_codes(rows)
    assert sorted((r["vec_id"], bytes(r["codes"]), r["error"]) for r in codes.collect()) == expected
    assert books.tolist() == plain_books
    for most in (100, 0):
        got = vector_codes.with_label_error(codes, most).collect()
        assert len(got) == len(expected)
        for label in (None, 1, 2, 3, 4):
            own = [r for r in got if r["label"] == label]
            assert {r["label_error"] for r in own} == {sum(r["error"] for r in own)}


def test_few_vectors_and_none(spark, rows):
    few = [(i, v) for i, v in rows if i < 3]
    codes, books = vector_codes.code_vectors(spark.createDataFrame([(i, v, 1, "x") for i, v in few], SCHEMA))
    assert books.shape == (8, 3, 2) and {r["error"] for r in codes.collect()} == {0}
    codes, books = vector_codes.code_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(codes).count() == 0 and books.size == 0


def test_large_components_stay_exact():
    x, entries = np.array([[1 << 27, -3]]), np.array([[-(1 << 27), 4], [1, 1]])
    assert vector_codes.distances(x, entries).tolist() == [[(1 << 28) ** 2 + 49, ((1 << 27) - 1) ** 2 + 16]]


def test_resting_entries_are_not_compared_again(monkeypatch):
    """Only parts that lost their entry see the whole codebook."""
    seen = []
    plain = vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda x, entries: seen.append((len(x), len(entries))) or plain(x, entries))
    x, entries = np.array([[0], [9], [5]]), np.array([[0], [9], [4], [5]])
    code, distance = vector_codes.nearest(x, entries, np.array([False, False, False, True]), np.array([0, 1, 3]), np.array([0, 0, 0]))
    assert (code.tolist(), distance.tolist(), seen) == ([0, 1, 3], [0, 0, 0], [(1, 4), (2, 1)])
