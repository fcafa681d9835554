"""Repeated lines against a plain count, while documents join and leave an index that outgrows its filters."""

from __future__ import annotations

import collections

import numpy as np

from iterlytics.llm import lines

BLANKS = " \t\n\r\x0b\x0c"


def plain(docs: list[tuple[int, str]], indexed: list[tuple[int, str]]) -> list[tuple]:
    """doc_id, number of dropped lines and the text that is left. A line stays in documents after all indexed ones that hold it."""
    fold = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    holders = collections.defaultdict(set)
    for i, text in indexed:
        for line in text.split("\n"):
            holders[fold(line)].add(i)
    rows = []
    for i, text in docs:
        every = text.split("\n")
        kept = [x for x in every if len(fold(x)) < 40 or len(holders[fold(x)]) < 5 or max(holders[fold(x)]) <= i]
        rows.append((i, len(every) - len(kept), "\n".join(kept)))
    return sorted(rows)


def test_dropped_lines_match_plain_count(spark, workdir):
    """Invented lines of 36 to 43 characters, some with accents, capitals and blanks around them."""
    rng = np.random.default_rng(2)
    pool = [f"{k:03d} é " + "Line " * 6 + "x" * (k % 8) for k in range(90)]
    dress = [lambda x: x, str.upper, lambda x: f" \t{x}\r", lambda x: f"{x} "]
    docs = [(i, "\n".join(dress[rng.integers(4)](pool[k]) for k in rng.zipf(1.3, 12) % 90)) for i in range(80)]
    docs = [(i, text.replace("É", "é")) for i, text in docs]

    def checked(index: lines.LineIndex, indexed: list[tuple[int, str]]) -> int:
        marked, name = index.mark(frame(docs))
        got = lines.rewrite(marked, name).select("doc_id", name, "text").collect()
        assert sorted(map(tuple, got)) == plain(docs, indexed)
        return sum(r[1] for r in got)

    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    index = lines.LineIndex(spark, workdir, shards=1, shard_lines=8)
    index.insert(frame(docs[:8]))
    checked(index, docs[:8])
    few = index._n_shards(index._batches())
    index.insert(frame(docs[8:]))
    assert checked(index, docs) > 100
    assert index._n_shards(index._batches()) > few
    index.delete(frame(docs[20:]))
    checked(index, docs[:20])
