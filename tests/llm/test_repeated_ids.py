"""Repeated spans where one id has several texts."""

from __future__ import annotations

from iterlytics.llm import spans


def test_texts_with_the_same_id_keep_their_own_spans(spark):
    """Made-up texts: only the long one of document 1 repeats a passage, far behind the short one's end."""
    passage, long, short = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 30), ("l", 60), ("s", 25)))
    rows = [(0, passage), (1, f"{long} {passage}"), (1, short)]
    left = spans.cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["doc_id"], r["n_removed"], r["text"]) for r in left.collect()) == [(0, 0, passage), (1, 0, short), (1, 30, long)]
