"""A line index for lines shorter than the default."""

from __future__ import annotations

from iterlytics.llm import lines


def test_index_drops_lines_of_its_own_least_length(spark, workdir):
    """Made-up texts that share a line of 27 characters."""
    docs = spark.createDataFrame([(i, f"own {i}\nthis line has 27 characters") for i in range(6)], "doc_id long, text string")
    index = lines.LineIndex(spark, workdir, least_chars=20)
    index.insert(docs)
    kept = {r["doc_id"]: r["text"] for r in index.drop_repeated(docs).collect()}
    assert kept == {i: f"own {i}" for i in range(5)} | {5: "own 5\nthis line has 27 characters"}
