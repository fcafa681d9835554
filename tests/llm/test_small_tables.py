"""Near-duplicate groups of tables with fewer rows than partitions."""

from __future__ import annotations

import pytest

from iterlytics.llm import near_duplicates


@pytest.mark.parametrize("partitions", [1, 3, 200])
def test_near_copies_meet_across_partitions(spark, partitions):
    """Ten made-up texts: five pairs of near copies."""
    texts = [(i, " ".join(f"t{i // 2}-{k}" for k in range(100)) + f" end{i}") for i in range(10)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        forest = near_duplicates.Forest()
        signed = near_duplicates.signatures(spark.createDataFrame(texts, "doc_id long, text string"), forest)
        found = {(r["a"], r["b"]) for r in near_duplicates.candidates(signed, forest).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {(i, i + 1) for i in range(0, 10, 2)}
