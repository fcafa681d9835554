"""Graph tables over small multigraphs."""

from __future__ import annotations

from iterlytics.operators import graph

QUIRKS = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (5, 1), (5, 6)]


def edges(spark, pairs=QUIRKS, key="bigint"):
    return spark.createDataFrame(pairs, f"src {key}, dst {key}")


def test_out_and_in_degrees(spark):
    e = edges(spark)
    assert dict(graph.out_degrees(e).collect()) == {1: 3, 2: 2, 3: 1, 5: 2}
    assert dict(graph.in_degrees(e).collect()) == {1: 2, 2: 3, 3: 1, 4: 1, 6: 1}


def test_adjacency_keeps_repeats_sorted(spark):
    adj = {r.src: r.dsts for r in graph.adjacency(edges(spark)).collect()}
    assert adj == {1: [2, 2, 3], 2: [2, 4], 3: [1], 5: [1, 6]}


def test_describe_adjacency_text(spark):
    rows = graph.describe_adjacency(edges(spark, [(1, 3), (1, 2), (-4, -10), (-4, 7)])).collect()
    text = {r.src: (r.out_degree, r.text) for r in rows}
    assert text[1] == (2, "src id: 1\nhas 2 dests: 2 3")
    assert text[-4] == (2, "src id: -4\nhas 2 dests: -10 7")


def test_duplicates(spark):
    assert [tuple(r) for r in graph.duplicate_edges(edges(spark)).collect()] == [(1, 2, 2)]


def test_summary_of_nothing(spark):
    row = graph.graph_summary(edges(spark, [])).first().asDict()
    assert set(row.values()) == {0}


def test_string_adjacency_binary_order(spark):
    pairs = [("a", "b"), ("a", "B"), ("a", "é"), ("a", "é"), ("", "a")]
    adj = {r.src: r.dsts for r in graph.adjacency(edges(spark, pairs, "string")).collect()}
    assert adj["a"] == sorted(["b", "B", "é", "é"], key=lambda s: s.encode("utf-8"))
    assert adj[""] == ["a"]
