"""Settled ranks against a linear solve over the vertices that keep a rank."""

from __future__ import annotations

import numpy as np
import pytest
from iterlytics.plans.link_rank import link_rank_converged
from iterlytics.plans.tables import long_edges


def solve(edges: list[tuple[int, int]]) -> dict[int, float]:
    """Exact ranks: strip vertices without in-edges from the rest, then solve the rank equations."""
    out = {}
    for u, _ in edges:
        out[u] = out.get(u, 0) + 1
    left = {v for _, v in edges}
    while True:
        kept = {v for u, v in edges if u in left}
        if kept == left:
            break
        left = kept
    at = {v: i for i, v in enumerate(sorted(left))}
    share = np.zeros((len(at), len(at)))
    for u, v in edges:
        if u in at:
            share[at[v], at[u]] += 1 / out[u]
    ranks = np.linalg.solve(np.eye(len(at)) - 0.85 * share, np.full(len(at), 0.15)) if at else []
    return {v: ranks[i] for v, i in at.items()}


def assert_settled(ranks, edges):
    got, expected = {r["id"]: r["rank"] for r in ranks.collect()}, solve(edges)
    assert got.keys() == expected.keys()
    assert all(abs(got[v] / r - 1) < 1e-3 for v, r in expected.items())


CASES = {
    "cycle with a tail, a feeding chain and a self-loop": [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), *((i, i + 1) for i in range(20, 33)), (33, 1), (9, 9), (9, 9), (9, 10)],
    "no cycle": [(1, 2), (2, 3), (1, 3)],
    "additions that swing between a hub and its pages": [(0, i) for i in range(1, 30)] + [(i, 0) for i in range(1, 30)],
    "none": [],
}


def test_settled_ranks_of_the_link_graph(spark, tiny):
    edges = [(r["src"], r["dst"]) for r in long_edges(spark, tiny).select("src", "dst").collect()]
    assert_settled(link_rank_converged(spark, tiny), edges)
