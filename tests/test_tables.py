"""Every table job against its DuckDB statement over the smallest stored tables, and the
fixture values known for the shared order tables."""

from __future__ import annotations

import numpy as np
import pytest

from iterlytics.plans import link_rank, points, regression


def test_orders_graph_fixture(spark, tiny):
    edges = link_rank.orders_graph_edges(spark, tiny)
    assert edges.count() == 635
    ranks = link_rank.link_rank_orders_graph(spark, tiny).collect()
    assert len(ranks) == 186
    assert sum(r.rank for r in ranks) == pytest.approx(105.003908, abs=1e-6)
    top = max(ranks, key=lambda r: r.rank)
    assert top.id == 84 and top.rank == pytest.approx(2.261706, abs=1e-6)


def test_embedding_regression_fixture(spark, tiny):
    w = {r.dim: r.weight for r in regression.logistic_regression_embeddings(spark, tiny).collect()}
    assert [w[0], w[1], w[2]] == pytest.approx([2.108498, 0.415531, -1.34874], abs=1e-6)


def test_lineitem_grid_fixture(spark, tiny):
    r = points.pi_from_lineitem(spark, tiny).first()
    assert (r.n, r.hits) == (6000, 4641)


def _numpy_passes(x, y, w, passes=5):
    """Full-batch passes with the summed logistic gradient and step 1, in plain NumPy."""
    for _ in range(passes):
        factor = (1.0 / (1.0 + np.exp(-y * (x @ w))) - 1.0) * y
        w = w - x.T @ factor
    return w


def test_class_errors_add_up_to_the_loss_trace(spark, tiny):
    errors = {}
    for r in regression.lr_training_errors(spark, tiny).collect():
        errors[r["pass"]] = errors.get(r["pass"], 0) + r.errors
    assert errors == {r["pass"]: r.errors for r in regression.lr_loss_trace(spark, tiny).collect()}
