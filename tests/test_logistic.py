"""Full-batch logistic regression: exact small passes, overflow, validation and a gradient check."""

from __future__ import annotations

import math

import numpy as np
import pytest

from iterlytics.operators import logistic as lr

THREE = [(0, [1.0, 2.0], 1.0), (1, [-1.0, 0.5], -1.0), (2, [0.5, -1.0], 1.0)]
SCHEMA = "point_id bigint, features array<double>, label double"

# Gradients and weights for the three points from zero weights, step 1, worked out with NumPy.
PASSES = [
    ([-1.25, -0.25], [1.25, 0.25]),
    ([-0.596798911, 0.233781511], [1.846798911, 0.016218489]),
    ([-0.413471525, 0.091226883], [2.260270436, -0.075008393]),
    ([-0.314692371, 0.060006761], [2.574962807, -0.135015154]),
    ([-0.254305139, 0.046067253], [2.829267947, -0.181082408]),
]


def points(spark, rows=THREE):
    return spark.createDataFrame(rows, SCHEMA)


def test_first_gradient(spark):
    g = lr.collect_vector(lr.total_gradient(points(spark), [0.0, 0.0]), "dim", "gradient", 2)
    assert g == pytest.approx(PASSES[0][0], abs=1e-9)


def test_five_passes(spark):
    trace = lr.fit_trace(points(spark), [0.0, 0.0], 5)
    for got, (_, expected) in zip(trace, PASSES):
        assert got == pytest.approx(expected, abs=1e-8)


def test_gradient_step_table(spark):
    rows = {r.dim: r.weight for r in lr.gradient_step(points(spark), [0.0, 0.0]).collect()}
    assert [rows[0], rows[1]] == pytest.approx(PASSES[0][1], abs=1e-9)


def test_overflow_gives_no_error(spark):
    # Margins of -1000 and +1000 with label +1: exp overflows and underflows, neither raises.
    pts = points(spark, [(0, [-1000.0], 1.0), (1, [1000.0], 1.0)])
    g = {r.point_id: r.gradient for r in lr.point_gradients(pts, [1.0]).collect()}
    assert g[0] == [1000.0] and g[1] == [0.0]
    # The first point's gradient is -x * y = 1000: a margin of -1000 on x = -1000.
    loss = lr.summed_loss(pts, [1.0]).first()
    assert loss.loss == pytest.approx(1000.0) and loss.errors == 1


def test_gradient_matches_finite_difference(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(30, 4))
    y = np.where(rng.random(30) < 0.5, -1.0, 1.0)
    rows = [(i, x[i].tolist(), float(y[i])) for i in range(30)]
    w = [0.3, -0.2, 0.1, 0.05]
    g = lr.collect_vector(lr.total_gradient(points(spark, rows), w), "dim", "gradient", 4)

    def loss(v):
        return float(np.sum(np.log1p(np.exp(-y * (x @ v)))))

    h = 1e-6
    for d in range(4):
        e = np.zeros(4)
        e[d] = h
        numeric = (loss(np.array(w) + e) - loss(np.array(w) - e)) / (2 * h)
        assert g[d] == pytest.approx(numeric, rel=1e-5, abs=1e-6)


def test_small_step_lowers_the_loss(spark):
    rng = np.random.default_rng(3)
    y = np.where(np.arange(40) % 2 == 0, -1.0, 1.0)
    x = rng.normal(size=(40, 3)) + 0.7 * y[:, None]
    pts = points(spark, [(i, x[i].tolist(), float(y[i])) for i in range(40)])
    w = [0.0, 0.0, 0.0]
    before = lr.summed_loss(pts, w).first().loss
    after = lr.summed_loss(pts, lr.logistic_regression(pts, w, 5, step=0.01)).first().loss
    assert after < before


def test_validation_reasons(spark):
    nan, inf = float("nan"), float("inf")
    # Made-up rows covering every rejection, plus one repeated valid point.
    rows = [
        (1, [1.0, 2.0], 1.0), (1, [1.0, 2.0], 1.0), (2, [1.0, 2.0], 0.0), (3, [1.0, 2.0], None),
        (4, None, -1.0), (5, [1.0], 1.0), (6, [1.0, 2.0, 3.0], 1.0), (7, [1.0, None], 1.0),
        (8, [nan, 1.0], -1.0), (9, [inf, 1.0], -1.0), (10, None, 0.0), (11, [0.0, -2.0], -1.0),
        (12, [1.0, 2.0], nan),
    ]
    df = points(spark, rows)
    usable = sorted(r.point_id for r in lr.usable_points(df, 2).collect())
    assert usable == [1, 11]
    reasons = {r.point_id: r.reason for r in lr.point_rejects(df, 2).collect()}
    assert reasons == {
        2: "label", 3: "label", 4: "features_null", 5: "length", 6: "length",
        7: "element", 8: "element", 9: "element", 10: "label", 12: "label",
    }


def test_margins(spark):
    m = {r.point_id: r.margin for r in lr.point_margins(points(spark), [0.5, -1.0]).collect()}
    assert m == {0: pytest.approx(-1.5), 1: pytest.approx(-1.0), 2: pytest.approx(1.25)}
    assert math.isfinite(m[0])


def test_total_gradient_of_no_points_is_zero(spark):
    rows = lr.total_gradient(points(spark, []), [0.5, 0.25, 0.0]).collect()
    assert sorted((r.dim, r.gradient) for r in rows) == [(0, 0.0), (1, 0.0), (2, 0.0)]


def test_wrong_length_is_refused_in_the_fit(spark):
    with pytest.raises(Exception, match="exactly 2 features"):
        lr.total_gradient(points(spark, [(0, [1.0], 1.0)]), [0.0, 0.0]).collect()
