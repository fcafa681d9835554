"""Circle flags and hit ratios, including the strict boundary and unusable rows."""

from __future__ import annotations

import pytest

from iterlytics.operators import sampling

SCHEMA = "point_id bigint, x double, y double"


def test_boundary_points(spark):
    rows = [(1, 0.0, 0.0), (2, 0.5, 0.5), (3, 1.0, 0.0), (4, 0.0, -1.0), (5, -1.0, -1.0)]
    df = sampling.flag_in_circle(spark.createDataFrame(rows, SCHEMA))
    assert {r.point_id: r.hit for r in df.collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}
    r = sampling.hit_ratio(df).first()
    assert (r.n, r.hits, r.estimate) == (5, 2, 1.6)


def test_odd_coordinates_are_misses(spark):
    nan = float("nan")
    # Made-up points with missing, NaN and boundary coordinates.
    rows = [(1, None, 0.0), (2, 0.0, nan), (3, -0.0, 0.0), (4, 0.6, 0.8), (5, 1.5, 0.0)]
    df = sampling.flag_in_circle(spark.createDataFrame(rows, SCHEMA))
    assert {r.point_id: r.hit for r in df.collect()} == {1: 0, 2: 0, 3: 1, 4: 0, 5: 0}


def test_grid_of_cell_centres(spark):
    df = spark.range(0, 10_000).selectExpr(
        "id AS point_id", "((id % 100) + 0.5) / 50 - 1 AS x", "((id div 100) + 0.5) / 50 - 1 AS y"
    )
    r = sampling.hit_ratio(sampling.flag_in_circle(df)).first()
    assert (r.n, r.hits) == (10_000, 7_860) and r.estimate == pytest.approx(3.144)


def test_empty_input_has_null_estimate(spark):
    r = sampling.hit_ratio(sampling.flag_in_circle(spark.createDataFrame([], SCHEMA))).first()
    assert (r.n, r.hits, r.estimate) == (0, 0, None)


def test_usable_points_and_rejects(spark):
    nan = float("nan")
    # Made-up deliveries: a repeated usable point, a repeated bad one and one of each reason.
    rows = [
        (1, 0.1, 0.1), (1, 0.1, 0.1), (2, None, 0.2), (3, 0.3, nan), (4, 1.2, 0.0),
        (5, 1.0, -1.0), (6, nan, None), (6, nan, None), (7, 0.2, 0.2),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.point_id for r in sampling.usable_plane_points(df).collect()) == [1, 5, 7]
    got = {r.point_id: (r.reason, r.copies) for r in sampling.plane_point_rejects(df).collect()}
    assert got == {1: ("repeated", 2), 2: ("null", 1), 3: ("nan", 1), 4: ("outside", 1), 6: ("null", 2)}
