"""Separation of two classes against a count of all pairs, and the held-out job against its SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from iterlytics.operators.evaluation import binary_report
from iterlytics.plans import regression
from tests.rows import assert_same_rows


def plain_report(rows: list[tuple]) -> tuple:
    good, bad = ([s for y, s in rows if y == side] for side in (1.0, -1.0))
    right = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    counts = sum(g > 0 for g in good), sum(b > 0 for b in bad), sum(b <= 0 for b in bad), sum(g <= 0 for g in good)
    accuracy = (counts[0] + counts[2]) / len(rows) if rows else None
    return len(rows), *counts, accuracy, right / len(good) / len(bad) if good and bad else None


@pytest.mark.parametrize("n, step", [(400, 0.5), (300, 0.001), (1, 1), (0, 1)])
def test_report_equals_a_count_of_all_pairs(spark, n, step):
    """Made-up scores, on a coarse grid in one case so that most of them tie, zeros included."""
    rng = np.random.default_rng(n)
    labels = rng.choice([-1.0, 1.0], n)
    rows = [(float(y), float(np.round((y + 2 * rng.normal()) / step) * step)) for y in labels]
    got = binary_report(spark.createDataFrame(rows, "label double, score double").repartition(5)).collect()
    assert_same_rows(got, [plain_report(rows)])


def test_held_out_job_matches_sql_and_writes_scores(spark, tiny, duck_tiny, workdir):
    got = regression.lr_holdout_evaluation_job(spark, tiny, out=workdir)
    assert_same_rows(got.collect(), duck_tiny.sql(regression.LR_HOLDOUT_EVALUATION_JOB_SQL).fetchall())
    scores = spark.read.parquet(f"{workdir}/scores")
    assert scores.columns == ["point_id", "label", "score", "predicted"]
    assert_same_rows(binary_report(scores).collect(), [tuple(got.first())[1:]])
    assert all(r["predicted"] == (1.0 if r["score"] > 0 else -1.0) for r in scores.collect())


def test_nothing_held_out(spark, tiny):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    row = regression.lr_holdout_evaluation_job(spark, tiny, cutoff=late).first()
    assert row["train_points"] == regression.labelled_point_validation(spark, tiny).count()
    assert (row["test_points"], row["accuracy"], row["auc"]) == (0, None, None)
