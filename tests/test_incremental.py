"""Restartable ranking and incremental loading give the same result as one uninterrupted run."""

from __future__ import annotations

import datetime as dt

import pytest

from iterlytics.operators import ranking as pr
from iterlytics.plans import incremental

QUIRKS = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 4), (3, 1), (5, 1), (5, 6)]


def ranks_of(df):
    return {r.id: r.rank for r in df.collect()}


@pytest.mark.parametrize("stop_after", [1, 2])
def test_resume_after_a_stop(spark, workdir, stop_after):
    edges = spark.createDataFrame(QUIRKS, "src bigint, dst bigint")
    full = ranks_of(pr.link_rank(edges, 3))
    assert incremental.run_restartable_link_rank(edges, workdir, 3, stop_after=stop_after) is None
    assert incremental.completed_iterations(spark, workdir) == list(range(1, stop_after + 1))
    resumed = ranks_of(incremental.run_restartable_link_rank(edges, workdir, 3))
    assert resumed.keys() == full.keys()
    assert all(resumed[k] == pytest.approx(full[k], abs=1e-12) for k in full)
    again = ranks_of(incremental.run_restartable_link_rank(edges, workdir, 3))
    assert again == resumed


def _lines(spark, rows):
    base = dt.datetime(2026, 3, 1)
    data = [
        (i, f"links/f{i % 3}.tsv", i, v, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i, minutes=5))
        for i, v in rows
    ]
    return spark.createDataFrame(
        data, "line_id bigint, file string, line_no bigint, value string, event_time timestamp, arrived_at timestamp"
    )


def test_batches_merge_by_line(spark, workdir):
    rows = [(1, "1 2"), (2, "2 3"), (3, "bad"), (4, "3 1"), (5, "007 1"), (6, ""), (7, "1\t2\t")]
    first = _lines(spark, rows[:4])
    second = _lines(spark, rows[2:])
    table, quarantine = f"{workdir}/edges", f"{workdir}/quarantine"
    for name, batch in [("a", first), ("b", second), ("a", first), ("b", second), ("c", second)]:
        incremental.load_edge_batch(batch, table, quarantine, name)
    edges = sorted(tuple(r) for r in incremental.read_edge_table(spark, table).select("line_id", "src", "dst").collect())
    assert edges == [(1, 1, 2), (2, 2, 3), (4, 3, 1), (5, 7, 1), (7, 1, 2)]
    held = sorted(r.line_id for r in spark.read.parquet(quarantine).collect())
    assert held == [3, 6]


def test_arrival_batches_cover_every_line(spark):
    rows = [(i, f"{i} {i + 1}") for i in range(40)]
    lines = _lines(spark, rows)
    batches = incremental.arrival_batches(lines, days=1, overlap_hours=3)
    seen = set()
    for _, b in batches:
        seen |= {r.line_id for r in b.collect()}
    assert seen == set(range(40)) and len(batches) >= 2
