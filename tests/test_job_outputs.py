"""What the jobs leave in their folders, and what later or interrupted runs make of it."""

from __future__ import annotations

import datetime as dt

import pytest

from iterlytics.plans import incremental, regression
from iterlytics.streaming import jobs as streams

LINES = "line_id bigint, file string, line_no bigint, value string, event_time timestamp, arrived_at timestamp"


def lines(spark, values):
    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "links/a.tsv", i, v, t, t) for i, v in enumerate(values)], LINES)


def ids(df, name="line_id"):
    return sorted(r[name] for r in df.select(name).collect())


def test_regression_job_keeps_rejects_and_weights(spark, tiny, workdir):
    weights = regression.logistic_regression_table_job(spark, tiny, out=f"{workdir}/job")
    rejects = regression.labelled_point_rejects(spark, tiny)
    assert ids(spark.read.parquet(f"{workdir}/job/quarantine"), "point_id") == sorted(set(ids(rejects, "point_id")))
    assert sorted(spark.read.parquet(f"{workdir}/job/weights").collect()) == sorted(weights.collect())


def test_saved_ranks_belong_to_their_edges(spark, workdir):
    found = []
    for name, values in (("a", ["1 2", "2 1"]), ("b", ["1 2", "2 1", "2 3"])):
        lines(spark, values).write.parquet(f"{workdir}/{name}/edge_lines.parquet")
        for _ in range(2):
            ranks = incremental.link_rank_restartable(spark, f"{workdir}/{name}", state=f"{workdir}/state")
            found.append({r.id: r.rank for r in ranks.collect()})
    assert found[0] == found[1] and found[2] == found[3]
    assert (found[0].keys(), found[2].keys()) == ({1, 2}, {1, 2, 3})


def test_a_second_load_merges_into_the_kept_table(spark, workdir):
    for name, values in (("a", ["1 2", "bad"]), ("b", ["1 2", "bad", "2 3"])):
        lines(spark, values).write.parquet(f"{workdir}/{name}/edge_lines.parquet")
        kept = incremental.incremental_edge_load(spark, f"{workdir}/{name}", f"{workdir}/kept")
    assert ids(kept) == [0, 2]
    assert ids(spark.read.parquet(f"{workdir}/kept/quarantine")) == [1]


def test_a_stream_stopped_between_its_writes_doubles_nothing(spark, workdir, monkeypatch):
    lines(spark, ["1 2", "bad", "2 3"]).write.parquet(f"{workdir}/landing")
    paths = [f"{workdir}/{name}" for name in ("edges", "quarantine", "checkpoint")]

    def run():
        streams.ingest_edges(spark.readStream.schema(LINES).parquet(f"{workdir}/landing"), *paths).awaitTermination()

    def stopped(df, path, epoch, write=streams.write_epoch):
        if path == paths[1]:
            raise RuntimeError("stopped before the quarantine")
        write(df, path, epoch)

    with monkeypatch.context() as patch:
        patch.setattr(streams, "write_epoch", stopped)
        with pytest.raises(Exception, match="stopped before the quarantine"):
            run()
    assert ids(streams.read_edges(spark, paths[0])) == [0, 2]
    run()
    assert ids(streams.read_edges(spark, paths[0])) == [0, 2]
    assert ids(streams.read_line_quarantine(spark, paths[1])) == [1]
