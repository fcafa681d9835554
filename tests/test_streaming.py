"""Stream jobs over files landed in two rounds, with a stop and restart between them."""

from __future__ import annotations

import datetime as dt

import pytest

from iterlytics.operators.ranking import link_rank
from iterlytics.streaming import jobs
from iterlytics.streaming.sinks import write_epoch

LINE_SCHEMA = (
    "line_id bigint, file string, line_no bigint, value string, event_time timestamp, arrived_at timestamp"
)


def _land(spark, rows, path):
    spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _lines(first_id, values, hours_late=0):
    base = dt.datetime(2026, 3, 2)
    out = []
    for k, v in enumerate(values):
        i = first_id + k
        arrived = base + dt.timedelta(hours=i)
        out.append((i, f"links/{i % 2}.tsv", i, v, arrived - dt.timedelta(hours=hours_late, minutes=3), arrived))
    return out


def _drain(spark, landing, start):
    stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    q = start(stream)
    q.awaitTermination()
    assert q.exception() is None


def test_edge_ingest_survives_a_restart(spark, workdir):
    landing = f"{workdir}/landing"
    # Made-up link lines, two of them unreadable on purpose.
    _land(spark, _lines(0, ["1 2", "bad", "2 3"]), landing)
    start = lambda s: jobs.ingest_edges(s, f"{workdir}/edges", f"{workdir}/q", f"{workdir}/ck")
    _drain(spark, landing, start)
    _land(spark, _lines(3, ["3 1", "", "1\t3\t"], hours_late=30), landing)
    _drain(spark, landing, start)
    _drain(spark, landing, start)
    edges = sorted((r.line_id, r.src, r.dst) for r in jobs.read_edges(spark, f"{workdir}/edges").collect())
    assert edges == [(0, 1, 2), (2, 2, 3), (3, 3, 1), (5, 1, 3)]
    assert sorted(r.line_id for r in jobs.read_line_quarantine(spark, f"{workdir}/q").collect()) == [1, 4]


def test_running_out_degrees(spark, workdir):
    landing = f"{workdir}/landing"
    start = lambda s: jobs.running_out_degrees(s, f"{workdir}/updates", f"{workdir}/ck")
    _land(spark, _lines(0, ["1 2", "1 3", "2 1"]), landing)
    _drain(spark, landing, start)
    _land(spark, _lines(3, ["1 2", "x", "3 3"]), landing)
    _drain(spark, landing, start)
    got = dict(jobs.read_out_degrees(spark, f"{workdir}/updates").collect())
    assert got == {1: 3, 2: 1, 3: 1}


def test_hourly_counts_and_late_lines(spark, workdir):
    landing = f"{workdir}/landing"
    _land(spark, _lines(0, ["1 2", "3 2", "1 4"]), landing)
    _land(spark, _lines(3, ["5 2"], hours_late=40), landing)
    _drain(spark, landing, lambda s: jobs.hourly_link_counts(s, f"{workdir}/log", f"{workdir}/ck"))
    found = jobs.read_hourly_link_counts(spark, f"{workdir}/log", f"{workdir}/ck").collect()
    hours = {r.hour_start: (r.lines, r.sources, r.hub_lines) for r in found}
    assert sum(v[0] for v in hours.values()) == 4 and len(hours) == 4
    _drain(spark, landing, lambda s: jobs.late_line_report(s, f"{workdir}/late", f"{workdir}/ck2"))
    late = jobs.read_late_lines(spark, f"{workdir}/late").collect()
    assert [(r.line_id, r.delay_minutes) for r in late] == [(3, 40 * 60 + 3)]


def test_running_pi_counts_each_point_once(spark, workdir):
    schema = "point_id bigint, x double, y double, drawn_at timestamp"
    t = dt.datetime(2026, 3, 1)
    landing = f"{workdir}/landing"
    first = [(1, 0.0, 0.0, t), (2, 0.9, 0.9, t), (3, None, 0.1, t)]
    second = [(1, 0.0, 0.0, t), (4, 0.1, 0.2, t + dt.timedelta(days=9)), (5, 2.0, 0.0, t)]
    # The repeat of point 1 lands days of event time after the first delivery.
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(landing)
    start = lambda s: jobs.running_pi_estimate(s, f"{workdir}/run", f"{workdir}/ck")

    def drain():
        q = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing))
        q.awaitTermination()

    drain()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    drain()
    r = jobs.read_running_pi(spark, f"{workdir}/run").first()
    assert (r.n, r.hits, r.estimate) == (3, 2, 4 * 2 / 3)


def test_point_ingest_skips_stored_ids(spark, workdir):
    schema = "point_id bigint, features array<double>, label double, recorded_at timestamp"
    t = dt.datetime(2026, 3, 1)
    landing = f"{workdir}/landing"
    # Made-up points: a repeat, a short vector and a NaN feature among usable ones.
    rows1 = [(1, [1.0, 2.0], 1.0, t), (2, [1.0], 1.0, t)]
    rows2 = [(1, [1.0, 2.0], 1.0, t), (3, [0.5, float("nan")], -1.0, t), (4, [0.0, 0.0], -1.0, t)]
    start = lambda s: jobs.ingest_points(s, 2, f"{workdir}/train", f"{workdir}/q", f"{workdir}/ck")
    for rows in (rows1, rows2):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        q = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing))
        q.awaitTermination()
    assert sorted(r.point_id for r in jobs.read_points(spark, f"{workdir}/train").collect()) == [1, 4]
    held = {r.point_id: r.reason for r in spark.read.parquet(f"{workdir}/q").collect()}
    assert held == {2: "length", 3: "element"}


def test_each_hour_is_written_once_when_it_closes(spark, workdir):
    landing, paths = f"{workdir}/landing", (f"{workdir}/closed", f"{workdir}/ck")
    start = lambda s: jobs.hourly_link_counts(s, *paths, lateness="3 hours")
    read = lambda *paths: sorted((r.hour_start.hour, r.lines, r.sources, r.hub_lines) for r in jobs.read_hourly_link_counts(spark, *paths).collect())
    assert read(*paths) == []
    # Made-up lines: observed at 23, 0 and 1 o'clock; the second file's first line is two hours late.
    _land(spark, _lines(0, ["1 2", "3 2", "bad"]), landing)
    _drain(spark, landing, start)
    assert read(paths[0]) == []
    first = [(0, 1, 1, 1), (23, 1, 1, 1)]
    assert read(*paths) == first
    _land(spark, _lines(2, ["1 2"], hours_late=2) + _lines(3, ["4 4", "4 5", "5 4", "6 6", "6 6"]), landing)
    _drain(spark, landing, start)
    closed = read(paths[0])
    assert closed == [(0, 1, 1, 1), (2, 1, 1, 1), (23, 2, 1, 2)]
    assert read(*paths) == sorted(closed + [(h, 1, 1, 1) for h in (3, 4, 5, 6)])
    _drain(spark, landing, start)
    assert read(paths[0]) == closed


def test_ranks_are_published_whole_after_a_stop(spark, workdir, monkeypatch):
    landing = f"{workdir}/landing"
    paths = [f"{workdir}/{name}" for name in ("edges", "quarantine", "ranks", "ck")]
    read = lambda: sorted(map(tuple, jobs.read_link_ranks(spark, paths[2]).collect()))
    drain = lambda: _drain(spark, landing, lambda s: jobs.refresh_link_ranks(s, *paths))

    def expected(*values):
        edges = spark.createDataFrame([tuple(map(int, v.split())) for v in values], "src long, dst long")
        return sorted(map(tuple, link_rank(edges).collect()))

    assert read() == []
    _land(spark, _lines(0, ["1 2", "2 1", "bad"]), landing)
    drain()
    assert read() == expected("1 2", "2 1")

    _land(spark, _lines(3, ["2 3", "3 1"]), landing)
    with monkeypatch.context() as patch:

        def stop(*args):
            raise RuntimeError("stopped before ranking")

        patch.setattr(jobs, "link_rank", stop)
        with pytest.raises(Exception, match="stopped before ranking"):
            drain()
    assert read() == expected("1 2", "2 1")
    drain()
    assert read() == expected("1 2", "2 1", "2 3", "3 1")
    _land(spark, _lines(5, ["bad"]), landing)
    drain()
    assert read() == expected("1 2", "2 1", "2 3", "3 1")


def test_compacted_degrees_read_the_snapshot_and_later_updates_only(spark, workdir):
    log, snapshots = f"{workdir}/updates", f"{workdir}/snapshots"
    schema = "src long, out_degree long"
    state = lambda: dict(jobs.read_out_degrees(spark, log, snapshots).collect())
    assert jobs.compact_out_degrees(spark, log, snapshots) is None and state() == {}
    write_epoch(spark.createDataFrame([(1, 1), (2, 5)], schema), log, 0)
    write_epoch(spark.createDataFrame([(1, 3)], schema), log, 1)
    assert jobs.compact_out_degrees(spark, log, snapshots) == 1
    assert jobs.compact_out_degrees(spark, log, snapshots) == 1
    write_epoch(spark.createDataFrame([(2, 6), (3, 1)], schema), log, 2)
    # Made-up damage: folded updates are no longer read, and a snapshot without its end mark does not count.
    write_epoch(spark.createDataFrame([(1, 99)], schema), log, 1)
    broken = f"{snapshots}/upto={2:012d}"
    unmarked = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    spark.createDataFrame([(7, 7, 2)], f"{schema}, epoch long").write.options(**unmarked).parquet(broken)
    assert state() == {1: 3, 2: 6, 3: 1}
    assert jobs.compact_out_degrees(spark, log, snapshots) == 2
    assert state() == {1: 3, 2: 6, 3: 1}
