"""Delivery and rank reports against their SQL, and on small made-up rows."""

from __future__ import annotations

import datetime as dt

from iterlytics.plans import deliveries, rank_reports
from iterlytics.plans.link_rank import link_rank_string_ids
from tests.rows import assert_same_rows

NOON = dt.datetime(2026, 3, 15, 12)


def test_delivery_quality_matches_sql_and_late_lines_add_up(spark, tiny, duck_tiny, workdir):
    got = deliveries.url_delivery_quality_job(spark, tiny, workdir)
    assert_same_rows(got.collect(), duck_tiny.sql(deliveries.URL_DELIVERY_QUALITY_JOB_SQL).fetchall())
    late = {r["file"]: r["count"] for r in spark.read.parquet(f"{workdir}/late_lines").groupBy("file").count().collect()}
    assert late == {r["file"]: r["late_lines"] for r in got.collect() if r["late_lines"]}


def test_lines_and_arrivals_without_a_partner(spark, workdir):
    hour = dt.timedelta(hours=1)
    lines = [(1, "a", "u v", NOON), (2, "a", "u", NOON), (3, "a", "u w", NOON), (4, "b", "", NOON)]
    arrivals = [(1, NOON + hour), (2, NOON + hour + dt.timedelta(seconds=59)), (9, NOON + 5 * hour)]
    spark.createDataFrame(lines, "line_id long, file string, value string, event_time timestamp").write.parquet(f"{workdir}/url_lines.parquet")
    spark.createDataFrame(arrivals, "line_id long, arrived_at timestamp").write.parquet(f"{workdir}/url_arrivals.parquet")
    got = deliveries.url_delivery_quality_job(spark, workdir, f"{workdir}/out")
    assert sorted(map(tuple, got.collect())) == [("a", 3, 2, 1, 1, NOON, arrivals[1][1]), ("b", 1, 0, 1, 0, NOON, None)]
    assert [(r["line_id"], r["delay_minutes"]) for r in spark.read.parquet(f"{workdir}/out/late_lines").collect()] == [(2, 60)]


def test_period_comparison_matches_sql(spark, tiny, duck_tiny):
    got = rank_reports.link_rank_period_comparison(spark, tiny)
    assert_same_rows(got.collect(), duck_tiny.sql(rank_reports.LINK_RANK_PERIOD_COMPARISON_SQL).fetchall())


def test_a_rank_missing_in_one_period_stays_null(spark, workdir):
    rows = [(1, "1 2", NOON), (2, "2 1", NOON), (3, "1 2", NOON + dt.timedelta(days=1)), (4, "2 2", NOON + dt.timedelta(days=1))]
    spark.createDataFrame(rows, "line_id long, value string, event_time timestamp").write.parquet(f"{workdir}/edge_lines.parquet")
    got = {r["id"]: r for r in rank_reports.link_rank_period_comparison(spark, workdir, iterations=1).collect()}
    assert (got[1]["earlier_rank"], got[1]["later_rank"], got[1]["growth"]) == (1.0, None, None)
    assert (got[2]["later_rank"], got[2]["growth"]) == (0.15 + 0.85 * 2, 0.15 + 0.85 * 2)


def test_site_report_matches_sql_and_keeps_all_rank(spark, tiny, duck_tiny):
    got = rank_reports.site_rank_report(spark, tiny)
    assert_same_rows(got.drop("top_page").collect(), duck_tiny.sql(rank_reports.SITE_RANK_REPORT_SQL).fetchall())
    ranks = {r["id"]: r["rank"] for r in link_rank_string_ids(spark, tiny).collect()}
    assert all(ranks[r["top_page"]] == r["top_rank"] for r in got.collect())
    assert abs(sum(r["total_rank"] for r in got.collect()) - sum(ranks.values())) < 1e-6


def test_sites_of_odd_ids(spark):
    pages = {
        "HTTP://WWW.A.example:80/x": "www.a.example:80", "https://a.example?q": "a.example", "http://a.example#f": "a.example", "http://": "",
        "http://É.example/": "É.example", "ftp://a.example/": "", "a.example": "", "": "", " http://a.example": "",
    }
    got = rank_reports.site_ranks(spark.createDataFrame([(p, 1.0) for p in pages], "id string, rank double"))
    expected = {s: sum(v == s for v in pages.values()) for s in pages.values()}
    assert {r["site"]: r["pages"] for r in got.collect()} == expected
