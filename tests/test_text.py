"""Rank text output reads back as the same ranks."""

from __future__ import annotations

from iterlytics.sources.text import rank_text_lines, read_ranks_text, write_ranks_text


def test_round_trip_long_ids(spark, workdir):
    ranks = spark.createDataFrame(
        [(17, 2345.6125), (-3, 1e-7), (5, 0.1 + 0.2), (8, 1.2345678901234567e22)], "id bigint, rank double"
    )
    write_ranks_text(ranks, f"{workdir}/ranks")
    back = {r.id: r.rank for r in read_ranks_text(spark, f"{workdir}/ranks").collect()}
    assert back == {r.id: r.rank for r in ranks.collect()}
    assert "(17,2345.6125)" in {r.value for r in rank_text_lines(ranks).collect()}


def test_round_trip_string_ids(spark, workdir):
    ranks = spark.createDataFrame([("http://a.example/?q=1,2", 0.575), ("", 1.0)], "id string, rank double")
    write_ranks_text(ranks, f"{workdir}/ranks")
    back = {r.id: r.rank for r in read_ranks_text(spark, f"{workdir}/ranks", "string").collect()}
    assert back == {"http://a.example/?q=1,2": 0.575, "": 1.0}
