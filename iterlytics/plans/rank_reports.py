"""Reports on link ranks: how they moved between two periods, and how they add up per site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.edges import parsed_long_edges_sql
from iterlytics.operators.ranking import link_rank
from iterlytics.plans.link_rank import URL_EDGES_SQL, link_rank_string_ids, rank_ctes_sql
from iterlytics.plans.tables import long_edges


def link_rank_period_comparison(
    spark: SparkSession,
    folder: str,
    boundary: dt.datetime = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc),
    iterations: int = 3,
) -> DataFrame:
    """(id, earlier_rank, later_rank, growth) of every vertex ranked before or since `boundary`.

    Links belong to the period in which they were observed, and each period's graph is ranked by itself. A
    vertex that has no rank in one of them has null there, and no growth.
    """
    edges = long_edges(spark, folder)
    earlier = F.col("event_time") < F.lit(boundary)
    before, since = (
        link_rank(edges.where(period), iterations).withColumnRenamed("rank", name)
        for period, name in ((earlier, "earlier_rank"), (~earlier, "later_rank"))
    )
    return before.join(since, "id", "full").select(
        "id", "earlier_rank", "later_rank", (F.col("later_rank") / F.col("earlier_rank")).alias("growth")
    )


def _period_sql(name: str, comparison: str) -> str:
    edges = parsed_long_edges_sql("edge_lines", "event_time")
    ranks = rank_ctes_sql(f"SELECT src, dst FROM ({edges}) e WHERE event_time {comparison} TIMESTAMPTZ '2026-03-16 00:00:00+00'", 3)
    return f"(SELECT id, rank AS {name} FROM ({ranks} SELECT id, rank FROM r3) r)"


LINK_RANK_PERIOD_COMPARISON_SQL = f"""
SELECT id, earlier_rank, later_rank, later_rank / earlier_rank AS growth
FROM {_period_sql("earlier_rank", "<")} a FULL JOIN {_period_sql("later_rank", ">=")} b USING (id)"""


def site_of(page: Column) -> Column:
    """The host and port of an http or https address with ASCII letters in lower case; '' for any other id."""
    host = F.regexp_extract(page, "^[hH][tT][tT][pP][sS]?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def site_ranks(ranks: DataFrame) -> DataFrame:
    """(site, pages, total_rank, top_rank, top_page) from page ranks (id, rank)."""
    return ranks.groupBy(site_of(F.col("id")).alias("site")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("top_rank"),
        F.max_by("id", F.struct("rank", "id")).alias("top_page"),
    )


def site_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rolls the three-iteration page ranks up to sites. Of pages with the top rank, the greatest id is named."""
    return site_ranks(link_rank_string_ids(spark, folder))


SITE_RANK_REPORT_SQL = rank_ctes_sql(URL_EDGES_SQL, 3) + """
SELECT translate(regexp_extract(id, '^[hH][tT][tT][pP][sS]?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS site,
       count(*) AS pages, sum(rank) AS total_rank, max(rank) AS top_rank
FROM r3 GROUP BY site"""
