"""Tables over the URL link graph read from url_lines, with URLs compared as exact strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.edges import parsed_string_edges_sql
from iterlytics.operators import approx, graph
from iterlytics.operators.rows import merge_one_row
from iterlytics.plans.tables import url_edges, url_lines

URL_EDGES_SQL = parsed_string_edges_sql("url_lines", "line_id, file, event_time")


def parse_edges_string(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, src, dst) with the first two tokens of each valid line taken verbatim."""
    return url_edges(spark, folder).select("line_id", "src", "dst")


PARSE_EDGES_STRING_SQL = f"SELECT line_id, src, dst FROM ({URL_EDGES_SQL}) e"


def url_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """(src, out_degree) per source spelling."""
    return graph.out_degrees(url_edges(spark, folder))


URL_OUT_DEGREES_SQL = f"SELECT src, count(*) AS out_degree FROM ({URL_EDGES_SQL}) e GROUP BY src"


def url_adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dsts, out_degree) with targets in binary string order, repeats kept."""
    return graph.adjacency(url_edges(spark, folder)).withColumn(
        "out_degree", F.size("dsts").cast("bigint")
    )


URL_ADJACENCY_LISTS_SQL = f"""
SELECT src, list(dst ORDER BY dst COLLATE "binary") AS dsts, count(*) AS out_degree
FROM ({URL_EDGES_SQL}) e GROUP BY src"""


def url_graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: lines, edges, invalid, pages, sources, self_links, duplicate_edges."""
    lines = url_lines(spark, folder)
    edges = url_edges(spark, folder)
    base = graph.graph_summary(edges)
    total = lines.agg(F.count(F.lit(1)).alias("lines"))
    row = merge_one_row(total, base)
    return row.select(
        F.col("lines").cast("bigint").alias("lines"),
        F.col("edges"),
        (F.col("lines") - F.col("edges")).cast("bigint").alias("invalid"),
        F.col("vertices").alias("pages"),
        F.col("sources"),
        F.col("self_loops").alias("self_links"),
        F.col("duplicate_edges"),
    )


URL_GRAPH_SUMMARY_SQL = f"""
WITH e AS ({URL_EDGES_SQL})
SELECT (SELECT count(*) FROM url_lines) AS lines,
       (SELECT count(*) FROM e) AS edges,
       (SELECT count(*) FROM url_lines) - (SELECT count(*) FROM e) AS invalid,
       (SELECT count(*) FROM (SELECT src FROM e UNION SELECT dst FROM e) p) AS pages,
       (SELECT count(DISTINCT src) FROM e) AS sources,
       (SELECT count(*) FROM e WHERE src = dst) AS self_links,
       (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM e) q) AS duplicate_edges"""


def top_cited_urls(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """(position, dst, lines) for the k targets on the most lines, ties by binary string order."""
    from pyspark.sql import Window

    top = approx.top_counts(url_edges(spark, folder), "dst", k, "lines")
    order = Window.orderBy(F.col("lines").desc(), F.col("dst").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "dst", "lines")


TOP_CITED_URLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst COLLATE "binary") AS INTEGER) AS position,
       dst, count(*) AS lines
FROM ({URL_EDGES_SQL}) e GROUP BY dst
ORDER BY position LIMIT 100"""
