"""Link-rank queries over the stored link tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.edges import parsed_long_edges_sql, parsed_string_edges_sql
from iterlytics.operators import approx, graph as graph_ops, ranking as pr, settled
from iterlytics.operators.parse import parse_edges
from iterlytics.plans.tables import edge_lines, long_edges, url_edges
from iterlytics.sources.lines import read_table


def rank_ctes_sql(edges_sql: str, iterations: int, reset: float = pr.RESET, damping: float = pr.DAMPING) -> str:
    """DuckDB CTEs edges, deg, graph, r0 .. r<iterations> for the rank rule, unrolled."""
    ctes = [
        f"edges AS ({edges_sql})",
        "deg AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src)",
        "graph AS (SELECT e.src, e.dst, d.out_degree FROM edges e JOIN deg d ON e.src = d.src)",
        "r0 AS (SELECT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM deg)",
    ]
    for k in range(1, iterations + 1):
        ctes.append(
            f"r{k} AS (SELECT g.dst AS id, CAST({reset} AS DOUBLE) + CAST({damping} AS DOUBLE)"
            f" * sum(r.rank / g.out_degree) AS rank FROM graph g JOIN r{k - 1} r ON g.src = r.id"
            f" GROUP BY g.dst)"
        )
    return "WITH " + ",\n".join(ctes) + "\n"


LONG_EDGES_SQL = parsed_long_edges_sql("edge_lines")
EDGE_LINES_STRING_EDGES_SQL = parsed_string_edges_sql("edge_lines")
URL_EDGES_SQL = parsed_string_edges_sql("url_lines")
ORDERS_GRAPH_EDGES_SQL = """
SELECT o.o_custkey AS src, l.l_partkey AS dst
FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
WHERE l.l_quantity <= 5 AND o.o_custkey IS NOT NULL AND l.l_partkey IS NOT NULL"""


def init_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(id, rank = 1.0) for every source of the numeric link graph."""
    return pr.init_ranks(long_edges(spark, folder))


INIT_RANKS_SQL = f"SELECT DISTINCT src AS id, CAST(1.0 AS DOUBLE) AS rank FROM ({LONG_EDGES_SQL}) e"


def rank_contributions(
    spark: SparkSession, folder: str, max_bucket_edges: int = pr.DEFAULT_MAX_BUCKET_EDGES
) -> DataFrame:
    """(line_id, id, contrib) for the first iteration: each edge sends 1.0 / outdeg(src).

    The result is lazy and leaves nothing in the cache.
    """
    graph = pr.lay_out_graph(long_edges(spark, folder), None, max_bucket_edges, keep=["line_id"])
    graph.sources.unpersist()
    return pr.rank_contributions(graph, graph.sources.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")))


RANK_CONTRIBUTIONS_SQL = rank_ctes_sql(LONG_EDGES_SQL, 0) + """
SELECT e.line_id, e.dst AS id, r0.rank / d.out_degree AS contrib
FROM edges e JOIN deg d ON e.src = d.src JOIN r0 ON e.src = r0.id"""


def update_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """(id, rank) after summing the first iteration's contributions and damping."""
    return pr.update_ranks(rank_contributions(spark, folder))


UPDATE_RANKS_SQL = rank_ctes_sql(LONG_EDGES_SQL, 1) + "SELECT id, rank FROM r1"


def link_rank_long_ids(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """(id, rank) after three iterations over the numeric link graph."""
    return pr.link_rank(long_edges(spark, folder), iterations)


LINK_RANK_LONG_IDS_SQL = rank_ctes_sql(LONG_EDGES_SQL, 3) + "SELECT id, rank FROM r3"


def link_rank_string_ids(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """(id, rank) after three iterations over the URL graph, URLs as exact strings."""
    return pr.link_rank(url_edges(spark, folder), iterations)


LINK_RANK_STRING_IDS_SQL = rank_ctes_sql(URL_EDGES_SQL, 3) + "SELECT id, rank FROM r3"


def link_rank_edge_lines_string_ids(spark: SparkSession, folder: str) -> DataFrame:
    """(id, rank) after one iteration over edge_lines with ids read as strings ('007' != '7')."""
    return pr.link_rank(parse_edges(edge_lines(spark, folder), "string"), 1)


LINK_RANK_EDGE_LINES_STRING_IDS_SQL = (
    rank_ctes_sql(EDGE_LINES_STRING_EDGES_SQL, 1) + "SELECT id, rank FROM r1"
)


def orders_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """(src = o_custkey, dst = l_partkey) per order line of quantity at most 5.

    Customer and part keys share one id space, which gives the graph cycles as well as parts
    that drain away.
    """
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey")
    items = read_table(spark, folder, "lineitem").select("l_orderkey", "l_partkey", "l_quantity")
    joined = items.where(F.col("l_quantity") <= 5).join(
        orders, items["l_orderkey"] == orders["o_orderkey"]
    )
    return joined.where(F.col("o_custkey").isNotNull() & F.col("l_partkey").isNotNull()).select(
        F.col("o_custkey").cast("bigint").alias("src"), F.col("l_partkey").cast("bigint").alias("dst")
    )


def link_rank_orders_graph(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """(id, rank) after three iterations over the customer-to-part graph."""
    return pr.link_rank(orders_graph_edges(spark, folder), iterations)


LINK_RANK_ORDERS_GRAPH_SQL = rank_ctes_sql(ORDERS_GRAPH_EDGES_SQL, 3) + "SELECT id, rank FROM r3"


def link_rank_iteration_trace(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """(iteration, id, rank) after each iteration 1..3."""
    return pr.link_rank_trace(long_edges(spark, folder), iterations)


LINK_RANK_ITERATION_TRACE_SQL = rank_ctes_sql(LONG_EDGES_SQL, 3) + """
SELECT 1 AS iteration, id, rank FROM r1
UNION ALL SELECT 2, id, rank FROM r2
UNION ALL SELECT 3, id, rank FROM r3"""


def link_rank_rank_mass(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """(iteration, vertices, total_rank, lost_rank) for iterations 0..3."""
    return pr.rank_mass(long_edges(spark, folder), iterations)


LINK_RANK_RANK_MASS_SQL = rank_ctes_sql(LONG_EDGES_SQL, 3) + "\nUNION ALL\n".join(
    f"""SELECT {k} AS iteration, count(*) AS vertices, coalesce(sum(r.rank), 0.0) AS total_rank,
       coalesce(sum(r.rank) FILTER (WHERE d.src IS NULL), 0.0) AS lost_rank
FROM r{k} r LEFT JOIN deg d ON r.id = d.src"""
    for k in range(4)
)


def link_rank_top_vertices(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """(position, id, rank) for the hundred highest ranks, ties by smaller id."""
    return pr.top_ranked(link_rank_long_ids(spark, folder), k)


LINK_RANK_TOP_VERTICES_SQL = rank_ctes_sql(LONG_EDGES_SQL, 3) + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank
FROM r3 ORDER BY position LIMIT 100"""


def approx_rank_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(q, rank) at q = 0, 0.25, 0.5, 0.75, 0.99 and 1 over the three-iteration ranks."""
    ranks = link_rank_long_ids(spark, folder)
    return approx.quantile_rows(ranks, "rank", [0.0, 0.25, 0.5, 0.75, 0.99, 1.0])


def prepared_graph(
    spark: SparkSession,
    folder: str,
    partitions: int | None = None,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    max_bucket_edges: int = pr.DEFAULT_MAX_BUCKET_EDGES,
) -> DataFrame:
    """(src, dst, out_degree) per valid line, partitioned by source, sorted and cached.

    The returned table is the only one left in the cache; the caller releases it with `unpersist()`.
    """
    graph = pr.lay_out_graph(long_edges(spark, folder), partitions, max_bucket_edges)
    table = graph.edges.select("src", "dst", "out_degree").persist(storage_level)
    table.count()
    graph.sources.unpersist()
    return table


PREPARED_GRAPH_SQL = f"""
WITH e AS ({LONG_EDGES_SQL})
SELECT e.src, e.dst, d.out_degree FROM e JOIN (SELECT src, count(*) AS out_degree FROM e GROUP BY src) d
ON e.src = d.src"""


def link_rank_converged(spark: SparkSession, folder: str, tolerance: float = 5e-4) -> DataFrame:
    """(id, rank) of the numeric link graph once the ranks have settled, each within `tolerance`.

    Only pages on a cycle of links, or reachable from one, still hold a rank then.
    """
    return settled.settled_ranks(long_edges(spark, folder), tolerance)


def link_rank_long_run(spark: SparkSession, folder: str, iterations: int = 30) -> DataFrame:
    """(id, rank) after thirty iterations over the numeric link graph.

    A long fixed run shows the lineage being cut: every ten iterations the ranks are
    checkpointed to the session's reliable checkpoint directory.
    """
    return pr.link_rank(long_edges(spark, folder), iterations)


LINK_RANK_LONG_RUN_SQL = rank_ctes_sql(LONG_EDGES_SQL, 30) + "SELECT id, rank FROM r30"
