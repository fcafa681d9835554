"""Graph tables over an edge DataFrame with `src` and `dst` columns of any one key type.

The graph is a multigraph: repeated edges and self-loops count everywhere. A vertex exists only
as an edge endpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def out_degrees(edges: DataFrame) -> DataFrame:
    """(src, out_degree): edges per source, repeats and self-loops included."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """(id, in_degree): edges per destination, repeats and self-loops included."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def adjacency(edges: DataFrame) -> DataFrame:
    """(src, dsts): each source's destinations in ascending order, repeats kept.

    The list is gathered with partial aggregation, so each map task combines its rows before
    the shuffle; the output row of a source holds its whole list by definition.
    """
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def describe_adjacency(edges: DataFrame) -> DataFrame:
    """(src, out_degree, text): 'src id: <src>' and 'has <n> dests: <d1> <d2> ...' on two lines."""
    adj = adjacency(edges).select("src", "dsts", F.size("dsts").cast("bigint").alias("out_degree"))
    text = F.concat(
        F.lit("src id: "), F.col("src").cast("string"), F.lit("\n"),
        F.lit("has "), F.col("out_degree").cast("string"), F.lit(" dests: "),
        F.array_join(F.transform("dsts", lambda d: d.cast("string")), " "),
    )
    return adj.select("src", "out_degree", text.alias("text"))


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """(src, dst, copies) for every directed pair that occurs on two or more edges."""
    return (
        edges.groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def vertex_roles(edges: DataFrame) -> DataFrame:
    """(id, is_source, is_destination) for every vertex, from one partially aggregated shuffle."""
    roles = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("d")),
            )
        ).alias("r")
    ).select("r.*")
    return roles.groupBy("id").agg(
        F.max("s").alias("is_source"), F.max("d").alias("is_destination")
    )


def graph_summary(edges: DataFrame) -> DataFrame:
    """One row: edges, vertices, sources, duplicate_edges, self_loops, no_out, no_in.

    One chain of aggregates over a single read of the edges: edges are counted per directed
    pair (partially aggregated, so a pair repeated on many lines moves as one row per task),
    each pair is credited to its two endpoints, the credits are summed per vertex, and one
    global aggregate folds the vertex rows into the summary.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("copies"))
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    loops = F.when(F.col("src") == F.col("dst"), F.col("copies")).otherwise(zero)
    ends = pairs.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("src").alias("id"), F.col("copies").alias("out_edges"),
                    one.alias("out_pairs"), loops.alias("loops"), zero.alias("in_pairs"),
                ),
                F.struct(
                    F.col("dst").alias("id"), zero.alias("out_edges"),
                    zero.alias("out_pairs"), zero.alias("loops"), one.alias("in_pairs"),
                ),
            )
        ).alias("e")
    ).select("e.*")
    vertices = ends.groupBy("id").agg(
        F.sum("out_edges").alias("out_edges"),
        F.sum("out_pairs").alias("out_pairs"),
        F.sum("loops").alias("loops"),
        F.sum("in_pairs").alias("in_pairs"),
    )
    row = vertices.agg(
        F.sum("out_edges").alias("edges"),
        F.sum("out_pairs").alias("pairs"),
        F.sum("loops").alias("self_loops"),
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("out_pairs") > 0, 1)).alias("sources"),
        F.count(F.when(F.col("out_pairs") == 0, 1)).alias("no_out"),
        F.count(F.when(F.col("in_pairs") == 0, 1)).alias("no_in"),
    )
    return row.select(
        F.coalesce("edges", zero).cast("bigint").alias("edges"),
        F.col("vertices").cast("bigint").alias("vertices"),
        F.col("sources").cast("bigint").alias("sources"),
        (F.coalesce("edges", zero) - F.coalesce("pairs", zero)).cast("bigint").alias("duplicate_edges"),
        F.coalesce("self_loops", zero).cast("bigint").alias("self_loops"),
        F.col("no_out").cast("bigint").alias("no_out"),
        F.col("no_in").cast("bigint").alias("no_in"),
    )
