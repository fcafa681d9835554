"""Fixed-iteration link ranking.

With E the edge multiset, the sources start with rank 1.0 and each iteration gives every vertex v
that receives at least one contribution the rank

    reset + damping * SUM rank(u) / outdeg(u)   over edges (u, v) with u ranked

Ranks are not normalised, a vertex that receives nothing leaves the result, and the rank of a
vertex without out-edges is reported but not passed on. There is no convergence test.

Execution plan. The graph is prepared once: every edge carries its source's out-degree, and edges are
hash-partitioned by source and cached, so each iteration joins the ranks (which the previous
aggregation already left partitioned by vertex) without moving the edges. The only per-iteration
shuffle is the partially aggregated contribution sums.

A source with more edges than one bucket holds would put all of them in one task. The edges of such
hot sources are spread over several buckets and the graph is partitioned by (src, bucket); each
iteration sends the source's rank message once per bucket. The prepared table has one row per edge
and the same columns whether or not a source is hot. The broadcast list of hot sources has at most
edges / bucket size rows, and buckets grow with the graph so that this never exceeds `HOT_SOURCES`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iterlytics.operators.graph import out_degrees

RESET = 0.15
DAMPING = 0.85
DEFAULT_MAX_BUCKET_EDGES = 1_000_000
# Most hot sources that a graph can have; their list (src, buckets) is broadcast to tag their edges.
HOT_SOURCES = 1_000_000


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def init_ranks(edges: DataFrame, value: float = 1.0) -> DataFrame:
    """(id, rank): every vertex with at least one out-edge starts at `value`."""
    return edges.select(F.col("src").alias("id")).distinct().select(
        "id", F.lit(float(value)).alias("rank")
    )


def update_ranks(contribs: DataFrame, reset: float = RESET, damping: float = DAMPING) -> DataFrame:
    """(id, rank = reset + damping * sum of contrib) per receiving vertex.

    The two constants stay separate because 1 - 0.85 is not 0.15 in floating point.
    """
    return contribs.groupBy("id").agg(
        (F.lit(float(reset)) + F.lit(float(damping)) * F.sum("contrib")).alias("rank")
    )


@dataclass
class PreparedGraph:
    """A graph laid out for repeated rank iterations.

    edges: one row per edge with src, dst, out_degree, bucket and the columns to keep;
        hash-partitioned by `keys` and sorted within partitions. bucket is 0 except for the edges of
        hot sources.
    sources: src, out_degree; hash-partitioned by src with the same partition count and sorted. One
        row per vertex with out-edges.
    """

    edges: DataFrame
    sources: DataFrame
    bucket_edges: int
    keys: list[str]

    def unpersist(self) -> None:
        self.edges.unpersist()
        self.sources.unpersist()


def _per_bucket(sources: DataFrame, keys: list[str], bucket_edges: int) -> DataFrame:
    """The rows of `sources`, once for each bucket of the source where the graph has hot sources."""
    if "bucket" not in keys:
        return sources
    return sources.withColumn("bucket", F.explode(F.sequence(F.lit(0), _buckets(bucket_edges) - 1)))


def _buckets(bucket_edges: int) -> Column:
    return F.ceil(F.col("out_degree") / F.lit(float(bucket_edges))).cast("int")


def _spread(edges: DataFrame, hot: DataFrame, bucket_edges: int) -> DataFrame:
    """Adds to each edge its bucket and `copies`, the number of equal edges that the row stands for.

    Edges with a line_id are dealt by its hash. Without one, equal edges would all hash alike, so those
    of hot sources are counted first, and the count is dealt in parts of at most one bucket's size.
    """
    tagged = edges.join(F.broadcast(hot), "src", "left")
    one = F.lit(1).cast("bigint").alias("copies")
    if "line_id" in edges.columns:
        bucket = F.coalesce(F.pmod(F.xxhash64("line_id"), "buckets").cast("int"), F.lit(0))
        return tagged.select(*edges.columns, bucket.alias("bucket"), one)
    size = F.lit(bucket_edges)
    links = tagged.where("buckets is not null").groupBy(*edges.columns, "buckets").agg(F.count(F.lit(1)).alias("all"))
    parts = links.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("all") - 1) / size))))
    dealt = parts.select(
        *edges.columns,
        F.pmod(F.xxhash64("src", "dst") + F.col("part"), "buckets").cast("int").alias("bucket"),
        F.least(size, F.col("all") - F.col("part") * size).alias("copies"),
    )
    return tagged.where("buckets is null").select(*edges.columns, F.lit(0).alias("bucket"), one).unionByName(dealt)


def lay_out_graph(
    edges: DataFrame,
    partitions: int | None = None,
    max_bucket_edges: int = DEFAULT_MAX_BUCKET_EDGES,
    keep: Sequence[str] = (),
) -> PreparedGraph:
    """Counts and caches the out-degrees, and plans the table of edges without computing it.

    Reads `edges` once for the degrees and once more when the table is computed, so that no second
    copy of the edges is ever stored.
    """
    n = partitions or _shuffle_partitions(edges)
    sources = out_degrees(edges).repartition(n, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    stats = sources.agg(F.max("out_degree").alias("most"), F.sum("out_degree").alias("all")).first()
    bucket_edges = max(max_bucket_edges, (stats["all"] or 0) // HOT_SOURCES)
    own = [c for c in ("line_id",) if c in edges.columns and c not in keep]
    rows = edges.select("src", "dst", *keep, *own)
    keys = ["src"]
    if (stats["most"] or 0) > bucket_edges:
        keys = ["src", "bucket"]
        hot = sources.where(F.col("out_degree") > bucket_edges).select("src", _buckets(bucket_edges).alias("buckets"))
        rows = _spread(rows, hot, bucket_edges)
    else:
        rows = rows.withColumn("bucket", F.lit(0))
    placed = rows.drop(*own).repartition(n, *keys).join(_per_bucket(sources, keys, bucket_edges), keys)
    if "copies" in placed.columns:
        placed = placed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    placed = placed.select("src", "dst", "out_degree", "bucket", *keep).sortWithinPartitions(*keys)
    return PreparedGraph(placed, sources, bucket_edges, keys)


def prepare_graph(
    edges: DataFrame,
    partitions: int | None = None,
    storage_level: StorageLevel | None = None,
    max_bucket_edges: int = DEFAULT_MAX_BUCKET_EDGES,
    keep: Sequence[str] = (),
) -> PreparedGraph:
    """Partitions edges by source, adds out-degrees, caches the table and fills the cache.

    Sources with more than `max_bucket_edges` edges are spread over buckets (see the module notes).
    `keep` names further columns of `edges` to carry along.

    `partitions` defaults to spark.sql.shuffle.partitions, the partition count of each
    iteration's aggregation, so the iterations join without exchanges. The caller releases the
    caches with `unpersist()`.
    """
    graph = lay_out_graph(edges, partitions, max_bucket_edges, keep)
    graph.edges.persist(storage_level or StorageLevel.MEMORY_AND_DISK).count()
    return graph


def send_along_edges(graph: PreparedGraph, vertices: DataFrame, values: Sequence[str]) -> DataFrame:
    """One row per edge whose source is in `vertices`: the columns that the graph keeps, id = dst and each
    of `values` divided by the source's out-degree.

    The quotients are computed once per source by joining `vertices` with the sources table (both
    partitioned by vertex), then sent along its edges.
    """
    sent = vertices.join(graph.sources, vertices["id"] == graph.sources["src"])
    messages = _per_bucket(sent, graph.keys, graph.bucket_edges).select(
        *graph.keys, *((F.col(v) / F.col("out_degree")).alias(f"sent_{v}") for v in values)
    )
    kept = [c for c in graph.edges.columns if c not in ("src", "dst", "out_degree", "bucket")]
    return graph.edges.join(messages, graph.keys).select(
        *kept, F.col("dst").alias("id"), *(F.col(f"sent_{v}").alias(v) for v in values)
    )


def rank_contributions(graph: PreparedGraph, ranks: DataFrame) -> DataFrame:
    """One row per edge of a ranked source: the columns that the graph keeps, id = dst and
    contrib = rank(src) / out_degree(src)."""
    return send_along_edges(graph, ranks, ["rank"]).withColumnRenamed("rank", "contrib")


def rank_step(
    graph: PreparedGraph, ranks: DataFrame, reset: float = RESET, damping: float = DAMPING
) -> DataFrame:
    """One iteration: the ranks (id, rank) of the vertices that receive a contribution."""
    return update_ranks(rank_contributions(graph, ranks), reset, damping)


def _checkpoint_dir(df: DataFrame) -> str | None:
    return df.sparkSession.sparkContext.getCheckpointDir()


def iterate_ranks(
    graph: PreparedGraph,
    iterations: int,
    reset: float = RESET,
    damping: float = DAMPING,
    initial: float = 1.0,
    checkpoint_interval: int = 10,
) -> Iterator[DataFrame]:
    """Yields the ranks after iterations 1, 2, ... `iterations`, each built on the previous one.

    Every `checkpoint_interval` iterations the ranks are checkpointed to the session's reliable
    checkpoint directory, which cuts the lineage so a lost executor is recovered from storage and
    the plan stays small. Without a checkpoint directory the lineage is kept.
    """
    ranks = graph.sources.select(F.col("src").alias("id"), F.lit(float(initial)).alias("rank"))
    for k in range(1, iterations + 1):
        ranks = rank_step(graph, ranks, reset, damping)
        if checkpoint_interval and k % checkpoint_interval == 0 and k < iterations:
            if _checkpoint_dir(ranks):
                ranks = ranks.checkpoint(eager=True)
        yield ranks


def rank_vertices(
    graph: PreparedGraph | DataFrame,
    iterations: int = 3,
    reset: float = RESET,
    damping: float = DAMPING,
    initial: float = 1.0,
    checkpoint_interval: int = 10,
) -> DataFrame:
    """(id, rank) after a fixed number of iterations.

    Over a prepared graph the result is lazy and reuses the graph's caches. An edge DataFrame
    (src, dst) is prepared first and the ranks are materialised, as in `link_rank`.
    """
    if isinstance(graph, DataFrame):
        return link_rank(graph, iterations, reset, damping)
    ranks = graph.sources.select(F.col("src").alias("id"), F.lit(float(initial)).alias("rank"))
    for ranks in iterate_ranks(graph, iterations, reset, damping, initial, checkpoint_interval):
        pass
    return ranks


def materialize(df: DataFrame) -> DataFrame:
    """Computes `df` once and returns a copy that no longer depends on cached inputs.

    With a checkpoint directory the rows go to reliable storage; otherwise they are cached.
    """
    if _checkpoint_dir(df):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def link_rank(
    edges: DataFrame,
    iterations: int = 3,
    reset: float = RESET,
    damping: float = DAMPING,
    partitions: int | None = None,
    storage_level: StorageLevel | None = None,
    max_bucket_edges: int = DEFAULT_MAX_BUCKET_EDGES,
) -> DataFrame:
    """Ranks of an edge DataFrame (src, dst): prepares the graph, iterates, materialises the
    result and releases the graph's caches."""
    graph = prepare_graph(edges, partitions, storage_level, max_bucket_edges)
    try:
        return materialize(rank_vertices(graph, iterations, reset, damping))
    finally:
        graph.unpersist()


def link_rank_trace(
    edges: DataFrame,
    iterations: int = 3,
    reset: float = RESET,
    damping: float = DAMPING,
    partitions: int | None = None,
    max_bucket_edges: int = DEFAULT_MAX_BUCKET_EDGES,
) -> DataFrame:
    """(iteration, id, rank) for every iteration 1..iterations.

    The iterations form one plan; Spark reuses the shuffle of each iteration's aggregation for
    the later ones, so every iteration is computed once.
    """
    graph = prepare_graph(edges, partitions, None, max_bucket_edges)
    try:
        parts = [
            r.select(F.lit(k).alias("iteration"), "id", "rank")
            for k, r in enumerate(iterate_ranks(graph, iterations, reset, damping), start=1)
        ]
        if not parts:
            return edges.sparkSession.createDataFrame([], "iteration int, id bigint, rank double")
        trace = parts[0]
        for p in parts[1:]:
            trace = trace.unionByName(p)
        return materialize(trace)
    finally:
        graph.unpersist()


def rank_mass(
    edges: DataFrame,
    iterations: int = 3,
    reset: float = RESET,
    damping: float = DAMPING,
    max_bucket_edges: int = DEFAULT_MAX_BUCKET_EDGES,
) -> DataFrame:
    """(iteration, vertices, total_rank, lost_rank) for iterations 0..iterations.

    lost_rank is the rank held by vertices without out-edges, which no later iteration passes on.
    """
    graph = prepare_graph(edges, None, None, max_bucket_edges)
    try:
        start = graph.sources.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
        stages = [start] + list(iterate_ranks(graph, iterations, reset, damping))
        sources = graph.sources.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
        rows = None
        for k, r in enumerate(stages):
            row = r.join(sources, "id", "left").agg(
                F.lit(k).alias("iteration"),
                F.count(F.lit(1)).alias("vertices"),
                F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total_rank"),
                F.coalesce(F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))), F.lit(0.0)).alias("lost_rank"),
            )
            rows = row if rows is None else rows.unionByName(row)
        return materialize(rows)
    finally:
        graph.unpersist()


def top_ranked(ranks: DataFrame, k: int = 100) -> DataFrame:
    """(position, id, rank) for the k highest ranks, ties broken by the smaller id.

    Spark takes the top k per partition before merging, so only k rows per task move.
    """
    from pyspark.sql import Window

    top = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
    order = Window.orderBy(F.col("rank").desc(), F.col("id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"), "id", "rank")
