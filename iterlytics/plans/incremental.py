"""Jobs that keep state in shared storage: restartable ranking and incremental loading.

Every output folder is written by one Spark job through Spark's commit protocol, so it holds
either no visible files or a complete result marked by `_SUCCESS`; a job stopped midway leaves
only hidden temporary files, which readers skip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.edges import parsed_long_edges_sql
from iterlytics.operators import ranking as pr
from iterlytics.operators.parse import classify_edge_lines
from iterlytics.plans import storage
from iterlytics.plans.link_rank import LINK_RANK_LONG_IDS_SQL
from iterlytics.plans.tables import edge_lines, job_folder, long_edges

EDGE_TABLE_SCHEMA = (
    "line_id bigint, file string, line_no bigint, src bigint, dst bigint, "
    "event_time timestamp, batch string"
)
QUARANTINE_SCHEMA = "line_id bigint, file string, line_no bigint, value string, batch string"
RANKS_SCHEMA = "id bigint, rank double"


# ---------------------------------------------------------------- restartable ranking


def completed_iterations(spark: SparkSession, state_path: str) -> list[int]:
    """Iteration numbers whose saved ranks were fully written under `state_path`."""
    done = []
    for name in storage.child_names(spark, state_path):
        if name.startswith("iteration=") and storage.committed(spark, f"{state_path}/{name}"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def run_restartable_link_rank(
    edges: DataFrame,
    state_path: str,
    iterations: int = 3,
    stop_after: int | None = None,
    reset: float = pr.RESET,
    damping: float = pr.DAMPING,
) -> DataFrame | None:
    """Ranks edges for `iterations` iterations, saving the ranks of every iteration k under
    `state_path/iteration=k`. A rerun resumes after the last saved iteration, so a run stopped
    at any point ends with the same ranks as an uninterrupted one.

    `stop_after` ends the run after that iteration (returning None), as a scheduler stopping
    the job would. Reading each iteration back from storage also cuts the lineage.
    """
    spark = edges.sparkSession
    done = [k for k in completed_iterations(spark, state_path) if k <= iterations]
    start = max(done) if done else 0
    if start == iterations:
        return spark.read.schema(RANKS_SCHEMA).parquet(f"{state_path}/iteration={iterations}")
    graph = pr.prepare_graph(edges)
    try:
        if start:
            ranks = spark.read.schema(RANKS_SCHEMA).parquet(f"{state_path}/iteration={start}")
        else:
            ranks = graph.sources.select(F.col("src").alias("id"), F.lit(1.0).alias("rank"))
        for k in range(start + 1, iterations + 1):
            target = f"{state_path}/iteration={k}"
            pr.rank_step(graph, ranks, reset, damping).write.mode("overwrite").parquet(target)
            ranks = spark.read.schema(RANKS_SCHEMA).parquet(target)
            if stop_after is not None and k >= stop_after and k < iterations:
                return None
        return ranks
    finally:
        graph.unpersist()


def edges_mark(edges: DataFrame) -> str:
    """A folder name that changes with the edges: their number and the sum of their hashes."""
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(28,0)"))
    n, hashes = edges.agg(F.count(F.lit(1)), total).first()
    return f"edges={n}_{hashes or 0}"


def link_rank_restartable(
    spark: SparkSession, folder: str, iterations: int = 3, state: str | None = None
) -> DataFrame:
    """Three saved, resumable iterations over the numeric link graph.

    A later call with the same `state` folder resumes after the last saved iteration. Saved ranks
    belong to the edges they came from: changed edges start afresh. Without `state` the run keeps
    its ranks in a new folder.
    """
    edges = long_edges(spark, folder)
    state = state or job_folder(spark, "restartable-rank")
    return run_restartable_link_rank(edges, f"{state}/{edges_mark(edges)}", iterations)


LINK_RANK_RESTARTABLE_SQL = LINK_RANK_LONG_IDS_SQL


# ---------------------------------------------------------------- incremental loading


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if storage.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def load_edge_batch(
    lines: DataFrame, table_path: str, quarantine_path: str, batch: str
) -> None:
    """Merges a batch of link lines into the edge table and the quarantine by line_id.

    Lines already stored by another batch are skipped, so overlapping or repeated batches add
    nothing twice. The batch's own rows go to the folder `batch=<name>`, replaced as a whole:
    loading the same batch again, or finishing a load that stopped midway, rewrites exactly the
    rows it would have written. Batches are loaded one at a time.

    Only stored rows whose line_id falls within the batch's line_id range can match, so the
    stored tables are read with that range as a filter; Parquet skips the row groups outside
    it, and only the line_id column is read. Line ids grow with arrival, so a load reads little
    more than its overlap with the previous batch.
    """
    spark = lines.sparkSession
    lo, hi = lines.agg(F.min("line_id"), F.max("line_id")).first()
    in_range = F.lit(False) if lo is None else F.col("line_id").between(F.lit(lo), F.lit(hi))
    classified = classify_edge_lines(lines, "long").dropDuplicates(["line_id"])
    stored = _read_or_empty(spark, table_path, EDGE_TABLE_SCHEMA).where(
        (F.col("batch") != batch) & in_range
    )
    fresh = classified.where("valid").join(stored.select("line_id"), "line_id", "left_anti")
    fresh.select("line_id", "file", "line_no", "src", "dst", "event_time").write.mode(
        "overwrite"
    ).parquet(f"{table_path}/batch={batch}")

    held = _read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA).where(
        (F.col("batch") != batch) & in_range
    )
    bad = classified.where(~F.col("valid")).join(held.select("line_id"), "line_id", "left_anti")
    bad.select("line_id", "file", "line_no", "value").write.mode("overwrite").parquet(
        f"{quarantine_path}/batch={batch}"
    )


def read_edge_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged edge table: line_id, file, line_no, src, dst, event_time."""
    return _read_or_empty(spark, table_path, EDGE_TABLE_SCHEMA).drop("batch")


def arrival_batches(lines: DataFrame, days: int = 7, overlap_hours: int = 24) -> list[tuple[str, DataFrame]]:
    """The lines as they landed, in windows of `days` days of arrival time, each window reaching
    `overlap_hours` back into the previous one, as a scheduler re-reading late files would."""
    bounds = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    if bounds[0] is None:
        return []
    first, last = bounds[0], bounds[1]
    start = first.replace(hour=0, minute=0, second=0, microsecond=0)
    batches = []
    while start <= last:
        end = start + dt.timedelta(days=days)
        window = lines.where(
            (F.col("arrived_at") >= F.lit(start - dt.timedelta(hours=overlap_hours)))
            & (F.col("arrived_at") < F.lit(end))
        )
        batches.append((start.strftime("%Y%m%dT%H%M"), window))
        start = end
    return batches


def incremental_edge_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Loads edge_lines batch by batch in arrival order, then loads the first batch again; the
    edge table ends with one row per valid line.

    The tables `edges` and `quarantine` are kept under `out`, where later calls merge into them;
    without it they go to a new folder.
    """
    out = out or job_folder(spark, "incremental-load")
    batches = arrival_batches(edge_lines(spark, folder))
    for name, batch in batches + batches[:1]:
        load_edge_batch(batch, f"{out}/edges", f"{out}/quarantine", name)
    return read_edge_table(spark, f"{out}/edges")


INCREMENTAL_EDGE_LOAD_SQL = (
    "SELECT line_id, file, line_no, src, dst, event_time FROM ("
    + parsed_long_edges_sql("edge_lines", "line_id, file, line_no, event_time")
    + ") e"
)


def refresh_ranks(
    table_path: str, ranks_path: str, version: int, spark: SparkSession, iterations: int = 3
) -> DataFrame:
    """Recomputes the ranks over every edge stored so far and publishes them as
    `ranks_path/version=<n>`; readers take the highest committed version."""
    edges = read_edge_table(spark, table_path).select("line_id", "src", "dst")
    ranks = pr.link_rank(edges, iterations)
    target = f"{ranks_path}/version={version:06d}"
    ranks.write.mode("overwrite").parquet(target)
    return spark.read.schema(RANKS_SCHEMA).parquet(target)


def published_ranks(spark: SparkSession, ranks_path: str) -> DataFrame:
    """The latest fully written ranks version."""
    versions = [
        n for n in storage.child_names(spark, ranks_path)
        if n.startswith("version=") and storage.committed(spark, f"{ranks_path}/{n}")
    ]
    if not versions:
        return spark.createDataFrame([], RANKS_SCHEMA)
    return spark.read.schema(RANKS_SCHEMA).parquet(f"{ranks_path}/{max(versions)}")


def link_rank_incremental_refresh(spark: SparkSession, folder: str, iterations: int = 3) -> DataFrame:
    """Loads edge_lines file batch by file batch (by arrival week, the first batch twice) and
    publishes refreshed three-iteration ranks after each load; returns the last published ranks."""
    out = job_folder(spark, "incremental-refresh")
    batches = arrival_batches(edge_lines(spark, folder))
    for version, (name, batch) in enumerate(batches + batches[:1], start=1):
        load_edge_batch(batch, f"{out}/edges", f"{out}/quarantine", name)
        refresh_ranks(f"{out}/edges", f"{out}/ranks", version, spark, iterations)
    return published_ranks(spark, f"{out}/ranks")


LINK_RANK_INCREMENTAL_REFRESH_SQL = LINK_RANK_LONG_IDS_SQL
