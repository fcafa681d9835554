"""Streaming jobs: edge and point ingestion, running degrees, hourly counts and pi estimates.

Each job takes a streaming DataFrame of the landing rows and the folders for its outputs and
checkpoint, and returns the running StreamingQuery. The `read_*` helpers give the tables as
they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from iterlytics.functions.geometry import in_closed_square, in_unit_circle
from iterlytics.operators.logistic import reject_reason
from iterlytics.operators.parse import classify_edge_lines
from iterlytics.operators.quality import delay_minutes, is_late
from iterlytics.operators.ranking import link_rank
from iterlytics.plans.storage import exists
from iterlytics.streaming.sinks import last_complete, read_epochs, read_last_epoch, start_batches, write_epoch

LONG_EDGE_SCHEMA = "line_id bigint, src bigint, dst bigint, event_time timestamp, arrived_at timestamp"
STRING_EDGE_SCHEMA = "line_id bigint, src string, dst string, event_time timestamp"
LINE_QUARANTINE_SCHEMA = "line_id bigint, value string"


def ingest_edges(
    lines: DataFrame,
    edge_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    id_type: str = "long",
    available_now: bool = True,
) -> StreamingQuery:
    """Appends each valid line as an edge and each unreadable line to the quarantine.

    Late lines are kept: validity does not depend on time, so there is no watermark.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        _store_lines(batch, epoch_id, edge_path, quarantine_path, id_type)

    return start_batches(lines, handle, checkpoint_path, available_now)


def _store_lines(batch: DataFrame, epoch_id: int, edge_path: str, quarantine_path: str, id_type: str) -> bool:
    """Writes one micro-batch's edges and unreadable lines; whether it held any edge."""
    keep = ["line_id", "src", "dst", "event_time"] + (["arrived_at"] if id_type == "long" else [])
    classified = classify_edge_lines(batch, id_type).persist()
    try:
        edges = classified.where("valid").select(*keep)
        write_epoch(edges, edge_path, epoch_id)
        write_epoch(classified.where(~F.col("valid")).select("line_id", "value"), quarantine_path, epoch_id)
        return not edges.isEmpty()
    finally:
        classified.unpersist()


def read_edges(spark: SparkSession, edge_path: str, id_type: str = "long") -> DataFrame:
    schema = LONG_EDGE_SCHEMA if id_type == "long" else STRING_EDGE_SCHEMA
    return read_epochs(spark, edge_path, schema).drop("epoch")


def read_line_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_epochs(spark, quarantine_path, LINE_QUARANTINE_SCHEMA).drop("epoch")


def refresh_link_ranks(
    lines: DataFrame,
    edge_path: str,
    quarantine_path: str,
    ranks_path: str,
    checkpoint_path: str,
    iterations: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingests link lines as `ingest_edges` does, and after each micro-batch ranks all edges stored so far.

    Every micro-batch publishes a complete version of the ranks in a folder of its own, so readers see
    the last one until the next is whole. A stop between loading and publishing is mended by the restart,
    which replays the micro-batch. One without any edge leaves the published ranks as they are.
    """

    def handle(batch: DataFrame, epoch_id: int) -> None:
        if _store_lines(batch, epoch_id, edge_path, quarantine_path, "long"):
            edges = read_edges(batch.sparkSession, edge_path).select("src", "dst")
            write_epoch(link_rank(edges, iterations), ranks_path, epoch_id)

    return start_batches(lines, handle, checkpoint_path, available_now)


def read_link_ranks(spark: SparkSession, ranks_path: str) -> DataFrame:
    """(id, rank) as last published; no rows before the first edge."""
    return read_last_epoch(spark, ranks_path, "id bigint, rank double")


def running_out_degrees(
    lines: DataFrame, updates_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps per-source edge counts in the query's state store and appends the counts that
    changed in each micro-batch to `updates_path`."""
    counts = (
        classify_edge_lines(lines, "long")
        .where("valid")
        .groupBy("src")
        .agg(F.count(F.lit(1)).alias("out_degree"))
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, updates_path, epoch_id)

    return start_batches(counts, handle, checkpoint_path, available_now, output_mode="update")


def read_out_degrees(spark: SparkSession, updates_path: str, snapshots_path: str | None = None) -> DataFrame:
    """The current out-degree of every source: its count from the latest micro-batch.

    With `snapshots_path` only the last complete snapshot and the updates after it are read.
    """
    return out_degree_states(spark, updates_path, snapshots_path).drop("epoch")


def out_degree_states(spark: SparkSession, updates_path: str, snapshots_path: str | None = None) -> DataFrame:
    """(src, out_degree, epoch) of every source, epoch being that of its latest update."""
    schema = "src bigint, out_degree bigint"
    updates = read_epochs(spark, updates_path, schema)
    folded = snapshots_path and last_complete(spark, snapshots_path)
    if folded:
        snapshot = spark.read.schema(f"{schema}, epoch bigint").parquet(f"{snapshots_path}/{folded}")
        updates = updates.where(F.col("epoch") > int(folded.split("=")[1])).unionByName(snapshot)
    return updates.groupBy("src").agg(F.max_by("out_degree", "epoch").alias("out_degree"), F.max("epoch").alias("epoch"))


def compact_out_degrees(spark: SparkSession, updates_path: str, snapshots_path: str) -> int | None:
    """Folds all updates so far into a new snapshot; returns the last epoch that snapshots cover.

    The stream may go on meanwhile. A snapshot counts only once it is whole, so a stop halfway leaves
    readers with the one before. Updates up to the returned epoch are never read again and may be deleted
    by whoever owns the log; this job deletes nothing.
    """
    folded = last_complete(spark, snapshots_path)
    covered = int(folded.split("=")[1]) if folded else None
    newest = read_epochs(spark, updates_path, "src bigint, out_degree bigint").agg(F.max("epoch")).first()[0]
    if newest is None or newest == covered:
        return covered
    states = out_degree_states(spark, updates_path, snapshots_path).where(F.col("epoch") <= newest)
    states.write.mode("overwrite").parquet(f"{snapshots_path}/upto={newest:012d}")
    return newest


HOURLY_SCHEMA = "hour_start timestamp, lines bigint, sources bigint, hub_lines bigint"


def hourly_link_counts(
    lines: DataFrame,
    closed_path: str,
    checkpoint_path: str,
    lateness: str = "49 hours",
    available_now: bool = True,
) -> StreamingQuery:
    """Counts valid lines, distinct sources and the lines of the busiest destination per event-time hour.

    Each valid line becomes two keyed counts, (hour, 'dst', dst) and (hour, 'src', src), held in the state
    store until the watermark (`lateness` behind the greatest event time seen) passes the hour's end. The
    hour's counts leave the store together then, and its row is written to `closed_path` once and for all.
    """
    edges = classify_edge_lines(lines, "long").where("valid").withWatermark("event_time", lateness)
    keyed = edges.select(
        F.window("event_time", "1 hour").alias("hour"),
        F.explode(
            F.array(
                F.struct(F.lit("dst").alias("role"), F.col("dst").alias("id")),
                F.struct(F.lit("src").alias("role"), F.col("src").alias("id")),
            )
        ).alias("k"),
    ).select("hour", "k.role", "k.id")
    counts = keyed.groupBy("hour", "role", "id").agg(F.count(F.lit(1)).alias("lines"))

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(_per_hour(batch.withColumn("hour_start", F.col("hour.start"))), closed_path, epoch_id)

    return start_batches(counts, handle, checkpoint_path, available_now)


def _per_hour(counts: DataFrame) -> DataFrame:
    """One row per hour from its keyed counts (hour_start, role, id, lines)."""
    is_dst = F.col("role") == "dst"
    return counts.groupBy("hour_start").agg(
        F.sum(F.when(is_dst, F.col("lines"))).cast("bigint").alias("lines"),
        F.count(F.when(~is_dst, 1)).alias("sources"),
        F.max(F.when(is_dst, F.col("lines"))).cast("bigint").alias("hub_lines"),
    )


def read_hourly_link_counts(spark: SparkSession, closed_path: str, checkpoint_path: str | None = None) -> DataFrame:
    """(hour_start, lines, sources, hub_lines) of every closed hour.

    With the stream's `checkpoint_path` the hours still open are added, as the state store of the last
    finished micro-batch holds them. Read them while the stream is stopped, or between two micro-batches.
    """
    closed = read_epochs(spark, closed_path, HOURLY_SCHEMA).drop("epoch")
    if checkpoint_path is None or not exists(spark, f"{checkpoint_path}/state"):
        return closed
    state = spark.read.format("statestore").load(checkpoint_path)
    held = state.select(F.col("key.hour.start").alias("hour_start"), "key.role", "key.id", F.col("value.count").alias("lines"))
    return closed.unionByName(_per_hour(held))


LATE_LINE_SCHEMA = (
    "line_id bigint, file string, event_time timestamp, arrived_at timestamp, delay_minutes bigint"
)


def late_line_report(
    lines: DataFrame, report_path: str, checkpoint_path: str, hours: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Appends every line that landed more than `hours` after it was observed."""
    late = lines.where(is_late(hours=hours)).select(
        "line_id", "file", "event_time", "arrived_at", delay_minutes().alias("delay_minutes")
    )
    return start_batches(late, lambda b, e: write_epoch(b, report_path, e), checkpoint_path, available_now)


def read_late_lines(spark: SparkSession, report_path: str) -> DataFrame:
    return read_epochs(spark, report_path, LATE_LINE_SCHEMA).drop("epoch")


def running_pi_estimate(
    points: DataFrame, running_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains n, hits and estimate over usable points, each point_id counted once.

    The stream promises no order, so a repeat may come any time later: the ids seen so far are
    kept in the query's state store (keyed by point_id, so spread over the state partitions),
    and no point is ever dropped as late. Unusable points are filtered out first, so only usable
    ids are kept.
    """
    usable = points.where(in_closed_square(F.col("x"), F.col("y"))).dropDuplicates(["point_id"])
    totals = usable.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(in_unit_circle(F.col("x"), F.col("y"))), F.lit(0)).cast("bigint").alias("hits"),
    )

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, running_path, epoch_id)

    return start_batches(totals, handle, checkpoint_path, available_now, output_mode="update")


def read_running_pi(spark: SparkSession, running_path: str) -> DataFrame:
    """The latest running (n, hits, estimate); n = 0 and a null estimate before any point."""
    rows = read_epochs(spark, running_path, "n bigint, hits bigint")
    latest = rows.agg(
        F.max_by("n", "epoch").alias("n"), F.max_by("hits", "epoch").alias("hits")
    ).select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )
    return latest.select(
        "n", "hits", F.when(F.col("n") > 0, F.lit(4.0) * F.col("hits") / F.col("n")).alias("estimate")
    )


POINT_SCHEMA = "point_id bigint, features array<double>, label double, recorded_at timestamp"
POINT_QUARANTINE_SCHEMA = "point_id bigint, reason string"


def ingest_points(
    points: DataFrame,
    dims: int,
    train_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Appends usable points to the training table and unusable ones, with the reason, to the
    quarantine, each point_id once.

    Repeated deliveries are dropped by the query's state store, keyed by point_id and spread
    over the state partitions: a micro-batch looks up only its own ids, so its cost does not
    grow with the stored tables. Copies of a point are identical, so the first one decides
    where the point goes. The stream promises no order, so no id is ever dropped from state.
    """
    unique = points.dropDuplicates(["point_id"])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        flagged = batch.withColumn("reason", reject_reason("features", "label", dims)).persist()
        try:
            good = flagged.where(F.col("reason").isNull())
            write_epoch(good.select("point_id", "features", "label", "recorded_at"), train_path, epoch_id)
            bad = flagged.where(F.col("reason").isNotNull())
            write_epoch(bad.select("point_id", "reason"), quarantine_path, epoch_id)
        finally:
            flagged.unpersist()

    return start_batches(unique, handle, checkpoint_path, available_now)


def read_points(spark: SparkSession, train_path: str) -> DataFrame:
    return read_epochs(spark, train_path, POINT_SCHEMA).drop("epoch")
