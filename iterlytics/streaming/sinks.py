"""Exactly-once micro-batch output.

Each micro-batch is written to its own folder `epoch=<id>` and replaces that folder whole. After
a restart Spark replays an unfinished epoch with the same input (its offsets are logged in the
checkpoint before it runs), so the replay rewrites exactly the same rows and nothing is doubled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def epoch_path(table_path: str, epoch_id: int) -> str:
    return f"{table_path.rstrip('/')}/epoch={epoch_id:012d}"


def write_epoch(df: DataFrame, table_path: str, epoch_id: int) -> None:
    """Writes one micro-batch's rows, replacing any earlier attempt of the same epoch."""
    df.write.mode("overwrite").parquet(epoch_path(table_path, epoch_id))


def read_epochs(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """All committed micro-batch folders of a table, with the epoch as a column."""
    from iterlytics.plans import storage

    full = f"{schema}, epoch long"
    if not storage.exists(spark, table_path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table_path)


def last_complete(spark: SparkSession, table_path: str) -> str | None:
    """Name of the last folder under `table_path`, in order of names, that was written whole."""
    from iterlytics.plans import storage

    names = sorted(storage.child_names(spark, table_path), reverse=True)
    return next((name for name in names if storage.committed(spark, f"{table_path}/{name}")), None)


def read_last_epoch(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The rows of the newest micro-batch folder that was written whole."""
    name = last_complete(spark, table_path)
    return spark.read.schema(schema).parquet(f"{table_path}/{name}") if name else spark.createDataFrame([], schema)


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    available_now: bool = True,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Starts `stream` with `handle(batch, epoch_id)` run per micro-batch.

    With `available_now` the query processes everything that has landed and stops, which is
    how a scheduled job drains its input; otherwise it keeps running.
    """
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
