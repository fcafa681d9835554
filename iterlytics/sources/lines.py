"""Reading link lines and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table `name` stored under `folder` as `<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_edge_lines(lines: DataFrame) -> DataFrame:
    """Link lines exactly as delivered: line_id, file, line_no, value.

    The value is never trimmed or cleaned; blank, comment and multi-kilobyte lines stay whole.
    """
    return lines.select("line_id", "file", "line_no", "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """All text files under `path`, sub-folders included, as one row per line: file, value.

    A line ends at LF, CR LF or CR. Spark's text reader keeps it verbatim apart from that ending.
    """
    return spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value")
    )
