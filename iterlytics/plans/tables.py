"""Loading the stored tables the jobs read, and working folders for job output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from iterlytics.operators.parse import parse_edges
from iterlytics.sources.lines import read_table


def edge_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "edge_lines")


def url_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "url_lines")


def long_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edges of edge_lines with 64-bit ids: line_id, ..., src, dst."""
    return parse_edges(edge_lines(spark, folder), "long")


def url_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Valid edges of url_lines with verbatim string ids."""
    return parse_edges(url_lines(spark, folder), "string")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for a job's output under the session's checkpoint directory.

    The checkpoint directory is the shared, reliable location the cluster names for recovery
    data, so every executor and a restarted driver see the same files.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
