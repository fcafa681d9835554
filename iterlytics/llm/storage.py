"""Intermediate tables in the shared folder that the session names for recovery data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from iterlytics.plans.tables import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes `df` once and reads it back, so that a lost executor costs no recomputation.

    Joins of stored tables exchange both sides by plain hash partitioning, which adaptive execution
    can split where one key holds many rows.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
