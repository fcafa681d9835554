"""Text output of ranks: one `(id,rank)` line per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_text_lines(ranks: DataFrame) -> DataFrame:
    """One `value` line per ranked vertex: '(' id ',' rank ')', no spaces.

    Doubles are rendered by Spark's shortest round-trip form, so the text reads back as the
    same double.
    """
    return ranks.select(
        F.concat(
            F.lit("("), F.col("id").cast("string"), F.lit(","),
            F.col("rank").cast("string"), F.lit(")"),
        ).alias("value")
    )


def write_ranks_text(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Writes the rank lines as text files under `path`."""
    rank_text_lines(ranks).write.mode(mode).text(path)


def read_ranks_text(spark, path: str, id_type: str = "bigint") -> DataFrame:
    """Reads rank lines written by `write_ranks_text` back into (id, rank).

    The rank follows the last comma, so string ids that contain commas read back whole.
    """
    pattern = r"^\((.*),([^,]*)\)$"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).cast(id_type).alias("id"),
        F.regexp_extract("value", pattern, 2).cast("double").alias("rank"),
    )
