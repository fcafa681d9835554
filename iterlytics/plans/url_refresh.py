"""Keeps the ranks of the URL graph current while outlink files land in batches.

The state folder holds a folder per load and per published version, each under a new name, so nothing
is ever overwritten. A load counts once its list of files is complete, which is written last; a version
counts once Spark has committed it. A run that stopped anywhere is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.operators import ranking
from iterlytics.operators.parse import parse_edges
from iterlytics.plans import storage
from iterlytics.plans.link_rank import LINK_RANK_STRING_IDS_SQL
from iterlytics.plans.tables import job_folder, url_lines

EDGES, FILES, RANKS = "src string, dst string", "file string", "id string, rank double"


def _loads(spark: SparkSession, state: str) -> list[str]:
    folders = [f"{state}/loads/{n}" for n in storage.child_names(spark, f"{state}/loads")]
    return [f for f in folders if storage.committed(spark, f"{f}/files")]


def _versions(spark: SparkSession, state: str) -> list[str]:
    """Complete versions of the ranks, the newest last; names begin with the number of loads they cover."""
    names = sorted(storage.child_names(spark, f"{state}/ranks"))
    return [n for n in names if storage.committed(spark, f"{state}/ranks/{n}")]


def _read(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def load_files(lines: DataFrame, state: str) -> bool:
    """Adds the valid edges of all files that are not loaded yet; False if there are none.

    `lines` holds whole files (columns file and value). Lines without a file name count as one file.
    """
    spark = lines.sparkSession
    held = _read(spark, [f"{f}/files" for f in _loads(spark, state)], FILES).alias("held")
    fresh = lines.alias("new").join(held, F.col("new.file").eqNullSafe(F.col("held.file")), "left_anti").select("file", "value")
    if fresh.isEmpty():
        return False
    target = f"{state}/loads/{uuid.uuid4().hex}"
    parse_edges(fresh, "string").select("src", "dst").write.parquet(f"{target}/edges")
    fresh.select("file").distinct().write.parquet(f"{target}/files")
    return True


def publish_ranks(spark: SparkSession, state: str, iterations: int = 3) -> None:
    """Ranks all edges loaded so far, unless the newest version covers the same loads."""
    loads, versions = _loads(spark, state), _versions(spark, state)
    if versions and int(versions[-1].split("-")[0]) == len(loads):
        return
    ranks = ranking.link_rank(_read(spark, [f"{f}/edges" for f in loads], EDGES), iterations)
    ranks.write.parquet(f"{state}/ranks/{len(loads):08d}-{uuid.uuid4().hex}")


def current_ranks(spark: SparkSession, state: str) -> DataFrame:
    """id and rank of the newest complete version."""
    return _read(spark, [f"{state}/ranks/{n}" for n in _versions(spark, state)[-1:]], RANKS)


def link_rank_url_incremental_refresh(spark: SparkSession, folder: str, state: str | None = None, days: int = 7) -> DataFrame:
    """Loads the outlink files of `days` days at a time, publishes new ranks after each load, and returns the last.

    Files lie in one folder per day. A later call with the same `state` loads only files that are new.
    """
    state = state or job_folder(spark, "url-refresh")
    lines = url_lines(spark, folder).withColumn("day", F.regexp_replace(F.coalesce("file", F.lit("")), "/[^/]*$", ""))
    found = sorted(r["day"] for r in lines.select("day").distinct().collect())
    for first in range(0, len(found), days):
        load_files(lines.where(F.col("day").isin(found[first : first + days])), state)
        publish_ranks(spark, state)
    return current_ranks(spark, state)


LINK_RANK_URL_INCREMENTAL_REFRESH_SQL = LINK_RANK_STRING_IDS_SQL
