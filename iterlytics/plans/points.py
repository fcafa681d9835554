"""Hit-ratio and pi-estimate jobs over plane_points and lineitem."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.functions.geometry import in_unit_circle
from iterlytics.functions.random import keyed_symmetric_uniform
from iterlytics.operators import sampling
from iterlytics.plans.tables import job_folder
from iterlytics.sources.generators import uniform_points as generate_uniform
from iterlytics.sources.lines import read_table


def plane_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plane_points")


def flag_in_circle(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, x, y, hit) for every delivered row."""
    return sampling.flag_in_circle(plane_points(spark, folder).select("point_id", "x", "y"))


_HIT = "CAST(CASE WHEN coalesce(x * x + y * y < 1, false) THEN 1 ELSE 0 END AS INTEGER)"

FLAG_IN_CIRCLE_SQL = f"SELECT point_id, x, y, {_HIT} AS hit FROM plane_points"


def hit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """(n, hits, estimate) over every delivered row, cleaning nothing."""
    return sampling.hit_ratio(sampling.flag_in_circle(plane_points(spark, folder)))


def _ratio_sql(source: str) -> str:
    return f"""SELECT count(*) AS n, CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits,
       CASE WHEN count(*) > 0 THEN 4.0 * coalesce(sum(hit), 0) / count(*) END AS estimate
FROM ({source}) f"""


HIT_RATIO_SQL = _ratio_sql(FLAG_IN_CIRCLE_SQL)

_USABLE_SQL = f"""SELECT *, {_HIT} AS hit FROM (SELECT DISTINCT * FROM plane_points) d
WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)
  AND abs(x) <= 1 AND abs(y) <= 1"""


def pi_estimate_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """(n, hits, estimate) over usable points counted once each; the number of delivered rows
    skipped as unusable is written as a one-row report beside it."""
    out = job_folder(spark, "pi-table-job")
    estimate, skipped = run_pi_table_job(plane_points(spark, folder))
    skipped.write.parquet(f"{out}/skipped")
    return estimate


def run_pi_table_job(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(estimate, skipped): the estimate over usable distinct points, and one row with the
    number of delivered rows skipped as unusable (repeated deliveries are not skipped rows)."""
    usable = sampling.usable_plane_points(points)
    estimate = sampling.hit_ratio(sampling.flag_in_circle(usable))
    skipped = points.agg(
        F.count(F.when(~F.coalesce(
            ~F.isnan("x") & ~F.isnan("y") & (F.abs("x") <= 1.0) & (F.abs("y") <= 1.0), F.lit(False)
        ), 1)).alias("skipped_rows")
    )
    return estimate, skipped


PI_ESTIMATE_TABLE_JOB_SQL = _ratio_sql(_USABLE_SQL)


def hit_ratio_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """(hour_start, n, hits, estimate) per UTC hour of drawn_at over usable points."""
    return sampling.hit_ratio_by_hour(sampling.usable_plane_points(plane_points(spark, folder)))


HIT_RATIO_BY_HOUR_SQL = f"""
SELECT make_timestamptz(epoch_us(drawn_at) - epoch_us(drawn_at) % 3600000000) AS hour_start,
       count(*) AS n, CAST(sum(hit) AS BIGINT) AS hits, 4.0 * sum(hit) / count(*) AS estimate
FROM ({_USABLE_SQL}) u GROUP BY 1"""


def plane_point_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, reason, copies) for unusable or repeated points."""
    return sampling.plane_point_rejects(plane_points(spark, folder))


PLANE_POINT_REJECTS_SQL = """
SELECT point_id,
  CASE WHEN any_value(x) IS NULL OR any_value(y) IS NULL THEN 'null'
       WHEN isnan(any_value(x)) OR isnan(any_value(y)) THEN 'nan'
       WHEN abs(any_value(x)) > 1 OR abs(any_value(y)) > 1 THEN 'outside'
       ELSE 'repeated' END AS reason,
  count(*) AS copies
FROM plane_points GROUP BY point_id
HAVING reason <> 'repeated' OR count(*) > 1"""


def pi_from_lineitem(spark: SparkSession, folder: str) -> DataFrame:
    """(n, hits, estimate) over grid points made from lineitem's order and part keys."""
    items = read_table(spark, folder, "lineitem").where(
        F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()
    )
    points = items.select(
        ((F.pmod("l_orderkey", F.lit(128)).cast("double") + 0.5) / 64.0 - 1.0).alias("x"),
        ((F.pmod("l_partkey", F.lit(64)).cast("double") + 0.5) / 32.0 - 1.0).alias("y"),
    )
    return sampling.hit_ratio(sampling.flag_in_circle(points))


PI_FROM_LINEITEM_SQL = _ratio_sql(f"""
SELECT {_HIT} AS hit FROM (
  SELECT ((l_orderkey % 128 + 128) % 128 + 0.5) / 64.0 - 1.0 AS x,
         ((l_partkey % 64 + 64) % 64 + 0.5) / 32.0 - 1.0 AS y
  FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL) p""")


def uniform_points(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Generated uniform points, one per plane_points row."""
    return generate_uniform(spark, plane_points(spark, folder).count(), seed)


def pi_estimate_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """(n, hits, estimate) over generated uniform points, one per plane_points row."""
    points = generate_uniform(spark, plane_points(spark, folder).count(), seed)
    return sampling.hit_ratio(sampling.flag_in_circle(points))


def pi_estimate_repeated(spark: SparkSession, folder: str, runs: int = 20) -> DataFrame:
    """(run, n, hits, estimate) for seeds 1..runs, each over as many points as plane_points has rows.

    All runs are one range of runs * n ids, so the draws spread over every task and the
    per-run counts come from one partially aggregated group-by.
    """
    n = plane_points(spark, folder).count()
    i = F.col("id")
    draws = spark.range(0, runs * n).select(
        (F.floor(i / F.lit(max(n, 1))) + 1).cast("int").alias("run"),
        (F.pmod(i, F.lit(max(n, 1))) + 1).alias("pid"),
    )
    x = keyed_symmetric_uniform(F.col("run"), "x", F.col("pid"))
    y = keyed_symmetric_uniform(F.col("run"), "y", F.col("pid"))
    flagged = draws.select("run", in_unit_circle(x, y).alias("hit"))
    return flagged.groupBy("run").agg(*sampling.hit_ratio_columns("hit", 4.0))
