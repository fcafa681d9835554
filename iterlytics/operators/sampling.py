"""Hit ratios over point tables, which estimate pi over uniform points in the square."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.functions.geometry import in_closed_square, in_unit_circle
from iterlytics.functions.hours import utc_hour_start


def flag_in_circle(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """The rows with hit = 1 when x*x + y*y < 1 strictly, else 0 (null or NaN gives 0)."""
    return df.withColumn("hit", in_unit_circle(F.col(x), F.col(y)).cast("int"))


def hit_ratio_columns(hit: str = "hit", scale: float = 4.0) -> list[F.Column]:
    n = F.count(F.lit(1))
    hits = F.coalesce(F.sum(hit), F.lit(0)).cast("bigint")
    return [
        n.alias("n"),
        hits.alias("hits"),
        F.when(n > 0, F.lit(float(scale)) * hits / n).alias("estimate"),
    ]


def hit_ratio(df: DataFrame, hit: str = "hit", scale: float = 4.0) -> DataFrame:
    """One row: n rows, hits = sum of the flag, estimate = scale * hits / n (null when n is 0)."""
    return df.agg(*hit_ratio_columns(hit, scale))


def usable_plane_points(points: DataFrame, key: str = "point_id") -> DataFrame:
    """Points counted once each whose coordinates are non-null, not NaN and in [-1, 1]^2.

    The filter runs before the de-duplication so that only usable rows are shuffled.
    """
    return points.where(in_closed_square(F.col("x"), F.col("y"))).dropDuplicates([key])


def hit_ratio_by_hour(points: DataFrame, ts: str = "drawn_at", scale: float = 4.0) -> DataFrame:
    """(hour_start, n, hits, estimate) per UTC hour of `ts`."""
    flagged = flag_in_circle(points).withColumn("hour_start", utc_hour_start(F.col(ts)))
    return flagged.groupBy("hour_start").agg(*hit_ratio_columns("hit", scale))


def plane_point_rejects(points: DataFrame, key: str = "point_id") -> DataFrame:
    """(point_id, reason, copies) for every point that is unusable or delivered more than once.

    reason is 'null', 'nan', 'outside' or, for a usable point with copies, 'repeated'. Copies
    are counted with partial aggregation, so a point delivered very often is combined map-side.
    """
    x, y = F.col("x"), F.col("y")
    reason = (
        F.when(x.isNull() | y.isNull(), F.lit("null"))
        .when(F.isnan(x) | F.isnan(y), F.lit("nan"))
        .when((F.abs(x) > 1.0) | (F.abs(y) > 1.0), F.lit("outside"))
    )
    grouped = points.select(key, reason.alias("reason")).groupBy(key).agg(
        F.first("reason", ignorenulls=True).alias("reason"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("reason").isNotNull() | (F.col("copies") > 1)).select(
        key, F.coalesce("reason", F.lit("repeated")).alias("reason"), "copies"
    )
