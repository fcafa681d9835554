"""Approximate summaries for monitoring large graphs.

Distinct counts use HyperLogLog++ sketches merged from every task, quantiles use Spark's
Greenwald-Khanna sketch; both need one pass and no shuffle of the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_vertices(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: approximate distinct vertices, sources and destinations (relative error ~rsd)."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("is_src")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("is_src")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.agg(
        F.approx_count_distinct("id", rsd).alias("vertices"),
        F.approx_count_distinct(F.when(F.col("is_src"), F.col("id")), rsd).alias("sources"),
        F.approx_count_distinct(F.when(~F.col("is_src"), F.col("id")), rsd).alias("destinations"),
    )


def quantile_rows(
    values: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000,
    out: str | None = None, out_type: str = "double",
) -> DataFrame:
    """(q, value) per requested quantile; q = 0 and q = 1 are the exact minimum and maximum."""
    out = out or column
    qs = [float(q) for q in quantiles]
    interior = [q for q in qs if 0.0 < q < 1.0] or [0.5]
    row = values.agg(
        F.percentile_approx(column, interior, accuracy).alias("p"),
        F.min(column).alias("lo"),
        F.max(column).alias("hi"),
    )
    picks = []
    for q in qs:
        if q <= 0.0:
            v = F.col("lo")
        elif q >= 1.0:
            v = F.col("hi")
        else:
            v = F.get(F.col("p"), interior.index(q))
        picks.append(F.struct(F.lit(q).alias("q"), v.cast(out_type).alias(out)))
    return row.select(F.explode(F.array(*picks)).alias("r")).select("r.*")


def top_counts(df: DataFrame, key: str, k: int, count_name: str = "lines") -> DataFrame:
    """(key, count) for the k most frequent keys.

    Counts come from a partially aggregated group-by, so a hot key is combined in every map
    task; the top k are then taken per partition and merged.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(k)
