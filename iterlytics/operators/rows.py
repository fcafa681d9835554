"""Small helpers for building one-row summaries without cross joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_one_row(*parts: DataFrame) -> DataFrame:
    """Merges single-row aggregates with disjoint columns into one row.

    Each part is a global aggregate; stacking them by name (missing columns null) and taking
    the maximum of every column folds them into a single row with one tiny final aggregate.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    columns = [c for p in parts for c in p.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in columns])
