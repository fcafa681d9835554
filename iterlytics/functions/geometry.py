"""Point-in-circle tests for hit-ratio estimates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_unit_circle(x: Column, y: Column) -> Column:
    """1 when x*x + y*y < 1 strictly, else 0; null and NaN coordinates give 0."""
    return F.when((x * x + y * y) < F.lit(1.0), F.lit(1)).otherwise(F.lit(0))


def in_closed_square(x: Column, y: Column) -> Column:
    """True when both coordinates are non-null, not NaN and within [-1, 1]; never null.

    The null checks are separate conjuncts, so the scan receives them as pushed filters.
    """
    return (
        x.isNotNull() & y.isNotNull()
        & ~F.isnan(x) & ~F.isnan(y) & (F.abs(x) <= 1.0) & (F.abs(y) <= 1.0)
    )
