"""Scans of the stored tables: only the needed columns are read and null filters reach Parquet."""

from __future__ import annotations

import re

from iterlytics.plans import points


def _scans(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan parquet[^\n]*", plan)


def test_grid_estimate_reads_two_keys_and_pushes_null_filters(spark, tiny):
    (scan,) = _scans(points.pi_from_lineitem(spark, tiny))
    assert "ReadSchema: struct<l_orderkey:bigint,l_partkey:bigint>" in scan
    assert "IsNotNull(l_orderkey)" in scan and "IsNotNull(l_partkey)" in scan


def test_hourly_estimate_prunes_columns_and_pushes_null_filters(spark, tiny):
    (scan,) = _scans(points.hit_ratio_by_hour(spark, tiny))
    schema = re.search(r"ReadSchema: (\S+)", scan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"point_id", "x", "y", "drawn_at"}
    assert "IsNotNull(x)" in scan and "IsNotNull(y)" in scan
