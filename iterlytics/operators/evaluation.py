"""How well scores separate two classes, exact at any number of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COUNTS = "test_points", "true_positives", "false_positives", "true_negatives", "false_negatives"


def ordered_pairs(scored: DataFrame) -> tuple[float, int]:
    """Pairs of a positive and a negative row in which the positive one scores higher, and all such pairs.

    Equal scores count half. Rows are counted per score first, so equal scores share a row and no range
    boundary parts them. Tasks then walk through score ranges in order and report their own pairs and
    counts; only these few numbers per task meet on the driver, where each range is set against the
    negatives of the ranges below it.
    """
    good = F.col("label") > 0
    per_score = scored.groupBy("score").agg(F.count(F.when(good, 1)).alias("p"), F.count(F.when(~good, 1)).alias("n"))
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = per_score.repartitionByRange(ranges, "score").sortWithinPartitions("score")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, doubled, positives, negatives = None, 0, 0, 0
        for batch in batches:
            if batch.num_rows:
                p, n = (batch.column(i).to_numpy() for i in (1, 2))
                low = batch.column(0)[0].as_py() if low is None else low
                below = negatives + np.cumsum(n) - n
                doubled += int((p * (2 * below + n)).sum())
                positives, negatives = positives + int(p.sum()), negatives + int(n.sum())
        if low is not None:
            yield pa.RecordBatch.from_pylist([{"low": low, "doubled": doubled, "p": positives, "n": negatives}])

    doubled = positives = negatives = 0
    for part in sorted(ordered.mapInArrow(walk, "low double, doubled long, p long, n long").collect()):
        doubled += part["doubled"] + 2 * part["p"] * negatives
        positives, negatives = positives + part["p"], negatives + part["n"]
    return doubled / 2, positives * negatives


def binary_report(scored: DataFrame) -> DataFrame:
    """One row for rows of label (-1 or 1) and score: counts, accuracy and auc.

    Scores above 0 predict 1, all others -1. accuracy is null without rows. auc, the share of pairs of one
    row per class that the scores put in the right order, is null unless both classes are present.
    """
    good, up = F.col("label") > 0, F.col("score") > 0
    cells = F.lit(True), good & up, ~good & up, ~good & ~up, good & ~up
    counts = scored.agg(*(F.count(F.when(cell, 1)).alias(name) for name, cell in zip(COUNTS, cells))).first()
    right, pairs = ordered_pairs(scored)
    accuracy = (counts["true_positives"] + counts["true_negatives"]) / counts["test_points"] if counts["test_points"] else None
    schema = StructType.fromDDL(", ".join(f"{name} bigint" for name in COUNTS) + ", accuracy double, auc double")
    return scored.sparkSession.createDataFrame([(*counts, accuracy, right / pairs if pairs else None)], schema)
