"""Document quality by Bradley-Terry ranking: scores under which preferred documents win their pairs.

Each document has a vector of counts of surface defects. The weights minimise the logistic loss on
the feature differences of (preferred, rejected) pairs. A quantile of the scores then separates good
from poor documents, and the published score is 0.7 at that quantile.

Texts without words, null ones too, score 0. Repeated rows get equal scores. Without labels of both kinds every text with words scores 0.7. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.llm.storage import stored
from iterlytics.llm.words import Block, by_row, word_blocks

FEATURES = ("words", "bytes_per_word", "same_as_previous", "distinct", "capital_words", "symbols", "bars", "exclamations", "digits")
CUT_SCORE = 0.7


def describe(block: Block) -> np.ndarray:
    """Defect counts of each row on a log scale, one column per name in FEATURES."""
    data, row, n, rows = block.data, block.row, block.n_words, block.n_rows
    follows = (block.hashes[1:] == block.hashes[:-1]) & (row[1:] == row[:-1])
    capitals = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90))])
    small = np.concatenate([[0], np.cumsum((data >= 97) & (data <= 122))])
    shouted = (capitals[block.ends] - capitals[block.starts] > 1) & (small[block.ends] == small[block.starts])
    keys, first = np.unique(by_row(block.hashes, row), return_index=True)
    doubled = (data == 33) & np.concatenate([data[1:] == 33, [False]])[: len(data)]
    counts = [
        n,
        block.count(np.ones(len(data), bool)) / np.maximum(n, 1),
        np.bincount(row[1:][follows], minlength=rows),
        np.bincount(row[first], minlength=rows),
        np.bincount(row[shouted], minlength=rows),
        block.count(np.isin(data, np.frombuffer(b"#*$%&<>", np.uint8))),
        block.count(data == 124),
        block.count(doubled),
        block.count((data >= 48) & (data <= 57)),
    ]
    return np.log1p(np.stack(counts, axis=1))


def quality_features(docs: DataFrame) -> DataFrame:
    """doc_id and features (array of double) of every whole text."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.concatenate([describe(b) for b in word_blocks(batch.column(1))])
                offsets = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(features, "doc_id long, features array<double>")


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength at which documents count as good."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    cut: float = 0.0

    def strength(self):
        """Column: the document's Bradley-Terry strength."""
        return sum((F.col("features")[i] * F.lit(w) for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self):
        """Column: 0 to 1, and 0.7 at the cut; 0 for texts without words."""
        shift = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
        score = 1 / (1 + F.exp(-(self.strength() - F.lit(self.cut)) - F.lit(shift)))
        return F.when(F.col("features")[FEATURES.index("words")] > 0, score).otherwise(0.0)


def fit_pairs(preferred: np.ndarray, rejected: np.ndarray, pairs: int = 20_000, penalty: float = 1e-3) -> np.ndarray:
    """Weights that minimise the logistic loss on differences of random pairs, by Newton steps."""
    rng = np.random.default_rng(7)
    apart = preferred[rng.integers(0, len(preferred), pairs)] - rejected[rng.integers(0, len(rejected), pairs)]
    scale = np.maximum(np.sqrt((apart**2).mean(axis=0)), 1e-6)
    apart, weights = apart / scale, np.zeros(apart.shape[1])
    for _ in range(25):
        loses = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        gradient = penalty * weights - apart.T @ loses / pairs
        curvature = (apart * (loses * (1 - loses))[:, None]).T @ apart / pairs + penalty * np.eye(len(weights))
        weights = weights - np.linalg.solve(curvature, gradient)
    return weights / scale


def fit_ranking(features: DataFrame, labels: DataFrame, sample_rows: int = 8000, steps: int = 400) -> Ranking:
    """Learns from `labels` (doc_id, label 0 or 1).

    The weights come from at most `sample_rows` labelled documents, half of each label, picked by a
    hash of their id. The cut is the quantile of the strengths of all labelled documents, out of
    `steps`, that puts the fewest on the wrong side, each label weighing the same.
    """
    known = stored(features.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id"), "labelled-features")
    sample = [
        np.array([r.features for r in known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(sample_rows // 2).collect()])
        for k in (0, 1)
    ]
    if not all(len(x) for x in sample):
        return Ranking()
    ranking = Ranking(tuple(map(float, fit_pairs(sample[1], sample[0]))))
    strengths = known.select("label", ranking.strength().alias("strength"))
    cuts = sorted(set(strengths.agg(F.percentile_approx("strength", [i / steps for i in range(steps + 1)], 10_000)).first()[0]))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("strength")))
    counts = np.zeros((2, len(cuts) + 1))
    for r in strengths.groupBy("label", above.alias("above")).count().collect():
        counts[r["label"], r["above"]] = r["count"]
    share = counts.cumsum(axis=1) / counts.sum(axis=1, keepdims=True)
    wrong = share[1] + 1 - share[0]
    best = np.flatnonzero(wrong[:-1] <= wrong[:-1].min() + 1e-12)
    return Ranking(ranking.weights, float(cuts[best[0]] + cuts[best[-1]]) / 2)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score and predicted (1 from the cut on) of every document, learnt from `labels`."""
    features = stored(quality_features(docs), "quality-features")
    scored = features.select("doc_id", fit_ranking(features, labels).score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT_SCORE).cast("int"))
