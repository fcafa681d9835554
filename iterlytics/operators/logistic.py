"""Binary logistic regression by full-batch gradient descent.

Labels are -1 and +1. A pass computes the summed gradient

    g = SUM over points of x * (1 / (1 + exp(-y * w.x)) - 1) * y

and sets w to w - step * g. There is no intercept, regularisation, scaling or stopping rule, and
the gradient is a sum, not a mean.

The weight vector (one entry per feature) is small: it rides in each pass's plan, as an array
literal for the per-point expressions and inside the per-partition reduction of the summed
gradient. The points stay cached on the executors. Per pass, every task emits one partial sum
per feature, only those D numbers per task are shuffled, and D numbers come back to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.functions.vectors import all_finite, dot, log1p_exp, logistic_factor

# Order in which validity checks are reported for an unusable point.
REJECT_REASONS = ("label", "features_null", "length", "element")


def reject_reason(features: str, label: str, dims: int) -> F.Column:
    """The first failing check of a labelled point, or null when it is usable."""
    f, y = F.col(features), F.col(label)
    return (
        F.when(y.isNull() | ~y.isin(-1.0, 1.0), F.lit("label"))
        .when(f.isNull(), F.lit("features_null"))
        .when(F.size(f) != F.lit(dims), F.lit("length"))
        .when(~all_finite(f), F.lit("element"))
    )


def distinct_points(points: DataFrame, key: str = "point_id") -> DataFrame:
    """One row per point: repeated deliveries of a point are identical, so one is kept."""
    return points.dropDuplicates([key])


def usable_points(points: DataFrame, dims: int, key: str = "point_id") -> DataFrame:
    """Distinct points with a label of -1 or +1 and exactly `dims` finite features."""
    checked = points.where(reject_reason("features", "label", dims).isNull())
    return distinct_points(checked, key)


def point_rejects(points: DataFrame, dims: int, key: str = "point_id") -> DataFrame:
    """(point_id, reason) once per distinct unusable point; reason as in `REJECT_REASONS`."""
    flagged = points.select(key, reject_reason("features", "label", dims).alias("reason"))
    return distinct_points(flagged.where(F.col("reason").isNotNull()), key)


def point_margins(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The points with margin = w . features."""
    return points.withColumn("margin", dot(F.col("features"), weights))


def point_gradients(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """The points with gradient = features * (1/(1+exp(-y*m)) - 1) * y, element by element."""
    scaled = point_margins(points, weights).withColumn(
        "factor", logistic_factor(F.col("label"), F.col("margin"))
    )
    return scaled.withColumn("gradient", F.transform("features", lambda x: x * F.col("factor"))).drop(
        "factor"
    )


def partition_gradient_sums(weights: Sequence[float]):
    """A mapInArrow function that reduces each partition of (features, label) to one row: the
    sum of its points' gradients at `weights`.

    Within a task the Arrow batch is viewed as a dense points-by-features matrix, so the
    margins and the weighted feature sums are two NumPy matrix-vector products; Spark's array
    lambdas would evaluate the same arithmetic element by element.
    """
    w = np.asarray([float(v) for v in weights], dtype=np.float64)
    dims = len(w)

    def reduce_partition(batches):
        total = np.zeros(dims)
        for batch in batches:
            features = batch.column(0)
            if len(features) == 0:
                continue
            lengths = pc.list_value_length(features).to_numpy(zero_copy_only=False)
            if features.null_count or (lengths != dims).any():
                raise ValueError(f"every point needs exactly {dims} features")
            x = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), dims)
            y = batch.column(1).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore"):
                factor = (1.0 / (1.0 + np.exp(-y * (x @ w))) - 1.0) * y
            total += x.T @ factor
        yield pa.RecordBatch.from_arrays(
            [pa.array([total], type=pa.list_(pa.float64()))], names=["gradient"]
        )

    return reduce_partition


def total_gradient(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """(dim, gradient): the per-point gradients summed feature by feature; every dim has a row.

    Each task contributes one partial sum per feature, and the partial sums are added with a
    partially aggregated group-by on dim, so only features x tasks numbers are shuffled.
    """
    dims = len(weights)
    partial = points.select("features", "label").mapInArrow(
        partition_gradient_sums(weights), "gradient array<double>"
    )
    terms = partial.select(F.posexplode("gradient").alias("dim", "g"))
    zeros = points.sparkSession.range(0, dims).select(
        F.col("id").cast("int").alias("dim"), F.lit(0.0).alias("g")
    )
    return (
        terms.unionByName(zeros)
        .groupBy("dim")
        .agg(F.sum("g").alias("gradient"))
        .select(F.col("dim").cast("int").alias("dim"), "gradient")
    )


def collect_vector(df: DataFrame, index: str, value: str, dims: int) -> list[float]:
    """A (dim, value) table of `dims` rows as a Python list indexed by dim."""
    out = [0.0] * dims
    for row in df.select(index, value).collect():
        out[row[0]] = float(row[1])
    return out


def gradient_pass(points: DataFrame, weights: Sequence[float], step: float = 1.0) -> list[float]:
    """One full-batch pass: w - step * total gradient."""
    g = collect_vector(total_gradient(points, weights), "dim", "gradient", len(weights))
    return [w - step * gi for w, gi in zip(weights, g)]


def weights_frame(spark, weights: Sequence[float]) -> DataFrame:
    """(dim, weight) rows for a weight vector."""
    return spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights)], "dim int, weight double"
    )


def gradient_step(points: DataFrame, weights: Sequence[float], step: float = 1.0) -> DataFrame:
    """(dim, weight) after one pass from `weights`, as a lazy table.

    The subtraction happens next to the aggregated gradient, so nothing is collected.
    """
    w = F.array(*[F.lit(float(v)) for v in weights])
    return total_gradient(points, weights).select(
        "dim", (F.get(w, F.col("dim")) - F.lit(float(step)) * F.col("gradient")).alias("weight")
    )


def fit_trace(
    points: DataFrame,
    initial_weights: Sequence[float],
    passes: int = 5,
    step: float = 1.0,
    storage_level: StorageLevel | None = None,
) -> list[list[float]]:
    """Weights after each of `passes` passes, with the points cached for the duration."""
    cached = points.select("features", "label").persist(storage_level or StorageLevel.MEMORY_AND_DISK)
    try:
        weights = [float(w) for w in initial_weights]
        trace = []
        for _ in range(passes):
            weights = gradient_pass(cached, weights, step)
            trace.append(weights)
        return trace
    finally:
        cached.unpersist()


def logistic_regression(
    points: DataFrame,
    initial_weights: Sequence[float] | None = None,
    passes: int = 5,
    step: float = 1.0,
    storage_level: StorageLevel | None = None,
    seed: int = 42,
    dims: int | None = None,
) -> list[float]:
    """Final weights after `passes` full-batch passes.

    Without `initial_weights` the start is `dims` seeded uniform weights in (-1, 1); `dims`
    defaults to the feature length of one point.
    """
    if initial_weights is None:
        from iterlytics.sources.generators import uniform_weights

        if dims is None:
            first = points.select(F.size("features").alias("d")).first()
            dims = int(first["d"]) if first is not None else 0
        initial_weights = uniform_weights(points.sparkSession, dims, seed)
    trace = fit_trace(points, initial_weights, passes, step, storage_level)
    return trace[-1] if trace else [float(w) for w in initial_weights]


def summed_loss(points: DataFrame, weights: Sequence[float]) -> DataFrame:
    """One row: loss = SUM log(1 + exp(-y * w.x)) (computed without overflow) and
    errors = points with y * w.x <= 0."""
    z = -F.col("label") * dot(F.col("features"), weights)
    return points.select(z.alias("z")).agg(
        F.coalesce(F.sum(log1p_exp(F.col("z"))), F.lit(0.0)).alias("loss"),
        F.count(F.when(F.col("z") >= 0, 1)).alias("errors"),
    )


def class_errors(points: DataFrame, trace: Sequence[Sequence[float]]) -> DataFrame:
    """(pass, label, points, errors) for every weight vector of `trace` (pass is its position)
    and every class present; errors are the points with y * w.x <= 0, the ones the weights do
    not place strictly on their own side.

    All passes are counted in one scan: a single global aggregate holds two counts per pass
    and class, so no rows are shuffled.
    """
    y = F.col("label")
    cells = []
    for p, weights in enumerate(trace):
        wrong = y * dot(F.col("features"), weights) <= F.lit(0.0)
        for label in (-1.0, 1.0):
            mine = y == F.lit(label)
            cells.append(
                F.struct(
                    F.lit(p).alias("pass"),
                    F.lit(label).alias("label"),
                    F.count(F.when(mine, 1)).alias("points"),
                    F.count(F.when(mine & wrong, 1)).alias("errors"),
                )
            )
    counts = points.agg(F.array(*cells).alias("c")).select(F.explode("c").alias("c"))
    return counts.select("c.*").where(F.col("points") > 0)
