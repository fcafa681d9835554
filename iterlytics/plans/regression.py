"""Logistic-regression jobs over labelled_points and start_weights."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iterlytics.operators import logistic as lr
from iterlytics.operators.evaluation import binary_report
from iterlytics.plans.tables import job_folder
from iterlytics.sources.generators import gaussian_points as generate_gaussian
from iterlytics.sources.generators import uniform_weights
from iterlytics.sources.lines import read_table


def stored_weights(spark: SparkSession, folder: str) -> list[float]:
    """The start weights ordered by dim; one entry per feature, so the list is small."""
    rows = read_table(spark, folder, "start_weights").select("dim", "weight").collect()
    weights = [0.0] * len(rows)
    for row in rows:
        weights[row["dim"]] = float(row["weight"])
    return weights


def labelled_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_points")


def _usable(spark: SparkSession, folder: str, dims: int) -> DataFrame:
    return lr.usable_points(labelled_points(spark, folder), dims)


def labelled_point_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Usable points once each: point_id, features, label, recorded_at."""
    dims = len(stored_weights(spark, folder))
    return _usable(spark, folder, dims).select("point_id", "features", "label", "recorded_at")


# Shared DuckDB definitions: the weight vector w, its length D and the usable points.
def _points_sql(name: str) -> str:
    return f"""
WITH w0 AS (SELECT list(weight ORDER BY dim) AS w, count(*) AS d FROM start_weights),
{name} AS (
  SELECT DISTINCT point_id, features, label, recorded_at FROM labelled_points
  WHERE label IN (-1.0, 1.0) AND features IS NOT NULL AND len(features) = (SELECT d FROM w0)
    AND NOT list_bool_or(list_transform(features, lambda x: coalesce(isnan(x) OR isinf(x), true)))
)"""


_POINTS_SQL = _points_sql("pts")

LABELLED_POINT_VALIDATION_SQL = _POINTS_SQL + "\nSELECT point_id, features, label, recorded_at FROM pts"


def labelled_point_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, reason) once per unusable point."""
    dims = len(stored_weights(spark, folder))
    return lr.point_rejects(labelled_points(spark, folder), dims)


LABELLED_POINT_REJECTS_SQL = """
WITH w0 AS (SELECT count(*) AS d FROM start_weights)
SELECT DISTINCT point_id,
  CASE WHEN label IS NULL OR label NOT IN (-1.0, 1.0) THEN 'label'
       WHEN features IS NULL THEN 'features_null'
       WHEN len(features) <> (SELECT d FROM w0) THEN 'length'
       WHEN list_bool_or(list_transform(features, lambda x: coalesce(isnan(x) OR isinf(x), true))) THEN 'element'
  END AS reason
FROM labelled_points
WHERE label IS NULL OR label NOT IN (-1.0, 1.0) OR features IS NULL
   OR len(features) <> (SELECT d FROM w0)
   OR list_bool_or(list_transform(features, lambda x: coalesce(isnan(x) OR isinf(x), true)))"""


def point_margins(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, label, margin = w . x) at the start weights."""
    w = stored_weights(spark, folder)
    return lr.point_margins(_usable(spark, folder, len(w)), w).select("point_id", "label", "margin")


POINT_MARGINS_SQL = _POINTS_SQL + """
SELECT point_id, label, list_dot_product(features, (SELECT w FROM w0)) AS margin FROM pts"""


def point_gradients(spark: SparkSession, folder: str) -> DataFrame:
    """(point_id, gradient) per usable point at the start weights."""
    w = stored_weights(spark, folder)
    return lr.point_gradients(_usable(spark, folder, len(w)), w).select("point_id", "gradient")


POINT_GRADIENTS_SQL = _POINTS_SQL + """,
f AS (SELECT point_id, features,
        (1.0 / (1.0 + exp(-label * list_dot_product(features, (SELECT w FROM w0)))) - 1.0) * label AS c
      FROM pts)
SELECT point_id, list_transform(features, lambda x: x * c) AS gradient FROM f"""


def total_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """(dim, gradient) summed over all usable points at the start weights."""
    w = stored_weights(spark, folder)
    return lr.total_gradient(_usable(spark, folder, len(w)), w)


def _pass_sql(k: int) -> str:
    """CTEs g<k> (gradient at w<k-1>) and w<k> (weights after pass k)."""
    return f""",
c{k} AS (SELECT features,
        (1.0 / (1.0 + exp(-label * list_dot_product(features, (SELECT w FROM w{k - 1})))) - 1.0) * label AS c
      FROM pts),
g{k} AS (SELECT dim, coalesce(sum(x * c), 0.0) AS gradient FROM
          (SELECT unnest(range(CAST((SELECT d FROM w0) AS BIGINT))) AS dim) dims
          LEFT JOIN (SELECT generate_subscripts(features, 1) - 1 AS i, unnest(features) AS x, c FROM c{k}) t
          ON t.i = dims.dim GROUP BY dim),
w{k} AS (SELECT list((SELECT w FROM w{k - 1})[dim + 1] - gradient ORDER BY dim) AS w, any_value((SELECT d FROM w0)) AS d FROM g{k})"""


TOTAL_GRADIENT_SQL = _POINTS_SQL + _pass_sql(1) + "\nSELECT CAST(dim AS INTEGER) AS dim, gradient FROM g1"


def gradient_step(spark: SparkSession, folder: str, step: float = 1.0) -> DataFrame:
    """(dim, weight) after one full-batch step from the start weights."""
    w = stored_weights(spark, folder)
    return lr.gradient_step(_usable(spark, folder, len(w)), w, step)


GRADIENT_STEP_SQL = _POINTS_SQL + _pass_sql(1) + """
SELECT CAST(dim AS INTEGER) AS dim, (SELECT w FROM w0)[dim + 1] - gradient AS weight FROM g1"""


def _trace_frame(spark: SparkSession, trace: list[list[float]]) -> DataFrame:
    rows = [(p, d, float(v)) for p, ws in enumerate(trace, start=1) for d, v in enumerate(ws)]
    return spark.createDataFrame(rows, "pass int, dim int, weight double")


def lr_weight_trace(spark: SparkSession, folder: str, passes: int = 5) -> DataFrame:
    """(pass, dim, weight) after each of five passes from the stored start weights."""
    w = stored_weights(spark, folder)
    return _trace_frame(spark, lr.fit_trace(_usable(spark, folder, len(w)), w, passes))


_FIVE_PASSES_SQL = _POINTS_SQL + "".join(_pass_sql(k) for k in range(1, 6))

LR_WEIGHT_TRACE_SQL = _FIVE_PASSES_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT {k} AS pass, CAST(i - 1 AS INTEGER) AS dim, w[i] AS weight"
    f" FROM (SELECT w, generate_subscripts(w, 1) AS i FROM w{k}) t"
    for k in range(1, 6)
)


def logistic_regression_table_job(
    spark: SparkSession, folder: str, passes: int = 5, out: str | None = None
) -> DataFrame:
    """Validates the delivered points, quarantines bad rows, runs five passes from the stored
    weights and writes the final weights as a table. Returns the weights.

    The tables `quarantine` and `weights` go to the new folder `out`."""
    w = stored_weights(spark, folder)
    out = out or job_folder(spark, "regression-job")
    # Copies of a point are identical, so one de-duplication serves both outputs and the
    # delivered table is read once.
    checked = lr.distinct_points(
        labelled_points(spark, folder).select(
            "point_id", "features", "label",
            lr.reject_reason("features", "label", len(w)).alias("reason"),
        )
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where(F.col("reason").isNotNull()).select("point_id", "reason").write.parquet(
            f"{out}/quarantine"
        )
        usable = checked.where(F.col("reason").isNull())
        final = lr.logistic_regression(usable, w, passes, storage_level=StorageLevel.NONE)
    finally:
        checked.unpersist()
    lr.weights_frame(spark, final).write.parquet(f"{out}/weights")
    return spark.read.parquet(f"{out}/weights")


LOGISTIC_REGRESSION_TABLE_JOB_SQL = _FIVE_PASSES_SQL + """
SELECT CAST(i - 1 AS INTEGER) AS dim, w[i] AS weight FROM (SELECT w, generate_subscripts(w, 1) AS i FROM w5) t"""


def lr_loss_trace(spark: SparkSession, folder: str, passes: int = 5) -> DataFrame:
    """(pass, loss, errors) at the start weights and after each of five passes."""
    w = stored_weights(spark, folder)
    points = _usable(spark, folder, len(w)).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trace = [w] + lr.fit_trace(points, w, passes, storage_level=StorageLevel.NONE)
        rows = []
        for p, weights in enumerate(trace):
            r = lr.summed_loss(points, weights).first()
            rows.append((p, float(r["loss"]), int(r["errors"])))
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "pass int, loss double, errors bigint")


def _loss_sql(k: int) -> str:
    z = f"(-label * list_dot_product(features, (SELECT w FROM w{k})))"
    return (
        f"SELECT {k} AS pass, coalesce(sum(CASE WHEN {z} > 0 THEN {z} + ln(1 + exp(-{z}))"
        f" ELSE ln(1 + exp({z})) END), 0.0) AS loss, count(*) FILTER (WHERE {z} >= 0) AS errors FROM pts"
    )


LR_LOSS_TRACE_SQL = _FIVE_PASSES_SQL + "\n" + "\nUNION ALL\n".join(_loss_sql(k) for k in range(6))


def lr_training_errors(spark: SparkSession, folder: str, passes: int = 5) -> DataFrame:
    """(pass, label, points, errors) per class at the start weights (pass 0) and after each of
    five passes from the stored start weights; errors are points with y * w.x <= 0."""
    w = stored_weights(spark, folder)
    points = _usable(spark, folder, len(w)).select("features", "label").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        trace = [w] + lr.fit_trace(points, w, passes, storage_level=StorageLevel.NONE)
        rows = [tuple(r) for r in lr.class_errors(points, trace).collect()]
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "pass int, label double, points bigint, errors bigint")


def _class_errors_sql(k: int) -> str:
    margin = f"label * list_dot_product(features, (SELECT w FROM w{k}))"
    return (
        f"SELECT {k} AS pass, label, count(*) AS points,"
        f" count(*) FILTER (WHERE {margin} <= 0) AS errors FROM pts GROUP BY label"
    )


LR_TRAINING_ERRORS_SQL = _FIVE_PASSES_SQL + "\n" + "\nUNION ALL\n".join(
    _class_errors_sql(k) for k in range(6)
)


def logistic_regression_embeddings(spark: SparkSession, folder: str, dims: int = 64, passes: int = 5) -> DataFrame:
    """(dim, weight) after five passes from zero weights over the embedding table, classes by
    the parity of its label."""
    emb = read_table(spark, folder, "embeddings")
    points = emb.where(F.col("label").isNotNull()).select(
        F.col("vec_id").alias("point_id"),
        F.col("embedding").cast("array<double>").alias("features"),
        F.when(F.pmod(F.col("label"), F.lit(2)) == 0, F.lit(-1.0)).otherwise(F.lit(1.0)).alias("label"),
    )
    usable = lr.usable_points(points, dims)
    final = lr.logistic_regression(usable, [0.0] * dims, passes)
    return lr.weights_frame(spark, final)


_EMBEDDING_POINTS_SQL = """
WITH w0 AS (SELECT list_transform(range(64), lambda x: CAST(0.0 AS DOUBLE)) AS w, 64 AS d),
pts AS (
  SELECT vec_id AS point_id, CAST(embedding AS DOUBLE[]) AS features,
         CASE WHEN label % 2 = 0 THEN -1.0 ELSE 1.0 END AS label
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(embedding) = 64
    AND NOT list_bool_or(list_transform(embedding, lambda x: coalesce(isnan(x) OR isinf(x), true)))
)"""

LOGISTIC_REGRESSION_EMBEDDINGS_SQL = _EMBEDDING_POINTS_SQL + "".join(
    _pass_sql(k) for k in range(1, 6)
) + """
SELECT CAST(i - 1 AS INTEGER) AS dim, w[i] AS weight FROM (SELECT w, generate_subscripts(w, 1) AS i FROM w5) t"""


def logistic_regression_seeded_start(
    spark: SparkSession, folder: str, seed: int = 42, passes: int = 5, dims: int = 100
) -> DataFrame:
    """(dim, weight) after five passes from seeded uniform start weights; reads labelled_points alone."""
    start = uniform_weights(spark, dims, seed)
    final = lr.logistic_regression(_usable(spark, folder, dims), start, passes)
    return lr.weights_frame(spark, final)


def gaussian_points(spark: SparkSession, folder: str, dims: int = 1000, shift: float = 0.7, seed: int = 42) -> DataFrame:
    """Generated labelled points, one per labelled_points row."""
    n = labelled_points(spark, folder).count()
    return generate_gaussian(spark, n, dims, shift, seed)


def logistic_regression_generated_job(
    spark: SparkSession, folder: str, dims: int = 1000, shift: float = 0.7, seed: int = 42, passes: int = 5
) -> DataFrame:
    """(dim, weight) after five passes over generated Gaussian points from seeded weights."""
    n = labelled_points(spark, folder).count()
    points = generate_gaussian(spark, n, dims, shift, seed)
    start = uniform_weights(spark, dims, seed)
    final = lr.logistic_regression(points, start, passes)
    return lr.weights_frame(spark, final)


def lr_holdout_evaluation_job(
    spark: SparkSession,
    folder: str,
    cutoff: dt.datetime = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc),
    passes: int = 5,
    out: str | None = None,
) -> DataFrame:
    """Trains on the points recorded before `cutoff`, scores the others and reports one row of results.

    The row holds train_points and the columns of `binary_report`. The new folder `out` gets the table
    `scores`: point_id, label, score and predicted label of each held-out point.
    """
    w = stored_weights(spark, folder)
    out = out or job_folder(spark, "holdout-job")
    older = F.col("recorded_at") < F.lit(cutoff)
    usable = _usable(spark, folder, len(w)).select("point_id", "features", "label", older.alias("older")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = usable.where("older")
        final = lr.logistic_regression(train, w, passes, storage_level=StorageLevel.NONE)
        scored = lr.point_margins(usable.where("not older"), final).select("point_id", "label", F.col("margin").alias("score"))
        scored.withColumn("predicted", F.when(F.col("score") > 0, 1.0).otherwise(-1.0)).write.parquet(f"{out}/scores")
        trained = train.count()
    finally:
        usable.unpersist()
    report = binary_report(spark.read.parquet(f"{out}/scores"))
    return report.select(F.lit(trained).cast("bigint").alias("train_points"), *report.columns)


LR_HOLDOUT_EVALUATION_JOB_SQL = (
    _points_sql("usable")
    + ", pts AS (SELECT * FROM usable WHERE recorded_at < TIMESTAMPTZ '2026-03-25 00:00:00+00')"
    + "".join(_pass_sql(k) for k in range(1, 6))
    + """,
held AS (SELECT label > 0 AS good, list_dot_product(features, (SELECT w FROM w5)) AS score
         FROM usable WHERE recorded_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00'),
placed AS (SELECT good, score,
  count(*) FILTER (WHERE NOT good) OVER (ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto,
  count(*) FILTER (WHERE NOT good) OVER (PARTITION BY score) AS same FROM held)
SELECT (SELECT count(*) FROM pts) AS train_points, count(*) AS test_points,
  count(*) FILTER (WHERE good AND score > 0) AS true_positives,
  count(*) FILTER (WHERE NOT good AND score > 0) AS false_positives,
  count(*) FILTER (WHERE NOT good AND score <= 0) AS true_negatives,
  count(*) FILTER (WHERE good AND score <= 0) AS false_negatives,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE good = (score > 0)) / count(*) END AS accuracy,
  sum(upto - same / 2) FILTER (WHERE good)
    / nullif(count(*) FILTER (WHERE good) * count(*) FILTER (WHERE NOT good), 0) AS auc
FROM placed"""
)
