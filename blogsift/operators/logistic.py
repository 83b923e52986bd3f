"""Binary logistic regression by deterministic full-batch gradient descent.

The examples are materialised once as a table in the shared folder, as rows of
(y, multiplicity, bucket array, tf array), and cached.  Each iteration is one Spark
job: every partition computes its partial gradient with numpy over the Arrow buffers
of its rows (``mapInArrow``), a grouped sum adds them up on the executors, and only
``width`` sums reach the driver.  Neither the data nor the plan grows with the
iteration count.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.session import materialise

# The gradient functions run in Python workers; sending this module's functions by value
# means executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BROADCAST_WEIGHT_ROWS = 4_000_000
# Feature values per task and step: a step's fixed cost is per task, so small inputs get few of them.
VALUES_PER_TASK = 4_000_000


@dataclass
class LogisticModel:
    weights: list[float]
    width: int
    class_names: list[str]
    hash: str = "java"
    iterations: int = 0
    kind: str = field(default="logistic", init=False)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(j, float(w)) for j, w in enumerate(self.weights)], "bucket int, weight double")


def example_arrays(examples: DataFrame, features: DataFrame, ids: list[str]) -> DataFrame:
    """One row per distinct (ids, label) example: y, multiplicity, and bucket and tf arrays.

    Examples without features keep empty arrays; they still count in the mean.
    """
    mult = examples.groupBy(*ids, "label").agg(F.count(F.lit(1)).alias("mult"))
    feats = features.groupBy(*ids).agg(F.collect_list(F.struct("bucket", "tf")).alias("feats"))
    joined = mult.join(feats, ids, "left")
    return joined.select(
        F.col("label").cast("double").alias("y"),
        F.col("mult").cast("double").alias("mult"),
        F.coalesce(F.transform("feats", lambda f: f["bucket"]), F.array().cast("array<int>")).alias("b"),
        F.coalesce(F.transform("feats", lambda f: f["tf"]), F.array().cast("array<double>")).alias("v"),
    )


def _csr(rb: pa.RecordBatch):
    """(y, mult, row index per entry, bucket per entry, tf per entry) from one Arrow batch."""
    y = rb.column("y").to_numpy(zero_copy_only=False)
    m = rb.column("mult").to_numpy(zero_copy_only=False)
    b, v = rb.column("b"), rb.column("v")
    b_off, v_off = b.offsets.to_numpy(), v.offsets.to_numpy()
    bi = b.values.to_numpy(zero_copy_only=False)[b_off[0] : b_off[-1]].astype(np.int64)
    vv = v.values.to_numpy(zero_copy_only=False)[v_off[0] : v_off[-1]]
    rows = np.repeat(np.arange(len(y)), np.diff(b_off))
    return y, m, rows, bi, vv


def _gradient_sum(w: np.ndarray, y, m, rows, bi, vv) -> np.ndarray:
    margin = np.bincount(rows, weights=w[bi] * vv, minlength=len(y))
    err = (1.0 / (1.0 + np.exp(-margin)) - y) * m
    return np.bincount(bi, weights=err[rows] * vv, minlength=len(w))


def _step(w: np.ndarray, g: np.ndarray, t: int, step: float, reg: float) -> np.ndarray:
    shrink = step / math.sqrt(t)
    return w * (1.0 - shrink * reg) - shrink * g


def _converged(w_new: np.ndarray, w: np.ndarray, t: int, tol: float) -> bool:
    return t > 1 and float(np.linalg.norm(w_new - w)) < tol * max(float(np.linalg.norm(w_new)), 1.0)


def partial_gradient(w: np.ndarray):
    """A ``mapInArrow`` function: sum of (sigmoid(w.x) - y) * mult * x over one partition."""

    def run(batches):
        g = np.zeros(len(w))
        for rb in batches:
            if rb.num_rows:
                g += _gradient_sum(w, *_csr(rb))
        nz = np.nonzero(g)[0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nz.astype(np.int32), pa.int32()), pa.array(g[nz], pa.float64())], names=["bucket", "g"]
        )

    return run


def fit_logistic(
    arrays: DataFrame,
    width: int,
    iterations: int = 100,
    step: float = 1.0,
    reg: float = 0.01,
    tol: float = 0.001,
    class_names: list[str] | None = None,
) -> LogisticModel:
    """Gradient descent with an L2 penalty, no intercept and zero initial weights.

    For t = 1..iterations: g = mean_i((sigmoid(w.x_i) - y_i) x_i) and
    w <- w (1 - step * reg / sqrt(t)) - step * g / sqrt(t); after a step t > 1 the loop
    stops once ||w_new - w|| < tol * max(||w_new||, 1).
    """
    names = class_names or ["0.0", "1.0"]
    table = materialise(arrays, "training-examples")
    n, values = table.agg(F.coalesce(F.sum("mult"), F.lit(0.0)), F.coalesce(F.sum(F.size("b")), F.lit(0))).first()
    cached = table.coalesce(1 + values // VALUES_PER_TASK).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        w = np.zeros(width)
        done = 0
        while n and done < iterations:
            done += 1
            sums = cached.mapInArrow(partial_gradient(w), "bucket int, g double").groupBy("bucket").agg(F.sum("g").alias("g"))
            g = np.zeros(width)
            for r in sums.collect():
                g[r["bucket"]] = r["g"]
            w_new = _step(w, g / n, done, step, reg)
            stop = _converged(w_new, w, done, tol)
            w = w_new
            if stop:
                break
        return LogisticModel(w.tolist(), width, names, iterations=done)
    finally:
        cached.unpersist()


def predict_margin(term_rows: DataFrame, ids: list[str], model: LogisticModel, valid: str | None = None) -> DataFrame:
    """Label 1.0 where w.x > 0, else 0.0; a document without known terms gets 0.0."""
    spark = term_rows.sparkSession
    weights = model.to_frame(spark)
    if model.width <= BROADCAST_WEIGHT_ROWS:
        weights = F.broadcast(weights)
    weight = F.col("tf") if "tf" in term_rows.columns else F.lit(1.0)
    aggs = [F.sum(weight * F.col("weight")).alias("margin")]
    if valid:
        aggs.append(F.max(F.col(valid).cast("int")).alias("_valid"))
    scored = term_rows.join(weights, "bucket", "left").groupBy(*ids).agg(*aggs)
    pred = F.when(F.coalesce(F.col("margin"), F.lit(0.0)) > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    if valid:
        pred = F.when(F.col("_valid") == 1, pred)
    return scored.select(*ids, pred.alias("prediction"))
