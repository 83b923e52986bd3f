"""Saving and loading classifiers with their settings.

A saved model is one Parquet table: its settings (kind, width, hash, class names and
labels) repeated on every parameter row, so the whole model is written and read by
Spark in one step and works on any file system Spark reaches.  Saving refuses an
existing path, and loading checks kind, width and hash before the model is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.operators.logistic import LogisticModel
from blogsift.operators.naive_bayes import NaiveBayesModel

MODEL_SCHEMA = (
    "kind string, width int, hash string, class_names array<string>, labels array<double>, "
    "label double, bucket int, log_prior double, value double"
)


class ModelMismatch(ValueError):
    """A saved model is not of the kind, width or hash the caller expects."""


def model_rows(spark: SparkSession, model) -> DataFrame:
    if isinstance(model, NaiveBayesModel):
        labels = [float(x) for x in model.labels]
        rows = [
            (model.kind, model.width, model.hash, list(model.class_names), labels, lab, j, float(model.log_prior[c]), float(model.log_theta[c][j]))
            for c, lab in enumerate(labels)
            for j in range(model.width)
        ]
    elif isinstance(model, LogisticModel):
        rows = [
            (model.kind, model.width, model.hash, list(model.class_names), [0.0, 1.0], None, j, None, float(w))
            for j, w in enumerate(model.weights)
        ]
    else:
        raise TypeError(f"cannot save {type(model).__name__}")
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, model, path: str) -> str:
    """Write the model under ``path``; fails if anything exists there already."""
    model_rows(spark, model).coalesce(1).write.mode("errorifexists").parquet(path)
    return path


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved model is readable at ``path``."""
    try:
        spark.read.schema(MODEL_SCHEMA).parquet(path).limit(1).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def load_model(spark: SparkSession, path: str, kind: str | None = None, width: int | None = None, hash_name: str | None = None):
    """Read a saved model and check its settings against the expected ones."""
    df = spark.read.schema(MODEL_SCHEMA).parquet(path)
    settings = df.select("kind", "width", "hash", "class_names", "labels").distinct().collect()
    if len(settings) != 1:
        raise ModelMismatch(f"{path}: expected one settings row, found {len(settings)}")
    s = settings[0]
    for name, want, have in (("kind", kind, s["kind"]), ("width", width, s["width"]), ("hash", hash_name, s["hash"])):
        if want is not None and want != have:
            raise ModelMismatch(f"{path}: model {name} is {have!r}, expected {want!r}")
    params = df.select("label", "bucket", "log_prior", "value").orderBy(F.col("label").asc_nulls_first(), "bucket").collect()
    w = int(s["width"])
    if s["kind"] == "naive_bayes":
        labels = [float(x) for x in s["labels"]]
        prior = {}
        theta = {lab: [0.0] * w for lab in labels}
        for r in params:
            prior[float(r["label"])] = float(r["log_prior"])
            theta[float(r["label"])][int(r["bucket"])] = float(r["value"])
        return NaiveBayesModel(labels, list(s["class_names"]), [prior[lab] for lab in labels], [theta[lab] for lab in labels], w, s["hash"])
    if s["kind"] == "logistic":
        weights = [0.0] * w
        for r in params:
            weights[int(r["bucket"])] = float(r["value"])
        return LogisticModel(weights, w, list(s["class_names"]), s["hash"])
    raise ModelMismatch(f"{path}: unknown model kind {s['kind']!r}")
