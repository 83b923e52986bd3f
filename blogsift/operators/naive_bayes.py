"""Multinomial Naive Bayes over hashed term counts.

Fitting aggregates the per-class bucket sums on the cluster and brings only those
(at most classes x width values) to the driver.  Scoring joins each term occurrence to
the model's per-bucket log-likelihoods, which are broadcast because their size is
fixed by the width and the number of classes, and sums them per document with
map-side partial aggregation, so a document is never gathered into one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest model table (classes x buckets) that scoring broadcasts to every task.
BROADCAST_MODEL_ROWS = 4_000_000


@dataclass
class NaiveBayesModel:
    labels: list[float]
    class_names: list[str]
    log_prior: list[float]
    log_theta: list[list[float]]
    width: int
    hash: str = "java"
    kind: str = field(default="naive_bayes", init=False)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """(label, bucket, log_prior, log_theta): one row per class and bucket."""
        rows = [
            (float(lab), int(j), float(self.log_prior[c]), float(self.log_theta[c][j]))
            for c, lab in enumerate(self.labels)
            for j in range(self.width)
        ]
        schema = "label double, bucket int, log_prior double, log_theta double"
        return spark.createDataFrame(rows, schema)

    def theta_columns(self, spark: SparkSession) -> DataFrame:
        """(bucket, theta_0, ..., theta_{C-1}): log-likelihoods per bucket, one column per class."""
        theta = np.asarray(self.log_theta, dtype=float)
        rows = [tuple([j] + [float(theta[c, j]) for c in range(len(self.labels))]) for j in range(self.width)]
        fields = [T.StructField("bucket", T.IntegerType())] + [
            T.StructField(f"theta_{c}", T.DoubleType()) for c in range(len(self.labels))
        ]
        return spark.createDataFrame(rows, T.StructType(fields))


def class_counts(examples: DataFrame) -> DataFrame:
    """Examples per label; ``examples`` has one row per example with a ``label`` column."""
    return examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_examples"))


def class_bucket_sums(
    examples: DataFrame, features: DataFrame, ids: list[str], by: tuple[str, ...] = ("label",), widths: Sequence[int] = ()
) -> DataFrame:
    """Summed term counts per (label, bucket) over the examples, or per other columns of theirs and bucket.

    ``examples`` holds one row per example (ids, label) and may repeat ids; ``features``
    holds long-form counts (ids, bucket, tf) once per id.  Examples are first reduced to
    a multiplicity per (ids, label), so repeated examples multiply counts instead of
    repeating the join.  The join holds these in memory and lets the features pass unsorted.

    With ``widths``, the features' buckets are whole hash codes, and the sums come per width and
    its buckets from one pass over the features.
    """
    mult = examples.groupBy(*dict.fromkeys([*ids, *by])).agg(F.count(F.lit(1)).alias("mult"))
    counted = features.join(mult.hint("shuffle_hash"), ids)
    if widths:
        counted = counted.withColumn("width", F.explode(F.array(*map(F.lit, widths)))).withColumn("bucket", F.pmod("bucket", "width"))
        by = (*by, "width")
    return counted.groupBy(*by, "bucket").agg(F.sum(F.col("tf") * F.col("mult")).alias("total"))


def fit_from_sums(
    counts: dict[float, int],
    sums: dict[tuple[float, int], float],
    width: int,
    labels: list[float] | None = None,
    class_names: list[str] | None = None,
    smoothing: float = 1.0,
    hash_name: str = "java",
) -> NaiveBayesModel:
    """Model from class sizes and bucket sums, with add-``smoothing`` priors and likelihoods."""
    if labels is None:
        labels = sorted(lab for lab, n in counts.items() if n > 0)
    labels = sorted(float(x) for x in labels)
    if not labels:
        raise ValueError("no training examples")
    n_total = sum(counts.get(lab, 0) for lab in labels)
    c = len(labels)
    s = np.zeros((c, width))
    index = {lab: i for i, lab in enumerate(labels)}
    for (lab, bucket), total in sums.items():
        if lab in index:
            s[index[lab], int(bucket)] += float(total)
    log_prior = [math.log((counts.get(lab, 0) + smoothing) / (n_total + c * smoothing)) for lab in labels]
    denom = s.sum(axis=1, keepdims=True) + width * smoothing
    log_theta = np.log((s + smoothing) / denom)
    names = class_names or [str(lab) for lab in labels]
    return NaiveBayesModel(labels, list(names), log_prior, log_theta.tolist(), width, hash_name)


def fit_naive_bayes(
    examples: DataFrame,
    features: DataFrame,
    ids: list[str],
    width: int,
    labels: list[float] | None = None,
    class_names: list[str] | None = None,
) -> NaiveBayesModel:
    """Fit on ``examples`` (ids, label) with long-form ``features`` (ids, bucket, tf).

    Class sizes and bucket sums are gathered in one job; a class size travels as a row
    with bucket -1.
    """
    sizes = class_counts(examples).select("label", F.lit(-1).alias("bucket"), F.col("n_examples").cast("double").alias("total"))
    counts: dict[float, int] = {}
    sums: dict[tuple[float, int], float] = {}
    for r in sizes.unionByName(class_bucket_sums(examples, features, ids)).collect():
        if r["bucket"] == -1:
            counts[float(r["label"])] = int(r["total"])
        else:
            sums[(float(r["label"]), int(r["bucket"]))] = float(r["total"])
    return fit_from_sums(counts, sums, width, labels, class_names)


def fit_without_each_fold(
    examples: DataFrame,
    features: DataFrame,
    ids: list[str],
    folds: int,
    width: int | Sequence[int],
    labels: list[float],
    class_names: list[str] | None = None,
) -> list[NaiveBayesModel] | dict[int, list[NaiveBayesModel]]:
    """Per fold, from 0, the model ``fit_naive_bayes`` gives on the examples (ids, label, fold) of all others.

    For several widths, ``features`` hold whole hash codes as buckets, and each width gets such a list.
    The features are read once: a model's sums are those of its folds added up.
    """
    widths = [width] if isinstance(width, int) else list(width)
    sizes = examples.groupBy("fold", "label").agg(F.count(F.lit(1)).cast("double").alias("total"))
    sums = class_bucket_sums(examples, features, ids, ("fold", "label"), widths)
    columns = ["fold", "label", "width", "bucket", "total"]
    rows = sizes.withColumns({"width": F.lit(0), "bucket": F.lit(-1)}).select(*columns).unionByName(sums).collect()

    def without(left_out: int, wanted: int) -> NaiveBayesModel:
        counts: dict[float, int] = {}
        totals: dict[tuple[float, int], float] = {}
        for fold, label, row_width, bucket, total in rows:
            if fold != left_out and bucket == -1:
                counts[label] = counts.get(label, 0) + int(total)
            elif fold != left_out and row_width == wanted:
                totals[label, bucket] = totals.get((label, bucket), 0.0) + total
        return fit_from_sums(counts, totals, wanted, labels, class_names)

    models = {w: [without(fold, w) for fold in range(folds)] for w in widths}
    return models[width] if isinstance(width, int) else models


def best_label(scores: list[Column], labels: list[float]) -> Column:
    """The label of the highest score; on equal scores the lower label (labels ascend)."""
    if len(scores) == 1:
        return F.lit(labels[0])
    best = F.greatest(*scores)
    out = None
    for s, lab in zip(scores, labels):
        out = (F.when(s == best, F.lit(lab)) if out is None else out.when(s == best, F.lit(lab)))
    return out


def model_table(model: NaiveBayesModel, spark: SparkSession) -> DataFrame:
    """Per-bucket log-likelihoods, marked for broadcast when classes x width is within the bound."""
    table = model.theta_columns(spark)
    if model.width * len(model.labels) <= BROADCAST_MODEL_ROWS:
        return F.broadcast(table)
    return table


def predict_terms(term_rows: DataFrame, ids: list[str], model: NaiveBayesModel | list[NaiveBayesModel], valid: str | None = None) -> DataFrame:
    """Most probable label per document, ties to the lower label.

    ``term_rows`` has one row per term occurrence (ids, bucket), or long-form counts
    with a ``tf`` column; a null bucket stands for a document without terms, which is
    scored by its prior alone.  When ``valid`` names a boolean column, documents where
    it is false get a null prediction.

    Several models of one width and the same labels read the rows once, and ``prediction`` is an array in their order.
    """
    spark = term_rows.sparkSession
    weight = F.col("tf") if "tf" in term_rows.columns else F.lit(1.0)
    models = model if isinstance(model, list) else [model]
    every = replace(
        models[0],
        labels=[label for m in models for label in m.labels],
        log_prior=[prior for m in models for prior in m.log_prior],
        log_theta=[theta for m in models for theta in m.log_theta],
    )
    c, n_labels = len(every.labels), len(models[0].labels)
    joined = term_rows.join(model_table(every, spark), "bucket", "left")
    aggs = [F.sum(weight * F.col(f"theta_{i}")).alias(f"s_{i}") for i in range(c)]
    if valid:
        aggs.append(F.max(F.col(valid).cast("int")).alias("_valid"))
    scored = joined.groupBy(*ids).agg(*aggs)
    scores = [F.lit(every.log_prior[i]) + F.coalesce(F.col(f"s_{i}"), F.lit(0.0)) for i in range(c)]
    best = [best_label(scores[i : i + n_labels], models[0].labels).cast("double") for i in range(0, c, n_labels)]
    pred = F.array(*best) if isinstance(model, list) else best[0]
    if valid:
        pred = F.when(F.col("_valid") == 1, pred)
    return scored.select(*ids, pred.alias("prediction"))


def spam_margins(features: DataFrame, ids: list[str], model: NaiveBayesModel) -> DataFrame:
    """(ids, margin): how much more the second of two labels speaks for itself than the first, in log odds.

    ``features`` holds long-form counts; a null bucket stands for a document without terms.
    """
    lean = model_table(model, features.sparkSession).select("bucket", (F.col("theta_1") - F.col("theta_0")).alias("lean"))
    sums = features.join(lean, "bucket", "left").groupBy(*ids).agg(F.coalesce(F.sum(F.col("tf") * F.col("lean")), F.lit(0.0)).alias("sum"))
    return sums.select(*ids, (F.col("sum") + (model.log_prior[1] - model.log_prior[0])).alias("margin"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """n_test, n_correct and their ratio (null without test rows) from (label, prediction) rows."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.coalesce(F.sum((F.col("prediction") == F.col("label")).cast("long")), F.lit(0)).cast("long").alias("n_correct"),
    ).select(
        "n_test",
        "n_correct",
        F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")).alias("accuracy"),
    )


def confusion(predictions: DataFrame, labels=(0.0, 1.0)) -> DataFrame:
    """Counts per (label, prediction) for every pair of ``labels``, zeros included."""
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(float(a), float(b)) for a in labels for b in labels], "label double, prediction double")
    counts = predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(F.broadcast(counts), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")
    )
