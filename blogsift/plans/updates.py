"""Keeping the post spam model up to date: every month is tested first and learned afterwards.

A version of the model is saved with the sums it was fitted from.  Learning a month adds the sums
of that month's posts to those of the version before, so no older post is read again, and the
result equals a model trained on all posts at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.operators import naive_bayes
from blogsift.operators.features import CLASSIFIER_WIDTH
from blogsift.operators.tokens import by_post
from blogsift.plans import posts
from blogsift.session import discard, materialise
from blogsift.sources.models import load_model, save_model

SUMS = "label double, bucket int, total double"  # bucket -1 holds the number of examples
RESULTS = "month date, n_learned long, n_tested long, spam_found long, spam_missed long, false_alarms long"


def version_path(folder: str, month: dt.date) -> str:
    """Where the model that has learned everything up to the end of ``month`` is saved."""
    return f"{folder.rstrip('/')}/{month:%Y-%m}"


def load_sums(spark: SparkSession, path: str) -> dict[tuple[float, int], float]:
    """The sums that the version at ``path`` was fitted from."""
    rows = spark.read.schema(SUMS).parquet(f"{path}-sums").collect()  # a row per label and bucket
    return {(r["label"], r["bucket"]): r["total"] for r in rows}


def learn(spark: SparkSession, examples: DataFrame, features: DataFrame, path: str, before: str | None = None, width: int = CLASSIFIER_WIDTH) -> int:
    """Save at ``path`` the version at ``before`` (or none) after learning ``examples`` (url, label) as well.

    Returns how many examples it has learned in all.
    """
    ids = ["url", "label"]
    sums = load_sums(spark, before) if before else {}
    sizes = naive_bayes.class_counts(examples).select("label", F.lit(-1).alias("bucket"), F.col("n_examples").cast("double").alias("total"))
    for r in sizes.unionByName(naive_bayes.class_bucket_sums(examples, features.where(F.col("bucket").isNotNull()), ids)).collect():
        sums[r["label"], r["bucket"]] = sums.get((r["label"], r["bucket"]), 0.0) + r["total"]
    counts = {label: int(total) for (label, bucket), total in sums.items() if bucket == -1}
    terms = {key: total for key, total in sums.items() if key[1] != -1}
    save_model(spark, naive_bayes.fit_from_sums(counts, terms, width, [posts.NORMAL, posts.SPAM], posts.POST_CLASSES), path)
    spark.createDataFrame([(*key, total) for key, total in sums.items()], SUMS).coalesce(1).write.parquet(f"{path}-sums")
    return sum(counts.values())


def update_spam_model(registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, folder: str, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """Test each month's newly registered posts on the model of all earlier months, then learn them.

    A version is saved under ``folder`` after every month.  Returns per month how many examples the
    model had learned, how many it met, and how it labelled them; the first month meets no model.
    Registrations without a date are left out, and a post counts once for every registration.
    """
    spark, ids = registry.sparkSession, ["url", "label"]
    dated = registry.where(F.col("reg_date").isNotNull())
    features = posts.materialised_features(posts.posts_of(normal_tokens, dated, (1,)), posts.posts_of(spam_tokens, dated, (2,)), width)
    label = F.when(F.col("job_id") == 1, posts.NORMAL).when(F.col("job_id") == 2, posts.SPAM)
    rows = dated.select("url", label.alias("label"), F.to_date(F.date_trunc("month", "reg_date")).alias("month")).where(F.col("label").isNotNull())
    examples = materialise(rows.join(features.select(*ids).distinct(), ids, "left_semi"), "examples")
    sizes = dict(map(tuple, examples.groupBy("month").agg(F.count("*")).collect()))
    # Dealt out once for all months.  In files sorted by month, a month's rows are found without reading the others.
    n_rows = features.count()
    months = by_post(examples, "url", at_most=n_rows).distinct().hint("shuffle_hash")
    by_month = materialise(by_post(features, "url", at_most=n_rows).join(months, ids).sortWithinPartitions("month"), "month-features")
    discard(features)

    results, learned, before = [], 0, None
    for month in sorted(sizes):
        new = examples.where(F.col("month") == month).select(*ids)
        own = by_month.where(F.col("month") == month).drop("month")
        outcome = (None, None, None)
        if before:
            labelled = new.join(naive_bayes.predict_terms(own, ids, load_model(spark, before, "naive_bayes", width)), ids)
            count = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
            outcome = tuple(labelled.agg(count(posts.SPAM, posts.SPAM), count(posts.SPAM, posts.NORMAL), count(posts.NORMAL, posts.SPAM)).first())
        results.append((month, learned, sizes[month], *outcome))
        path = version_path(folder, month)
        learned = learn(spark, new, own, path, before, width)
        before = path
    discard(by_month)
    return spark.createDataFrame(results, RESULTS)
