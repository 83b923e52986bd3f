"""Finding posts whose content contradicts the label they were registered under."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.sampling import keyed_fold
from blogsift.operators import naive_bayes
from blogsift.operators.features import CLASSIFIER_WIDTH
from blogsift.plans import posts
from blogsift.session import discard, materialise


def find_mislabelled_posts(registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, folds: int = 3, seed: int = 1100, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """(url, label, doubt, n_rows) of registered posts that a model of the other posts labels otherwise.

    URLs are dealt into folds, and each fold is judged by the Naive Bayes model of the others, so no
    post is judged by a model that knows it under either label.  ``doubt`` is the model's margin in
    log odds, and ``n_rows`` how many registrations bear the label.
    """
    ids = ["url", "label"]
    features = posts.materialised_features(posts.posts_of(normal_tokens, registry, (1,)), posts.posts_of(spam_tokens, registry, (2,)), width)
    examples = posts.examples_from_features(registry, features).groupBy(*ids).agg(F.count("*").alias("n_rows"))
    examples = materialise(examples.withColumn("fold", keyed_fold("url", folds, seed)), "examples")
    terms = features.where(F.col("bucket").isNotNull()).join(examples.hint("shuffle_hash"), ids).groupBy("fold", "label", "bucket").agg(F.sum(F.col("tf") * F.col("n_rows")).alias("total"))
    sizes = examples.groupBy("fold", "label").agg(F.sum("n_rows").cast("double").alias("total")).select("fold", "label", F.lit(-1).alias("bucket"), "total")
    sums = terms.unionByName(sizes).collect()  # a row per fold, label and bucket

    judged = []
    for fold in range(folds):
        counts, totals = {}, {}
        for r in sums:
            if r["fold"] != fold:
                target, key = (counts, r["label"]) if r["bucket"] == -1 else (totals, (r["label"], r["bucket"]))
                target[key] = target.get(key, 0) + r["total"]
        model = naive_bayes.fit_from_sums(counts, totals, width, [posts.NORMAL, posts.SPAM], posts.POST_CLASSES)
        own = examples.where(F.col("fold") == fold)
        judged.append(own.join(naive_bayes.spam_margins(features, ids, model), ids))
    found = reduce(DataFrame.unionByName, judged).where((F.col("margin") > 0) != (F.col("label") == posts.SPAM))
    result = materialise(found.select(*ids, F.round(F.abs("margin"), 3).alias("doubt"), "n_rows"), "mislabelled")
    discard(features)
    return result
