"""Post classifiers: examples from the registry and token tables, Naive Bayes and logistic regression.

Label polarity for posts: normal posts (job 1, normal token table) are 0.0 and spam
posts (job 2, spam token table) are 1.0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.hashing import java_hash, term_bucket
from blogsift.functions.sampling import keyed_split
from blogsift.functions.text import is_kept, split_words
from blogsift.operators import logistic, naive_bayes
from blogsift.operators.features import CLASSIFIER_WIDTH
from blogsift.operators.tokens import by_post, tokens_of_urls
from blogsift.session import discard, materialise

POST_CLASSES = ["normal", "spam"]
NORMAL, SPAM = 0.0, 1.0


def post_term_rows(tokens: DataFrame, width: int | None = CLASSIFIER_WIDTH) -> DataFrame:
    """(url, bucket) per term occurrence of the kept tokens; a kept token without terms gives a null bucket.

    Without a ``width``, the bucket is the term's whole hash code, from which ``rebucket`` makes any width.
    """
    kept = tokens.where(is_kept()).select("url", F.explode_outer(split_words("name")).alias("term"))
    return kept.select("url", F.when(F.col("term").isNotNull(), term_bucket("term", width) if width else java_hash("term")).alias("bucket"))


def rebucket(features: DataFrame, width: int) -> DataFrame:
    """Features of whole hash codes in ``width`` buckets; terms that share a bucket keep rows of their own."""
    return features.withColumn("bucket", F.pmod("bucket", F.lit(width)).cast("int"))


def post_features(tokens: DataFrame, width: int | None = CLASSIFIER_WIDTH) -> DataFrame:
    """(url, bucket, tf) for every URL with a kept token; the null bucket marks a URL without terms."""
    return post_term_rows(tokens, width).groupBy("url", "bucket").agg(F.count(F.lit(1)).cast("double").alias("tf"))


def post_examples(
    registry: DataFrame,
    normal_tokens: DataFrame,
    spam_tokens: DataFrame,
    seed: int = 1100,
    ratio: float = 0.7,
    normal_jobs=(1,),
    spam_jobs=(2,),
) -> DataFrame:
    """One example per registry row whose URL keeps a token in its class's table: (url, label, is_train)."""

    def side(tokens: DataFrame, jobs, label: float) -> DataFrame:
        urls = tokens.where(is_kept()).select("url").distinct()
        rows = registry.where(F.col("job_id").isin(*[int(j) for j in jobs])).select("url")
        return rows.join(urls, "url", "left_semi").select("url", F.lit(label).alias("label"))

    both = side(normal_tokens, normal_jobs, NORMAL).unionByName(side(spam_tokens, spam_jobs, SPAM))
    return both.select("url", "label", keyed_split("url", seed, ratio).alias("is_train"))


def labelled_features(normal_tokens: DataFrame, spam_tokens: DataFrame, width: int | None = CLASSIFIER_WIDTH) -> DataFrame:
    """(url, label, bucket, tf): features of each URL computed from its own class's table."""
    return post_features(normal_tokens, width).withColumn("label", F.lit(NORMAL)).unionByName(
        post_features(spam_tokens, width).withColumn("label", F.lit(SPAM))
    )


def class_bucket_counts(examples: DataFrame, features: DataFrame) -> DataFrame:
    """Per (label, bucket) with a non-zero total: summed term counts and the class's example count."""
    train = examples.where("is_train")
    sums = naive_bayes.class_bucket_sums(train, features.where(F.col("bucket").isNotNull()), ["url", "label"])
    counts = naive_bayes.class_counts(train)
    return (
        sums.where(F.col("total") > 0)
        .join(F.broadcast(counts), "label")
        .select("label", "bucket", F.col("total").cast("long").alias("total"), "n_examples")
    )


def examples_from_features(
    registry: DataFrame, features: DataFrame, seed: int = 1100, ratio: float = 0.7, normal_jobs=(1,), spam_jobs=(2,)
) -> DataFrame:
    """Post examples whose kept-token test reads the (url, label) keys of computed features.

    Every URL with a kept token has at least one feature row (a null bucket when it has
    no terms), so this equals ``post_examples`` without scanning the token tables again.
    """
    keys = features.select("url", "label").distinct()
    rows = registry.where(F.col("job_id").isin(*[int(j) for j in normal_jobs])).select("url", F.lit(NORMAL).alias("label")).unionByName(
        registry.where(F.col("job_id").isin(*[int(j) for j in spam_jobs])).select("url", F.lit(SPAM).alias("label"))
    )
    return rows.join(keys, ["url", "label"], "left_semi").select("url", "label", keyed_split("url", seed, ratio).alias("is_train"))


def posts_of(tokens: DataFrame, registry: DataFrame, jobs) -> DataFrame:
    """The token rows of posts that are registered in one of ``jobs``."""
    return tokens_of_urls(tokens, registry.where(F.col("job_id").isin(*[int(j) for j in jobs])))


def materialised_features(normal_tokens: DataFrame, spam_tokens: DataFrame, width: int | None = CLASSIFIER_WIDTH) -> DataFrame:
    """``labelled_features`` computed once and written to the shared folder.

    Training, evaluation and the example set all read these rows, so the token tables
    are scanned and hashed once per job, and a lost executor re-reads the written
    rows instead of recomputing the features.
    """
    return materialise(labelled_features(normal_tokens, spam_tokens, width), "post-features")


@dataclass
class TrainedPosts:
    model: naive_bayes.NaiveBayesModel
    examples: DataFrame
    features: DataFrame
    path: str | None = None

    def release(self) -> None:
        """Free the cached examples and remove the feature table; only the model stays usable."""
        self.examples.unpersist()
        discard(self.features)

    def test_predictions(self, model: naive_bayes.NaiveBayesModel | logistic.LogisticModel | None = None) -> DataFrame:
        """(url, label, prediction) per held-out registry row, by ``model`` or the one trained here."""
        model = model or self.model
        predict = logistic.predict_margin if isinstance(model, logistic.LogisticModel) else naive_bayes.predict_terms
        test = self.examples.where(~F.col("is_train"))
        # Every post is scored: one score per post is less to shuffle than the features of the held-out ones.
        preds = predict(self.features, ["url", "label"], model)
        return test.join(preds, ["url", "label"]).select("url", "label", "prediction")

    def confusion(self) -> DataFrame:
        return naive_bayes.confusion(self.test_predictions(), (NORMAL, SPAM))


def train_posts_nb(
    registry: DataFrame,
    normal_tokens: DataFrame,
    spam_tokens: DataFrame,
    seed: int = 1100,
    ratio: float = 0.7,
    width: int = CLASSIFIER_WIDTH,
    model_path: str | None = None,
    every_post: bool = False,
    features: DataFrame | None = None,
) -> TrainedPosts:
    """Fit Naive Bayes on the training posts; save it to ``model_path`` (never overwriting) when given.

    Features cover the registered posts of jobs 1 and 2, or with ``every_post`` those of both tables.
    A job that has made them already, in ``width`` buckets, gives them as ``features``; then no token is read.
    """
    from blogsift.sources.models import save_model

    if features is None:
        if not every_post:
            normal_tokens, spam_tokens = posts_of(normal_tokens, registry, (1,)), posts_of(spam_tokens, registry, (2,))
        features = materialised_features(normal_tokens, spam_tokens, width)
    # One row per registry row, read by the fit and by every evaluation; kept cached
    # (spilling to disk when memory is short) for the life of the returned object.
    examples = examples_from_features(registry, features, seed, ratio).persist()
    train = examples.where("is_train")
    model = naive_bayes.fit_naive_bayes(
        train.select("url", "label"),
        features.where(F.col("bucket").isNotNull()),
        ["url", "label"],
        width,
        labels=[NORMAL, SPAM],
        class_names=POST_CLASSES,
    )
    trained = TrainedPosts(model, examples, features, model_path)
    if model_path:
        save_model(registry.sparkSession, model, model_path)
    return trained


def accuracy_path(model_path: str) -> str:
    """Where the held-out accuracy of the model at ``model_path`` is saved."""
    return f"{model_path.rstrip('/')}-accuracy"


def report_accuracy(trained: TrainedPosts) -> dict:
    """Held-out accuracy of a trained post model, printed, and saved beside the model if that was saved."""
    row = naive_bayes.accuracy(trained.test_predictions()).first()
    result = {"n_test": row["n_test"], "n_correct": row["n_correct"], "accuracy": row["accuracy"]}
    print(f"held-out accuracy of the post model: {result}")
    if trained.path:
        spark = trained.examples.sparkSession
        spark.createDataFrame([tuple(result.values())], "n_test long, n_correct long, accuracy double").write.parquet(accuracy_path(trained.path))
    return result


def score_posts(normal_tokens: DataFrame, spam_tokens: DataFrame, model: naive_bayes.NaiveBayesModel) -> DataFrame:
    """(source, url, prediction) for every URL with a kept token, from its own table's features."""
    width = model.width
    normal = post_term_rows(normal_tokens, width).withColumn("source", F.lit("normal"))
    spam = post_term_rows(spam_tokens, width).withColumn("source", F.lit("spam"))
    return naive_bayes.predict_terms(normal.unionByName(spam), ["source", "url"], model)


def score_trained_posts(trained: "TrainedPosts") -> DataFrame:
    """``score_posts`` over the features already computed for training.

    Feature rows with label 0.0 come from the normal table and 1.0 from the spam table,
    so the source of each post is its label and no token is hashed again.
    """
    feats = trained.features.select(
        F.when(F.col("label") == NORMAL, F.lit("normal")).otherwise(F.lit("spam")).alias("source"), "url", "bucket", "tf"
    )
    return naive_bayes.predict_terms(feats, ["source", "url"], trained.model)


def training_arrays(examples: DataFrame, features: DataFrame) -> DataFrame:
    """What logistic regression learns from: one row per distinct (url, label) example, with its features."""
    ids = ["url", "label"]
    return logistic.example_arrays(examples, by_post(features.where(F.col("bucket").isNotNull()), *ids), ids)


def train_posts_lr(
    registry: DataFrame,
    normal_tokens: DataFrame,
    spam_tokens: DataFrame,
    width: int = CLASSIFIER_WIDTH,
    iterations: int = 100,
    normal_jobs=(1,),
    spam_jobs=(2, 3),
) -> logistic.LogisticModel:
    """Gradient-descent logistic regression on all post examples (spam side: jobs 2 and 3)."""
    features = materialised_features(posts_of(normal_tokens, registry, normal_jobs), posts_of(spam_tokens, registry, spam_jobs), width)
    examples = examples_from_features(registry, features, normal_jobs=normal_jobs, spam_jobs=spam_jobs)
    arrays = training_arrays(examples.select("url", "label"), features)
    model = logistic.fit_logistic(arrays, width, iterations, class_names=POST_CLASSES)
    discard(features)
    return model
