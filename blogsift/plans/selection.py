"""Choosing a post classifier: Naive Bayes against logistic regression, and the feature width."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.sampling import keyed_fold
from blogsift.operators import logistic, naive_bayes
from blogsift.plans import posts
from blogsift.session import materialise


def compare_post_models(registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, iterations: int = 100) -> DataFrame:
    """Per kind of model, trained on the same posts: how it labels the held-out ones.

    Both learn from the training examples and features of ``train_posts_nb``.
    """
    trained = posts.train_posts_nb(registry, normal_tokens, spam_tokens)
    train = trained.examples.where("is_train").select("url", "label")
    regression = logistic.fit_logistic(posts.training_arrays(train, trained.features), trained.model.width, iterations, class_names=posts.POST_CLASSES)

    def outcome(name: str, model) -> DataFrame:
        count = lambda label, prediction: F.count_if((F.col("label") == label) & (F.col("prediction") == prediction))
        found = trained.test_predictions(model).agg(
            F.count(F.lit(1)).alias("n_test"),
            count(posts.SPAM, posts.SPAM).alias("spam_found"),
            count(posts.SPAM, posts.NORMAL).alias("spam_missed"),
            count(posts.NORMAL, posts.SPAM).alias("false_alarms"),
        )
        correct = F.col("n_test") - F.col("spam_missed") - F.col("false_alarms")
        return found.select(F.lit(name).alias("model"), "*", F.when(F.col("n_test") > 0, correct / F.col("n_test")).alias("accuracy"))

    result = materialise(outcome("naive_bayes", trained.model).unionByName(outcome("logistic_regression", regression)), "model-comparison")
    trained.release()
    return result


def tune_posts_nb(
    registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, model_path: str, widths=(100, 1000, 10000), folds: int = 3, seed: int = 1100
) -> DataFrame:
    """Cross-validate the feature width of the post model, and save the best one trained on all examples.

    Per width: the examples, how many the models of the other folds label correctly, and whether
    it was chosen; of equally good widths the smallest is.
    """
    normal, spam = posts.posts_of(normal_tokens, registry, (1,)), posts.posts_of(spam_tokens, registry, (2,))
    ids, results = ["url", "label"], []
    hashed = posts.materialised_features(normal, spam, None)  # for all widths
    examples = posts.examples_from_features(registry, hashed).select(*ids, keyed_fold("url", folds, seed).alias("fold")).persist()
    models = naive_bayes.fit_without_each_fold(
        examples, hashed.where(F.col("bucket").isNotNull()), ids, folds, sorted(widths), [posts.NORMAL, posts.SPAM], posts.POST_CLASSES
    )
    for width in sorted(widths):
        by_fold = naive_bayes.predict_terms(posts.rebucket(hashed, width), ids, models[width])
        # A post is labelled by the model that has not learned its fold.
        own = F.get("prediction", F.col("fold").cast("int")).alias("prediction")
        row = naive_bayes.accuracy(examples.join(by_fold, ids).select("label", own)).first()
        results.append((width, row["n_test"], row["n_correct"], row["accuracy"]))
    examples.unpersist()
    best = max(results, key=lambda r: (r[2], -r[0]))[0]
    posts.train_posts_nb(
        registry, normal_tokens, spam_tokens, ratio=1.0, width=best, model_path=model_path, features=posts.rebucket(hashed, best)
    ).release()
    return registry.sparkSession.createDataFrame([(*r, r[0] == best) for r in results], "width int, n_examples long, n_correct long, accuracy double, chosen boolean")
