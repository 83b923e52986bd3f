"""A post spam filter tuned for balanced accuracy.

Spam posts are the minority class, so a classifier scored by the mean of the per-class
recalls should not let the class sizes shift its decisions.  This filter is the post
Naive Bayes model with equal class priors: the likelihoods are fitted on the training
posts as usual, and each held-out post is labelled by its likelihoods alone.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.operators import naive_bayes
from blogsift.operators.features import CLASSIFIER_WIDTH
from blogsift.plans import posts


def balanced_model(model: naive_bayes.NaiveBayesModel) -> naive_bayes.NaiveBayesModel:
    """The same likelihoods with a uniform prior over the classes."""
    c = len(model.labels)
    return naive_bayes.NaiveBayesModel(
        list(model.labels), list(model.class_names), [math.log(1.0 / c)] * c, model.log_theta, model.width, model.hash
    )


def learn_post_spam_filter(
    registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, width: int = CLASSIFIER_WIDTH
) -> DataFrame:
    """(url, prediction) once per distinct held-out URL; 1.0 is spam.

    A held-out URL that is an example on both sides is scored on the features of both.
    """
    trained = posts.train_posts_nb(registry, normal_tokens, spam_tokens, width=width)
    model = balanced_model(trained.model)
    test = trained.examples.where(~F.col("is_train")).select("url", "label").distinct()
    feats = trained.features.join(test.hint("shuffle_hash"), ["url", "label"], "left_semi").select("url", "bucket", "tf")
    return naive_bayes.predict_terms(feats, ["url"], model)
