"""Laws that hold on any input: count conservation and independence from partitioning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from blogsift.functions import split_words
from blogsift.functions.text import is_kept
from blogsift.operators.features import hash_posts
from blogsift.plans import posts
from blogsift.sources.tables import TableFolder


def test_bucket_counts_sum_to_term_counts(spark, small):
    tokens = TableFolder(spark, small).post_tokens
    per_url = {r["url"]: r["n"] for r in hash_posts(tokens).groupBy("url").agg(F.sum("tf").alias("n")).collect()}
    terms = tokens.where(is_kept()).select("url", F.size(split_words("name")).alias("k")).groupBy("url").agg(F.sum("k").alias("n"))
    want = {r["url"]: float(r["n"]) for r in terms.collect() if r["n"] > 0}
    assert per_url == want


@pytest.mark.parametrize("parts", [1, 8])
def test_model_does_not_depend_on_partitioning(spark, small, parts):
    t = TableFolder(spark, small)
    base = posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens).model
    moved = posts.train_posts_nb(
        t.blog_registry.repartition(parts), t.post_tokens.repartition(parts), t.spam_tokens.repartition(parts)
    ).model
    assert moved.log_prior == pytest.approx(base.log_prior, abs=1e-12)
    assert np.asarray(moved.log_theta) == pytest.approx(np.asarray(base.log_theta), abs=1e-12)


def test_tag_rows_add_up(spark, small):
    from blogsift.operators.tokens import tag_counts

    tokens = TableFolder(spark, small).post_tokens
    assert tag_counts(tokens).agg(F.sum("n_rows")).first()[0] == tokens.count()
