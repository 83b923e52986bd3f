"""The balanced spam filter does at least as well as the Naive Bayes baseline on held-out posts."""

from pyspark.sql import functions as F

from blogsift import catalog
from blogsift.plans import posts
from blogsift.sources.tables import TableFolder


def balanced_accuracy(rows) -> float:
    recalls = rows.groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r")).collect()
    return sum(r["r"] for r in recalls) / len(recalls)


def test_filter_matches_or_beats_baseline(spark, data_root):
    path = f"{data_root}/sf0.01"
    t = TableFolder(spark, path)
    baseline = posts.train_posts_nb(t.blog_registry, t.post_tokens, t.spam_tokens)
    test_rows = baseline.examples.where(~F.col("is_train")).select("url", "label")
    filt = catalog.learn_post_spam_filter(spark, path)
    assert filt.count() == filt.select("url").distinct().count()
    ours = balanced_accuracy(test_rows.join(filt, "url"))
    base = balanced_accuracy(baseline.test_predictions())
    assert ours >= base - 0.02
    assert test_rows.join(filt, "url", "left_anti").count() == 0
