"""Choosing the score from which posts are blocked, and measuring how well the score ranks them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blogsift.operators import naive_bayes
from blogsift.plans import posts
from blogsift.session import materialise


def running_totals(rows: DataFrame, order: str, columns: dict[str, str]) -> DataFrame:
    """Adds, as each new column, the sum of the old one over this row and all with a larger ``order``.

    The rows are sorted in ranges; each range adds what the ranges before it hold, so no task sees
    all of them.  ``order`` must not repeat.
    """
    ranges = materialise(rows.repartitionByRange(F.col(order).desc()).withColumn("_range", F.spark_partition_id()), "ranges")
    sums = ranges.groupBy("_range").agg(*[F.sum(old).alias(f"_{new}") for new, old in columns.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = sums.select("_range", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in columns])
    inside = Window.partitionBy("_range").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranges.join(F.broadcast(starts), "_range")
    return joined.select(*rows.columns, *[(F.sum(old).over(inside) + F.col(f"_{new}")).alias(new) for new, old in columns.items()])


def rank_thresholds(scored: DataFrame, max_percent: float = 1.0) -> DataFrame:
    """Per distinct score of ``scored`` (label, score): what blocking from there on does, and whether to choose it.

    The chosen threshold blocks most spam among those that block at most ``max_percent`` hundredths
    of the normal posts; of equally good ones the highest.  ``auc`` is the share of pairs of a spam
    and a normal post in which the spam has the higher score, equal scores counting half.
    """
    count = lambda label: F.count_if(F.col("label") == label)
    counts = scored.groupBy(F.col("score").alias("threshold")).agg(count(posts.SPAM).alias("spam"), count(posts.NORMAL).alias("normal"))
    rows = materialise(running_totals(counts, "threshold", {"spam_blocked": "spam", "normal_blocked": "normal"}), "thresholds")
    below = F.col("spam_blocked") - F.col("spam") / 2
    spam, normal, won = rows.agg(F.sum("spam"), F.sum("normal"), F.sum(F.col("normal") * below)).first()
    allowed = rows.where(100 * F.col("normal_blocked") <= max_percent * (normal or 0))
    best = allowed.agg(F.max(F.struct("spam_blocked", "threshold"))["threshold"]).first()[0]
    auc = won / (spam * normal) if spam and normal else None
    chosen = F.lit(False) if best is None else F.col("threshold") == best
    return rows.select("threshold", "spam_blocked", "normal_blocked", chosen.alias("chosen"), F.lit(auc).cast("double").alias("auc"))


def choose_spam_threshold(registry: DataFrame, normal_tokens: DataFrame, spam_tokens: DataFrame, max_percent: float = 1.0) -> DataFrame:
    """``rank_thresholds`` over the held-out posts, scored in log odds by the model of the others."""
    trained = posts.train_posts_nb(registry, normal_tokens, spam_tokens)
    ids = ["url", "label"]
    test = trained.examples.where(~F.col("is_train")).select(*ids)
    margins = naive_bayes.spam_margins(trained.features, ids, trained.model)
    scored = test.join(margins, ids).select("label", F.round("margin", 3).alias("score"))
    result = rank_thresholds(scored, max_percent)
    trained.release()
    return result
