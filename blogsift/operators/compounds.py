"""Compound nouns: nouns that stand side by side far more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.session import materialise

COMPOUND_TAGS = ("NNG", "NNP")  # common and proper nouns


def compound_nouns(tokens: DataFrame, min_count: int = 5, min_strength: float = 10.83) -> DataFrame:
    """(first_noun, second_noun, n, expected, strength) of neighbouring nouns that attract each other.

    ``strength`` is the log-likelihood ratio of the pair against independent nouns; 10.83 is exceeded
    by chance once in a thousand cases.  Rows equal in url, pos and name count once, so posts
    ingested twice do too.
    """
    nouns = tokens.where(F.col("type").isin(*COMPOUND_TAGS) & F.col("name").isNotNull()).select("url", "pos", "name").distinct()
    nouns = materialise(nouns, "nouns")
    after = nouns.select("url", (F.col("pos") - 1).alias("pos"), F.col("name").alias("second_noun"))
    pairs = nouns.withColumnRenamed("name", "first_noun").join(after, ["url", "pos"])
    counts = materialise(pairs.groupBy("first_noun", "second_noun").agg(F.count("*").alias("n")), "noun-pairs")
    total = float(counts.agg(F.sum("n")).first()[0] or 0)
    first = counts.groupBy("first_noun").agg(F.sum("n").alias("a"))
    second = counts.groupBy("second_noun").agg(F.sum("n").alias("b"))
    rows = counts.where(F.col("n") >= min_count).join(first, "first_noun").join(second, "second_noun")

    n, a, b = (F.col(c).cast("double") for c in ("n", "a", "b"))
    cells = [(n, a, b), (a - n, a, total - b), (b - n, total - a, b), (total - a - b + n, total - a, total - b)]
    parts = [F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0) for seen, row, column in cells]
    rows = rows.withColumns({"expected": a * b / F.lit(total), "strength": 2 * sum(parts[1:], parts[0])})
    return rows.where((F.col("n") > F.col("expected")) & (F.col("strength") >= min_strength)).select("first_noun", "second_noun", "n", "expected", "strength")
