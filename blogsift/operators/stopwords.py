"""Operators over the stopword table (name, del_yn)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.operators.tokens import top_terms

ACTIVE_FLAG = "N"
DELETED_FLAG = "Y"


def list_stopwords(stopwords: DataFrame) -> DataFrame:
    """Every stopword name as stored, deleted ones included."""
    return stopwords.select("name")


def active_stopwords(stopwords: DataFrame) -> DataFrame:
    """Names whose flag is exactly 'N'; the filter is pushed to the source."""
    return stopwords.where(F.col("del_yn") == F.lit(ACTIVE_FLAG)).select("name")


def stopword_conflicts(stopwords: DataFrame) -> DataFrame:
    """Names listed more than once, with counts of active, deleted and other flags."""
    return (
        stopwords.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum((F.col("del_yn") == ACTIVE_FLAG).cast("long")).alias("a"),
            F.sum((F.col("del_yn") == DELETED_FLAG).cast("long")).alias("d"),
        )
        .where(F.col("n_rows") > 1)
        .select(
            "name",
            "n_rows",
            F.coalesce(F.col("a"), F.lit(0)).cast("long").alias("n_active"),
            F.coalesce(F.col("d"), F.lit(0)).cast("long").alias("n_deleted"),
            (F.col("n_rows") - F.coalesce(F.col("a"), F.lit(0)) - F.coalesce(F.col("d"), F.lit(0))).cast("long").alias("n_other"),
        )
    )


def stopword_candidates(tokens: DataFrame, stopwords: DataFrame, k: int = 500) -> DataFrame:
    """Top-``k`` terms whose name no active stopword matches exactly, with their original rank."""
    active = active_stopwords(stopwords).distinct()
    # No broadcast hint: adaptive execution broadcasts the list when its runtime size is small.
    return top_terms(tokens, k).join(active, "name", "left_anti").select("rank", "name", "type", "count")
