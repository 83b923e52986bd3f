"""Hashed term counts in long form ``(id..., bucket, tf)`` and TF-IDF.

Long form keeps only non-zero cells, so it scales with the number of terms rather than
with documents times buckets; dense vectors are never built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsift.functions.hashing import term_bucket
from blogsift.functions.text import is_kept, split_words

CLASSIFIER_WIDTH = 1000
SENTENCE_WIDTH = 20


def term_rows(df: DataFrame, ids: list[str], terms: Column, width: int, method: str = "reflect", outer: bool = False) -> DataFrame:
    """One row per term occurrence with its bucket; ``outer`` keeps rows without terms as a null bucket."""
    exploded = df.select(*ids, (F.explode_outer(terms) if outer else F.explode(terms)).alias("term"))
    return exploded.select(*ids, F.when(F.col("term").isNotNull(), term_bucket("term", width, method)).alias("bucket"))


def hashed_counts(df: DataFrame, ids: list[str], terms: Column, width: int, method: str = "reflect") -> DataFrame:
    """Term counts per (ids, bucket); only buckets with at least one term appear."""
    return (
        term_rows(df, ids, terms, width, method)
        .groupBy(*ids, "bucket")
        .agg(F.count(F.lit(1)).cast("double").alias("tf"))
    )


def hash_posts(tokens: DataFrame, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """Term counts per (url, bucket) over kept tokens; repeated rows all count."""
    return hashed_counts(tokens.where(is_kept()), ["url"], split_words("name"), width)


def hash_texts(df: DataFrame, id_col: str, text_col: str, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """Classifier term counts of a text column per (id, bucket); null and blank texts give no rows."""
    return hashed_counts(df.where(F.col(text_col).isNotNull()), [id_col], split_words(text_col), width)


def idf_table(df_counts: DataFrame, n_docs: int, width: int) -> DataFrame:
    """(bucket, df, idf) for every bucket 0..width-1, with idf = ln((N + 1) / (df + 1))."""
    spark = df_counts.sparkSession
    buckets = spark.range(width).select(F.col("id").cast("int").alias("bucket"))
    full = buckets.join(F.broadcast(df_counts), "bucket", "left").select(
        "bucket", F.coalesce(F.col("df"), F.lit(0)).cast("long").alias("df")
    )
    return full.select(
        "bucket", "df", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0)).alias("idf")
    )


def fit_idf(tf: DataFrame, n_docs: int, width: int) -> DataFrame:
    """Document frequency and IDF per bucket from long-form counts (one row per doc and bucket)."""
    counts = tf.where(F.col("tf") > 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return idf_table(counts, n_docs, width)


def apply_idf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """tfidf = tf * idf, without normalisation; ``idf`` has one row per bucket and is broadcast."""
    return tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket").withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    ).drop("idf")

