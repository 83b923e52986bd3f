"""TF-IDF over labelled sentences (20 buckets) and over analysed posts (classifier buckets)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.text import tokenize_words
from blogsift.operators.features import (
    CLASSIFIER_WIDTH,
    SENTENCE_WIDTH,
    apply_idf,
    fit_idf,
    hash_posts,
    hashed_counts,
)
from blogsift.operators.tokens import kept_tokens
from blogsift.session import materialise


def tokenize_sentences(sentences: DataFrame) -> DataFrame:
    return sentences.select("sentence_id", tokenize_words("sentence").alias("words"))


def hash_sentences(sentences: DataFrame, width: int = SENTENCE_WIDTH, with_label: bool = False) -> DataFrame:
    """Word counts per (sentence_id, bucket); null and blank sentences give no rows."""
    ids = ["sentence_id", "label"] if with_label else ["sentence_id"]
    return hashed_counts(sentences.where(F.col("sentence").isNotNull()), ids, tokenize_words("sentence"), width)


def fit_idf_sentences(sentences: DataFrame, width: int = SENTENCE_WIDTH) -> DataFrame:
    n_docs = sentences.where(F.col("sentence").isNotNull()).count()
    return fit_idf(hash_sentences(sentences, width), n_docs, width)


def tfidf_sentences(sentences: DataFrame, width: int = SENTENCE_WIDTH) -> DataFrame:
    """(sentence_id, label, bucket, tf, tfidf) with IDF fitted over every non-null sentence."""
    tf = hash_sentences(sentences, width, with_label=True)
    n_docs = sentences.where(F.col("sentence").isNotNull()).count()
    idf = fit_idf(tf, n_docs, width)
    return apply_idf(tf, idf).select("sentence_id", "label", "bucket", "tf", "tfidf")


def preview_features(sentences: DataFrame, n: int = 3, width: int = SENTENCE_WIDTH) -> DataFrame:
    """TF-IDF rows of the ``n`` smallest sentence ids among non-null sentences."""
    first = sentences.where(F.col("sentence").isNotNull()).select("sentence_id").orderBy("sentence_id").limit(n)
    rows = tfidf_sentences(sentences, width).join(F.broadcast(first), "sentence_id", "left_semi")
    return rows.select("sentence_id", "label", "bucket", "tfidf")


def count_posts(tokens: DataFrame) -> int:
    """Posts with at least one kept token: a distinct count over the scan, with no term hashing."""
    return kept_tokens(tokens).select("url").distinct().count()


def fit_idf_posts(tokens: DataFrame, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """IDF per classifier bucket over every post with a kept token."""
    return fit_idf(hash_posts(tokens, width), count_posts(tokens), width)


def tfidf_posts(tokens: DataFrame, width: int = CLASSIFIER_WIDTH) -> DataFrame:
    """(url, bucket, tf, tfidf) over the classifier buckets; the counts are written once and read twice."""
    tf = materialise(hash_posts(tokens, width), "post-tf")
    return apply_idf(tf, fit_idf(tf, count_posts(tokens), width)).select("url", "bucket", "tf", "tfidf")


__all__ = [
    "fit_idf_posts",
    "fit_idf_sentences",
    "hash_posts",
    "hash_sentences",
    "preview_features",
    "tfidf_posts",
    "tfidf_sentences",
    "tokenize_sentences",
]
