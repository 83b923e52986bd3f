"""Topics of posts: k-means over TF-IDF vectors of unit length."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blogsift.functions.text import is_kept
from blogsift.session import materialise


def unit_vectors(weights: DataFrame, width: int) -> DataFrame:
    """(url, features) from the long-form ``weights`` (url, bucket, tfidf): a sparse vector of length 1 per post.

    A post without any weight keeps a zero vector.  The vectors are written column by column, as
    Parquet holds sparse vectors, and read back as such.
    """
    cell = F.when(F.col("tfidf") != 0, F.struct("bucket", "tfidf"))
    posts = weights.groupBy("url").agg(F.sort_array(F.collect_list(cell)).alias("cells"), F.sqrt(F.sum(F.col("tfidf") ** 2)).alias("length"))
    values = F.transform("cells", lambda c: c["tfidf"] / F.col("length"))
    sparse = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(width).alias("size"), F.col("cells.bucket").alias("indices"), values.alias("values"))
    schema = T.StructType([T.StructField("url", T.StringType()), T.StructField("features", VectorUDT())])
    return materialise(posts.select("url", sparse.alias("features")), "post-vectors", schema)


def group_by_topic(weights: DataFrame, width: int, topics: int = 20, steps: int = 20, seed: int = 1) -> DataFrame:
    """(url, topic): one of at most ``topics`` groups, from 0, for every post of ``weights``."""
    vectors = unit_vectors(weights, width)
    if vectors.isEmpty():
        return vectors.select("url", F.lit(0).alias("topic"))
    model = KMeans(k=topics, maxIter=steps, seed=seed, initSteps=5, predictionCol="topic").fit(vectors)
    return materialise(model.transform(vectors).select("url", "topic"), "topics")


def typical_terms(topics: DataFrame, tokens: DataFrame, top: int = 10) -> DataFrame:
    """(topic, rank, term, n_posts, lift): the terms most typical of each topic.

    A term speaks for a topic by the number of the topic's posts that hold it, times the logarithm of
    how much larger its share is there than among all posts.
    """
    held = tokens.where(is_kept()).select("url", F.col("name").alias("term")).distinct().join(topics, "url")
    counts = materialise(held.groupBy("topic", "term").agg(F.count("*").alias("n_posts")), "topic-terms")
    sizes = topics.groupBy("topic").agg(F.count("*").alias("size"))
    everywhere = counts.groupBy("term").agg(F.sum("n_posts").alias("n_all"))
    total = topics.count()
    lift = F.col("n_posts") / F.col("size") / (F.col("n_all") / F.lit(float(total)))
    rows = counts.join(F.broadcast(sizes), "topic").join(everywhere, "term").withColumn("lift", lift)
    rank = F.row_number().over(Window.partitionBy("topic").orderBy((F.col("n_posts") * F.log("lift")).desc(), "term"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= top).select("topic", "rank", "term", "n_posts", "lift")
