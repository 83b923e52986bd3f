"""Spam campaigns: posts tied together by the phone numbers they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.operators.graph import connected_components
from blogsift.session import materialise

SPAM_JOB = 2


def spam_campaigns(tokens: DataFrame, registry: DataFrame, min_digits: int = 8) -> DataFrame:
    """Per post that names a number: its campaign, and the campaign's posts, numbers and registered spam posts.

    A number is a token of type SN with ``min_digits`` or more digits 0-9 and nothing else.  Posts
    with a common number belong together, also through other posts.  The campaign bears its
    smallest URL.  Every post is tied to the smallest one with the same number, never to all
    others, so a common number adds as many edges as it has posts.
    """
    number = F.col("name").rlike(f"^[0-9]{{{int(min_digits)},}}\\z")
    named = materialise(tokens.where((F.col("type") == "SN") & number).select("url", F.col("name").alias("number")).distinct(), "numbers")
    first = named.groupBy("number").agg(F.min("url").alias("b"))
    owners = connected_components(named.join(first, "number").select(F.col("url").alias("a"), "b"))
    posts = owners.select(F.col("id").alias("url"), F.col("component_id").alias("campaign"))

    known = registry.where(F.col("job_id") == SPAM_JOB).select("url").distinct().withColumn("known", F.lit(1))
    sizes = posts.join(known, "url", "left").groupBy("campaign").agg(F.count("*").alias("n_posts"), F.count("known").alias("n_known"))
    numbers = first.join(posts, first.b == posts.url).groupBy("campaign").agg(F.count("*").alias("n_numbers"))
    return posts.join(sizes.join(numbers, "campaign"), "campaign").select("url", "campaign", "n_posts", "n_numbers", "n_known")
