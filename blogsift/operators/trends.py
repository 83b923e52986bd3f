"""How the use of terms in spam posts changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blogsift.functions.text import is_kept


def term_trends(registry: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per month and kept (name, type): the posts that use it, their share, and the share a month before.

    A post belongs to the UTC month of its first dated registration and counts once.  A month
    before without the term gives 0, one without any posts null.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("reg_date")) / 86400).cast("int"))
    months = registry.where(F.col("reg_date").isNotNull()).groupBy("url").agg(F.trunc(day, "month").alias("month"))
    used = tokens.where(is_kept()).select("url", "name", "type").distinct().join(months, "url")
    posts = months.join(tokens.where(is_kept()).select("url"), "url", "left_semi").groupBy("month").agg(F.count(F.lit(1)).alias("_posts"))
    shares = used.groupBy("month", "name", "type").agg(F.count(F.lit(1)).alias("n_posts")).join(posts, "month")
    shares = shares.withColumn("share", F.col("n_posts") / F.col("_posts")).withColumn("_before", F.add_months("month", -1))
    earlier = Window.partitionBy("name", "type").orderBy("month")
    last = F.when(F.lag("month").over(earlier) == F.col("_before"), F.lag("share").over(earlier)).otherwise(0.0)
    filled = posts.select(F.col("month").alias("_before"), F.lit(True).alias("_filled"))
    out = shares.withColumn("_last", last).join(filled, "_before", "left")
    return out.select("month", "name", "type", "n_posts", "share", F.when(F.col("_filled"), F.col("_last")).alias("previous_share"))
