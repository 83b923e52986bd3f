"""One-pass approximate statistics built on Spark's sketch aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.text import is_kept

# Relative standard deviation of the distinct-count sketch: 0.5% keeps a 2% error
# bound beyond four standard deviations.
DISTINCT_RSD = 0.005
# Items tracked by the frequent-items sketch; its error is below N / 8000 at this size.
TOP_K_TRACKED = 65536
# Rank accuracy of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 20000
# Separator between token text and tag inside one sketch item (the unit separator).
ITEM_SEP = "\u001f"


def approx_distinct_terms(tokens: DataFrame) -> DataFrame:
    """Estimated number of distinct kept token texts."""
    return tokens.where(is_kept()).agg(F.approx_count_distinct("name", DISTINCT_RSD).cast("long").alias("n_terms"))


def approx_distinct_urls_per_job(registry: DataFrame) -> DataFrame:
    """Estimated distinct URLs per job."""
    return registry.groupBy("job_id").agg(F.approx_count_distinct("url", DISTINCT_RSD).cast("long").alias("n_urls"))


def approx_top_terms(tokens: DataFrame, k: int = 100) -> DataFrame:
    """Approximate ``k`` most frequent (name, type) pairs in one pass, nulls as their own groups.

    Each row becomes one sketch item that encodes which parts are null, so a null name
    or tag stays distinct from any text; the frequent-items sketch is merged across
    partitions and only its ``k`` best items are decoded.
    """
    item = F.concat(
        F.when(F.col("name").isNull(), F.lit("0")).otherwise(F.lit("1")),
        F.when(F.col("type").isNull(), F.lit("0")).otherwise(F.lit("1")),
        F.coalesce(F.col("name"), F.lit("")),
        F.lit(ITEM_SEP),
        F.coalesce(F.col("type"), F.lit("")),
    )
    top = tokens.select(item.alias("item")).agg(
        F.expr(f"approx_top_k(item, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    rows = top.select(F.posexplode("top").alias("i", "e")).select(
        (F.col("i") + 1).cast("int").alias("rank"), F.col("e.item").alias("item"), F.col("e.count").cast("long").alias("est_count")
    )
    body = F.substring(F.col("item"), 3, 1 << 30)
    tag = F.substring_index(body, ITEM_SEP, -1)
    name = F.expr(f"substring(substring(item, 3), 1, length(item) - 3 - length(substring_index(substring(item, 3), '{ITEM_SEP}', -1)))")
    return rows.select(
        "rank",
        F.when(F.substring("item", 1, 1) == "1", name).alias("name"),
        F.when(F.substring("item", 2, 1) == "1", tag).alias("type"),
        "est_count",
    )


def approx_post_length_quantiles(tokens: DataFrame, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Approximate quantiles of kept-token counts per post with at least one kept token."""
    lengths = tokens.where(is_kept()).groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    probs = F.array(*[F.lit(float(q)) for q in qs])
    values = lengths.agg(F.percentile_approx("n", probs, QUANTILE_ACCURACY).alias("v"))
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(probs, F.col("i") + 1).alias("q"), F.col("value").cast("long").alias("value")
    )
