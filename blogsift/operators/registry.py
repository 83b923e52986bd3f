"""Operators over the job registry (job_id, url, reg_id, reg_date)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogsift.functions.text import is_kept, strip_brackets


def job_urls(registry: DataFrame, job_ids) -> DataFrame:
    """Registry rows of the given jobs, one row per registration."""
    ids = [int(j) for j in ([job_ids] if isinstance(job_ids, int) else job_ids)]
    return registry.where(F.col("job_id").isin(*ids)).select("job_id", "url")


def stripped_urls(registry: DataFrame) -> DataFrame:
    """Each registry row with its URL and the URL without square brackets."""
    return registry.select("job_id", "url", strip_brackets("url").alias("stripped"))


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    """(job, url) pairs registered more than once, with the first and last dated registration."""
    return (
        registry.groupBy("job_id", "url")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("reg_date").alias("first_reg_date"),
            F.max("reg_date").alias("last_reg_date"),
        )
        .where(F.col("n_rows") > 1)
    )


def train_score_overlap(registry: DataFrame, score_job: int = 3, training_jobs=(1, 2)) -> DataFrame:
    """URLs registered for scoring that are also registered under a training job."""
    jobs = [int(j) for j in training_jobs]
    flags = (
        registry.where(F.col("job_id").isin(score_job, *jobs))
        .groupBy("url")
        .agg(
            F.max((F.col("job_id") == score_job).cast("int")).alias("scored"),
            F.array_distinct(F.collect_set(F.when(F.col("job_id").isin(*jobs), F.col("job_id")))).alias("train"),
        )
    )
    return flags.where(F.col("scored") == 1).select("url", F.explode("train").alias("job")).select(
        "url", F.col("job").cast("int").alias("training_job")
    )


def registry_summary(registry: DataFrame) -> DataFrame:
    """Per job: registrations, distinct URLs, undated rows and the registration time range."""
    per_url = registry.groupBy("job_id", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("reg_date").alias("dated"),
        F.min("reg_date").alias("lo"),
        F.max("reg_date").alias("hi"),
    )
    return per_url.groupBy("job_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_urls"),
        F.sum(F.col("n") - F.col("dated")).alias("n_undated"),
        F.min("lo").alias("first_reg_date"),
        F.max("hi").alias("last_reg_date"),
    )


def url_token_status(*token_tables: DataFrame) -> DataFrame:
    """Per URL of any token table: whether it has at least one kept token."""
    rows = None
    for t in token_tables:
        part = t.select("url", is_kept().cast("int").alias("kept"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("url").agg(F.max("kept").alias("has_kept"))


def orphan_registry_urls(registry: DataFrame, *token_tables: DataFrame) -> DataFrame:
    """Registered (job, url) pairs that no token table can serve with a kept token."""
    status = url_token_status(*token_tables)
    pairs = registry.select("job_id", "url").distinct()
    joined = pairs.join(status, "url", "left")
    return joined.where(F.col("has_kept").isNull() | (F.col("has_kept") == 0)).select(
        "job_id",
        "url",
        F.when(F.col("has_kept").isNull(), F.lit("no_rows")).otherwise(F.lit("no_kept_tokens")).alias("reason"),
    )


def comparable_url(url: str = "url") -> Column:
    """The URL without square brackets and outer spaces, its scheme in lower case."""
    bare = F.trim(strip_brackets(url))
    scheme = F.substring_index(bare, "://", 1)
    return F.when(F.instr(bare, "://") > 0, F.concat(F.lower(scheme), F.substr(bare, F.length(scheme) + 1))).otherwise(bare)


def repaired_urls(registry: DataFrame, *token_tables: DataFrame) -> DataFrame:
    """Every registry row with the analysed URL that its damaged URL stands for.

    ``status`` is ``exact`` for an analysed URL, ``repaired`` if one analysed URL is comparable,
    ``ambiguous`` if several are and ``unmatched`` if none is; only repaired rows change their URL.
    """
    analysed = reduce(DataFrame.unionByName, [t.select("url") for t in token_tables]).where(F.col("url").isNotNull()).distinct()
    # For a key that could be null, Spark would first work it out for every token row, to drop the nulls before the join.
    key = F.coalesce(comparable_url(), F.lit(""))
    alike = analysed.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"), F.min("url").alias("_url"))
    # Registered URLs are looked up once each, however often they are registered.
    wanted = registry.select("url").distinct()
    known = wanted.join(analysed.withColumn("_exact", F.lit(True)), "url", "left").withColumn("_key", comparable_url()).join(alike, "_key", "left")
    status = (
        F.when(F.col("_exact"), "exact").when(F.col("_n") == 1, "repaired").when(F.col("_n") > 1, "ambiguous").otherwise("unmatched")
    )
    found = known.select(F.col("url").alias("registered_url"), status.alias("status"), "_url")
    rows = registry.withColumnRenamed("url", "registered_url").join(found, "registered_url")
    url = F.when(F.col("status") == "repaired", F.col("_url")).otherwise(F.col("registered_url"))
    return rows.select("job_id", url.alias("url"), "registered_url", "status", "reg_id", "reg_date")
