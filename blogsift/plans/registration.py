"""Registering URLs of a token table under a job in the registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.functions.text import strip_brackets
from blogsift.operators.registry import repaired_urls
from blogsift.plans.scoring import SYSTEM, now
from blogsift.sources.sinks import AppendTable


def registration_rows(urls: DataFrame, job_id: int, run_time: dt.datetime, reg_id: str = SYSTEM) -> DataFrame:
    return urls.select(
        F.lit(int(job_id)).cast("int").alias("job_id"),
        "url",
        F.lit(reg_id).alias("reg_id"),
        F.lit(run_time).cast("timestamp").alias("reg_date"),
    )


def register_urls(
    tokens: DataFrame, registry: AppendTable, job_id: int = 3, strip: bool = False, run_time: dt.datetime | None = None
) -> DataFrame:
    """Append every distinct URL of ``tokens`` under ``job_id``, without checking the registry."""
    urls = tokens.select(strip_brackets("url").alias("url") if strip else "url").distinct()
    return registry.append_once(registration_rows(urls, job_id, run_time or now()))


def register_urls_merge(
    tokens: DataFrame, registry: AppendTable, job_id: int = 3, run_time: dt.datetime | None = None
) -> DataFrame:
    """Append only URLs the registry lacks under ``job_id``; a rerun appends nothing."""
    spark = tokens.sparkSession
    known = registry.read(spark).where(F.col("job_id") == job_id).select("url")
    urls = tokens.select("url").distinct().join(known, "url", "left_anti")
    return registry.append_once(registration_rows(urls, job_id, run_time or now()))


def repair_registry(registry: DataFrame, *token_tables: DataFrame, path: str) -> DataFrame:
    """Write the registry with damaged URLs repaired as a new table at ``path``, and return that table."""
    repaired_urls(registry, *token_tables).write.parquet(path)
    return registry.sparkSession.read.parquet(path)
