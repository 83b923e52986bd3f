"""Operators over the prediction log (url, model_id, result, reg_id, reg_date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def current_verdicts(log: DataFrame) -> DataFrame:
    """Latest row per (url, model_id); on equal times a non-null result, then the higher one, wins.

    One aggregation with map-side partial aggregation picks the maximum of
    (reg_date, result is not null, result), so no group is sorted or collected.
    """
    best = F.max(F.struct(F.col("reg_date"), F.col("result").isNotNull().alias("known"), F.col("result")))
    return (
        log.groupBy("url", "model_id")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("n_rows"))
        .select("url", "model_id", F.col("b.result").alias("result"), F.col("b.reg_date").alias("reg_date"), "n_rows")
    )


def prediction_summary(log: DataFrame) -> DataFrame:
    """Per model: log rows, distinct URLs, spam, normal and null verdicts, and the time range."""
    per_url = log.groupBy("model_id", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("result") == 1.0).cast("long")).alias("spam"),
        F.sum((F.col("result") == 0.0).cast("long")).alias("normal"),
        F.sum(F.col("result").isNull().cast("long")).alias("nulls"),
        F.min("reg_date").alias("lo"),
        F.max("reg_date").alias("hi"),
    )
    return per_url.groupBy("model_id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_urls"),
        F.coalesce(F.sum("spam"), F.lit(0)).cast("long").alias("n_spam"),
        F.coalesce(F.sum("normal"), F.lit(0)).cast("long").alias("n_normal"),
        F.sum("nulls").alias("n_null"),
        F.min("lo").alias("first_run"),
        F.max("hi").alias("last_run"),
    )


def model_disagreements(log: DataFrame) -> DataFrame:
    """(url, model_a < model_b) whose current non-null verdicts differ.

    Models are paired per URL only where the URL has more than one result, and only with models
    that gave another one.
    """
    cur = current_verdicts(log).where(F.col("result").isNotNull()).select("url", "model_id", "result")
    split = cur.groupBy("url").agg(F.min("result").alias("lo"), F.max("result").alias("hi")).where("lo <> hi").select("url")
    cur = cur.join(split, "url", "left_semi")
    a = cur.select("url", F.col("model_id").alias("model_a"), F.col("result").alias("result_a"))
    b = cur.select(F.col("url").alias("_url"), F.col("model_id").alias("model_b"), F.col("result").alias("result_b"))
    apart = (F.col("url") == F.col("_url")) & (F.col("model_a") < F.col("model_b")) & (F.col("result_a") != F.col("result_b"))
    return a.join(b, apart).drop("_url")


def scoring_coverage(log: DataFrame, registry: DataFrame, job_id: int = 3) -> DataFrame:
    """Per model: job URLs, how many it scored, how many are missing, and foreign URLs it logged."""
    job = registry.where(F.col("job_id") == job_id).select("url").distinct()
    n_job = job.count()
    logged = log.select("model_id", "url").distinct()
    flagged = logged.join(job.withColumn("in_job", F.lit(1)), "url", "left")
    return flagged.groupBy("model_id").agg(
        F.count("in_job").alias("n_scored"),
        F.sum(F.col("in_job").isNull().cast("long")).alias("n_foreign"),
    ).select(
        "model_id",
        F.lit(n_job).cast("long").alias("n_job_urls"),
        "n_scored",
        (F.lit(n_job) - F.col("n_scored")).cast("long").alias("n_missing"),
        "n_foreign",
    )


def unlogged(rows: DataFrame, log: DataFrame, model_id: str) -> DataFrame:
    """``rows`` whose URL the log does not yet hold for ``model_id``."""
    done = log.where(F.col("model_id") == F.lit(model_id)).select("url")
    return rows.join(done, "url", "left_anti")


def verdicts_before_labels(registry: DataFrame, log: DataFrame, labelled_jobs=((1, 0.0), (2, 1.0))) -> DataFrame:
    """What each model had last said about a post when it was registered as normal or spam.

    One row per dated registration of ``labelled_jobs`` (job, its result) and model that had scored the
    URL by then.  Of several results logged at the same time the highest counts.  ``agrees`` tells
    whether the result is that of the job, null without a result.

    Registrations and log rows are sorted together per URL and model, and each registration takes
    the last log row before it; a URL that is registered and scored often is never multiplied out.
    """
    expected = F.create_map(*[F.lit(x) for pair in labelled_jobs for x in pair])
    dated = registry.where(F.col("job_id").isin(*[job for job, _ in labelled_jobs]) & F.col("reg_date").isNotNull())
    asked = dated.groupBy("url", "job_id", "reg_date").agg(F.count(F.lit(1)).cast("int").alias("times"))
    logged = log.groupBy("url", "model_id", "reg_date").agg(F.max("result").alias("result"))
    models = logged.select("url", "model_id").distinct()
    nothing = F.lit(None)
    events = asked.join(models, "url").select("url", "model_id", "reg_date", "job_id", "times", nothing.cast("struct<scored_at: timestamp, result: double>").alias("verdict")).unionByName(
        logged.select("url", "model_id", "reg_date", nothing.cast("int").alias("job_id"), nothing.cast("int").alias("times"), F.struct(F.col("reg_date").alias("scored_at"), "result").alias("verdict"))
    )
    so_far = Window.partitionBy("url", "model_id").orderBy("reg_date", F.col("job_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    seen = events.withColumn("verdict", F.last("verdict", ignorenulls=True).over(so_far)).where(F.col("job_id").isNotNull() & F.col("verdict").isNotNull())
    rows = seen.withColumn("_", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return rows.select("url", "job_id", F.col("reg_date").alias("registered_at"), "model_id", "verdict.scored_at", "verdict.result", (F.col("verdict.result") == expected[F.col("job_id")]).alias("agrees"))
