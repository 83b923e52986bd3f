"""Ingestion with validation: clean rows go to a table, the rest to quarantine with a reason.

Every row is classified and written to an output partitioned by ``accepted``.  The input's rows
are counted separately, and the written ones must add up to that number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.functions.text import field, message_field
from blogsift.operators.messages import MESSAGE_CLASSES
from blogsift.sources.tables import read_lines, read_tokens


class CountMismatch(RuntimeError):
    """Clean plus quarantined rows differ from the rows read."""


@dataclass
class Ingested:
    clean: DataFrame
    quarantine: DataFrame
    n_read: int
    n_clean: int
    n_quarantined: int


def line_reason(value: str = "value"):
    """Why a message line is rejected, or null for a valid line."""
    v = F.col(value)
    label = field(v, 0)
    msg = message_field(v)
    return (
        F.when(v == "", F.lit("empty_line"))
        .when(F.instr(v, "\t") == 0, F.lit("no_tab"))
        .when(~label.isin(*MESSAGE_CLASSES), F.lit("bad_label"))
        .when(F.length(msg) == 0, F.lit("empty_message"))
    )


def _write_checked(spark: SparkSession, classified: DataFrame, n_read: int, out_dir: str, clean_cols: list[str]) -> Ingested:
    folder = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(out_dir)
    # One write per kind: a single one would first sort all rows by kind.
    for accepted in (True, False):
        part = classified.where(F.col("accepted") == accepted).drop("accepted")
        part.write.mode("errorifexists").parquet(f"{out_dir}/accepted={str(accepted).lower()}")
    written = spark.read.parquet(out_dir).withColumn("accepted", F.col("accepted").cast("boolean"))
    counts = {bool(r["accepted"]): int(r["n"]) for r in written.groupBy("accepted").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_clean, n_bad = counts.get(True, 0), counts.get(False, 0)
    if n_clean + n_bad != n_read:
        raise CountMismatch(f"read {n_read} rows but wrote {n_clean} clean and {n_bad} quarantined")
    clean = written.where(F.col("accepted")).select(*clean_cols)
    bad = written.where(~F.col("accepted")).drop("accepted")
    return Ingested(clean, bad, n_read, n_clean, n_bad)


def ingest_message_lines(spark: SparkSession, path: str, out_dir: str, fmt: str = "text") -> Ingested:
    """Validate ``label<TAB>message`` lines; valid ones become (label, message) rows."""
    lines = read_lines(spark, path, fmt)
    n_read = lines.count()
    reason = line_reason()
    classified = lines.select(
        F.when(reason.isNull(), field("value", 0)).alias("label"),
        F.when(reason.isNull(), message_field("value")).alias("message"),
        F.when(reason.isNotNull(), F.col("value")).alias("value"),
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
    )
    return _write_checked(spark, classified, n_read, out_dir, ["label", "message"])


def ingest_token_tables(spark: SparkSession, normal_path: str, spam_path: str, out_dir: str) -> Ingested:
    """Read both token tables by their declared schema, tag the source, quarantine rows without text or tag."""
    normal = read_tokens(spark, normal_path).withColumn("source", F.lit("normal"))
    spam = read_tokens(spark, spam_path).withColumn("source", F.lit("spam"))
    rows = normal.unionByName(spam)
    n_read = rows.count()
    reason = (
        F.when(F.col("name").isNull() & F.col("type").isNull(), F.lit("no_name_no_type"))
        .when(F.col("name").isNull(), F.lit("no_name"))
        .when(F.col("type").isNull(), F.lit("no_type"))
    )
    classified = rows.select("url", "name", "type", "pos", "source", reason.alias("reason"), reason.isNull().alias("accepted"))
    return _write_checked(spark, classified, n_read, out_dir, ["url", "name", "type", "pos", "source"])
