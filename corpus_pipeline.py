"""The cleaning pipeline: from raw documents to a deduplicated, mixed and tokenized corpus.

Every stage takes all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.llm import jobs, language, line_dedup, mixing, near_duplicates, sentencepiece_codec
from blogsift.session import materialise


def keep_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and those without letters."""
    profiles = language.fit_languages(docs)
    if not profiles.languages:  # no document names its language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(docs, profiles)["lang_pred"] != language.UNDETERMINED)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete passages that occurred before, and documents of which nothing else is left."""
    cut = F.col("lines_removed") > 0
    cleaned = line_dedup.remove_repeated_runs(docs).where(~cut | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cleaned.withColumn("n_chars", F.when(cut, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near copies.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    rows = materialise(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates.near_duplicates(rows, id_col="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share, and shuffle."""
    return mixing.mix(docs, mixing.plan_mixture(docs))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into token ids."""
    return sentencepiece_codec.encode_texts(docs, jobs.tokenizer_model(), keep=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokenized corpus made from the ``documents`` table in ``folder``."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
