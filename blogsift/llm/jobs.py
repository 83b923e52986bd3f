"""Ready-made jobs over a folder of tables, each a function of the session and the folder.

``documents`` holds doc_id, text, lang, source and n_chars, ``labels`` doc_id and quality, ``pages``
page_id, url and html, ``embeddings`` vec_id and embedding.  Models are learnt from the documents
that ``held_out`` leaves, so their predictions on the others can be judged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blogsift.llm import batches, fill_in_middle, html_text, language, licenses, line_dedup, masked_lm, mixing, multiset_hash, near_duplicates, quality, sentencepiece_codec, top_k

LABELLED = 20_000  # documents of each label, at most, that the quality classifier learns from


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from all learning: a fixed quarter of them."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and certainty of every document, learnt from the documents that have a language."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    profiles = language.fit_languages(docs.where(~held_out()))
    found = language.identify_languages(docs, profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word sequences, and which one to keep."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), words=3, percent=85)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How well a masked language model, a network trained on all documents, predicts each of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return masked_lm.score_texts(docs, masked_lm.fit_masked_model(docs, pairs=False))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without line runs of 50 words or more that an earlier document, or line, holds."""
    return line_dedup.remove_repeated_runs(read(spark, folder, "documents").select("doc_id", "text"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read(spark, folder, "pages"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, and 1 where it reaches 0.7.

    The classifier learns from about ``LABELLED`` documents of each label, or all where there are
    fewer.  Their ids are broadcast, so the texts are read where they lie.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality").where(~held_out() & F.col("quality").isin(0, 1))
    labelled = docs.join(F.broadcast(batches.bounded_sample(labels, "quality", "doc_id", LABELLED)), "doc_id")
    scored = quality.score_quality(docs, quality.fit_quality(labelled))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return multiset_hash.fingerprint_edits(read(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix with set weights of the sources."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mixture_report(docs, mixing.plan_mixture(docs))


def tokenizer_model(path: str | None = None) -> bytes:
    """The SentencePiece model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    return sentencepiece_codec.encode_texts(read(spark, folder, "documents"), tokenizer_model())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read(spark, folder, "embeddings")
    return top_k.top_k(vectors.where("vec_id % 50 = 0"), vectors)


def fill_in_the_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document after its parts were rearranged for fill-in-the-middle training, and after the way back."""
    rows = fill_in_middle.restore(fill_in_middle.rearrange(read(spark, folder, "documents")))
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256).alias(f"{name}_sha256")
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output"), digest("restored"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or bears."""
    docs = read(spark, folder, "documents")
    return licenses.scan_licenses(docs, licenses.build_index(docs))
