"""Operators over analyser token tables (url, name, type, pos)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blogsift.functions.text import is_kept
from blogsift.schemas import EXCLUDED_TAGS, NOUN_TAGS

# Tokens per chunk when a document is assembled in two levels.  A post with very many
# rows is first joined chunk by chunk in parallel, then the chunk texts are joined.
ASSEMBLY_CHUNK = 2048

# Rows per task when a table is dealt out by post.
ROWS_PER_TASK = 1_000_000


def exclude_tags(tokens: DataFrame, tags: tuple[str, ...] = EXCLUDED_TAGS) -> DataFrame:
    """Rows whose tag is non-null and outside ``tags``; null token texts are kept."""
    return tokens.where(F.col("type").isNotNull() & ~F.col("type").isin(*tags))


def kept_tokens(tokens: DataFrame) -> DataFrame:
    """Rows usable as terms: a non-null text and a tag outside the exclusion list."""
    return tokens.where(is_kept())


def keep_nouns(tokens: DataFrame, tags: tuple[str, ...] = NOUN_TAGS) -> DataFrame:
    """Rows whose tag is exactly one of ``tags`` (common nouns by default)."""
    return tokens.where(F.col("type").isin(*tags))


def tokens_for_url(tokens: DataFrame, url: str) -> DataFrame:
    """Tokens of one post after the tag filter; the URL is compared literally."""
    return exclude_tags(tokens.where(F.col("url") == F.lit(url))).select("name", "pos")


# The tag-filtered lookup of one post's tokens, in SQL over a view named post_tokens,
# with the URL bound as a parameter rather than written into the text.
TOKENS_FOR_URL_QUERY = (
    "SELECT name, pos FROM post_tokens WHERE url = :url AND type IS NOT NULL "
    "AND type NOT IN ('SF', 'SN', 'SSO', 'JKB', 'JKS', 'JKO', 'JKG', 'JX', 'EC', 'ETM')"
)


def tokens_for_url_sql(spark, url: str) -> DataFrame:
    """``tokens_for_url`` through SQL on the registered ``post_tokens`` view."""
    return spark.sql(TOKENS_FOR_URL_QUERY, args={"url": url})


def distinct_urls(tokens: DataFrame) -> DataFrame:
    """Each URL of a token table once, with no tag filter."""
    return tokens.select("url").distinct()


def job_tokens(tokens: DataFrame, job_urls: DataFrame) -> DataFrame:
    """Token rows whose URL is among ``job_urls``; each row once however often it is registered."""
    return tokens.join(job_urls.select("url"), "url", "left_semi")


def by_post(rows: DataFrame, *keys: str, at_most: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys``: larger tables are dealt to more tasks, not to larger ones.

    The rows are counted, unless it is known that there are ``at_most`` so many.
    """
    return rows.repartition(1 + (rows.count() if at_most is None else at_most) // ROWS_PER_TASK, *keys)


def tokens_of_urls(tokens: DataFrame, urls: DataFrame) -> DataFrame:
    """Token rows whose URL is among ``urls``, dealt out by URL.

    A task holds its URLs in memory and lets the token rows pass, so neither a large table nor
    a post with very many rows is sorted.
    """
    parts = 1 + tokens.count() // ROWS_PER_TASK
    wanted = urls.select("url").repartition(parts, "url").distinct()
    return tokens.repartition(parts, "url").join(wanted.hint("shuffle_hash"), "url", "left_semi")


def union_tokens(first: DataFrame, second: DataFrame, at_most: int | None = None) -> DataFrame:
    """Set union on (url, name, type): position is ignored and nulls compare equal.

    Rows are dealt out by all three columns first, so a task remembers its share of them,
    however large a file or a post is.  ``at_most`` bounds their number, if that is known.
    """
    cols = ["url", "name", "type"]
    return by_post(first.select(*cols).unionByName(second.select(*cols)), *cols, at_most=at_most).distinct()


def assemble_documents(tokens: DataFrame, chunk: int = ASSEMBLY_CHUNK) -> DataFrame:
    """One text per post: kept token texts ordered by (pos, name), each followed by a space.

    Assembly runs in two levels so that a post holding a large share of all rows is
    split over many tasks: tokens are first joined per (url, pos chunk), then the
    chunk texts are joined per url in chunk order.
    """
    kept = kept_tokens(tokens).select("url", "name", "pos", F.expr(f"pos div {int(chunk)}").alias("chunk"))
    pieces = kept.groupBy("url", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("toks")
    ).select(
        "url",
        "chunk",
        F.concat(F.array_join(F.transform("toks", lambda t: t["name"]), " "), F.lit(" ")).alias("piece"),
    )
    return pieces.groupBy("url").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("chunk", "piece"))), lambda p: p["piece"]), ""
        ).alias("text")
    )


def post_lengths(tokens: DataFrame) -> DataFrame:
    """Per URL: all rows, rows kept by the tag filter, and distinct positions.

    Counting is done in two aggregations, per (url, pos) and then per url, both with
    map-side partial aggregation, instead of a distinct-count expansion.
    """
    per_pos = tokens.groupBy("url", "pos").agg(
        F.count(F.lit(1)).alias("n"), F.sum(is_kept().cast("long")).alias("k")
    )
    return per_pos.groupBy("url").agg(
        F.sum("n").alias("n_rows"),
        F.sum("k").alias("n_kept"),
        F.count(F.lit(1)).alias("n_distinct_pos"),
    )


def term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per (name, type) after the tag filter; null names form one group per tag."""
    return exclude_tags(tokens).groupBy("name", "type").agg(F.count(F.lit(1)).alias("count"))


def top_terms(tokens: DataFrame, k: int = 500) -> DataFrame:
    """The ``k`` most frequent (name, type) pairs, ranked by count, then name, then type.

    The sort and limit run as a per-partition top-k followed by a merge of ``k`` rows
    per partition; the rank is numbered over those ``k`` rows only.
    """
    order = [F.col("count").desc(), F.col("name").asc_nulls_last(), F.col("type").asc_nulls_last()]
    top = term_counts(tokens).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "name", "type", "count"
    )


def tag_counts(tokens: DataFrame) -> DataFrame:
    """Per tag (null included): rows, distinct non-null texts and whether the tag is excluded."""
    per_name = tokens.groupBy("type", "name").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("type").agg(
        F.sum("n").alias("n_rows"), F.count("name").alias("n_names")
    ).select(
        "type",
        "n_rows",
        "n_names",
        F.when(F.col("type").isNotNull(), F.col("type").isin(*EXCLUDED_TAGS)).alias("excluded"),
    )
