"""Declared schemas of the input tables and the fixed tag exclusion list."""

from __future__ import annotations

from pyspark.sql import types as T

# Part-of-speech tags dropped before any token is used as a term: sentence-final
# punctuation, numbers, opening brackets, five particle tags and two ending tags.
EXCLUDED_TAGS = ("SF", "SN", "SSO", "JKB", "JKS", "JKO", "JKG", "JX", "EC", "ETM")

# Tags kept by the noun-only filter.
NOUN_TAGS = ("NNG",)

TOKENS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

REGISTRY = T.StructType(
    [
        T.StructField("job_id", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("reg_id", T.StringType()),
        T.StructField("reg_date", T.TimestampType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("result", T.DoubleType()),
        T.StructField("reg_id", T.StringType()),
        T.StructField("reg_date", T.TimestampType()),
    ]
)

LINES = T.StructType([T.StructField("value", T.StringType())])

STOPWORDS = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("del_yn", T.StringType())]
)

SENTENCES = T.StructType(
    [
        T.StructField("sentence_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("sentence", T.StringType()),
    ]
)

PROBES = T.StructType(
    [T.StructField("probe_id", T.LongType()), T.StructField("text", T.StringType())]
)

TABLE_SCHEMAS = {
    "post_tokens": TOKENS,
    "spam_tokens": TOKENS,
    "blog_registry": REGISTRY,
    "test_results": PREDICTIONS,
    "message_lines": LINES,
    "stopwords": STOPWORDS,
    "sentences": SENTENCES,
    "probe_texts": PROBES,
}
