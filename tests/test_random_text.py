"""Randomised cross-checks of splitting and hashing against plain-Python versions of Java's rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blogsift.functions import split_words, term_bucket, tokenize_words

ALPHABET = st.sampled_from(["a", "B", " ", "\t", "\n", "\r", "\x0b", "\x0c", "무", "ᄀ", "\U0001F600", " ", "."])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(s: str, pattern: str) -> list[str]:
    """Java's String.split: empty input stays one empty piece; trailing empty pieces are dropped."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_split_words_matches_java(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", split_words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        want = [""] if t == "" else java_split(t.rstrip(" "), " ") if t.rstrip(" ") else []
        assert got[i] == want, (t, got[i], want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokenize_words_matches_java(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["w"] for r in df.select("i", tokenize_words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split(t.lower(), "[ \t\n\x0b\x0c\r]"), (t, got[i])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_buckets_match_java_hash(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", term_bucket("t", 1000).alias("r"), term_bucket("t", 20, "formula").alias("f")).collect()
    for r in rows:
        t = texts[r["i"]]
        assert r["r"] == java_hash(t) % 1000 and r["f"] == java_hash(t) % 20, t
