"""Golden cases for the column functions: splitting, hashing, the keyed split and fields."""

import pytest
from pyspark.sql import functions as F

from blogsift.functions import keyed_split, label_field, message_field, split_words, strip_brackets, term_bucket, tokenize_words


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, want",
    [("a b ", ["a", "b"]), (" a  B", ["", "a", "", "B"]), ("", [""]), ("  ", []), ("a\nb\tc", ["a\nb\tc"]), (None, None)],
)
def test_split_words(spark, text, want):
    assert one(spark, split_words("t"), text) == want


@pytest.mark.parametrize(
    "text, want",
    [("a b ", ["a", "b"]), (" a  B", ["", "a", "", "b"]), ("", [""]), ("  ", []), ("a\nb\tc", ["a", "b", "c"]), ("x y", ["x y"]), (None, None)],
)
def test_tokenize_words(spark, text, want):
    assert one(spark, tokenize_words("t"), text) == want


# Buckets of Java's String.hashCode at width 1000: empty string, one character, case,
# a collision pair, the most negative 32-bit hash, Korean text and a surrogate pair.
JAVA_BUCKETS = [("", 0), ("a", 97), ("free", 468), ("Free", 156), ("Aa", 112), ("BB", 112), ("polygenelubricants", 352), ("무료", 952), ("\U0001F600", 899)]


@pytest.mark.parametrize("method", ["reflect", "formula"])
def test_java_buckets(spark, method):
    df = spark.createDataFrame([(t,) for t, _ in JAVA_BUCKETS], "t string")
    got = dict(df.select("t", term_bucket("t", 1000, method).alias("b")).collect())
    assert got == dict(JAVA_BUCKETS)


def test_sentence_buckets(spark):
    # Buckets at width 20 used by the TF-IDF golden case.
    want = {"red": 5, "boat": 12, "sky": 13, "blue": 14, "fish": 16}
    df = spark.createDataFrame([(t,) for t in want], "t string")
    assert dict(df.select("t", term_bucket("t", 20).alias("b")).collect()) == want


def test_hash_methods_agree_on_real_terms(spark, small):
    tokens = spark.read.parquet(f"{small}/post_tokens.parquet").select(F.explode(split_words("name")).alias("t")).distinct()
    diff = tokens.select(
        (term_bucket("t", 1000, "reflect") != term_bucket("t", 1000, "formula")).alias("d")
    ).where("d").count()
    assert diff == 0


def test_keyed_split_ignores_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/message_lines.parquet")
    one_part = {r["value"]: r["s"] for r in lines.coalesce(1).select("value", keyed_split("value").alias("s")).collect()}
    many = {r["value"]: r["s"] for r in lines.repartition(8).select("value", keyed_split("value").alias("s")).collect()}
    assert one_part == many
    share = sum(one_part.values()) / len(one_part)
    assert 0.55 < share < 0.85


def test_keyed_split_threshold(spark):
    # md5('1100:abc') starts with 0x2778_1f74 = 662197108, below 0.7 * 2^32.
    assert one(spark, keyed_split("t"), "abc") is True
    assert one(spark, keyed_split("t", ratio=0.1), "abc") is False


@pytest.mark.parametrize(
    "line, msg, label",
    [("ham\ta\tb", "a", "ham"), ("ham", None, None), ("ham\t", "", "ham"), ("", None, None), (" spam\tx", "x", " spam")],
)
def test_fields(spark, line, msg, label):
    assert one(spark, message_field("t"), line) == msg
    assert one(spark, label_field("t"), line) == label


def test_strip_brackets(spark):
    assert one(spark, strip_brackets("t"), "https://example.com/?a[]=1") == "https://example.com/?a=1"
    assert one(spark, strip_brackets("t"), "[https://x.example.com/1]") == "https://x.example.com/1"


def test_train_test_split_is_complete_and_disjoint(spark, small):
    from blogsift.functions.sampling import train_test_split

    lines = spark.read.parquet(f"{small}/message_lines.parquet").select("value").distinct()
    for method in ("keyed", "random"):
        train, test = train_test_split(lines, "value", method=method)
        a = {r["value"] for r in train.collect()}
        b = {r["value"] for r in test.collect()}
        assert not (a & b) and len(a) + len(b) == lines.count()
