"""Odd inputs, written by hand: each case pins one decision about dirty or ambiguous data.

All rows here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from blogsift.operators import registry, tokens
from blogsift.operators.predictions import current_verdicts, model_disagreements
from blogsift.operators.stopwords import active_stopwords, list_stopwords
from blogsift.plans import posts
from blogsift.schemas import REGISTRY, TOKENS



def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def tok(spark, rows):
    return spark.createDataFrame(rows, TOKENS)


def reg(spark, rows):
    return spark.createDataFrame([(j, u, "system", None) for j, u in rows], REGISTRY)


def test_tag_filters(spark):
    df = tok(spark, [("u", "a", "NNG", 0), ("u", "b", "VV", 1), ("u", ".", "SF", 2), ("u", "c", None, 3), ("u", "d", "VV+EC", 4), ("u", None, "NNG", 5)])
    kept = sorted(r["pos"] for r in tokens.exclude_tags(df).collect())
    nouns = sorted(r["pos"] for r in tokens.keep_nouns(df).collect())
    assert kept == [0, 1, 4, 5] and nouns == [0, 5]


def test_documents_skip_posts_without_kept_tokens(spark):
    df = tok(spark, [("a", "x", "NNG", 1), ("a", "y", "NNG", 0), ("b", ".", "SF", 0), ("c", None, "NNG", 0)])
    docs = {r["url"]: r["text"] for r in tokens.assemble_documents(df).collect()}
    assert docs == {"a": "y x "}


def test_document_order_by_position_then_name_over_chunks(spark):
    rows = [("p", f"t{i % 7}", "NNG", (i * 37) % 50) for i in range(50)] + [("p", "new york", "NNG", 3), ("p", "a", "NNG", 3)]
    df = tok(spark, rows)
    want = "".join(n + " " for _, n in sorted((r[3], r[1]) for r in rows))
    for chunk in (1, 4, 2048):
        assert tokens.assemble_documents(df, chunk=chunk).first()["text"] == want


def test_null_token_dropped_and_spaced_token_split(spark):
    df = tok(spark, [("u", None, "NNG", 0), ("u", "new york", "NNG", 1)])
    feats = posts.post_features(df).where(F.col("bucket").isNotNull())
    assert feats.agg(F.sum("tf")).first()[0] == 2


def test_url_in_two_spam_jobs_gives_two_examples(spark):
    spam = tok(spark, [("s", "buy", "NNG", 0)])
    normal = tok(spark, [("n", "hi", "NNG", 0)])
    r = reg(spark, [(1, "n"), (2, "s"), (3, "s")])
    ex = posts.post_examples(r, normal, spam, spam_jobs=(2, 3))
    assert sorted((x["url"], x["label"]) for x in ex.collect()) == [("n", 0.0), ("s", 1.0), ("s", 1.0)]


def test_registry_urls_match_exactly(spark):
    df = tok(spark, [("https://example.com/?a[]=1", "x", "NNG", 0), ("https://q.example.com/it's", "y", "NNG", 0)])
    r = reg(spark, [(1, "https://example.com/?a=1"), (1, "https://q.example.com/it's"), (1, "HTTPS://q.example.com/it's")])
    got = {x["url"] for x in tokens.job_tokens(df, registry.job_urls(r, 1)).collect()}
    assert got == {"https://q.example.com/it's"}
    stripped = {x["stripped"] for x in registry.stripped_urls(reg(spark, [(3, "https://example.com/?a[]=1")])).collect()}
    assert stripped == {"https://example.com/?a=1"}
    assert tokens.tokens_for_url(df, "https://q.example.com/it's").count() == 1


def test_orphans_and_reasons(spark):
    normal = tok(spark, [("a", "x", "NNG", 0), ("b", ".", "SF", 0)])
    r = reg(spark, [(1, "a"), (1, "b"), (1, "[a]"), (1, "a ")])
    got = {(x["url"], x["reason"]) for x in registry.orphan_registry_urls(r, normal).collect()}
    assert got == {("b", "no_kept_tokens"), ("[a]", "no_rows"), ("a ", "no_rows")}


def test_stopword_flags(spark):
    sw = spark.createDataFrame([("the", "N"), ("The", "Y"), ("a", "n"), ("b", None), ("the ", "N")], "name string, del_yn string")
    assert list_stopwords(sw).count() == 5
    assert sorted(r["name"] for r in active_stopwords(sw).collect()) == ["the", "the "]


def test_current_verdict_ties(spark):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [("u", "m1", 0.0, "system", t0), ("u", "m1", None, "system", t1), ("u", "m1", 1.0, "system", t1), ("u", "m2", 0.0, "system", t1)]
    log = spark.createDataFrame(rows, "url string, model_id string, result double, reg_id string, reg_date timestamp")
    cur = {r["model_id"]: (r["result"], r["n_rows"]) for r in current_verdicts(log).collect()}
    assert cur == {"m1": (1.0, 3), "m2": (0.0, 1)}
    pairs = [tuple(r) for r in model_disagreements(log).collect()]
    assert pairs == [("u", "m1", 1.0, "m2", 0.0)]


@pytest.mark.parametrize("parts", [1, 8])
def test_examples_do_not_depend_on_partitioning(spark, small, parts):
    t = {n: spark.read.parquet(f"{small}/{n}.parquet").repartition(parts) for n in ("blog_registry", "post_tokens", "spam_tokens")}
    ex = posts.post_examples(t["blog_registry"], t["post_tokens"], t["spam_tokens"])
    base = posts.post_examples(*[spark.read.parquet(f"{small}/{n}.parquet") for n in ("blog_registry", "post_tokens", "spam_tokens")])
    assert sorted(map(tuple, ex.collect())) == sorted(map(tuple, base.collect()))


def test_sql_view_lookup_binds_the_url(spark, small):
    from blogsift.sources.tables import TableFolder

    folder = TableFolder(spark, small)
    folder.register_views(["post_tokens"])
    url = folder.post_tokens.select("url").first()["url"]
    via_sql = sorted(map(tuple, tokens.tokens_for_url_sql(spark, url).collect()), key=repr)
    via_frame = sorted(map(tuple, tokens.tokens_for_url(folder.post_tokens, url).collect()), key=repr)
    assert via_sql == via_frame
    assert tokens.tokens_for_url_sql(spark, "x' OR '1'='1").count() == 0
