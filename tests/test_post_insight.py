"""Thresholds, model updates, label checks, campaigns, search and topics, against plain versions over small invented tables."""

import datetime as dt
import math
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from blogsift import catalog
from blogsift.operators import graph, topics
from blogsift.operators.naive_bayes import predict_terms
from blogsift.plans import labels, posts, thresholds, tfidf, updates
from blogsift.schemas import EXCLUDED_TAGS, REGISTRY, TOKENS
from blogsift.sources.models import load_model
from blogsift.sources.tables import TableFolder


def test_thresholds_equal_a_plain_count(spark):
    rng = random.Random(1)
    rows = [(float(rng.random() < 0.3), round(rng.gauss(0, 1), 1)) for _ in range(600)]
    rows += [(1.0, 2.5 + k) for k in range(3)]
    spam, normal = ([s for label, s in rows if label == side] for side in (1.0, 0.0))
    got = {r["threshold"]: tuple(r)[1:] for r in thresholds.rank_thresholds(spark.createDataFrame(rows, "label double, score double"), 5).collect()}
    want = {t: (sum(s >= t for s in spam), sum(s >= t for s in normal)) for t in {s for _, s in rows}}
    best = max((t for t, (_, n) in want.items() if 100 * n <= 5 * len(normal)), key=lambda t: (want[t][0], t))
    auc = sum((a > b) + (a == b) / 2 for a in spam for b in normal) / len(spam) / len(normal)
    assert got == {t: (*n, t == best, pytest.approx(auc)) for t, n in want.items()}


def test_thresholds_without_normal_posts_or_any(spark):
    scored = spark.createDataFrame([(1.0, 0.5)], "label double, score double")
    assert [tuple(r) for r in thresholds.rank_thresholds(scored).collect()] == [(0.5, 1, 0, True, None)]
    assert thresholds.rank_thresholds(scored.where("false")).count() == 0


def test_the_last_version_equals_a_model_trained_at_once(spark, small, workdir):
    t = TableFolder(spark, small)
    got = updates.update_spam_model(t.blog_registry, t.post_tokens, t.spam_tokens, workdir).orderBy("month").collect()
    dated = t.blog_registry.where("reg_date is not null")
    whole = posts.train_posts_nb(dated, t.post_tokens, t.spam_tokens, ratio=1.0)
    last = load_model(spark, updates.version_path(workdir, got[-1]["month"]), "naive_bayes", 1000)
    assert np.allclose(last.log_theta, whole.model.log_theta) and np.allclose(last.log_prior, whole.model.log_prior)
    assert [r["n_learned"] for r in got] == np.cumsum([0] + [r["n_tested"] for r in got])[:-1].tolist()
    assert got[0]["spam_found"] is None and sum(r["n_tested"] for r in got) == whole.examples.count()

    # The third month, tested by hand on a model of the first two.
    month = F.date_trunc("month", "reg_date")
    before = posts.train_posts_nb(dated.where(month < F.lit(got[2]["month"])), t.post_tokens, t.spam_tokens, ratio=1.0).model
    own = posts.examples_from_features(dated.where(month == F.lit(got[2]["month"])), whole.features)
    pairs = Counter((r["label"], r["prediction"]) for r in own.join(predict_terms(whole.features, ["url", "label"], before), ["url", "label"]).collect())
    assert tuple(got[2])[3:] == (pairs[1.0, 1.0], pairs[1.0, 0.0], pairs[0.0, 1.0])


def test_features_are_dealt_out_once_for_all_months(spark, workdir, monkeypatch):
    """A post registered in two months and twice in one, one without a term, one without a date."""
    day = lambda month: month and dt.datetime(2026, month, 5)
    dates = [("n1", 1), ("n2", 1), ("s1", 1), ("s1", 1), ("s1", 3), ("n1", 3), ("s2", 3), ("blank", 3), ("s3", None), ("gone", 2)]
    registry = spark.createDataFrame([(1 + (u[0] == "s"), u, None, day(m)) for u, m in dates], REGISTRY)
    terms = {"n1": "a", "n2": "a", "s1": "b", "s2": "b", "s3": "a", "blank": " "}
    tokens = spark.createDataFrame([(u, n, "NNG", 0) for u, n in terms.items()] + [("n2", None, "NNG", 1)], TOKENS)
    written, write = [], updates.materialise
    monkeypatch.setattr(updates, "materialise", lambda df, label: written.append(label) or write(df, label))
    got = updates.update_spam_model(registry, tokens, tokens, workdir).orderBy("month").collect()
    assert [(r["month"].month, *tuple(r)[1:]) for r in got] == [(1, 0, 4, None, None, None), (3, 4, 4, 2, 0, 0)]
    assert written == ["examples", "month-features"]


def test_no_dated_registration_gives_no_month(spark, workdir):
    registry = spark.createDataFrame([(1, "n", None, None)], REGISTRY)
    tokens = spark.createDataFrame([("n", "a", "NNG", 0)], TOKENS)
    assert updates.update_spam_model(registry, tokens, tokens, workdir).collect() == []


def test_posts_under_the_wrong_label(spark):
    """Two normal posts read like spam, one of them registered twice."""
    names = {**{f"n{i}": "a" for i in range(12)}, **{f"s{i}": "b" for i in range(12)}, "odd1": "b", "odd2": "b"}
    jobs = [(2 if u[0] == "s" else 1, u) for u in [*names, "odd1"]]
    registry = spark.createDataFrame([(j, u, None, None) for j, u in jobs], REGISTRY)
    tokens = spark.createDataFrame([(u, n, "NNG", 0) for u, n in names.items()], TOKENS)
    got = labels.find_mislabelled_posts(registry, tokens, tokens).collect()
    assert {(r["url"], r["label"], r["n_rows"]) for r in got} == {("odd1", 0.0, 2), ("odd2", 0.0, 1)} and all(r["doubt"] > 0 for r in got)


def test_components_of_a_long_chain_of_names(spark):
    order = [f"n{i:03}" for i in random.Random(2).sample(range(200), 200)]
    edges = spark.createDataFrame([*zip(order, order[1:]), ("own", "own")], "a string, b string")
    assert {(r["component_id"], r["count"]) for r in graph.connected_components(edges).groupBy("component_id").count().collect()} == {("n000", 200), ("own", 1)}


def test_search_equals_a_plain_ranking(spark, data_root):
    t = TableFolder(spark, f"{data_root}/odd")

    def words(text):
        return "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in unicodedata.normalize("NFC", text).lower()).split()

    rows = {tuple(r) for table in (t.post_tokens, t.spam_tokens) for r in table.collect()}
    held = defaultdict(Counter)
    for url, name, tag, _ in rows:
        if name is not None and tag is not None and tag not in EXCLUDED_TAGS:
            held[url].update(words(name))
    held = {u: c for u, c in held.items() if c}
    mean = sum(sum(c.values()) for c in held.values()) / len(held)
    spread = Counter(w for c in held.values() for w in c)
    want = {}
    for probe in t.probe_texts.collect():
        asked = set(words(probe["text"] or ""))
        scores = []
        for url, c in held.items():
            parts = [math.log(1 + (len(held) - spread[w] + 0.5) / (spread[w] + 0.5)) * 2.2 * c[w] / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in asked if w in c]
            if parts:
                scores.append((-round(sum(parts), 4), url))
        want |= {(probe["probe_id"], k + 1): (u, -s) for k, (s, u) in enumerate(sorted(scores)[:10])}
    got = {(r["probe_id"], r["rank"]): (r["url"], r["score"]) for r in catalog.search_posts(spark, f"{data_root}/odd").collect()}
    assert got and got.keys() == want.keys()
    assert all(abs(got[k][1] - want[k][1]) < 2e-4 for k in want)
    assert sum(got[k][0] == want[k][0] for k in want) >= 0.99 * len(want)  # scores that differ in the last digit may swap


def test_topics_explain_most_of_what_plain_clusters_do(spark, small, workdir):
    weights = tfidf.tfidf_posts(TableFolder(spark, small).post_tokens)
    got = {r["url"]: r["topic"] for r in catalog.group_posts_by_topic(spark, small, n_topics=5, terms_path=f"{workdir}/terms").collect()}
    urls = sorted(got)
    x = np.zeros((len(urls), 1000))
    for r in weights.collect():
        x[urls.index(r["url"]), r["bucket"]] = r["tfidf"]
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)

    def explained(groups):
        return 1 - sum(((x[groups == g] - x[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups)) / ((x - x.mean(axis=0)) ** 2).sum()

    centres = x[np.random.default_rng(1).permutation(len(x))[:5]]
    for _ in range(20):
        plain = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[plain == g].mean(axis=0) if (plain == g).any() else centres[g] for g in range(5)])
    assert set(got.values()) <= set(range(5)) and explained(np.array([got[u] for u in urls])) >= 0.85 * explained(plain)
    terms = spark.read.parquet(f"{workdir}/terms").collect()
    assert Counter(r["topic"] for r in terms) == dict.fromkeys(set(got.values()), 10)


def test_vectors_of_posts_are_made_without_python(spark):
    weights = spark.createDataFrame([("p", 7, 4.0), ("p", 2, 3.0), ("p", 5, 0.0), ("zero", 1, 0.0)], "url string, bucket int, tfidf double")
    vectors = topics.unit_vectors(weights, 10)
    assert dict(map(tuple, vectors.collect())) == {"p": SparseVector(10, {2: 0.6, 7: 0.8}), "zero": SparseVector(10, {})}
    assert "EvalPython" not in vectors._jdf.queryExecution().executedPlan().toString()


def test_no_posts_have_no_topics(spark):
    none = spark.createDataFrame([], "url string, bucket int, tfidf double")
    assert topics.group_by_topic(none, 1000).count() == 0
