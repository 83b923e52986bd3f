"""Explaining, comparing and tuning post classifiers, term trends and registry repair, worked out by hand."""

import datetime as dt
import functools
import hashlib
import math
import re

import pytest

from blogsift.operators.naive_bayes import NaiveBayesModel
from blogsift.operators.registry import repaired_urls
from blogsift.operators.trends import term_trends
from blogsift.plans import posts, registration, selection
from blogsift.schemas import REGISTRY, TOKENS
from blogsift.sources.models import load_model

WHEN = dt.datetime(2026, 1, 1)


def registrations(spark, rows):
    return spark.createDataFrame([(job, url, "system", WHEN) for job, url in rows], REGISTRY)


@pytest.fixture(scope="module")
def labelled(spark):
    """Twenty posts of each class that one term tells apart, and five normal ones that look like spam."""
    names = {**{f"n{i}": "a" for i in range(20)}, **{f"odd{i}": "b" for i in range(5)}}
    spam = {f"s{i}": "b" for i in range(20)}
    table = lambda terms: spark.createDataFrame([(u, t, "NNG", 0) for u, t in terms.items()], TOKENS)
    return registrations(spark, [(1, u) for u in names] + [(2, u) for u in spam]), table(names), table(spam)


def test_both_models_are_compared_on_the_same_held_out_posts(labelled):
    held_out = [r["url"] for r in labelled[0].collect() if int(hashlib.md5(f"1100:{r['url']}".encode()).hexdigest()[:8], 16) >= 0.7 * 2**32]
    spam, odd = (sum(u.startswith(p) for u in held_out) for p in ("s", "odd"))
    want = (len(held_out), spam, 0, odd, 1 - odd / len(held_out))
    got = {r["model"]: tuple(r)[1:] for r in selection.compare_post_models(*labelled).collect()}
    assert got == {"naive_bayes": pytest.approx(want), "logistic_regression": pytest.approx(want)}


def test_equally_good_widths_give_the_smallest(spark, labelled, workdir):
    got = sorted(map(tuple, selection.tune_posts_nb(*labelled, f"{workdir}/best", widths=(1000, 100)).collect()))
    assert got == [(100, 45, 40, 40 / 45, True), (1000, 45, 40, 40 / 45, False)]
    assert load_model(spark, f"{workdir}/best", kind="naive_bayes", width=100, hash_name="java").width == 100


def test_widths_are_tuned_on_features_made_once(spark, workdir, monkeypatch):
    """Posts registered twice or under both jobs, without a term, and tokens without a text or tag."""
    names = {**{f"p{i}": "abc"[i % 3] for i in range(18)}, "blank": " "}
    tokens = spark.createDataFrame([(u, n, "NNG", 0) for u, n in names.items()] + [("p1", None, "NNG", 1), ("untagged", "a", None, 0)], TOKENS)
    rows = [(1 + (n == "b"), u) for u, n in names.items()]
    registry = registrations(spark, rows + rows[:4] + [(2, "p0"), (2, "blank"), (1, "untagged"), (1, "gone")])
    made, make = [], posts.materialised_features
    monkeypatch.setattr(posts, "materialised_features", lambda *args: made.append(args) or make(*args))
    got = {r["width"]: (r["n_examples"], r["n_correct"]) for r in selection.tune_posts_nb(registry, tokens, tokens, f"{workdir}/best", widths=(2, 50)).collect()}
    assert len(made) == 1

    fold = lambda u: int(hashlib.md5(f"1100:{u}".encode()).hexdigest()[:8], 16) % 3
    examples = [(r["url"], r["job_id"] - 1.0) for r in registry.collect() if r["url"] in names]
    for width in (2, 50):
        correct = 0
        for url, label in examples:
            score = []
            for y in (0.0, 1.0):
                learned = [names[u] for u, other in examples if other == y and fold(u) != fold(url)]
                terms = [ord(n) % width for n in learned if n != " "]
                prior = math.log((len(learned) + 1) / (sum(fold(u) != fold(url) for u, _ in examples) + 2))
                score.append(prior + (math.log((terms.count(ord(names[url]) % width) + 1) / (len(terms) + width)) if names[url] != " " else 0))
            correct += float(score[1] > score[0]) == label
        assert got[width] == (len(examples), correct)


def test_term_trends(spark):
    dates = [("p", 1), ("p", 3), ("q", 2), ("r", 4), ("undated", None), ("no tokens", 3)]
    registry = spark.createDataFrame([(3, u, None, m and dt.datetime(2026, m, 1)) for u, m in dates], REGISTRY)
    words = [("p", "a"), ("p", "a"), ("q", "a"), ("q", "b"), ("r", "a"), ("undated", "a"), ("unregistered", "a")]
    tokens = spark.createDataFrame([(u, n, "NNG", 0) for u, n in words] + [("no tokens", ".", "SF", 0)], TOKENS)
    got = sorted((r["month"].month, r["name"], r["n_posts"], r["share"], r["previous_share"]) for r in term_trends(registry, tokens).collect())
    assert got == [(1, "a", 1, 1.0, None), (2, "a", 1, 1.0, 1.0), (2, "b", 1, 1.0, 0.0), (4, "a", 1, 1.0, None)]


def test_registry_repair(spark, workdir):
    tokens = spark.createDataFrame([(u, "a", "NNG", 0) for u in ("https://x/A", "https://x/A", "https://x/b", "https://x/[b]", "c")], TOKENS)
    stored = ["https://x/A", "[HTTPS://x/A] ", "[HTTPS://x/A] ", "https://x/a", "https://x/b ", "https://x/b", " [c", ""]
    registry = registrations(spark, [(3, u) for u in stored])
    fixed = registration.repair_registry(registry, tokens, tokens, path=f"{workdir}/registry")
    want = ["exact", "repaired", "repaired", "unmatched", "ambiguous", "exact", "repaired", "unmatched"]
    urls = ["https://x/A"] * 3 + stored[3:6] + ["c", ""]
    assert sorted((r["registered_url"], r["status"], r["url"]) for r in fixed.collect()) == sorted(zip(stored, want, urls))
    again = repaired_urls(fixed.select(*registry.columns), tokens)
    assert sorted(r["url"] for r in again.collect()) == sorted(urls)


def test_repair_works_out_keys_for_distinct_urls_only(spark, workdir):
    """Token rows are read once and not filtered by key; a missing URL is like no other, not even the empty one."""
    spark.createDataFrame([(u, "a", "NNG", 0) for u in ("x", "x", "[y]", None)], TOKENS).write.parquet(f"{workdir}/tokens")
    tokens = spark.read.parquet(f"{workdir}/tokens")
    fixed = repaired_urls(registrations(spark, [(3, "x"), (3, "y"), (3, ""), (3, "[]"), (3, None)]), tokens)
    assert sorted((r["registered_url"], r["status"], r["url"]) for r in fixed.collect()) == [
        ("", "unmatched", ""), ("[]", "unmatched", "[]"), ("x", "exact", "x"), ("y", "repaired", "[y]")
    ]
    filters = [line for line in fixed._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("translate" in line for line in filters)
