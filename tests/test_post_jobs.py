"""Post jobs on small invented tables, with expected rows worked out by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blogsift.operators import naive_bayes
from blogsift.operators import tokens as token_ops
from blogsift.operators.predictions import model_disagreements
from blogsift.plans import posts
from blogsift.schemas import PREDICTIONS, REGISTRY, TOKENS
from blogsift.session import shared_dir

# The terms "a" and "b" fall into buckets 97 and 98.
NORMAL = [("n1", "a", "NNG", 0), ("n2", "a", "NNG", 0), ("n2", "a", "NNG", 1), ("n3", ".", "SF", 0), ("x", "b", "NNG", 0)]
SPAM = [("s1", "b", "NNG", 0), ("s2", "b", "NNG", 0), ("both", "b", "NNG", 0), ("x", "b", "VV", 0)]
JOBS = [(1, "n1"), (1, "n2"), (1, "n3"), (2, "s1"), (2, "both"), (3, "both"), (3, "n2"), (3, "x"), (3, "x"), (3, "missing"), (3, "n3")]


@pytest.fixture(scope="module")
def tables(spark):
    when = dt.datetime(2026, 1, 1)
    registry = spark.createDataFrame([(job, url, "system", when) for job, url in JOBS], REGISTRY)
    return registry, spark.createDataFrame(NORMAL, TOKENS), spark.createDataFrame(SPAM, TOKENS)


def test_logistic_training_takes_one_example_per_registration(tables):
    model = posts.train_posts_lr(*tables, iterations=1)
    # Normal: n1 (a), n2 (a twice).  Spam: s1, both for job 2, both and x twice for job 3 (b each).
    n = 7
    assert model.weights[97] == pytest.approx(-0.5 * (1 + 2) / n)
    assert model.weights[98] == pytest.approx(0.5 * 5 / n)
    assert sum(w != 0 for w in model.weights) == 2


def test_training_removes_its_feature_table_and_saves_the_accuracy(spark, tables, workdir):
    trained = posts.train_posts_nb(*tables, ratio=0.5, model_path=f"{workdir}/nb")
    report = posts.report_accuracy(trained)
    saved = spark.read.parquet(posts.accuracy_path(trained.path)).first().asDict()
    assert saved == report
    folder = trained.features.inputFiles()[0].rsplit("/", 1)[0]
    files = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = files.getFileSystem(spark._jsc.hadoopConfiguration())
    assert system.exists(files) and shared_dir(spark).split(":")[-1].strip("/") in folder
    trained.release()
    assert not system.exists(files)


def test_features_are_hashed_for_registered_posts_only(tables):
    registry, normal, _ = tables
    assert {r["url"] for r in posts.posts_of(normal, registry, (1,)).collect()} == {"n1", "n2", "n3"}
    plan = posts.post_features(posts.posts_of(normal, registry, (1,)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Generate") < plan.index("LeftSemi")


def test_larger_unions_of_tokens_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = spark.createDataFrame([("u", f"w{k % 30}", "NNG", k) for k in range(50)] + [("u", None, None, 0)] * 2, TOKENS)
    monkeypatch.setattr("blogsift.operators.tokens.ROWS_PER_TASK", 10)
    union = token_ops.union_tokens(rows, rows)
    assert union.rdd.getNumPartitions() == 11
    assert sorted(map(str, union.collect())) == sorted(map(str, rows.select("url", "name", "type").distinct().collect()))


def test_models_without_each_fold_equal_those_fitted_one_by_one(spark):
    examples = spark.createDataFrame(
        [("a", 0.0, 0), ("a", 0.0, 0), ("b", 0.0, 1), ("c", 1.0, 1), ("d", 1.0, 2), ("e", 0.0, 2)], "url string, label double, fold int"
    )
    hashed = spark.createDataFrame(
        [(u, y, h, 1.0 + k) for k, (u, y) in enumerate([("a", 0.0), ("b", 0.0), ("c", 1.0), ("d", 1.0), ("e", 0.0)]) for h in (-7, 3, 13)],
        "url string, label double, bucket int, tf double",
    )
    features, ids = posts.rebucket(hashed, 10), ["url", "label"]
    assert {r["bucket"] for r in features.collect()} == {3}
    models = naive_bayes.fit_without_each_fold(examples, features, ids, 3, 10, [0.0, 1.0])
    for fold, model in enumerate(models):
        others = examples.where(F.col("fold") != fold).select(*ids)
        assert model == naive_bayes.fit_naive_bayes(others, features, ids, 10, labels=[0.0, 1.0])
    assert naive_bayes.fit_without_each_fold(examples, hashed, ids, 3, [4, 10], [0.0, 1.0]) == {
        width: naive_bayes.fit_without_each_fold(examples, posts.rebucket(hashed, width), ids, 3, width, [0.0, 1.0]) for width in (4, 10)
    }
    one_by_one = [dict(((r["url"], r["label"]), r["prediction"]) for r in naive_bayes.predict_terms(features, ids, m).collect()) for m in models]
    at_once = naive_bayes.predict_terms(features, ids, models).collect()
    assert len(at_once) == 5 and all(r["prediction"] == [found[r["url"], r["label"]] for found in one_by_one] for r in at_once)


def test_top_terms_rank_by_count(spark):
    rows = [("u", n, "NNG", i) for i, n in enumerate("bbbaac")] + [("u", ".", "SF", 9)]
    top = token_ops.top_terms(spark.createDataFrame(rows, TOKENS), 2).collect()
    assert [(r["name"], r["count"]) for r in top] == [("b", 3), ("a", 2)]


def test_disagreement_of_any_two_results(spark):
    when = dt.datetime(2026, 1, 1)
    log = [("u", "a", 0.0), ("u", "b", 0.5), ("u", "c", 0.5), ("v", "a", 1.0), ("v", "b", 1.0)]
    got = model_disagreements(spark.createDataFrame([(*r, "system", when) for r in log], PREDICTIONS)).collect()
    assert sorted(map(tuple, got)) == [("u", "a", 0.0, "b", 0.5), ("u", "a", 0.0, "c", 0.5)]
