"""Golden cases for Naive Bayes, logistic regression and TF-IDF, and the model store."""

import math

import numpy as np
import pytest

from blogsift.functions import split_words
from blogsift.operators import logistic, naive_bayes
from blogsift.operators.features import apply_idf, fit_idf, hashed_counts, term_rows
from blogsift.functions.text import tokenize_words
from blogsift.sources.models import ModelMismatch, load_model, save_model

# Five invented training texts: label 0 for the first two, label 1 for the rest.
TRAIN = [(0, 0.0, "win cash now"), (1, 0.0, "win win prize"), (2, 1.0, "lunch at noon"), (3, 1.0, "see you at lunch"), (4, 1.0, "call me now")]
PROBES = [(10, "win prize"), (11, "lunch now"), (12, "zebra")]


@pytest.fixture(scope="module")
def train_frames(spark):
    docs = spark.createDataFrame(TRAIN, "id long, label double, text string")
    feats = hashed_counts(docs, ["id"], split_words("text"), 1000)
    return docs.select("id", "label"), feats


def probe_rows(spark):
    probes = spark.createDataFrame(PROBES, "id long, text string")
    return term_rows(probes, ["id"], split_words("text"), 1000, outer=True)


def test_naive_bayes_golden(spark, train_frames):
    examples, feats = train_frames
    model = naive_bayes.fit_naive_bayes(examples, feats, ["id"], 1000)
    assert model.log_prior == pytest.approx([math.log(3 / 7), math.log(4 / 7)])
    theta = np.asarray(model.log_theta)
    rows = probe_rows(spark).collect()
    scores = {}
    for pid in (10, 11, 12):
        buckets = [r["bucket"] for r in rows if r["id"] == pid]
        scores[pid] = [model.log_prior[c] + sum(theta[c, b] for b in buckets) for c in range(2)]
    assert scores[10] == pytest.approx([-12.595331, -14.395027], abs=1e-6)
    assert scores[11] == pytest.approx([-13.981625, -12.603268], abs=1e-6)
    assert scores[12] == pytest.approx([-7.761035, -7.477321], abs=1e-6)
    preds = dict(naive_bayes.predict_terms(probe_rows(spark), ["id"], model).collect())
    assert preds == {10: 0.0, 11: 1.0, 12: 1.0}


def test_logistic_golden(spark, train_frames):
    examples, feats = train_frames
    arrays = logistic.example_arrays(examples, feats, ["id"])
    win = 724
    one = logistic.fit_logistic(arrays, 1000, iterations=1)
    assert one.weights[win] == pytest.approx(-0.3, abs=1e-9)
    model = logistic.fit_logistic(arrays, 1000, iterations=100)
    assert model.weights[win] == pytest.approx(-1.466735, abs=1e-6)
    w = np.asarray(model.weights)
    rows = probe_rows(spark).collect()
    margins = {pid: sum(w[r["bucket"]] for r in rows if r["id"] == pid and r["bucket"] is not None) for pid in (10, 11, 12)}
    assert margins[10] == pytest.approx(-1.847957, abs=1e-6)
    assert margins[11] == pytest.approx(1.139680, abs=1e-6)
    assert margins[12] == pytest.approx(0.0, abs=1e-12)
    preds = dict(logistic.predict_margin(probe_rows(spark), ["id"], model).collect())
    assert preds == {10: 0.0, 11: 1.0, 12: 0.0}


def brute_force_gd(x: np.ndarray, y: np.ndarray, iterations: int, step=1.0, reg=0.01, tol=0.001) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for t in range(1, iterations + 1):
        g = ((1 / (1 + np.exp(-(x @ w))) - y)[:, None] * x).mean(axis=0)
        w_new = w * (1 - step * reg / math.sqrt(t)) - step * g / math.sqrt(t)
        diff = np.linalg.norm(w_new - w)
        w = w_new
        if t > 1 and diff < tol * max(np.linalg.norm(w_new), 1.0):
            break
    return w


def test_logistic_matches_dense_descent(spark):
    rng = np.random.default_rng(7)
    width, n = 16, 60
    x = rng.poisson(0.6, size=(n, width)).astype(float)
    y = (x[:, :4].sum(axis=1) > x[:, 4:8].sum(axis=1)).astype(float)
    rows = [(i, float(y[i]), j, float(x[i, j])) for i in range(n) for j in range(width) if x[i, j] > 0]
    feats = spark.createDataFrame(rows, "id long, label double, bucket int, tf double")
    examples = spark.createDataFrame([(i, float(y[i])) for i in range(n)], "id long, label double")
    model = logistic.fit_logistic(logistic.example_arrays(examples, feats.drop("label"), ["id"]), width, 100)
    assert np.asarray(model.weights) == pytest.approx(brute_force_gd(x, y, 100), abs=1e-9)


def test_tfidf_golden(spark):
    sentences = spark.createDataFrame([(1, "red fish blue fish"), (2, "red boat"), (3, "red sky")], "id long, s string")
    tf = hashed_counts(sentences, ["id"], tokenize_words("s"), 20)
    idf = {r["bucket"]: r["idf"] for r in fit_idf(tf, 3, 20).collect()}
    assert idf[5] == pytest.approx(0.0)
    for b in (12, 13, 14, 16):
        assert idf[b] == pytest.approx(0.693147, abs=1e-6)
    assert idf[0] == pytest.approx(math.log(4.0))
    weights = {(r["id"], r["bucket"]): r["tfidf"] for r in apply_idf(tf, fit_idf(tf, 3, 20)).collect()}
    assert weights[(1, 16)] == pytest.approx(1.386294, abs=1e-6)


def test_model_round_trip(spark, train_frames, workdir):
    examples, feats = train_frames
    model = naive_bayes.fit_naive_bayes(examples, feats, ["id"], 1000, class_names=["spam", "ham"])
    path = f"{workdir}/nb"
    save_model(spark, model, path)
    loaded = load_model(spark, path, kind="naive_bayes", width=1000, hash_name="java")
    assert loaded.labels == model.labels and loaded.class_names == ["spam", "ham"]
    assert loaded.log_prior == model.log_prior
    assert np.array_equal(np.asarray(loaded.log_theta), np.asarray(model.log_theta))
    with pytest.raises(Exception):
        save_model(spark, model, path)
    with pytest.raises(ModelMismatch):
        load_model(spark, path, width=20)


def test_logistic_model_is_not_naive_bayes(spark, train_frames, workdir):
    examples, feats = train_frames
    lr = logistic.fit_logistic(logistic.example_arrays(examples, feats, ["id"]), 1000, iterations=3)
    path = f"{workdir}/lr"
    save_model(spark, lr, path)
    with pytest.raises(ModelMismatch):
        load_model(spark, path, kind="naive_bayes")
    again = load_model(spark, path, kind="logistic")
    assert again.weights == lr.weights


def test_single_class_training_predicts_that_class(spark):
    docs = spark.createDataFrame([(1, 1.0, "a b"), (2, 1.0, "c")], "id long, label double, text string")
    feats = hashed_counts(docs, ["id"], split_words("text"), 1000)
    model = naive_bayes.fit_naive_bayes(docs.select("id", "label"), feats, ["id"], 1000)
    assert model.labels == [1.0]
    probes = spark.createDataFrame([(9, "zzz")], "id long, text string")
    preds = naive_bayes.predict_terms(term_rows(probes, ["id"], split_words("text"), 1000, outer=True), ["id"], model)
    assert preds.first()["prediction"] == 1.0


def test_accuracy_without_test_rows_is_null(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    row = naive_bayes.accuracy(empty).first()
    assert row["n_test"] == 0 and row["n_correct"] == 0 and row["accuracy"] is None


def test_descent_over_several_partitions(spark):
    rng = np.random.default_rng(11)
    width, n = 12, 90
    x = rng.poisson(0.7, size=(n, width)).astype(float)
    y = (x[:, :3].sum(axis=1) > x[:, 3:6].sum(axis=1)).astype(float)
    rows = [(float(y[i]), 1.0, [j for j in range(width) if x[i, j]], [float(v) for v in x[i] if v]) for i in range(n)]
    arrays = spark.createDataFrame(rows, "y double, mult double, b array<int>, v array<double>").repartition(5)
    model = logistic.fit_logistic(arrays, width, 40)
    assert np.asarray(model.weights) == pytest.approx(brute_force_gd(x, y, 40), abs=1e-9)
