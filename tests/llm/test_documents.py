"""Operators on documents, over small invented texts with odd rows: nulls, empty and long texts, repeats, clashing names."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blogsift.llm import language, line_dedup, masked_lm, mixing, multiset_hash, near_duplicates, quality
from blogsift.llm.batches import BATCH, in_small_batches

DOCS = "doc_id long, text string"


def words(rng, n, letters="abcdefgh"):
    return [" ".join("".join(rng.choices(letters, k=4)) for _ in range(n))][0]


# Languages ------------------------------------------------------------------------------

@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(1)
    rows = [(i, words(rng, 30, letters), name) for i, (letters, name) in enumerate([("aeiou", "vowels"), ("bcdfg", "consonants")] * 20)]
    return language.fit_languages(spark.createDataFrame([*rows, (99, "zzz", None)], DOCS + ", lang string"))


def test_languages_of_odd_texts(spark, profiles):
    assert profiles.languages == ("consonants", "vowels")
    rows = [(1, "AEI oua eio"), (2, "bcd gfd"), (3, None), (4, ""), (5, "12 !?\n"), (6, "aeiou " * 200_000), (1, "AEI oua eio")]
    docs = spark.createDataFrame([(*r, 7.0) for r in rows], DOCS + ", score double")
    got = [(r["doc_id"], r["lang_pred"]) for r in language.identify_languages(docs, profiles).orderBy("doc_id").collect()]
    assert got == [(1, "vowels"), (1, "vowels"), (2, "consonants"), (3, "und"), (4, "und"), (5, "und"), (6, "vowels")]


def test_bundle_does_not_depend_on_the_batch():
    texts = ["abc abd", "", "xyz " * 150_000, None, "é è"]
    together = language.bundle(texts, 64, 1)
    assert np.allclose(together, np.vstack([language.bundle([t], 64, 1) for t in texts]), rtol=1e-4)


def test_languages_without_labels(spark):
    empty = language.fit_languages(spark.createDataFrame([], DOCS + ", lang string"))
    got = language.identify_languages(spark.createDataFrame([(1, "abc")], DOCS), empty).first()
    assert (got["lang_pred"], got["score"]) == ("und", 0.0)


# Near duplicates ------------------------------------------------------------------------

def brute_force_components(rows, size, percent):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()

    sets = [(i, shingles(t)) for i, t in rows]
    owner = {i: i for i, _ in rows}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if x and y and 100 * len(x & y) >= percent * len(x | y) and owner[a] != owner[b]:
            low, high = sorted((owner[a], owner[b]))
            owner = {k: low if v == high else v for k, v in owner.items()}
    return owner, {i: len(s) for i, s in sets}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "ONE  two"), (905, "one"), (906, "é É x y")]
    for group in range(12):
        base = words(rng, 60).split()
        for copy in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                own[rng.randrange(len(own))] = "changed"
            rows.append((group * 20 + copy, " ".join(own)))
    rng.shuffle(rows)
    want, sizes = brute_force_components(rows, 3, 85)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), words=3, percent=85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == want and len(got) == len(rows)
    assert {r["doc_id"]: r["n_shingles"] for r in got} == sizes
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


@pytest.mark.parametrize("size, percent, length", [(3, 85, 8), (5, 80, 8)])
def test_short_texts_at_the_threshold_are_linked(spark, size, percent, length):
    """One more word makes 6 of 7, or 4 of 5, shingles common."""
    rng = random.Random(14)
    texts = [words(rng, length, "abcdefghijklmnopqrst") for _ in range(5000)]
    rows = [(2 * i + k, t + " end" * k) for i, t in enumerate(texts) for k in (0, 1)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS), words=size, percent=percent)
    assert got.where("component_id = doc_id - doc_id % 2").count() == len(rows)


def test_similar_documents_are_not_written_out_as_pairs(spark):
    """Of 400 documents in one bucket, alike enough to be compared, each leaves about one link and not 399."""
    links = near_duplicates.spanning(np.arange(400), np.arange(400), [np.arange(400)] * 400)
    assert len(links) < 800
    rows = [(band, i, i, [7 if i < 400 else -1] * 6) for band in (1, 2) for i in range(401)]
    apart = spark.createDataFrame(rows, "band long, id long, component long, signature array<long>")
    near = near_duplicates.neighbourhoods(apart, 0.6).collect()
    assert sorted(map(tuple, near)) == [(i, 0) for i in range(400)]


def test_estimates_of_many_equal_those_of_pairs(spark):
    bits = np.random.default_rng(5).integers(-(2**63), 2**63, (4, 6), dtype=np.int64)
    bits[1, :5] = bits[0, :5]
    pairs = spark.createDataFrame([(bits[i].tolist(), bits[j].tolist()) for i in range(4) for j in range(4)], "one array<long>, other array<long>")
    want = [r[0] for r in pairs.select(near_duplicates.estimate("one", "other")).collect()]
    assert near_duplicates.likeness(bits.view(np.uint64)).ravel() == pytest.approx(want)


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["component_id"] for r in near_duplicates.components(edges).collect()} == {0}


def test_no_documents(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# Language model -------------------------------------------------------------------------

def test_neighbours_help_to_predict_words(spark):
    rng = random.Random(3)
    texts = [" ".join(f"{a}1 {a}2 {a}3" for a in rng.choices("pqrstuvw", k=60)) for _ in range(300)]
    model = masked_lm.fit_masked_model(spark.createDataFrame(list(enumerate(texts)), DOCS))
    odd = [(1, texts[0]), (2, " ".join(rng.sample(texts[0].split(), 180))), (3, None), (4, " "), (5, "unseen")]
    got = {r["doc_id"]: r for r in masked_lm.score_texts(spark.createDataFrame(odd, DOCS), model).collect()}
    assert got[1]["per_word"] > got[2]["per_word"] + 0.5  # the same words in another order
    assert got[1]["log_likelihood"] == pytest.approx(got[1]["per_word"] * 180)
    assert [(got[i]["n_words"], got[i]["log_likelihood"], got[i]["per_word"]) for i in (3, 4)] == [(0, 0.0, None)] * 2
    assert got[5]["per_word"] < got[1]["per_word"]


def test_the_trained_network_makes_the_score(spark):
    rng = random.Random(15)
    texts = [" ".join(f"{a}1 {a}2 {a}3" for a in rng.choices("pqrstuvw", k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    trained = masked_lm.fit_masked_model(docs, pairs=False)
    untrained = masked_lm.MaskedModel(trained.vocabulary, masked_lm._start(trained.vocabulary), None)
    scores = [masked_lm.score_texts(docs, m).agg(F.avg("per_word")).first()[0] for m in (trained, untrained)]
    assert scores[0] > scores[1] + 1 and scores[1] == pytest.approx(-np.log(24), abs=0.3)  # 24 words, equally frequent


def test_every_place_of_short_texts_is_learnt(spark):
    rng = random.Random(5)
    texts = [" ".join(f"{a}{k}" for k in range(16)) for a in rng.choices("pqrstuvw", k=2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1)
    scores = masked_lm.score_texts(docs, masked_lm.fit_masked_model(docs))
    assert scores.agg(F.min("per_word")).first()[0] > -4  # every word has a share of 1 in 128, log -4.9


def test_rare_words_are_told_apart_by_their_neighbours(spark):
    rows = [(i, f"x{i % 12000} y{i % 12000}") for i in range(36000)]
    model = masked_lm.fit_masked_model(spark.createDataFrame(rows, DOCS))
    asked = spark.createDataFrame([(k, f"x{k} y{k}") for k in range(20)] + [(100 + k, f"x{k} y{k + 1}") for k in range(20)], DOCS)
    got = {r["doc_id"]: r["per_word"] for r in masked_lm.score_texts(asked, model).collect()}
    assert all(got[k] > got[100 + k] + 1 for k in range(20))


# Repeated lines -------------------------------------------------------------------------

def test_repeated_runs(spark):
    rows = [(1, "a b c\nd e f\n\ng h i\nx"), (2, "q\na b c\nd e f\ng h i\nz"), (3, "\n".join(["r r r"] * 5)), (4, None), (5, ""), (6, "a b c\nd e f"), (7, "a b c"), (None, "a b c\nd e f")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], DOCS + ", start string")
    got = {r["doc_id"]: (r["text"], r["lines_removed"], r["start"]) for r in line_dedup.remove_repeated_runs(docs, min_words=6).collect()}
    want = {1: (rows[0][1], 0), 2: ("q\nz", 3), 3: ("r r r\nr r r", 3), 4: (None, 0), 5: ("", 0), 6: ("", 2), 7: ("a b c", 0), None: ("a b c\nd e f", 0)}
    assert got == {k: (*v, "kept") for k, v in want.items()}


def test_every_repeated_run_goes_and_every_line_stays_once(spark):
    rng = random.Random(6)
    lines = [words(rng, rng.choice([1, 3, 8])) for _ in range(40)]
    texts = []
    for _ in range(60):
        start = rng.randrange(30)
        texts.append("\n".join([*rng.choices(lines, k=3), *lines[start : start + rng.randrange(8)], *rng.choices(lines, k=2)]))
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = [r["text"].split("\n") for r in line_dedup.remove_repeated_runs(docs, min_words=12).orderBy("doc_id").collect()]
    seen, want = set(), []
    for text in texts:
        own, drop = text.split("\n"), set()
        runs = [(i, j) for i in range(len(own)) for j in range(i, len(own)) if len(" ".join(own[i : j + 1]).split()) >= 12]
        for i, j in runs:
            if tuple(own[i : j + 1]) in seen:
                drop |= set(range(i, j + 1))
        seen |= {tuple(own[i : j + 1]) for i, j in runs}
        want.append(drop)
    for text, own, drop in zip(texts, got, want):
        kept = [line for i, line in enumerate(text.split("\n")) if i not in drop]
        assert len(own) <= max(1, len(kept))  # more may go where a text repeats itself
    assert {line for own in got for line in own if line} == {line for text in texts for line in text.split("\n")}


# Quality --------------------------------------------------------------------------------

def test_quality_of_held_out_texts(spark):
    rng = random.Random(8)
    good = [words(rng, 40).capitalize() + "." for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in words(rng, 40).split()) for _ in range(30)] + [" ".join([words(rng, 1)] * 40) for _ in range(30)]
    rows = [(i, t, int(i % 2 == 0)) for i, t in enumerate(x for pair in zip(good, bad) for x in pair)]
    model = quality.fit_quality(spark.createDataFrame([*rows[:80], (500, "x", None), (501, "y", 3)], DOCS + ", quality int"))
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows[80:]), (600, None), (601, ""), (602, "Word " * 100_000)], DOCS)
    got = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((got[i] >= 0.7) == (q == 1) for i, _, q in rows[80:])
    assert got[600] == got[601] and all(0 <= s <= 1 for s in got.values())


def test_quality_without_both_labels(spark):
    model = quality.fit_quality(spark.createDataFrame([(1, "a b", 1)], DOCS + ", quality int"))
    assert quality.score_quality(spark.createDataFrame([(1, "a")], DOCS), model).first()["score"] == 0.5


# Fingerprints ---------------------------------------------------------------------------

def test_fingerprints_of_edited_texts(spark):
    rows = [(5, "ab\ncd"), (9, "cd\nab"), (7, None), (2, "é🙂xyz"), (1, "")]
    got = {r["doc_id"]: r for r in multiset_hash.fingerprint_edits(spark.createDataFrame(rows, DOCS)).collect()}
    order = sorted(rows, reverse=True)
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert (got[i]["n_chars"], got[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert got[5]["fingerprint"] == got[9]["fingerprint"] and got[7]["fingerprint"] == got[1]["fingerprint"]
    assert len({r["fingerprint"] for r in got.values()}) == 3


def test_vectors_add_up_and_tell_likeness(spark):
    rng = random.Random(9)
    a, b = ("\n".join(words(rng, 5) for _ in range(80)) for _ in range(2))
    half = "\n".join(a.split("\n")[:40] + b.split("\n")[:40])
    rows = spark.createDataFrame([(a, b, a + "\n" + b, half)], "a string, b string, both string, half string")
    for name in rows.columns:
        rows = multiset_hash.with_vector(rows, name, f"v_{name}")
    likeness = [multiset_hash.likeness("v_a", f"v_{c}").alias(c) for c in ("a", "b", "half")]
    r = rows.select("v_a", "v_b", "v_both", *likeness).first()
    lanes = 2 * multiset_hash.IDENTITY
    assert [(x + y) % 2**32 for x, y in zip(r["v_a"][:lanes], r["v_b"][:lanes])] == r["v_both"][:lanes]
    assert r["a"] == 1 and r["b"] < 0.4 and 0.2 < r["half"] < 0.8


def test_paragraphs_in_any_order_and_updates(spark):
    rng = random.Random(12)
    parts = ["Title", "Text.", "One, two; three!", "", "...", "a|b: c?", "Text."]
    shuffled = rng.sample(parts, len(parts))
    rows = spark.createDataFrame([("\n".join(parts), "\n".join(shuffled), "\n".join(parts[:3]), "\n".join(parts[3:]))], "a string, b string, start string, rest string")
    for name in rows.columns:
        rows = multiset_hash.with_vector(rows, name, f"v_{name}")
    r = rows.select("*", multiset_hash.add("v_start", "v_rest").alias("sum"), multiset_hash.subtract("v_a", "v_start").alias("difference")).first()
    assert r["v_a"] == r["v_b"] == r["sum"] and r["difference"] == r["v_rest"]


def test_clustered_ids_fall_into_even_ranges(spark):
    rows = spark.createDataFrame([(i,) for i in [*range(1000), 10**15, *range(10**12, 10**12 + 1000), None]], "id long")
    part = multiset_hash.id_range("id", multiset_hash.id_cuts(rows, "id"))
    sizes = [r["count"] for r in rows.groupBy(part.alias("part")).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 200


def test_likeness_without_clauses(spark):
    rows = multiset_hash.with_vector(multiset_hash.with_vector(spark.createDataFrame([("", ".")], "a string, b string"), "a", "v"), "b", "w")
    assert rows.select(multiset_hash.likeness("v", "w"), multiset_hash.likeness("v", "v")).first()[:] == (0.0, 1.0)


# Mixing ---------------------------------------------------------------------------------

def test_targets_fill_up_to_twice_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 30), (None, 0), ("d", 500)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 2310 words by weight: a (5), b (2), c (1), d (5) and null (2); a, c, d and null are full.
    assert got == pytest.approx({"a": 20, "b": 1230, "c": 60, "d": 1000, None: 0})


def test_mixing_report_counts_what_is_in_the_mix(spark):
    docs = spark.createDataFrame([(i, "a b c", "xy"[i % 2]) for i in range(40)] + [(0, "a b c", "x")], DOCS + ", source string")
    mixture = mixing.plan_mixture(docs)
    whole = mixing.mixture_report(docs, mixture)
    assert whole.count() == 41 and whole.select(F.sum("taken")).first()[0] == mixing.mix(docs, mixture).count() * 3
    part = mixing.Mixture(mixture.sources, mixture.blocks.where("source = 'x'"), mixture.seed)  # no shard takes y
    taken = {r[0]: r[1] for r in mixing.mixture_report(docs, part).groupBy(F.col("doc_id") % 2).agg(F.sum("taken")).collect()}
    assert taken[0] > 0 and taken[1] == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(10)
    rows = [(i, words(rng, rng.randrange(1, 9)), rng.choice(["x", "x", "x", "x", "y", "z", None])) for i in range(3000)] + [(3000, None, "x"), (3001, "", None)]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    mixture = mixing.plan_mixture(docs, shard_words=4000)
    report = mixing.mixture_report(docs, mixture).join(docs.select("doc_id", "source"), "doc_id")
    for r in report.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("all"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect():
        assert r["size"] == r["all"] and abs(r["taken"] - r["target"]) <= 8
    assert report.where("taken > 2 * size").count() == 0
    mixed = mixing.mix(docs, mixture)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count("text"))).first()[0] == report.select(F.sum("taken")).first()[0]
    again = mixing.mixture_report(docs.repartition(7), mixing.plan_mixture(docs.repartition(3), shard_words=4000))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixing.mixture_report(docs, mixture).collect()))
    shards = [s["shard"] for r in mixture.blocks.collect() for s in r["shards"]]
    counts = np.bincount(shards)
    assert len(counts) == 8 and counts.max() - counts.min() <= 1


# Pipeline -------------------------------------------------------------------------------

def test_near_copies_without_or_with_repeated_ids(spark):
    rng = random.Random(13)
    a, b, c = (words(rng, 40) for _ in range(3))
    docs = spark.createDataFrame([(None, a), (None, b), (3, b), (3, b), (7, c), (7, c), (8, c), (9, None)], DOCS)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(None, a), (3, b), (7, c), (9, None)], key=str)


def test_documents_without_any_language_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "é", None)], DOCS + ", lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_language(spark, docs, "").collect()} == {1, 4}


def test_long_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    texts = spark.range(0, 300, 1, 1).select("id", F.expr("repeat('word ', 20000)").alias("text"))
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], names=["size"]) for b in batches)
    try:
        spark.conf.unset(name)
        found = [r["size"] for r in in_small_batches(texts).mapInArrow(sizes, "size long").collect()]
        assert sum(found) >= 30_000_000 and max(found) <= 2 * BATCH
        spark.conf.set(name, "4m")  # the user's own setting stays
        in_small_batches(texts)
        assert spark.conf.get(name) == "4m"
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
