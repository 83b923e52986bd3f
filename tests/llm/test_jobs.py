"""The ready-made jobs and the corpus pipeline, over a folder of small invented tables with odd rows."""

import random
import zlib

import pytest

import corpus_pipeline
from blogsift.llm import jobs

LETTERS = {"xx": "aeiou", "yy": "bcdfg"}
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def tables(scale=120):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(scale):
        lang, good = rng.choice(sorted(LETTERS)), i % 2
        words = ["".join(rng.choices(LETTERS[lang], k=4)) for _ in range(60)]
        docs.append((i, " ".join(words if good else [w.upper() + "!!" for w in words]), lang, rng.choice("st"), 0))
        labels.append((i, good, 0))
    odd = [None, "", " \n ", "12 ?", docs[0][1], docs[0][1] + " end", "word " * 30_000, "ab\n" + docs[2][1]]
    docs += [(1000 + i, text, None, None, None) for i, text in enumerate(odd)]
    pages = [(1, "https://a.example/", "<nav>x</nav><article>text</article>"), (2, None, None)]
    vectors = [(i, [rng.random() for _ in range(4)]) for i in range(60)] + [(100, None)]
    return {"documents": docs, "labels": labels, "pages": pages, "embeddings": vectors}


def write(spark, folder, rows):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(rows[name], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write(spark, str(tmp_path_factory.mktemp("tables")), tables())


PER_DOCUMENT = ["identify_languages", "near_duplicate_documents", "score_documents", "remove_repeated_passages", "classify_quality", "mix_sources", "tokenize_documents", "fill_in_the_middle", "scan_licenses"]


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_every_document_has_one_row(spark, folder, name):
    got = [r["doc_id"] for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got) == sorted(r[0] for r in tables()["documents"])


def test_predictions_of_held_out_documents_do_not_depend_on_their_labels(spark, folder, tmp_path):
    changed = tables()
    changed["labels"] = [(i, 1 - q if is_held_out(i) else q, t) for i, q, t in changed["labels"]]
    changed["documents"] = [(i, t, "zz" if is_held_out(i) else lang, s, n) for i, t, lang, s, n in changed["documents"]]
    other = write(spark, str(tmp_path), changed)
    for job in (jobs.identify_languages, jobs.classify_quality):
        rows = [sorted(map(tuple, job(spark, where).collect())) for where in (folder, other)]
        assert rows[0] == rows[1]
    truth = {r[0]: (r[2], r[0] % 2) for r in tables()["documents"] if r[0] < 1000 and is_held_out(r[0])}
    langs = {r["doc_id"]: r["lang_pred"] for r in jobs.identify_languages(spark, folder).where("held_out").collect()}
    good = {r["doc_id"]: (r["predicted"], r["score"]) for r in jobs.classify_quality(spark, folder).where("held_out").collect()}
    assert all(langs[i] == lang for i, (lang, _) in truth.items())
    assert all(good[i][0] == quality == (good[i][1] >= 0.7) for i, (_, quality) in truth.items())


def test_every_fiftieth_vector_is_searched_for(spark, folder):
    got = jobs.nearest_vectors(spark, folder).collect()
    assert {r["query_id"] for r in got} == {0, 50} and len(got) == 10


def test_pages_keep_their_address(spark, folder):
    assert sorted(map(tuple, jobs.extract_pages(spark, folder).collect())) == [(1, "https://a.example/", "text", 4), (2, None, "", 0)]


def test_no_shuffle_carries_texts_to_the_quality_classifier(spark, folder, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.quality, "fit_quality", lambda labelled: seen.append(labelled) or labelled)
    monkeypatch.setattr(jobs.quality, "score_quality", lambda docs, model: docs.withColumn("score", jobs.F.lit(0.5)))
    jobs.classify_quality(spark, folder)
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not [line for line in plan.split("\n") if "Exchange hash" in line and "text" in line]


def test_pipeline_over_odd_documents(spark, folder):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["language", "repeated lines", "near duplicates", "mixing", "tokens"]
    got = corpus_pipeline.run(spark, folder).collect()
    ids = {r["doc_id"] for r in got}
    assert not ids & {1000, 1001, 1002, 1003, 1004, 1005} and 1006 in ids  # without letters, and copies
    assert len(ids) > 60 and all(r["n_tokens"] == len(r["tokens"]) > 0 for r in got)


def test_pipeline_without_documents(spark, tmp_path):
    empty = write(spark, str(tmp_path), dict.fromkeys(SCHEMAS, []))
    assert corpus_pipeline.run(spark, empty).count() == 0
