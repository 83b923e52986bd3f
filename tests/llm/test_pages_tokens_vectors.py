"""Web pages, token ids and vector search, on small invented inputs with odd rows."""

import os
import random

import numpy as np
import pytest

from blogsift.llm import html_text, sentencepiece_codec, top_k

PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header>Site</header><nav><a href=x>menu</a></nav><div class="cookie-notice">we use</div>
<article class="post"><header><h1>Title &amp; more</h1></header><p>One <b>bo</b>ld&nbsp;<br>two &lt;x&gt; a < b</p><!-- no --><script>var a = "</p>";</script><ul><li>i1<li>i2</ul>
<form>f</form><div class="share">share</div><section class="comments"><p>hi</p></section></article><article class="comment">reader</article><aside>side</aside><footer>foot</footer></body></html>"""


def test_main_text_of_an_article():
    assert html_text.main_text(html_text.parse(PAGE), frozenset()) == "Title & more One bold two <x> a < b i1 i2"


def test_markup_repeated_on_a_host_goes(spark):
    box = "<div class=box><p>Visit our <i>other</i> site</p></div>"
    rows = [(i, f"https://Site.example/{i}", f"<body>{box}<div><p>text {i}</p></div></body>") for i in range(12)]
    rows += [(20, "https://other.example/", f"<body>{box}<p>b</p></body>"), (21, None, None), (22, "x", ""), (23, "https://site.example/a", "<p a='1>open <b>text")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    got = {r["page_id"]: (r["url"], r["text"], r["n_chars"]) for r in html_text.extract_text(pages).collect()}
    assert all(got[i][1:] == (f"text {i}", len(f"text {i}")) for i in range(12))
    assert got[20][1] == "Visit our other site b" and got[21] == (None, "", 0) and got[22] == ("x", "", 0) and got[23][1] == "open text"


def test_articles_that_many_pages_share_stay(spark):
    rows = [(i, f"https://a.example/{i}", f"<nav>{i}</nav><article><p>the same</p></article>") for i in range(15)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got} == {"the same"}


def test_lines_that_some_pages_of_a_large_site_share_stay(spark):
    rows = [(i, f"https://a.example/{i}", f"<p>menu</p><ul><li>{'Salt' if i < 12 else i}</li></ul><p>text {i}</p>") for i in range(60)]
    rows += [(100 + i, None, f"<p>menu</p><p>text {i}</p>") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Salt text 3" and got[20] == "20 text 20" and got[105] == "menu text 5"


@pytest.mark.parametrize("other", ["<article class=comment-body>reader</article>", "<aside><article>teaser</article></aside>"])
def test_articles_in_removed_parts_are_not_the_main_text(other):
    assert html_text.main_text(html_text.parse(f"<body><div class=content><p>own text</p></div>{other}</body>"), frozenset()) == "own text"


def test_the_article_keeps_what_only_sounds_like_an_aside():
    page = '<article><h1 class="social">Title</h1><p id="comment-on-law">one</p><section class="related-work"><p class="ad">two</p></section><div class="ad">buy</div></article>'
    assert html_text.main_text(html_text.parse(page), frozenset()) == "Title one two"


# Token ids ------------------------------------------------------------------------------

TEXTS = ["", " ", "  a  b ", "日本語 x", "a\nb\tc", "🙂🙂", "<s> </s>", "é ﬁ", "a   b    c ", "\0a \0", "word " * 5000, "x" * 3000, "a b"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_original_and_decode_to_the_text(spark, model):
    from sentencepiece import SentencePieceProcessor

    docs = spark.createDataFrame([*enumerate(TEXTS), (99, None), (12, "a b")], "doc_id long, text string")
    encoded = sentencepiece_codec.encode_texts(docs, model)
    original = SentencePieceProcessor(model_proto=model)
    rows = sentencepiece_codec.decode_tokens(encoded, model).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = TEXTS[r["doc_id"]] if r["doc_id"] < 99 else ""
        assert r["tokens"] == original.encode(text) and r["n_tokens"] == len(r["tokens"]) and r["restored"] and r["decoded"] == text


def test_texts_with_the_white_space_mark(model):
    rng = random.Random(5)
    codec = sentencepiece_codec.Codec(model)
    texts = ["b▁  t", "▁  a", *("".join(rng.choices(["a", "the", "▁", " ", "  ", "\n", "漢"], k=rng.randrange(12))) for _ in range(2000))]
    ids, offsets, same = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == codec.original.encode(texts)
    assert same.tolist() == ["▁" not in t for t in texts]


def test_unigram_model_with_byte_fallback():
    from sentencepiece import SentencePieceProcessor
    from sentencepiece import sentencepiece_model_pb2 as schema

    # A made-up vocabulary with hand-set scores.
    spec = schema.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), *((f"<0x{b:02X}>", 0, 6) for b in range(256)), *((p, s, 1) for p, s in [("▁", -3), ("a", -4), ("b", -4.5), ("ab", -5), ("▁a", -4.2), ("▁ab", -9), ("▁▁", -6)])]:
        spec.pieces.add(piece=piece, score=score, type=kind)
    spec.trainer_spec.model_type, spec.trainer_spec.byte_fallback, spec.trainer_spec.vocab_size = 1, True, len(spec.pieces)
    spec.normalizer_spec.remove_extra_whitespaces = True
    model = spec.SerializeToString()
    codec, original = sentencepiece_codec.Codec(model), SentencePieceProcessor(model_proto=model)
    texts = ["ab a  b", "abab ba", " é ", "", "aab"]
    ids, offsets, same = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [original.encode(t) for t in texts] and same.all()


# Vectors --------------------------------------------------------------------------------

def test_top_k_equals_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 320)]  # ties
    odd = [(400, None), (401, [1.0, None] + [0.0] * 6), (402, [float("nan")] * 8), (403, [float("inf")] * 8), (404, [1.0, 2.0]), (405, [1.0, 3.0])]
    vectors = spark.createDataFrame([*rows, *odd, rows[5]], "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 50 = 0 or vec_id > 400")
    got = {}
    for r in top_k.top_k(asked, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    for q in [i for i in whole if i % 50 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert got.pop(q) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == {404: [(1, 405, 256 * 256 * 7)], 405: [(1, 404, 256 * 256 * 7)]}


def test_top_k_without_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_k.top_k(none, none).count() == 0
