"""Spelling variants, license scan and fill-in-the-middle, against plain versions over invented texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from blogsift.llm import fill_in_middle, licenses, spelling

DOCS = "doc_id long, text string"


# Spelling variants ----------------------------------------------------------------------

def edits(word, letters):
    """All texts one edit away from ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word} | {a + c + b for a, b in cuts for c in letters}


@pytest.mark.parametrize("cell", [30, 4096])
def test_variants_equal_all_edits(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    rng = random.Random(1)
    counts = Counter()
    while len(counts) < 600:
        base = "".join(rng.choices("abcéß", k=rng.randrange(6, 9)))
        for word in [base, *rng.sample(sorted(edits(base, "abcéß")), 3)]:
            if len(word) >= 6:
                counts[word] = rng.choice([5, 6, 25, 26, 130, 130, 700])
    counts["q" * 300] = counts["q" * 301] = 5
    near = {w: edits(w, "abcéßq") & set(counts) for w in counts}
    forms = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[w]:
            forms[w] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    want = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    got = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert any(root(w) != forms.get(w, w) for w in counts)  # some chains have more than one link


def test_words_of_odd_texts(spark):
    texts = ["Straße STRAßE, straße", None, "", "12 _", "x" * 200_000, "house houses", "house's houses"]
    docs = spark.createDataFrame([(i, t, "no", 1) for i, t in enumerate(texts)], DOCS + ", word string, n int")
    got = dict(map(tuple, spelling.count_words(docs, min_count=1).collect()))
    assert got == {"straße": 3, "houses": 2, "x" * 200_000: 1}
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0


# Fill in the middle ---------------------------------------------------------------------

def test_every_text_comes_back(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "<P>", "x<M>y", "<<S", "P><S", "é🙂 ab", "word " * 100_000, *("".join(rng.choices("ab é🙂<SPM>\n", k=rng.randrange(40))) for _ in range(300))]
    docs = spark.createDataFrame([*((i, t, "own") for i, t in enumerate(texts)), (None, "a b c", "own"), (7, texts[7], "own")], DOCS + ", output string")
    rows = fill_in_middle.restore(fill_in_middle.rearrange(docs)).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "a b c" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert r["restored"] == text and r["n"] == len(re.findall("[A-Za-z]+|[^A-Za-z]", text))
        if r["form"] == "plain":
            assert r["output"] == text and r["prefix_chars"] is r["middle_chars"] is None
            continue
        prefix, rest = text[: r["prefix_chars"]], text[r["prefix_chars"] :]
        middle, suffix = rest[: r["middle_chars"]], rest[r["middle_chars"] :]
        assert r["output"] == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r["form"]]
        assert not re.search("<[PSM]>", text)
        assert not re.search("[A-Za-z]\0[A-Za-z]", "\0".join(filter(None, (prefix, middle, suffix))))  # no word is cut
    forms = Counter(r["form"] for r in rows)
    assert forms["psm"] > forms["spm"] > 0


def test_no_texts_to_rearrange(spark):
    assert fill_in_middle.restore(fill_in_middle.rearrange(spark.createDataFrame([], DOCS))).count() == 0


# Licenses -------------------------------------------------------------------------------

NAMED = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def test_named_and_borne_licenses(spark):
    mit, bsd = (next(text for label, text, _ in licenses.NOTICES if label == name) for name in ("mit", "bsd"))
    rng = random.Random(3)
    texts = {
        1: "The MIT License. mit-license, Apache\nLICENSE",
        2: "// " + mit.replace(", ", ",\n// "),
        3: "one two " + bsd.replace(" ", "\n * ") + " MIT license",
        4: " ".join(rng.sample(bsd.split(), len(bsd.split()))),  # the same words in another order
        5: None,
        6: "",
        7: " ... ",
        8: "mİt license général public license",
        9: "GNU General Public License " * 20_000,
        10: "Licensed under CC BY-NC 4.0.",
        11: bsd.replace("source and binary", "whatever and other"),  # lacks the key phrase
    }
    docs = spark.createDataFrame([*((i, t, "x") for i, t in texts.items()), (None, texts[1], "x")], DOCS + ", labels string")
    got = {r["doc_id"]: r for r in licenses.scan_licenses(docs, licenses.build_index(docs)).collect()}
    assert len(got) == 12 and tuple(got[None])[1:] == tuple(got[1])[1:]
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [(k, label) for phrase, label in NAMED.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        ends = (min(places)[0], max(places)[0]) if places else (None, None)
        assert tuple(got[i])[1:6] == (len(words), len(places), *ends, ",".join(sorted({label for _, label in places})))
    assert {i: r["labels"] for i, r in got.items() if i} == {1: "apache,mit", 2: "mit", 3: "bsd,mit", 4: "", 5: "", 6: "", 7: "", 8: "", 9: "gpl", 10: "cc-by-nc", 11: ""}
    assert all(0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"]) for r in got.values())


def test_no_texts_to_scan(spark):
    docs = spark.createDataFrame([], DOCS)
    assert licenses.scan_licenses(docs, licenses.build_index(docs)).count() == 0
