"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1.  An n-gram of letters is bound into one vector by
rotating the letters' vectors by their place and multiplying them.  The vectors of a text's
n-grams are bundled (summed), and the text gets the language whose prototype, the bundle of its
sample texts, has the largest cosine with it.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import bounded_sample, in_small_batches, map_text, slices, text_column

SYMBOLS = 128  # word boundary, a to z, and 101 classes for the letters of other scripts
UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double"
CHUNK = 400_000  # characters handled at once
GRAMS = 8192  # n-gram vectors held at once


@functools.cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point: 0 for all that is not a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    points = np.arange(0x110000)
    latin = (points >= ord("a")) & (points <= ord("z"))
    return np.where(latin, points - ord("a") + 1, np.where(letters, 27 + points % 101, 0)).astype(np.uint8)


@functools.cache
def letter_vectors(width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, width))


def _sections(text: str):
    """Parts of a very long text, cut at white space where there is any, so that no word's n-grams change."""
    start = 0
    while len(text) - start > CHUNK:
        cut = max(text.rfind(" ", start, start + CHUNK), text.rfind("\n", start, start + CHUNK))
        cut = cut if cut > start else start + CHUNK
        yield text[start:cut]
        start = cut
    yield text[start:]


def bundle(texts: list[str | None], width: int, seed: int) -> np.ndarray:
    """One row per text: the sum of its letter 3-grams' vectors; zeros for a text without letters."""
    out = np.zeros((len(texts), width), np.float32)
    parts = [(i, part) for i, text in enumerate(texts) if text for part in _sections(text.lower())]
    letters = letter_vectors(width, seed)
    second, first = np.roll(letters, 1, axis=1), np.roll(letters, 2, axis=1)
    for a, b in slices([len(p) for _, p in parts], CHUNK, 256):
        owners = np.array([i for i, _ in parts[a:b]])
        rows, local = np.unique(owners, return_inverse=True)
        joined = "\0" + "\0".join(p for _, p in parts[a:b]) + "\0"
        symbols = symbol_table()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(local, [len(p) + 1 for _, p in parts[a:b]])
        owner = np.concatenate([owner[:1], owner])
        used = (symbols != 0) | np.concatenate([[True], symbols[:-1] != 0])
        symbols, owner = symbols[used].astype(np.int64), owner[used]
        inner = np.flatnonzero(symbols[1:-1]) + 1  # a gram's middle is a letter: none spans two words
        grams = (symbols[inner - 1] * SYMBOLS + symbols[inner]) * SYMBOLS + symbols[inner + 1]
        seen = np.flatnonzero(np.bincount(grams, minlength=1))
        place = np.zeros(SYMBOLS**3, np.int32)
        place[seen] = np.arange(len(seen))
        counts = np.bincount(owner[inner] * len(seen) + place[grams], minlength=len(rows) * len(seen))
        counts = counts.reshape(len(rows), len(seen)).astype(np.float32)
        for k in range(0, len(seen), GRAMS):
            g = seen[k : k + GRAMS]
            bound = first[g // SYMBOLS**2] * second[g // SYMBOLS % SYMBOLS] * letters[g % SYMBOLS]
            out[rows] += counts[:, k : k + GRAMS] @ bound.astype(np.float32)
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language names and their unit prototypes, one row each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int


def fit_languages(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", *, per_language: int = 1500, width: int = 1024, seed: int = 11) -> LanguageProfiles:
    """Bundle a prototype per language from about ``per_language`` whole texts of each (all, if fewer).

    Every text counts alike, however long it is.  Rows without label are passed over; a table
    without any gives profiles that answer ``und``.
    """
    sample = bounded_sample(in_small_batches(labelled), label, key, per_language).select(F.col(label).alias("label"), F.col(text).alias("text"))

    def sums(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            names, vectors = batch.column(0).to_pylist(), unit(bundle(batch.column(1).to_pylist(), width, seed))
            for name in set(names):
                rows = vectors[[n == name for n in names]].sum(axis=0, dtype=np.float64)
                total[name] = total.get(name, 0) + rows
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([v.tolist() for v in total.values()], pa.list_(pa.float64()))], names=["label", "vector"])

    parts = sample.mapInArrow(sums, "label string, vector array<double>")
    cells = parts.select("label", F.posexplode("vector").alias("place", "value")).groupBy("label", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for row in cells.collect():  # one number per language and dimension
        found.setdefault(row["label"], np.zeros(width))[row["place"]] = row["value"]
    names = tuple(sorted(found))
    return LanguageProfiles(names, unit(np.array([found[n] for n in names]).reshape(len(names), width)).astype(np.float32), seed)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``lang_pred`` and ``score``, the cosine with that language's prototype (0 to 1), per row.

    A null text or one without letters gets ``und`` and 0.  Of equally near languages, the first
    by name is taken.
    """
    return map_text(docs, text, list(keep), PREDICTION, predictor(docs, profiles))


def language_of(docs: DataFrame, profiles: LanguageProfiles, text: str = "text"):
    """A struct column of ``docs`` with the ``lang_pred`` and ``score`` of ``identify_languages``."""
    return text_column(text, PREDICTION, predictor(docs, profiles))


def predictor(docs: DataFrame, profiles: LanguageProfiles):
    """The function from texts to languages and cosines that the workers run."""
    shared = in_small_batches(docs).sparkSession.sparkContext.broadcast(profiles)

    def predict(texts):
        p = shared.value
        if not p.languages:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        vectors = bundle(texts, p.prototypes.shape[1], p.seed)
        near = unit(vectors) @ p.prototypes.T
        best = near.argmax(axis=1)
        blank = ~vectors.any(axis=1)
        names = [UNDETERMINED if b else p.languages[i] for i, b in zip(best, blank)]
        return {"lang_pred": names, "score": np.where(blank, 0.0, np.clip(near.max(axis=1), 0, 1)).astype(float)}

    return predict
