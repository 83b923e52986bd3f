"""Text quality with naive Bayes support vectors.

A text is the set of its n-grams: words, and one to three word shapes in a row.  Every n-gram has
a weight, the logarithm of how much more often it occurs in good than in bad texts.  A linear
model over these weighted indicators is fitted with the hinge loss by dual coordinate descent,
and its margin is turned into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import bounded_sample, list_array, map_text, slices
from blogsift.llm.hashing import SPACE, U, mix, piece_hashes

FEATURE_BITS = 17
CHUNK = 4_000_000  # bytes handled at once


def _kinds() -> np.ndarray:
    """Letters of one case look alike, and so do digits, and the bytes of letters beyond ASCII."""
    kinds = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        kinds[ord(first) : ord(last) + 1] = ord(first)
    kinds[128:] = ord("a")
    return kinds


KINDS = _kinds()


def indicators(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of all texts, and the offset at which each text's begin.

    A word's shape is the kind of its first two and last two bytes, and whether it repeats the
    word before it.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found, sizes = [np.zeros(0, np.int64)], []
    for a, b in slices(list(map(len, data)), CHUNK, len(data)):
        block = b"\n".join([*data[a:b], b""])
        words, starts = piece_hashes(block, SPACE)
        ends = np.cumsum([len(t) + 1 for t in data[a:b]])
        owner = np.searchsorted(ends, starts, side="right")
        kinds = KINDS[np.frombuffer(block, np.uint8)]
        gaps = np.flatnonzero(SPACE[np.frombuffer(block, np.uint8)])
        stops = gaps[np.searchsorted(gaps, starts)] if len(starts) else starts
        again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])])[: len(words)]
        shape = kinds[starts] | kinds[np.minimum(starts + 1, stops - 1)] << U(8) | kinds[stops - 1] << U(16) | kinds[np.maximum(stops - 2, starts)] << U(24) | again.astype(np.uint64) << U(32)
        shape = mix(shape + U(1))
        grams, owners = [words, shape], [owner, owner]
        for n in (2, 3):
            first, last = owner[: max(0, len(owner) - n + 1)], owner[n - 1 :]
            run = sum((shape[k : k + len(first)] * U(2 * k + 3) for k in range(n)), np.full(len(first), U(n)))
            grams.append(mix(run)[first == last])
            owners.append(first[first == last])
        keys = np.unique(np.concatenate(owners).astype(np.int64) << FEATURE_BITS | (np.concatenate(grams) >> U(64 - FEATURE_BITS)).astype(np.int64))
        found.append(keys & ((1 << FEATURE_BITS) - 1))
        sizes.append(np.bincount(keys >> FEATURE_BITS, minlength=b - a))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))])


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray  # weight of every n-gram's indicator
    weights: np.ndarray  # of the linear model
    bias: float
    slope: float  # from the margin to log odds

    def score(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality; a text without n-grams has the score that the bias alone gives."""
        r = self.ratios[features].astype(float)
        sums = [np.diff(np.concatenate([[0.0], np.cumsum(x)])[offsets]) for x in (r * self.weights[features], r * r)]
        return 1 / (1 + np.exp(-self.slope * (sums[0] / np.sqrt(np.maximum(sums[1], 1e-12)) + self.bias)))


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, epochs: int) -> tuple[np.ndarray, float]:
    """Linear hinge-loss model of unit rows of weighted indicators: weights and bias.

    Each step solves the dual problem for one example exactly; a constant feature serves as bias.
    """
    values = [ratios[f] / max(np.linalg.norm(ratios[f]), 1e-6) for f in rows]
    norms = np.array([v @ v for v in values]) + 1
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            new = min(max(alpha[i] - slack / norms[i], 0.0), cost)
            step = (new - alpha[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return weights, bias


def fit_quality(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", *, per_label: int = 3000, cost: float = 1.0, epochs: int = 10, slope: float = 4.0) -> QualityModel:
    """Learn from rows labelled 1 (good) or 0 (bad); others are passed over.

    The log-count ratios come from all labelled rows.  The linear model is fitted on about
    ``per_label`` whole texts of each label (all, if fewer), in one task.  Without rows of both
    labels every score is 0.5.
    """
    labelled = labelled.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))

    def counts(batches):
        total = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in batches:
            features, offsets = indicators(batch.column(1).to_pylist())
            good = np.repeat(batch.column(0).to_numpy(), np.diff(offsets)) == 1
            total += [np.bincount(features[~good], minlength=1 << FEATURE_BITS), np.bincount(features[good], minlength=1 << FEATURE_BITS)]
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, total[0][used], total[1][used])], names=["feature", "bad", "good"])

    sums = labelled.select("label", "text").mapInArrow(counts, "feature long, bad long, good long").groupBy("feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    table = np.array([tuple(r) for r in sums.collect()], np.int64).reshape(-1, 3)  # a row per hashed feature
    totals = np.ones((2, 1 << FEATURE_BITS))
    totals[0][table[:, 0]] += table[:, 1]
    totals[1][table[:, 0]] += table[:, 2]
    share = totals / totals.sum(axis=1, keepdims=True)
    ratios = np.log(share[1] / share[0]).astype(np.float32)

    def features(batches):
        for batch in batches:
            found, offsets = indicators(batch.column(2).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], list_array(found.astype(np.int32), offsets)], names=["key", "label", "features"])

    def fit(batches):
        rows, labels = [], []
        for batch in batches:
            labels += batch.column(1).to_pylist()
            rows += [r.values.to_numpy() for r in batch.column(2)]
        signs = np.where(np.array(labels) == 1, 1.0, -1.0)
        if len(set(labels)) == 2:
            weights, bias = descend(rows, signs, ratios, cost, epochs)
            yield pa.RecordBatch.from_arrays([pa.array([weights.tolist()]), pa.array([float(bias)])], names=["weights", "bias"])

    kind = labelled.schema["key"].dataType.simpleString()
    sample = bounded_sample(labelled, "label", "key", per_label).select("key", "label", "text").mapInArrow(features, f"key {kind}, label int, features array<int>")
    model = sample.repartition(1).sortWithinPartitions("key", "label").mapInArrow(fit, "weights array<double>, bias double").first()
    if model is None:
        return QualityModel(ratios, np.zeros(1 << FEATURE_BITS, np.float32), 0.0, slope)
    return QualityModel(ratios, np.array(model["weights"], np.float32), model["bias"], slope)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` and ``score``, the probability (0 to 1) that the text is good, for every row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_text(docs, text, list(keep), "score double", lambda texts: {"score": shared.value.score(*indicators(texts))})
