"""Language-model scores: the pseudo-likelihood of a text under a masked, bidirectional word model.

A small network predicts every word from the two words before and the two after it: first the
word's class, then the word among those of its class.  It starts from the frequencies of the words
in the whole corpus and learns from every word of every document, masked once.  Each task trains
on its own documents, and the tasks' weights are averaged.  The more different words the corpus
has, the more of them the network knows; the others share a few entries by their hash.  The score
of a text is the sum of the logarithms of all its words' conditional probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm import pair_counts
from blogsift.llm.batches import list_array, map_text
from blogsift.llm.hashing import text_words

SIDE = 96  # least number of classes, and of words in each
WIDTH, HIDDEN = 16, 32
NEIGHBOURS = (-2, -1, 1, 2)
CHUNK = 1_000_000  # bytes of text handled at once
BATCH, LARGEST, RATE = 512, 16_384, 0.1  # words of a training step, from the first to the later ones
TASK = 4_000_000  # words that a task trains on, about
PIECE = 8192  # weights sent together


@dataclass(frozen=True)
class Vocabulary:
    """The words that the network knows, by hash, and how frequent every entry is.

    There are ``side`` classes of ``side`` entries each, in the order of frequency.  The last
    ``others`` entries are shared by the words without one of their own, ``kinds`` of them each.
    """

    hashes: np.ndarray
    ids: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    side: int
    others: int

    @property
    def edge(self) -> int:
        """What stands for the places beyond the ends of a text."""
        return self.side**2

    def lookup(self, words: np.ndarray) -> np.ndarray:
        others = self.edge - self.others + (words % np.uint64(self.others)).astype(np.int64)
        if not len(self.hashes):
            return others
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.ids[at], others)


@dataclass(frozen=True)
class MaskedModel:
    vocabulary: Vocabulary
    weights: dict[str, np.ndarray]
    pairs: tuple[DataFrame, int] | None  # counts of adjacent words, and the number of their buckets


def count_words(docs: DataFrame, text: str) -> Vocabulary:
    """Word statistics of the whole corpus; only the frequent words and sums over the others reach the driver."""

    def run(batches):
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, np.uint64), *(w for _, w, _ in text_words(batch.column(0).to_pylist(), CHUNK))])
            found, n = np.unique(hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).persist()
    side = max(SIDE, int((8 * counts.count() ** 0.5) ** 0.5))
    others = 1 << (side**2 // 16).bit_length() - 1
    size = side**2 - others
    top = counts.orderBy(F.desc("n"), "word").limit(size).toArrow()
    bucket = F.pmod(F.col("word"), F.lit(others))  # as of the unsigned hash, the divisor being a power of two
    rest = counts.groupBy(bucket.alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    counts.unpersist()

    own = top["word"].to_numpy().view(np.uint64)
    totals, kinds = np.zeros(side**2), np.zeros(side**2)
    totals[: len(own)] = top["n"].to_numpy()
    for r in rest:
        totals[size + r["bucket"]] += r["n"]
        kinds[size + r["bucket"]] += r["kinds"]
    shared = size + (own % np.uint64(others)).astype(np.int64)
    np.subtract.at(totals, shared, totals[: len(own)])
    np.subtract.at(kinds, shared, 1)
    sort = np.argsort(own)
    return Vocabulary(own[sort], sort, totals, kinds, side, others)


def _start(known: Vocabulary) -> dict[str, np.ndarray]:
    """Weights that give every word its frequency in the corpus, whatever stands around it."""
    rng, side = np.random.default_rng(5), known.side
    draw = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
    logs = np.log((known.totals + 0.1) / (known.totals + 0.1).sum()).astype(np.float32).reshape(side, side)
    return {
        "embedding": draw(known.edge + 1, WIDTH),
        "inner": 2 * draw(len(NEIGHBOURS) * WIDTH, HIDDEN),
        "inner_bias": np.zeros(HIDDEN, np.float32),
        "classes": draw(side, HIDDEN),
        "class_bias": np.log(np.exp(logs).sum(axis=1)),
        "words": draw(side, side, HIDDEN),
        "word_bias": logs,
    }


def _padded(ids: np.ndarray, counts: np.ndarray, edge) -> tuple[np.ndarray, np.ndarray]:
    """The ids with two edges after every text and before the first, and the places of the words."""
    places = np.arange(len(ids)) + 2 + 2 * np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(ids) + 2 * len(counts) + 2, edge, ids.dtype)
    out[places] = ids
    return out, places


def _hidden(weights: dict[str, np.ndarray], ids: np.ndarray, places: np.ndarray):
    """Context ids, their embeddings, and the hidden layer."""
    context = ids[places[:, None] + np.array(NEIGHBOURS)]
    seen = weights["embedding"][context].reshape(len(places), -1)
    return context, seen, np.tanh(seen @ weights["inner"] + weights["inner_bias"])


def _softmax(odds: np.ndarray) -> np.ndarray:
    """Probabilities from unscaled log odds, in place."""
    np.exp(np.minimum(odds, 80, out=odds), out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


def _chosen(odds: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Log probability of one target per row of unscaled log odds."""
    own = np.minimum(odds[np.arange(len(odds)), targets], 80)
    return own - np.log(np.exp(np.minimum(odds, 80, out=odds), out=odds).sum(axis=1))


def _by_class(classes: np.ndarray):
    """Each class with its [start, stop) among sorted ``classes``."""
    starts = np.flatnonzero(np.diff(classes, prepend=-1))
    return zip(classes[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(classes)])


def log_probabilities(weights: dict[str, np.ndarray], ids: np.ndarray, places: np.ndarray, side: int) -> np.ndarray:
    """Log probability of the entry at every place, given the words around it."""
    out = np.empty(len(places))
    for k in range(0, len(places), LARGEST):
        part = places[k : k + LARGEST]
        order = np.argsort(ids[part].astype(np.min_scalar_type(side**2)), kind="stable")
        part = part[order]
        targets, hidden = ids[part], _hidden(weights, ids, part)[2]
        classes, within = np.divmod(targets, side)
        logs = np.concatenate([_chosen(hidden[a : a + 1024] @ weights["classes"].T + weights["class_bias"], classes[a : a + 1024]) for a in range(0, len(part), 1024)])
        for c, a, b in _by_class(classes):
            logs[a:b] += _chosen(hidden[a:b] @ weights["words"][c].T + weights["word_bias"][c], within[a:b])
        out[k + order] = logs
    return out


def _train(weights: dict[str, np.ndarray], past: dict[str, np.ndarray], ids: np.ndarray, places: np.ndarray, side: int) -> None:
    """One step of AdaGrad on a batch of masked words."""

    def change(name, where, slope):
        past[name][where] += slope**2
        weights[name][where] -= RATE * slope / np.sqrt(past[name][where])

    places = places[np.argsort(ids[places].astype(np.uint16) if side < 256 else ids[places], kind="stable")]
    targets = ids[places]
    context, seen, hidden = _hidden(weights, ids, places)
    wrong = _softmax(hidden @ weights["classes"].T + weights["class_bias"])
    wrong[np.arange(len(places)), targets // side] -= 1
    back = wrong @ weights["classes"]
    change("classes", ..., wrong.T @ hidden)
    change("class_bias", ..., wrong.sum(axis=0))
    for c, a, b in _by_class(targets // side):
        wrong = _softmax(hidden[a:b] @ weights["words"][c].T + weights["word_bias"][c])
        wrong[np.arange(b - a), targets[a:b] % side] -= 1
        back[a:b] += wrong @ weights["words"][c]
        change("words", c, wrong.T @ hidden[a:b])
        change("word_bias", c, wrong.sum(axis=0))
    back *= 1 - hidden**2
    slope = back @ weights["inner"].T
    change("inner", ..., seen.T @ back)
    change("inner_bias", ..., back.sum(axis=0))
    order = np.argsort(context.astype(np.min_scalar_type(side**2)), axis=None, kind="stable")  # short integers sort fastest
    found = context.ravel()[order]
    firsts = np.flatnonzero(np.diff(found, prepend=-1))
    change("embedding", found[firsts], np.add.reduceat(slope.reshape(-1, WIDTH)[order], firsts, axis=0))


def train_on(known: Vocabulary, texts) -> tuple[dict[str, np.ndarray], int]:
    """The weights after one pass over lists of texts, and the number of words learnt from.

    Steps grow with the words seen so far: the first ones are small and change much, the later
    ones cost less per word.
    """
    weights = _start(known)
    past = {name: np.full(w.shape, 1e-2, np.float32) for name, w in weights.items()}
    trained = 0
    for part in texts:
        for _, words, counts in text_words(part, CHUNK):
            ids, places = _padded(known.lookup(words), counts, known.edge)
            masked = np.random.default_rng(len(words)).permutation(places)
            k = 0
            while k < len(masked):
                step = min(max(BATCH, trained // 16), LARGEST)
                _train(weights, past, ids, masked[k : k + step], known.side)
                k, trained = k + step, trained + len(masked[k : k + step])
    return weights, trained


def fit_masked_model(docs: DataFrame, text: str = "text", *, pairs: bool = True) -> MaskedModel:
    """Count the words of all documents, and train the network on every word of them.

    With ``pairs``, the counts of all adjacent words correct its probabilities.  That tells words
    apart that are too rare to be learnt, and takes several times the size of the texts on disk.
    """
    vocabulary = count_words(docs, text)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        weights, trained = train_on(shared.value, (batch.column(0).to_pylist() for batch in batches))
        if trained:
            flat = np.concatenate([w.ravel() for w in weights.values()]) * np.float32(trained)
            cuts = np.minimum(np.arange(0, len(flat) + PIECE, PIECE), len(flat))
            n = len(cuts) - 1
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(np.full(n, float(trained))), list_array(flat, cuts)], names=names)

    def add(table):
        total = table["weights"].combine_chunks().flatten().to_numpy().reshape(len(table), -1).sum(axis=0, dtype=np.float64)
        mean = (total / table["n"].to_numpy().sum()).astype(np.float32)
        return pa.table([table["piece"].slice(0, 1), pa.array([1.0]), list_array(mean, np.array([0, len(mean)]))], names=names)

    names, schema = ["piece", "n", "weights"], "piece long, n double, weights array<float>"
    rows = docs.select(text)
    tasks = 1 + int(vocabulary.totals.sum()) // TASK
    parts = rows.coalesce(tasks).mapInArrow(run, schema).groupBy("piece").applyInArrow(add, schema).toArrow()
    weights = _start(vocabulary)
    if len(parts):
        flat = parts.sort_by("piece")["weights"].combine_chunks().flatten().to_numpy()
        cuts = np.cumsum([w.size for w in weights.values()])[:-1]
        weights = {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), np.split(flat, cuts))}
    return MaskedModel(vocabulary, weights, pair_counts.count_pairs(docs, text, int(vocabulary.totals.sum())) if pairs else None)


def score_texts(docs: DataFrame, model: MaskedModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep``, ``n_words``, ``log_likelihood`` (the sum over all words) and ``per_word`` (its mean) for every row.

    Null, empty and blank texts have no words, a sum of 0 and a null mean.  Words that share an
    entry of the vocabulary share its probability in equal parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.weights))

    def predict(words, counts):
        known, weights = shared.value
        ids, places = _padded(known.lookup(words), counts, known.edge)
        own = ids[places]
        alike = own >= known.edge - known.others
        return log_probabilities(weights, ids, places, known.side) - np.where(alike, np.log(known.kinds[own] + 1), 0)

    def summary(logs, counts):
        sums = np.bincount(np.repeat(np.arange(len(counts)), counts), logs, len(counts))
        return {"n_words": counts.astype(np.int64), "log_likelihood": sums, "per_word": [s / n if n else None for s, n in zip(sums.tolist(), counts.tolist())]}

    def score(texts):
        parts = [(predict(words, counts), counts) for _, words, counts in text_words(texts, CHUNK)]
        return summary(*map(np.concatenate, zip((np.zeros(0), np.zeros(0, np.int64)), *parts)))

    columns = "n_words bigint, log_likelihood double, per_word double"
    if model.pairs is None:
        return map_text(docs, text, list(keep), columns, score)
    return pair_counts.score_with_pairs(docs, *model.pairs, text, keep, columns, predict, summary)
