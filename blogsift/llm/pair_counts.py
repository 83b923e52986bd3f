"""Counts of all words and pairs of adjacent words of a corpus, as evidence for words too rare for a network to learn.

The counts stay in a table.  Blocks of texts ask it for their words and pairs, each once per block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blogsift.llm.batches import arrow_type, list_array, slices
from blogsift.llm.hashing import U, mix, text_words
from blogsift.session import materialise

BUCKET = 500_000  # words of the corpus per bucket of counts
BLOCK = 4_000_000  # characters of a block of texts


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * U(0x9E3779B97F4A7C15) + right + U(1))


def _neighbourhood(words: np.ndarray, counts: np.ndarray):
    """Of every word: its key, those of the words before and after it, and those of the two pairs they make."""
    places = np.arange(len(words)) + 1 + np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(len(words) + len(counts) + 1, np.uint64)
    padded[places] = words
    before, own, after = padded[places - 1], padded[places], padded[places + 1]
    return own, before, after, _pair(before, own), _pair(own, after)


def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts keys by bucket, the buckets that have any, and where each begins and ends."""
    bucket = (keys % U(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    found, sizes = np.unique(bucket, return_counts=True)
    return order, found, np.concatenate([[0], np.cumsum(sizes)])


def _flat(column) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy() if len(column) else np.zeros(0, np.int64)


def count_pairs(docs: DataFrame, text: str, total: int) -> tuple[DataFrame, int]:
    """How often every word and every pair of adjacent words occurs, a row per bucket of keys, and the number of buckets.

    ``total`` is the number of words in the corpus.  The ends of a text count as a word with key 0.
    """

    def tally(batches):
        for batch in batches:
            for _, words, counts in text_words(batch.column(0).to_pylist(), BLOCK):
                own, _, after, left, right = _neighbourhood(words, counts)
                keys, n = np.unique(np.concatenate([own, left, right[after == 0], np.zeros((counts > 0).sum(), np.uint64)]), return_counts=True)
                order, found, cuts = _dealt(keys, buckets)
                yield pa.RecordBatch.from_arrays([pa.array(found), list_array(keys[order].view(np.int64), cuts), list_array(n[order], cuts)], names=names)

    def merge(table):
        keys, which = np.unique(_flat(table["keys"]), return_inverse=True)
        n = np.bincount(which, _flat(table["counts"]), len(keys)).astype(np.int64)
        ends = np.array([0, len(keys)])
        return pa.table([table["bucket"].slice(0, 1), list_array(keys, ends), list_array(n, ends)], names=names)

    buckets = total // BUCKET + 1
    names = ["bucket", "keys", "counts"]
    schema = "bucket long, keys array<long>, counts array<long>"
    return materialise(docs.select(text).mapInArrow(tally, schema).groupBy("bucket").applyInArrow(merge, schema), "pairs"), buckets


def beside(base: np.ndarray, pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Probability of words with probability ``base``, given a neighbour seen ``seen`` times, ``pairs`` of them beside the word.

    The number of different words beside a word grows with about the root of its count, and with
    it the weight of ``base``.
    """
    weight = 1 + 4 * np.sqrt(seen)
    return (pairs + weight * base) / (seen + weight)


def score_with_pairs(docs: DataFrame, pairs: DataFrame, buckets: int, text: str, keep: tuple[str, ...], columns: str, base: Callable, summary: Callable) -> DataFrame:
    """``keep`` and ``columns`` for every row, from word probabilities that the counts of pairs correct.

    ``base(words, counts)`` gives the log probabilities of the words before that, and
    ``summary(logs, counts)`` the columns from those after it.  One occurrence of every word and
    pair, the text's own, is not taken as evidence for it.
    """
    fields = docs.select(*keep).schema.fields
    block_schema = T.StructType([*[T.StructField(f"_{i}", f.dataType) for i, f in enumerate(fields)], T.StructField("text", T.StringType()), T.StructField("block", T.LongType())])
    out = T.StructType([*fields, *T.StructType.fromDDL(columns).fields])

    def number(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = [len(t or "") for t in batch.column(len(keep)).to_pylist()]
            for a, b in slices(sizes, BLOCK, len(sizes)):
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array([block] * (b - a), pa.int64())], names=block_schema.names)
                block += 1

    def read(texts):
        parts = list(text_words(texts, BLOCK))
        words = np.concatenate([np.zeros(0, np.uint64), *(w for _, w, _ in parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(n for _, _, n in parts)])
        around = _neighbourhood(words, counts)
        return words, counts, around, np.unique(np.concatenate([np.zeros(1, np.uint64), around[0], *around[3:]]))

    def ask(table):
        keys = read(table["text"].to_pylist())[3]
        order, found, cuts = _dealt(keys, buckets)
        return pa.table([pa.array([table["block"][0].as_py()] * len(found), pa.int64()), pa.array(found), list_array(keys[order].view(np.int64), cuts)], names=["block", "bucket", "keys"])

    def answer(asked, known):
        keys, n = _flat(known["keys"]), _flat(known["counts"])
        wanted = _flat(asked["keys"])
        at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
        found = np.where(keys[at] == wanted, n[at], 0) if len(keys) else np.zeros(len(wanted), np.int64)
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(asked["keys"]).to_numpy(), dtype=np.int64)])
        return pa.table([asked["block"], asked["bucket"], list_array(found, cuts)], names=["block", "bucket", "counts"])

    def score(table, answers):
        words, counts, (_, before, after, left, right), keys = read(table["text"].to_pylist())
        n = np.zeros(len(keys), np.int64)
        n[_dealt(keys, buckets)[0]] = _flat(answers.sort_by("bucket")["counts"])
        others = lambda k: np.maximum(n[np.searchsorted(keys, k)] - 1, 0)
        chance = np.exp(base(words, counts))
        logs = np.log((beside(chance, others(left), others(before)) + beside(chance, others(right), others(after))) / 2)
        found = summary(logs, counts)
        return pa.table([*table.columns[: len(keep)], *(pa.array(found[f.name], arrow_type(f.dataType)) for f in out.fields[len(keep) :])], names=out.names)

    blocks = materialise(docs.select(*keep, F.col(text).alias("_text")).mapInArrow(number, block_schema), "blocks")
    asked = blocks.select("text", "block").groupBy("block").applyInArrow(ask, "block long, bucket long, keys array<long>")
    answers = asked.groupBy("bucket").cogroup(pairs.groupBy("bucket")).applyInArrow(answer, "block long, bucket long, counts array<long>")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, out)
