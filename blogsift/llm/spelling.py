"""Grouping of spelling variants with k-d trees over letter counts.

One inserted, deleted or replaced letter changes the letter counts of a word by at most two.  So
the words near another one lie in a small box around its letter counts.  Words of one length are
cut by a k-d tree into cells; a word is sent to the cells that its box touches, where a finer
tree narrows the search down again and the order of the letters decides.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import bounded_sample
from blogsift.session import materialise

LETTERS = r"[a-zÀ-ÿ]"
AXES = 32  # a to z have their own; the letters beyond share the rest
CELL = 4096  # words of a cell, about
LEAF = 32  # words compared one by one
SAMPLE = 50_000  # words of each length, at most, that the cells are laid out by
PAIRS = 200_000  # pairs of words compared at once

AXIS = np.zeros(256, np.int64)
AXIS[ord("a") : ord("z") + 1] = np.arange(26)
AXIS[0xC0:] = 26 + np.arange(64) % (AXES - 26)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row of letter counts for every word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words)), list(map(len, words)))
    counts = np.bincount(owner * AXES + AXIS[letters], minlength=len(words) * AXES)
    return np.minimum(counts, 100).reshape(len(words), AXES).astype(np.int8)


@dataclass(frozen=True)
class Tree:
    """Nodes (axis, cut, left, right); counts up to the cut go left.  A leaf has axis -1 and its number as cut."""

    nodes: list[tuple[int, int, int, int]]

    def leaves(self, counts: np.ndarray, less: int = 0, more: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for all leaves where words with up to ``less`` letters fewer and ``more`` others may be.

        Without both, each row has the one leaf it belongs to.
        """
        rows = np.arange(len(counts))
        found, stack = [], [(0, rows, np.full(len(rows), less, np.int8), np.full(len(rows), more, np.int8))]
        while stack:
            node, rows, less_left, more_left = stack.pop()
            axis, cut, left, right = self.nodes[node]
            if axis < 0:
                found.append((rows, np.full(len(rows), cut)))
                continue
            own = counts[rows, axis]
            over, under = own > cut, own <= cut
            low = under | ((own == cut + 1) & (less_left > 0))
            high = over | ((own == cut) & (more_left > 0))
            for side, child, fewer, extra in ((low, left, over, None), (high, right, None, under)):
                if side.any():
                    stack.append((child, rows[side], less_left[side] - (0 if fewer is None else fewer[side]), more_left[side] - (0 if extra is None else extra[side])))
        return tuple(map(np.concatenate, zip(*found)))


def grow(counts: np.ndarray, limit: float) -> Tree:
    """A tree whose leaves hold at most ``limit`` of the rows, unless they are all alike."""
    nodes, leaves = [], 0
    stack = [(np.arange(len(counts)), -1, 0)]
    while stack:
        rows, parent, side = stack.pop()
        if parent >= 0:
            nodes[parent][side] = len(nodes)
        best = None
        if len(rows) > limit:
            own = counts[rows]
            cuts = range(int(own.min()), int(own.max()))
            low = np.array([np.count_nonzero(own <= cut, axis=0) for cut in cuts]).reshape(-1, AXES)
            uneven = np.where((low > 0) & (low < len(rows)), np.abs(2 * low - len(rows)), len(rows) + 1)
            if uneven.size and uneven.min() <= len(rows):
                best = divmod(int(uneven.argmin()), AXES)
        if best is None:
            nodes.append([-1, leaves, 0, 0])
            leaves += 1
            continue
        cut, axis = cuts[best[0]], best[1]
        below = counts[rows, axis] <= cut
        stack += [(rows[~below], len(nodes), 3), (rows[below], len(nodes), 2)]
        nodes.append([axis, cut, 0, 0])
    return Tree(list(map(tuple, nodes)))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters of equal length differ at exactly one place."""
    return np.count_nonzero(a != b, axis=1) == 1


def one_inserted(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each row of ``longer`` is that of ``shorter`` with one more letter somewhere."""
    start = np.cumprod(longer[:, :-1] == shorter, axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    end = np.cumprod((longer[:, 1:] == shorter)[:, ::-1], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64)
    return start + end >= shorter.shape[1]


def near_pairs(visitors: list[str], words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places (visitor, word) of all pairs one edit apart; visitors have the length of the words, or one letter more."""
    nothing = np.zeros(0, np.int64)
    if not visitors or not words:
        return nothing, nothing
    longer = len(visitors[0]) > len(words[0])
    letters = [np.frombuffer("".join(w).encode("latin-1"), np.uint8).reshape(len(w), -1) for w in (visitors, words)]
    counts = [letter_counts(visitors), letter_counts(words)]
    tree = grow(counts[1], LEAF)
    guests, homes = tree.leaves(counts[0], 1, 0 if longer else 1), tree.leaves(counts[1])
    guests, homes = [(rows[order], leaves[order]) for rows, leaves in (guests, homes) for order in [np.argsort(leaves, kind="stable")]]
    found = [(nothing, nothing)]
    for leaf in np.unique(guests[1]):
        rows, own = (side[0][slice(*np.searchsorted(side[1], [leaf, leaf + 1]))] for side in (guests, homes))
        step = max(1, PAIRS // len(own))
        for k in range(0, len(rows), step):
            part = rows[k : k + step]
            apart = np.abs(counts[0][part][:, None] - counts[1][own][None]).sum(axis=2, dtype=np.int16)
            i, j = np.nonzero(apart <= (1 if longer else 2))
            i, j = part[i], own[j]
            same = (one_inserted if longer else one_replaced)(letters[0][i], letters[1][j])
            found.append((i[same], j[same]))
    return tuple(map(np.concatenate, zip(*found)))


def count_words(docs: DataFrame, text: str = "text", *, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the runs of letters of all texts with at least ``min_length`` letters and ``min_count`` occurrences.

    Letters are A to Z, lower-cased, and those from U+00C0 to U+00FF.  Null texts have none.
    """
    lowered = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    runs = F.regexp_extract_all(lowered, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def lay_out_cells(words: DataFrame) -> dict[int, Tree]:
    """A tree for every word length with more than ``CELL`` words; the others are one cell each.

    Laid out by a bounded sample; where the sample misjudges a cell, it is larger or smaller, and
    nothing else changes.
    """
    sized = words.select("word", F.length("word").alias("length"))
    large = {r["length"]: r["n"] for r in sized.groupBy("length").agg(F.count("*").alias("n")).where(F.col("n") > CELL).collect()}
    if not large:
        return {}
    sample = bounded_sample(sized.where(F.col("length").isin(*large)), "length", "word", SAMPLE).toPandas()
    return {int(length): grow(letter_counts(own.tolist()), CELL * len(own) / large[length]) for length, own in sample.groupby("length")["word"]}


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n) for every ordered pair of ``words`` (word, n) one edit apart; ``n`` is that of ``near``."""
    trees = words.sparkSession.sparkContext.broadcast(lay_out_cells(words))

    def deal(batches):
        whole = Tree([(-1, 0, 0, 0)])
        for batch in batches:
            texts = batch.column(0).to_pylist()
            lengths, counts = np.fromiter(map(len, texts), np.int64, len(texts)), letter_counts(texts)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                for cells, home, less, more in ((length, True, 0, 0), (length, False, 1, 1), (length - 1, False, 1, 0)):
                    which, cell = trees.value.get(int(cells), whole).leaves(counts[rows], less, more)
                    taken = batch.take(pa.array(rows[which]))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), cells, np.int32)), pa.array(cell.astype(np.int32)), pa.array(np.full(len(cell), home)), *taken.columns], names=["length", "cell", "home", "word", "n"])

    def meet(table):
        flags = table["home"].to_numpy()
        texts, n = np.array(table["word"].to_pylist(), object), table["n"].to_numpy()
        sizes, length = np.fromiter(map(len, texts), np.int64, len(texts)), table["length"][0].as_py()
        home = np.flatnonzero(flags)
        out = []
        for size in (length, length + 1):
            guests = np.flatnonzero(~flags & (sizes == size))
            i, j = near_pairs(texts[guests].tolist(), texts[home].tolist())
            out.append((guests[i], home[j]))
            if size > length:  # pairs of one length are found from both sides
                out.append((home[j], guests[i]))
        a, b = map(np.concatenate, zip(*out))
        return pa.table({"word": pa.array(texts[a], pa.string()), "near": pa.array(texts[b], pa.string()), "n": pa.array(n[b], pa.int64())})

    dealt = words.select("word", "n").mapInArrow(deal, "length int, cell int, home boolean, word string, n long")
    return dealt.groupBy("length", "cell").applyInArrow(meet, "word string, near string, n long")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where the chain of forms that starts at each word ends.

    Every step joins the chains found so far, so they double in length.
    """
    roots = materialise(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialise(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_variants(words: DataFrame, *, ratio: int = 5) -> DataFrame:
    """Per word of ``words`` (word, n), each once: word, form, root, n, n_near and form_n.

    Words are near if they differ by one inserted, deleted or replaced letter; ``n_near`` counts the
    near words.  ``form`` is the most frequent one (of equal ones the first in code-point order) if
    it is at least ``ratio`` times as frequent as the word, and ``form_n`` its count; else both are
    null.  ``root`` is the last word that following the forms leads to, or the word itself.  Forms
    grow in frequency, so they never lead round in a circle.
    """
    words = materialise(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select("word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n"))
    found = materialise(found, "forms")
    roots = follow(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
