"""64-bit hashes of words, lines and shingles, computed over whole batches of texts with numpy."""

from __future__ import annotations

import functools

import numpy as np

from blogsift.llm.batches import slices

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[10] = True
U = np.uint64


@functools.cache
def _letters() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)


@functools.cache
def _powers(size: int) -> np.ndarray:
    factors = np.full(size, 0x9E3779B97F4A7C15, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def piece_hashes(text: bytes, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every non-empty piece of ``text`` between ``separators`` bytes."""
    data = np.frombuffer(text, np.uint8)
    inside = ~separators[data]
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = stops - starts
    size = 1 << int(lengths.max() - 1).bit_length()
    where = np.flatnonzero(inside)
    first = np.cumsum(lengths) - lengths
    values = _letters()[data[where]] * _powers(size)[np.arange(len(where)) - np.repeat(first, lengths)]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)), starts


def text_words(texts: list[str | None], limit: int):
    """Per slice of about ``limit`` bytes: the number of its first text, all word hashes, and the words in each text."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    for a, b in slices(list(map(len, data)), limit, len(data)):
        words, starts = piece_hashes(b"\n".join(data[a:b]), SPACE)
        yield a, words, np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in data[a:b]])), prepend=0)
