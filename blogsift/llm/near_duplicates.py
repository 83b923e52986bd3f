"""Near-duplicate detection with b-bit MinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal sets form one class.
Class representatives that agree on all minima of a band become candidates; the packed low bits
of their minima estimate the similarity, and pairs that may reach the threshold are confirmed on
the full sets.  Confirmed links join classes into components.

Bands are as long as the threshold allows: of the pairs at it, fewer than one in a million share
none.  The estimate has to lie five standard deviations below the threshold to rule a pair out.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import in_small_batches, list_array, pieces, slices
from blogsift.llm.hashing import SPACE, U, mix, piece_hashes
from blogsift.operators.graph import connected_components as components
from blogsift.session import materialise

MINIMA = 192
MISSED = 1e-6  # of the pairs at the threshold, at most, share no band
BITS = 2  # kept of each minimum, in one plane of 64-bit words each
CHUNK = 500_000  # bytes of text hashed at once
MEMBERS = 256  # documents of a component compared with as many others in one task


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's ``size``-word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words has its whole
    word sequence as one shingle; one without words has none.
    """
    data = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
    out: list[np.ndarray] = []
    weights = np.random.default_rng(2).integers(1, 2**63, size, dtype=np.uint64) | U(1)
    for a, b in slices(list(map(len, data)), CHUNK, len(data)):
        words, starts = piece_hashes(b"\n".join(data[a:b]), SPACE)
        ends = np.cumsum([len(t) + 1 for t in data[a:b]])
        cuts = np.searchsorted(starts, ends)
        grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            grams += words[k : k + len(grams)] * weights[k]
        grams = mix(grams)
        for start, stop in zip([0, *cuts[:-1]], cuts):
            if stop - start >= size:
                out.append(np.unique(grams[start : stop - size + 1]))
            elif stop > start:
                out.append(mix((words[start:stop] * weights[: stop - start]).sum(keepdims=True, dtype=np.uint64) + U(stop - start)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out


def _minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[k : k + 512, None] * factors).min(axis=0), out=least)
    return least


def band_rows(percent: int) -> int:
    """The most minima in a band with which a pair at the threshold still shares one: long bands pair fewer others."""
    fits = [rows for rows in range(1, 17) if (1 - (percent / 100) ** rows) ** (MINIMA // rows) < MISSED]
    return max(fits, default=1)


def signatures(docs: DataFrame, id_col: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row: id, n_shingles, two keys of the whole set, the band keys and the packed low bits."""

    rows = band_rows(percent)
    count = MINIMA // rows

    def run(batches):
        rng = np.random.default_rng(3)
        factors = rng.integers(1, 2**63, MINIMA, dtype=np.uint64) * U(2) + U(1)
        mixers = rng.integers(1, 2**63, MINIMA, dtype=np.uint64) | U(1)
        for batch in pieces(batches, 1):
            sets = shingle_sets(batch.column(1).to_pylist(), size)
            least = np.array([_minima(s, factors) for s in sets]).reshape(len(sets), MINIMA)
            bands = mix((least * mixers)[:, : count * rows].reshape(len(sets), count, rows).sum(axis=2, dtype=np.uint64) + np.arange(count, dtype=np.uint64))
            mixed = mix(least)  # the low bits of a product depend on the low bits of its factors alone
            planes = [np.packbits((mixed >> U(b) & U(1)).astype(np.uint8), axis=1).view(np.int64) for b in range(BITS)]
            keys = [np.array([f(s) for s in sets], np.uint64).view(np.int64) for f in (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s).sum(dtype=np.uint64))]
            lists = [list_array(x.reshape(-1).view(np.int64), np.arange(len(sets) + 1) * x.shape[1]) for x in (np.ascontiguousarray(bands), np.ascontiguousarray(np.hstack(planes)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(map(len, sets)), pa.int64()), *map(pa.array, keys), *lists], names=names)

    names = ["id", "n_shingles", "key1", "key2", "bands", "bits"]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, n_shingles long, key1 long, key2 long, bands array<long>, bits array<long>")


def estimate(a: str, b: str) -> F.Column:
    """Similarity of two sets from their packed bits, corrected for minima whose low bits agree by chance."""
    words = MINIMA // 64
    differ = sum(F.bit_count(_any([F.col(a)[p * words + w].bitwiseXOR(F.col(b)[p * words + w]) for p in range(BITS)])) for w in range(words))
    chance = 0.5**BITS
    return (1 - differ / F.lit(float(MINIMA)) - chance) / (1 - chance)


def _any(planes):
    out = planes[0]
    for p in planes[1:]:
        out = out.bitwiseOR(p)
    return out


def _floor(percent: int) -> float:
    """The least estimate that a pair at the threshold gives, five standard deviations down."""
    chance = 0.5**BITS
    agree = percent / 100 * (1 - chance) + chance
    return percent / 100 - 5 * math.sqrt(agree * (1 - agree) / MINIMA) / (1 - chance)


def full_sets(ids: DataFrame, docs: DataFrame, id_col: str, text: str, size: int) -> DataFrame:
    """(id, shingles) of the documents named in ``ids``, written once."""

    def run(batches):
        for batch in pieces(batches, 1):
            sets = shingle_sets(batch.column(1).to_pylist(), size)
            offsets = np.concatenate([[0], np.cumsum(list(map(len, sets)), dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64), offsets)], names=["id", "shingles"])

    ids = materialise(ids, "ids")  # so that Spark knows their size before it decides to shuffle the texts
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).join(ids, "id", "left_semi")
    return materialise(texts.mapInArrow(run, "id long, shingles array<long>").dropDuplicates(["id"]), "shingles")


def confirm(pairs: DataFrame, docs: DataFrame, id_col: str, text: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets have 100 * intersection >= percent * union."""
    sets = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs, id_col, text, size)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b")


def spanning(left: np.ndarray, right: np.ndarray, near: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (a, b) that connect what all links would: about one per document, not one per pair.

    ``near`` holds, for each of ``left``, the places in ``right`` that it is linked with.
    """
    group = np.arange(len(right))
    found = []
    for a, hits in zip(left, near):
        if not len(hits):
            continue
        met, first = np.unique(group[hits], return_index=True)
        found += [(a, b) for b in right[hits[first]] if a != b]
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return found


def likeness(bits: np.ndarray) -> np.ndarray:
    """``estimate`` of every row of packed bits with every row."""
    words = MINIMA // 64
    differ = np.zeros((len(bits), len(bits)))
    for w in range(words):
        planes = [np.bitwise_xor.outer(bits[:, p * words + w], bits[:, p * words + w]) for p in range(BITS)]
        differ += np.bitwise_count(np.bitwise_or.reduce(planes))
    chance = 0.5**BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def neighbourhoods(apart: DataFrame, floor: float) -> DataFrame:
    """(id, component_id) of documents of different components that share a bucket and may be linked.

    A bucket's documents meet in blocks of about ``MEMBERS``, and only links that connect them leave
    a block, so a large group of similar documents is never written out as pairs.
    """
    cells = apart.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band", F.ceil(F.col("n") / F.lit(MEMBERS)).cast("int").alias("cells"))
    rows = apart.join(cells, "band").withColumn("cell", F.pmod(F.xxhash64("id"), "cells").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))

    def links(block: pa.Table) -> pa.Table:
        ids, component = block["id"].to_numpy(), block["component"].to_numpy()
        bits = block["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        near = (likeness(bits) >= floor) & (component[:, None] != component)
        found = np.array(spanning(ids, ids, [np.flatnonzero(row) for row in near]), np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    blocks = rows.select("band", F.least("cell", "other").alias("lo"), F.greatest("cell", "other").alias("hi"), "id", "component", "signature")
    return components(materialise(blocks.groupBy("band", "lo", "hi").applyInArrow(links, "a long, b long"), "neighbours"))


def loose_ends(members: DataFrame, bits: DataFrame, joined: DataFrame) -> DataFrame:
    """Documents that share a bucket with its hub, but not the hub's component.

    Per bucket and document: its own component, the hub's (``main``), whether that has other members
    (``grown``), and the document's packed bits.
    """
    owner = joined.select("id", "component_id")
    hubs = owner.select(F.col("id").alias("hub"), F.col("component_id").alias("hub_component"))
    placed = members.where("n > 2").join(owner, "id", "left").join(hubs, "hub", "left")
    placed = placed.select("band", "id", F.coalesce("component_id", "id").alias("component"), F.coalesce("hub_component", "hub").alias("main"), F.col("hub_component").isNotNull().alias("grown"))
    return placed.where("component <> main").join(bits, "id")


def confirm_components(ends: DataFrame, joined: DataFrame, docs: DataFrame, id_col: str, text: str, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents in ``ends`` with the members of the components named there.

    Members and askers meet in blocks of about ``MEMBERS``, so each set is sent once per block and
    not once per pair, and a large component is compared in many tasks.
    """
    asked = ends.groupBy("component").agg(F.ceil(F.count("*") / F.lit(MEMBERS)).cast("int").alias("salts"))
    named = asked.select(F.col("component").alias("component_id"), "salts")
    known = named.join(joined, "component_id", "left").select(F.col("component_id").alias("component"), "salts", F.coalesce("id", "component_id").alias("id"))
    known = materialise(known, "members")
    cells = known.groupBy("component").agg(F.ceil(F.count("*") / F.lit(MEMBERS)).cast("int").alias("cells"), F.first("salts").alias("salts"))
    sets = full_sets(known.select("id").union(ends.select("id")).distinct(), docs, id_col, text, size)

    def part(count: str):
        return F.pmod(F.xxhash64("id"), count).cast("int")

    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    block = known.join(cells.select("component", "cells"), "component").select("component", "id", part("cells").alias("cell"), spread("salts").alias("salt")).join(sets, "id").select(*[F.col(c).alias(f"{c}_b") for c in ("component", "cell", "salt", "id", "shingles")])
    askers = ends.join(cells, "component").select("component", "id", part("salts").alias("salt"), spread("cells").alias("cell")).join(sets, "id").select("component", "cell", "salt", "id", "shingles")

    def links(left, right):
        right.columns = left.columns = ["component", "cell", "salt", "id", "shingles"]
        flat = np.concatenate(right["shingles"].to_numpy()) if len(right) else np.zeros(0, np.int64)
        sizes = np.array([len(s) for s in right["shingles"]], np.int64)
        owner = np.repeat(np.arange(len(right)), sizes)
        found = []
        for own in left["shingles"]:
            order = np.sort(own)
            hit = order[np.minimum(np.searchsorted(order, flat), len(order) - 1)] == flat
            both = np.bincount(owner[hit], minlength=len(right))
            found.append(np.flatnonzero(100 * both >= percent * (sizes + len(own) - both)))
        return pd.DataFrame(spanning(left["id"].to_numpy(), right["id"].to_numpy(), found), columns=["a", "b"], dtype="int64")

    keys = ["component", "cell", "salt"]
    return askers.groupBy(*keys).cogroup(block.groupBy(*[f"{k}_b" for k in keys])).applyInPandas(links, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: its id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``words``-word shingles have at least ``percent``
    hundredths of their union in common.  ``component_id`` is the smallest id reachable over
    links; ``kept`` marks the document that bears it.  Documents without words (null, empty or
    blank texts) are linked with nothing.  Ids must be unique for rows to stay apart: rows that
    repeat an id share one component.
    """
    signed = materialise(signatures(in_small_batches(docs), id_col, text, words, percent), "signatures")
    filled = signed.where("n_shingles > 0")
    keys = ["n_shingles", "key1", "key2"]
    classes = materialise(filled.groupBy(*keys).agg(F.min("id").alias("class_id")), "classes")
    heads = filled.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    entries = materialise(heads.select("id", F.explode("bands").alias("band")), "bands")
    shared = entries.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = materialise(entries.join(shared, "band"), "buckets")
    floor = _floor(percent)
    bits = heads.select("id", F.col("bits").alias("signature"))

    def candidates(pairs: DataFrame) -> DataFrame:
        with_bits = pairs.join(bits.select(F.col("id").alias("a"), F.col("signature").alias("one")), "a").join(bits.select(F.col("id").alias("b"), F.col("signature").alias("other")), "b")
        return materialise(with_bits.where((estimate("one", "other") >= floor)).select("a", "b"), "candidates")

    # Every member against its bucket's smallest id: this alone joins most groups of near copies.
    stars = candidates(members.where("id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    links = materialise(confirm(stars, docs, id_col, text, words, percent), "links")
    joined = components(links)

    # Every member has met its bucket's hub, so a link still missing has an end outside the hub's
    # component.  Such documents meet all members of that component, and those like them outside it.
    # A hub alone in its component has met all members of the bucket.
    apart = materialise(loose_ends(members, bits, joined), "apart")
    ends = materialise(apart.where("grown").select("id", F.col("main").alias("component")).distinct(), "ends")
    near = neighbourhoods(apart, floor)
    for asking, groups in ((ends, joined), (near.select("id", F.col("component_id").alias("component")), near)):
        links = links.unionByName(materialise(confirm_components(asking, groups, docs, id_col, text, words, percent), "links"))
    joined = components(links)

    owner = classes.join(joined, classes.class_id == joined.id, "left").select(*keys, F.coalesce("component_id", "class_id").alias("component_id"))
    out = signed.join(owner, keys, "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
