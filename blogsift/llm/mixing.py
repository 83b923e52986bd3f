"""Mixing of sources to target weights, with exact quotas for every output shard.

Each source is laid out in a random but repeatable order, cut into blocks, and taken as often as
its target asks: whole passes over all of it, then the first part of the order once more.  A
binary tree deals the blocks to the output shards.  Every node splits its blocks at random into
two halves of exactly equal number, so the blocks of each source on the left follow the
multivariate hypergeometric distribution; the leaves are the shards.  Inside a shard the
documents are shuffled.  All of it is DataFrame work: only counts per source and block are ever
gathered, and no step holds the documents of a source together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blogsift.session import materialise

KEY_BITS = 40  # places in a source's order
DIGIT_BITS = 10  # of the place, settled in each step of the search for a cut


@dataclass(frozen=True)
class Mixture:
    """Per source its size, target, full passes and the place up to which one more pass goes; per block its shards."""

    sources: DataFrame
    blocks: DataFrame
    seed: int


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0) -> DataFrame:
    """(source, size) with ``target``: the share of ``total`` times all sizes that the source's weight gives.

    Weights repeat over the sources in code point order, null last.  A target stops at ``most``
    times the source's size; what is beyond goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    by_room = Window.partitionBy(F.lit(0)).orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[place])
    rows = rows.withColumn("cap", F.col("size") * most).withColumn("room", F.col("cap") / F.col("weight"))
    all_words = F.sum("size").over(everything) * total
    capped_before, weight_before = (F.coalesce(F.sum(c).over(by_room), F.lit(0.0)) for c in ("cap", "weight"))
    level = (all_words - capped_before) / (F.sum("weight").over(everything) - weight_before)
    rows = rows.withColumn("full", F.col("room") <= level)
    left = all_words - F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0)).over(everything)
    shared = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return rows.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * left / F.nullif(shared, F.lit(0.0)))).select("source", "size", "target")


def _place(id_col: str, seed: int) -> Column:
    """The document's place in its source's order."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << KEY_BITS))


def _cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``passes`` and ``cut``: documents placed below it are taken once more.

    The cut is found digit by digit from sums per source and digit, so a large source costs no
    more than a small one.  The last document goes in if more than half of it fits.
    """
    passes = F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size") + 1e-12)).otherwise(1).cast("long")
    found = targets.withColumn("passes", passes).withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("size"))).withColumn("cut", F.lit(0).cast("long"))
    for low in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        span = 1 << (low + DIGIT_BITS)
        known = found.select(F.col("source").alias("_source"), "cut", "rest")
        inside = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).where((F.col("place") >= F.col("cut")) & (F.col("place") < F.col("cut") + span))
        digits = inside.groupBy("_source", "rest", "cut", F.floor((F.col("place") - F.col("cut")) / F.lit(1 << low)).alias("digit")).agg(F.sum("words").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("_source").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        fits = F.col("before") + (F.col("words") if low else F.col("words") / 2) <= F.col("rest")
        stepped = digits.withColumn("before", before).groupBy("_source").agg(F.min(F.when(~fits, F.struct("digit", "before"))).alias("at"), F.max("digit").alias("last"), F.sum("words").alias("sum"))
        found = found.join(stepped, F.col("source").eqNullSafe(F.col("_source")), "left")
        step = F.coalesce("at.digit", F.col("last") + 1, F.lit(0))
        found = found.withColumns({"cut": F.col("cut") + step * F.lit(1 << low), "rest": F.col("rest") - F.coalesce("at.before", "sum", F.lit(0))}).select("source", "size", "target", "passes", "rest", "cut")
        found = materialise(found, "cuts")
    return found.drop("rest")


def _deal(entries: DataFrame, levels: int, seed: int) -> DataFrame:
    """Adds ``shard``: each level of the tree halves every node's blocks at random."""
    dealt = entries.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        rank = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass"), "source", "block", "pass"))
        dealt = dealt.withColumn("right", (rank * 2 > F.count("*").over(node) + 1).cast("int")).withColumn("shard", F.col("shard") * 2 + F.col("right")).drop("right")
    return dealt


def plan_mixture(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", *, weights: tuple[int, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0, shard_words: int = 8_000_000, seed: int = 23) -> Mixture:
    """Decide how often each part of every source is taken, and to which shard its blocks go.

    The number of shards is the power of two that holds ``shard_words`` words in each at most.
    Sixteen blocks per shard are shared out by size, one per source at least.
    """
    sizes = materialise(docs.select(F.col(source).alias("source"), _place(id_col, seed).alias("place"), word_count(text).alias("words")), "sizes")
    by_source = sizes.groupBy("source").agg(F.sum("words").alias("size"))
    sources = _cuts(sizes, materialise(source_targets(by_source, weights, total, most), "targets"))
    words = sources.agg(F.sum("target")).first()[0] or 0
    levels = max(1, math.ceil(math.log2(max(1.0, words / shard_words))))
    blocks = 16 << levels
    share = F.col("size") / F.greatest(F.sum("size").over(Window.partitionBy(F.lit(0))), F.lit(1))
    sources = materialise(sources.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(share * blocks)).cast("long")), "sources")

    each = sources.select("source", "passes", "cut", "n_blocks", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"))
    taken = F.col("passes") + (F.col("block") * F.lit(1 << KEY_BITS) < F.col("cut") * F.col("n_blocks")).cast("long")
    entries = each.where(taken > 0).select("source", "block", F.explode(F.sequence(F.lit(1).cast("long"), taken)).alias("pass"))
    dealt = _deal(entries, levels, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("shards"))
    return Mixture(sources, materialise(dealt, "blocks"), seed)


def copies(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """All columns of ``docs``, and ``_size``, ``_target`` (of the source), ``_copies`` and ``_block``."""
    known = mixture.sources.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("target").alias("_target"), "passes", "cut", "n_blocks")
    place = _place(id_col, mixture.seed)
    rows = docs.join(known, F.col(source).eqNullSafe(F.col("_source")), "left")
    rows = rows.withColumns({"_copies": F.col("passes") + (place < F.col("cut")).cast("long"), "_block": F.floor(place * F.col("n_blocks") / F.lit(1 << KEY_BITS))})
    return rows.select(*docs.columns, "_source", "_size", "_target", "_copies", "_block")


def mix(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """The mixed documents: the columns of ``docs``, a row per copy, each shard in a partition and shuffled."""
    where = mixture.blocks.select(F.col("source").alias("_of"), F.col("block").alias("_b"), "shards")
    rows = copies(docs, mixture, id_col, source).where("_copies > 0").join(where, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_block") == F.col("_b")))
    rows = rows.withColumn("_taken", F.explode(F.slice("shards", F.lit(1), F.col("_copies").cast("int"))))
    order = F.xxhash64(F.lit(mixture.seed + 1), F.col(id_col), "_taken")
    return rows.withColumn("_order", order).withColumn("_shard", F.col("_taken.shard")).repartition("_shard").sortWithinPartitions("_shard", "_order").select(*docs.columns)


def mixture_report(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Per document: id, size in words, its source's size and target, and the words of it in the mix.

    The documents are mixed, and the words counted in the mixed texts; rows equal in id, source and
    size have equal shares of them.  Null and empty texts have size 0.  A document is taken whole or
    not at all in each pass, so a source misses its target by half a document at most.
    """
    docs = docs.select(id_col, text, source)
    key = [F.col(id_col).alias("_id"), F.col(source).alias("_from"), word_count(text).alias("_length")]
    mixed = mix(docs, mixture, id_col, source).select(*key).groupBy("_id", "_from", "_length").agg(F.count("*").alias("_found"))
    sizes = docs.select(F.col(id_col), F.col(source), word_count(text).alias("_words"))
    alike = sizes.groupBy(id_col, source, "_words").agg(F.count("*").alias("_rows"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & F.col(source).eqNullSafe(F.col("_from")) & (F.col("_words") == F.col("_length"))
    known = mixture.sources.select(F.col("source").alias("_source"), F.col("size").alias("_size"), F.col("target").alias("_target"))
    rows = alike.join(mixed, same, "left").join(F.broadcast(known), F.col(source).eqNullSafe(F.col("_source")), "left")
    taken = F.col("_words") * F.coalesce(F.expr("_found div _rows"), F.lit(0))
    rows = rows.withColumn("_each", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows"))))
    return rows.select(id_col, F.col("_words").alias("size"), F.col("_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("taken"))
