"""Exact top-k search by inner product, in the three phases of the uniform threshold algorithm.

A score is a sum over lists, each of which holds a part of the dimensions.  First every list's
best entries are gathered and scored in full; the k-th best of them is a cutoff that no answer
can be below.  An entry that reaches the cutoff has a part of at least its ``LISTS``-th share in
some list, so the second phase collects only such entries, and the third scores these exactly.
Queries and vectors meet in blocks, so no side has to fit into one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blogsift.session import materialise

LISTS = 2
QUERIES, VECTORS = 1024, 4096  # in a block, about
EXACT = 2**53  # whole numbers below are exact in floating point


def quantise(vectors: DataFrame, id_col: str, vector: str, scale: int) -> DataFrame:
    """(id, parts): floor(scale * x) of every component x; rows without a finite vector are left out.

    Rows that repeat an id count once, with the smallest of their vectors.
    """
    x = F.transform(F.col(vector), lambda v: v.cast("double") * scale)
    whole = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))
    rows = vectors.where(F.col(id_col).isNotNull() & whole).select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v)).alias("parts"))
    return rows.groupBy("id").agg(F.min("parts").alias("parts"))


def _blocks(rows: DataFrame, size: int, name: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per block of about ``size`` vectors of equal length: parallel lists of ids, vectors and ``extra``."""
    counts = rows.groupBy(F.size("parts").alias("width")).agg(F.ceil(F.count("*") / F.lit(size)).alias("blocks"))
    placed = rows.withColumn("width", F.size("parts")).join(counts, "width").withColumn(name, F.pmod(F.xxhash64(F.lit(5), "id"), "blocks"))
    columns = ["id", "parts", *extra]
    listed = placed.groupBy("width", name).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return listed.select("width", name, *[F.col(f"rows.{c}").alias(f"{name}_{c}") for c in columns])


def _scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows, as whole numbers."""
    if not left.size or not right.size:
        return np.zeros((len(left), len(right)), np.int64)
    if float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < EXACT:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def top_k(queries: DataFrame, vectors: DataFrame, *, id_col: str = "vec_id", vector: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the ``k`` best of all other vectors, all if there are fewer.

    Scores are inner products of the vectors times ``scale``, rounded down; ties go to the smaller
    id.  Vectors that are null, or hold a null or a number that is not finite, take no part;
    vectors of different length are not compared.
    """
    asked = materialise(quantise(queries, id_col, vector, scale), "queries")
    pool = materialise(_blocks(quantise(vectors, id_col, vector, scale), VECTORS, "v"), "vectors")

    def pairs(asked: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
        places = pool.select("width", F.col("v"))
        return _blocks(asked, QUERIES, "q", extra).join(places, "width").join(pool, ["width", "v"])

    def search(batches, threshold: bool):
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {n: batch.column(i)[row].values for i, n in enumerate(batch.schema.names)}
                q_ids, v_ids = cell["q_id"].to_numpy(), cell["v_id"].to_numpy()
                q, v = (cell[c].flatten().to_numpy().reshape(len(ids), -1) for c, ids in (("q_parts", q_ids), ("v_parts", v_ids)))
                lists = [_scores(a, b) for a, b in zip(np.array_split(q, LISTS, axis=1), np.array_split(v, LISTS, axis=1))]
                out = []
                for i, query in enumerate(q_ids):
                    if threshold and cell["q_cut_score"][i].is_valid:
                        cut, last = cell["q_cut_score"][i].as_py(), cell["q_cut_id"][i].as_py()
                        seen = np.flatnonzero(np.any([LISTS * part[i] >= cut for part in lists], axis=0))
                    elif threshold:
                        cut, seen = None, np.arange(len(v_ids))
                    else:
                        cut, seen = None, np.unique(np.concatenate([_best(part[i], v_ids, k + 1) for part in lists]))
                    seen = seen[v_ids[seen] != query]
                    total = sum(part[i][seen] for part in lists)
                    if cut is not None:
                        enough = (total > cut) | (total == cut) & (v_ids[seen] <= last)
                        seen, total = seen[enough], total[enough]
                    best = _best(total, v_ids[seen], k)
                    out.append((np.full(len(best), query), v_ids[seen][best], total[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["query_id", "vec_id", "score"])

    found = "query_id long, vec_id long, score long"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    gathered = pairs(asked).select("q_id", "q_parts", "v_id", "v_parts").mapInArrow(lambda b: search(b, False), found)
    cuts = gathered.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).where(F.col("rank") == k)
    cuts = cuts.select(F.col("query_id").alias("id"), F.col("score").alias("cut_score"), F.col("vec_id").alias("cut_id"))
    bounded = materialise(asked.join(cuts, "id", "left"), "cutoffs")
    extra = ("cut_score", "cut_id")
    entries = pairs(bounded, extra).select("q_id", "q_parts", "v_id", "v_parts", *[f"q_{c}" for c in extra]).mapInArrow(lambda b: search(b, True), found)
    ranked = entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
