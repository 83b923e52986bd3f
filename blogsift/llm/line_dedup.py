"""Removal of line runs that repeat earlier text, found by winnowing over line hashes.

A window is a shortest run of lines with at least ``min_words`` words, from each first line and to
each last line.  Its fingerprint is the line with the smallest hash, so two texts that share a
run of that length always choose a common fingerprint.  Windows whose fingerprint occurs once
are dropped; the others are joined by content to their first occurrence.  Neighbouring matches
extend each other in both directions to the whole repeated run, which is deleted where it
occurs later.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsift.llm.batches import in_small_batches, pieces, slices
from blogsift.llm.hashing import NEWLINE, SPACE, U, mix, piece_hashes
from blogsift.session import materialise

CHUNK = 1_000_000  # bytes of text handled at once; the hashes take about fifty times as much
PLACE = 24  # low bits that hold a line's place while minima are taken
FACTOR = 0x9E3779B97F4A7C15


def windows(texts: list[str | None], min_words: int) -> pd.DataFrame:
    """Every window of the texts: text number, first and last line, fingerprint, its place and the content key.

    Only lines with characters count; ``start`` and ``stop`` number them from 0 in each text.
    """
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("row", "start", "stop", "mark", "place", "content")})]
    for a, b in slices(list(map(len, data)), CHUNK, len(data)):
        block = b"\n".join(data[a:b])
        lines, starts = piece_hashes(block, NEWLINE)
        if not len(lines):
            continue
        n = len(lines)
        _, words = piece_hashes(block, SPACE)
        total = np.concatenate([np.searchsorted(words, starts), [len(words)]])  # words before each line
        text_ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in data[a:b]]))
        row = np.repeat(np.arange(b - a), np.diff(text_ends, prepend=0))
        first = np.concatenate([[0], text_ends])[row]
        index = np.arange(n)
        stop = np.searchsorted(total, total[:-1] + min_words) - 1
        start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
        pairs = np.concatenate([np.stack([index, stop], 1)[stop < text_ends[row]], np.stack([start, index], 1)[(start >= first) & (total[1:] >= min_words)]])
        pairs = np.unique(pairs, axis=0)
        if not len(pairs):
            continue
        i, j = pairs.T
        low = U((1 << PLACE) - 1)
        coded = np.concatenate([(lines & ~low) | (U(n) - index.astype(np.uint64)), [U(2**64 - 1)]])
        place = n - (np.minimum.reduceat(coded, np.stack([i, j + 1], 1).ravel())[::2] & low).astype(np.int64)
        power = np.full(n, FACTOR, np.uint64)
        back = np.full(n, pow(FACTOR, -1, 2**64), np.uint64)
        power[0] = back[0] = 1
        power, back = np.cumprod(power, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)
        sums = np.concatenate([[U(0)], np.cumsum(lines * power, dtype=np.uint64)])
        content = mix((sums[j + 1] - sums[i]) * back[i] + (j - i).astype(np.uint64))
        found.append(pd.DataFrame({"row": a + row[i], "start": i - first[i], "stop": j - first[i], "mark": lines[place].view(np.int64), "place": place - first[i], "content": content.view(np.int64)}))
    return pd.concat(found, ignore_index=True)


def cut(text: str, runs: list[dict]) -> tuple[str, int]:
    """``text`` without the given runs of lines, and the number of non-empty lines deleted."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line]
    drop = np.zeros(len(lines) + 1, np.int32)
    for run in runs:
        drop[filled[run["start"]]] += 1
        drop[filled[run["stop"]] + 1] -= 1
    gone = np.cumsum(drop)[:-1] > 0
    return "\n".join(line for line, g in zip(lines, gone) if not g), sum(bool(gone[i]) for i in filled)


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text: str = "text", *, min_words: int = 50) -> DataFrame:
    """All columns of ``docs``, the text without runs of at least ``min_words`` words that occurred before.

    Texts come in the order of ``id_col``, lines in that of the text; the first occurrence stays.
    ``lines_removed`` (added or replaced) counts the non-empty lines deleted.  A text that holds
    nothing else becomes empty; null texts, and rows with a null id, stay as they are.
    """

    def find(batches):
        for batch in pieces(batches, 2):
            w = windows(batch.column(2).to_pylist(), min_words)
            rows = pa.array(w["row"])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), *(pa.array(w[c]) for c in names[2:])], names=names)

    names = ["id", "version", "start", "stop", "mark", "place", "content"]
    kind = docs.schema[id_col].dataType.simpleString()
    version = F.xxhash64(F.col(text))  # keeps texts apart that share an id
    source = in_small_batches(docs).where(F.col(id_col).isNotNull() & F.col(text).isNotNull()).select(F.col(id_col).alias("id"), version.alias("version"), F.col(text).alias("text"))
    table = materialise(source.mapInArrow(find, f"id {kind}, version long, start long, stop long, mark long, place long, content long"), "windows")

    where = F.struct("id", "version", "place")
    marks = table.groupBy("mark").agg(F.min(where).alias("lo"), F.max(where).alias("hi")).where("lo <> hi").select("mark")
    shared = table.join(marks, "mark", "left_semi").select("content", "id", "version", "start", "stop")
    firsts = shared.groupBy("content").agg(F.min(F.struct("id", "version", "start", "stop")).alias("first"), F.max(F.struct("id", "version", "start", "stop")).alias("last"))
    later = shared.join(firsts.where("first <> last").select("content", "first"), "content").where(F.struct("id", "version", "start", "stop") > F.col("first"))
    same = (F.col("id") == F.col("first.id")) & (F.col("version") == F.col("first.version"))
    start = F.when(same, F.greatest("start", F.col("first.stop") + 1)).otherwise(F.col("start"))
    runs = later.select("id", "version", start.alias("start"), "stop").where("start <= stop").groupBy("id", "version", "start").agg(F.max("stop").alias("stop"))
    runs = runs.groupBy(F.col("id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_list(F.struct("start", "stop")).alias("_runs"))

    @F.pandas_udf("text string, removed int")
    def without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        done = [(None, 0) if t is None or r is None else cut(t, r) for t, r in zip(texts, ranges)]
        return pd.DataFrame(done, columns=["text", "removed"])

    joined = docs.join(runs, (F.col(id_col) == F.col("_id")) & (version == F.col("_version")), "left")
    hit = F.col("_runs").isNotNull()
    cleaned = joined.withColumn("_cut", without(F.when(hit, F.col(text)), "_runs"))
    return cleaned.withColumns({text: F.when(hit, F.col("_cut.text")).otherwise(F.col(text)), "lines_removed": F.coalesce("_cut.removed", F.lit(0))}).drop("_id", "_version", "_runs", "_cut")
