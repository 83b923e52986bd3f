"""Fill-in-the-middle rearrangement of training texts, and its exact inverse.

A text is cut into prefix, middle and suffix, each part is marked with a sentinel, and the parts
change places so that a model learns to write the middle from what surrounds it.  The parts are
exchanged inside the text's own buffer: reversing two neighbouring blocks and then both together
swaps them, whatever their lengths, and the same three reversals swap them back.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blogsift.llm.batches import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"  # parts in their own order, prefix first, or suffix first
CHUNK = 16_000_000  # bytes of text returned at once

LETTER = np.zeros(256, bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


def unit_starts(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text begins: a run of ASCII letters, or one other character."""
    data = np.frombuffer(text, np.uint8)
    letter = LETTER[data]
    inside = letter & np.concatenate([[False], letter[:-1]])[: len(data)] | ((data & 0xC0) == 0x80)
    return np.flatnonzero(~inside)


def exchange(buffer: bytearray, start: int, middle: int, stop: int) -> None:
    """Swap the neighbouring blocks [start, middle) and [middle, stop) by three reversals."""
    for a, b in ((start, middle), (middle, stop), (start, stop)):
        buffer[a:b] = buffer[a:b][::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The text cut at two offsets, with its parts marked and put in the order of ``form``."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    exchange(buffer, middle if form == PSM else 0, suffix, len(buffer))
    return bytes(buffer)


def rebuild(output: bytes, form: str) -> bytes:
    """The text that ``arrange`` was given; a plain text is returned as it is."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == PSM:
        exchange(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE), len(buffer))
    else:
        exchange(buffer, 0, buffer.index(PREFIX), len(buffer))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at : at + len(sentinel)]
    return bytes(buffer)


def characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def plan(key: str, text: bytes, seed: int, percent: int, suffix_first: int) -> tuple[int, str, int, int]:
    """Number of units, form, and the byte offsets of the two cuts, as a hash of seed and key decides."""
    starts = unit_starts(text)
    n = len(starts)
    digest = sha256(f"{seed}:{key}".encode()).hexdigest()
    one, two, kind, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or kind % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, 0, 0
    places = np.append(starts, len(text))
    first, second = sorted((one % (n + 1), two % (n + 1)))
    return n, SPM if order % 100 < suffix_first else PSM, int(places[first]), int(places[second])


def rearrange(docs: DataFrame, id_col: str = "doc_id", text: str = "text", *, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Per row: the id, ``n`` (units), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` hundredths of the texts are rearranged, ``suffix_first`` hundredths of them
    with the suffix in front.  Empty texts and texts that hold a sentinel stay plain, and plain
    texts have null lengths.  Null texts count as empty.  The cuts depend on the seed, the id (null
    counts as empty) and the text alone, so reruns and repeated rows agree.
    """

    def run(batches):
        for batch in batches:
            column = batch.column(1)
            for a, b in slices(pc.fill_null(pc.binary_length(column), 0).to_pylist(), CHUNK, batch.num_rows):
                out = []
                for key, data in zip(batch.column(2).slice(a, b - a).to_pylist(), column.slice(a, b - a).to_pylist()):
                    data = data or b""
                    n, form, first, second = plan(key or "", data, seed, percent, suffix_first)
                    if form == PLAIN:
                        out.append((n, form, None, None, data))
                    else:
                        out.append((n, form, characters(data[:first]), characters(data[first:second]), arrange(data, first, second, form)))
                parts = [pa.array(values, kind) for values, kind in zip(zip(*out), kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *parts], names=schema.names)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    added = T.StructType.fromDDL("n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary")
    schema = T.StructType([docs.schema[id_col], *added.fields])
    rows = docs.select(F.col(id_col), F.col(text).cast("binary").alias("_text"), F.col(id_col).cast("string").alias("_key"))
    return rows.mapInArrow(run, schema).withColumn("output", F.col("output").cast("string"))


def restore(rows: DataFrame, output: str = "output", form: str = "form", name: str = "restored") -> DataFrame:
    """All columns of ``rows``, and ``name``: the text from before the rearrangement; null where the output is null."""

    @F.pandas_udf("binary")
    def texts(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return outputs.combine(forms, lambda data, kind: None if data is None else rebuild(bytes(data), kind))

    return rows.withColumn(name, texts(F.col(output).cast("binary"), F.col(form)).cast("string"))
