"""Helpers shared by the operators that run numpy over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE = 4_000_000  # characters handled at once
BATCH = 8 << 20  # bytes that Spark puts into one Arrow batch


def slices(sizes, limit: int, rows: int) -> Iterator[tuple[int, int]]:
    """Consecutive [start, stop) ranges of at most ``rows`` items and about ``limit`` units of size."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and (total + size > limit or i - start >= rows):
            yield start, i
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield start, len(sizes)


def in_small_batches(rows: DataFrame) -> DataFrame:
    """``rows``, after their session was told to send Python at most ``BATCH`` bytes in a batch.

    By default a batch of long texts reaches 64 MB, which the JVM and the Python worker of every
    task hold at once.  The setting stays, as Spark reads it when the result is computed; one that
    the session already has is left alone.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(name, None) is None:
        conf.set(name, BATCH)
    return rows


def released(batches) -> Iterator[pa.RecordBatch]:
    """The batches; whenever one is done with, memory that Arrow no longer uses goes back to the system.

    Arrow would otherwise keep it, about 100 MB in every Python worker for as long as that lives.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def pieces(batches, column: int, limit: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The batches, cut into ones with about ``limit`` bytes of text in a column."""
    for batch in released(batches):
        for a, b in slices(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist(), limit, max(1, batch.num_rows)):
            yield batch.slice(a, b - a)


def map_text(rows: DataFrame, text: str, keep: list[str], columns: str, compute: Callable) -> DataFrame:
    """``keep`` plus the columns that ``compute(list of texts)`` returns as a dict of equally long arrays.

    ``columns`` declares them as a DDL schema.  Spark cuts the partitions into Arrow batches of
    bounded size, so no task holds more than one batch of texts.
    """
    added = T.StructType.fromDDL(columns)
    schema = T.StructType([*(rows.select(*keep).schema.fields), *added.fields])

    def run(batches):
        for batch in released(batches):
            out = compute(batch.column(place).to_pylist())
            arrays = [pa.array(out[f.name], type=arrow_type(f.dataType)) for f in added.fields]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names=schema.names)

    place = keep.index(text) if text in keep else len(keep)
    return in_small_batches(rows).select(*keep, *[] if text in keep else [F.col(text).alias("_text")]).mapInArrow(run, schema)


def text_column(text: str, columns: str, compute: Callable) -> Column:
    """A struct of the ``columns`` that ``compute(list of texts)`` returns, as in ``map_text``.

    Only the text is sent to Python, in pieces of about ``PIECE`` characters; the row stays where it is.
    """

    def run(texts: pd.Series) -> pd.DataFrame:
        values = texts.tolist()
        parts = [pd.DataFrame(compute(values[a:b])) for a, b in slices([len(t or "") for t in values], PIECE, len(values))]
        pa.default_memory_pool().release_unused()
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=T.StructType.fromDDL(columns).names)

    return F.pandas_udf(run, columns)(F.col(text))


def arrow_type(kind: T.DataType) -> pa.DataType:
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "string": pa.string(), "float": pa.float32()}
    if isinstance(kind, T.ArrayType):
        return pa.list_(arrow_type(kind.elementType))
    return simple[kind.simpleString()]


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column over one flat array: row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so that reruns choose the same ones.  Only the labels
    are counted; the other columns are read once, for the chosen rows.  The counts are broadcast,
    a row per label, of which the models hold a whole vector each.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_n"))
    share = F.pmod(F.xxhash64(F.lit(17), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.join(F.broadcast(sizes), F.col(label) == F.col("_label")).where(share * F.col("_n") < per_label).drop("_label", "_n")
