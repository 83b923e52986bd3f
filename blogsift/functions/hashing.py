"""Bucketing of terms by Java's String hash code.

The classifier features are term counts in ``width`` buckets, where a term's bucket is
its Java ``String.hashCode`` (h = 31 * h + c over the UTF-16 code units, wrapping at 32
bits) taken non-negative modulo the width.  Two equivalent expressions are offered:

* ``reflect`` calls ``java.util.Objects.hashCode`` through Spark's ``reflect`` function.
  It is the fastest, but Spark treats reflection as non-deterministic, so the bucket
  must be projected into a column before it is aggregated or joined on.
* ``formula`` evaluates the polynomial with higher-order functions over the UTF-16
  code units.  It is deterministic and can be used anywhere, at about 2.5 times the cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296
TWO_31 = 2147483648


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_hash(term: str | Column, method: str = "reflect") -> Column:
    """Java ``String.hashCode`` of a string column as a signed 32-bit int."""
    t = _col(term)
    if method == "reflect":
        return F.reflect(F.lit("java.util.Objects"), F.lit("hashCode"), t).cast("int")
    if method == "formula":
        units = F.regexp_extract_all(F.hex(F.encode(t, "UTF-16BE")), F.lit(".{4}"), 0)
        unsigned = F.aggregate(
            units,
            F.lit(0).cast("bigint"),
            lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % TWO_32,
        )
        return F.when(t.isNotNull(), F.when(unsigned >= TWO_31, unsigned - TWO_32).otherwise(unsigned)).cast("int")
    raise ValueError(f"unknown hash method {method!r}")


def term_bucket(term: str | Column, width: int, method: str = "reflect") -> Column:
    """Bucket 0..width-1 of a term: its Java hash taken non-negative modulo ``width``."""
    return F.pmod(java_hash(term, method), F.lit(width)).cast("int")
