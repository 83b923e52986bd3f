"""Train/test assignment that depends only on a key, never on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_split(key: str | Column, seed: int = 1100, ratio: float = 0.7) -> Column:
    """True (training) when the key's number is below ratio * 2^32."""
    return key_number(key, seed) < F.lit(float(ratio) * 4294967296.0)


def keyed_fold(key: str | Column, folds: int, seed: int = 1100) -> Column:
    """The cross-validation fold of a key, from 0."""
    return key_number(key, seed) % folds


def key_number(key: str | Column, seed: int) -> Column:
    """The first 8 hex digits of md5('<seed>:' + key) as a number."""
    k = F.col(key) if isinstance(key, str) else key
    head = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k)), 1, 8)
    return F.conv(head, 16, 10).cast("bigint")


def train_test_split(df, key: str, seed: int = 1100, ratio: float = 0.7, method: str = "keyed"):
    """(train, test) frames.

    ``keyed`` assigns each row by ``keyed_split`` of ``key``, so the split survives any
    repartitioning or reordering.  ``random`` is Spark's ``randomSplit``, whose rows
    change when the input's partitioning or order changes.
    """
    if method == "keyed":
        flag = keyed_split(key, seed, ratio)
        return df.where(flag), df.where(~flag)
    if method == "random":
        train, test = df.randomSplit([ratio, 1.0 - ratio], seed)
        return train, test
    raise ValueError(f"unknown split method {method!r}")
