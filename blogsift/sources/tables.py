"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from blogsift.schemas import LINES, TABLE_SCHEMAS, TOKENS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail unless every declared column exists in ``found`` with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{where}: missing column {f.name!r}")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(f"{where}: column {f.name!r} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")


def read_checked(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a Parquet table after checking its footer schema against ``declared``.

    The files are listed once; the check reads only footers, and the returned frame
    selects the declared columns, so column pruning and filter pushdown still reach
    the files.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, path)
    return df.select(*[f.name for f in declared.fields])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """An analyser token table: url, name (token), type (tag), pos."""
    return read_checked(spark, path, TOKENS)


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Labelled message lines as one ``value`` column.

    ``fmt="text"`` reads plain text files, one row per line with CR/LF removed;
    ``fmt="parquet"`` reads a table holding a ``value`` string column.
    """
    if fmt == "text":
        return spark.read.schema(LINES).text(path)
    if fmt == "parquet":
        return read_checked(spark, path, LINES).select("value")
    raise ValueError(f"unknown line format {fmt!r}")


class TableFolder:
    """A folder holding one Parquet table per name, ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        declared = TABLE_SCHEMAS.get(name)
        if declared is None:
            return self.spark.read.parquet(self.path(name))
        return read_checked(self.spark, self.path(name), declared)

    def register_views(self, names=tuple(TABLE_SCHEMAS)) -> list[str]:
        """Register each table as a temporary view under its own name, for SQL queries."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return list(names)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
