"""Readers and writers: Parquet table folders, text lines, JDBC tables and saved models."""

from blogsift.sources.tables import TableFolder, read_lines, read_tokens

__all__ = [ "TableFolder", "read_lines", "read_tokens"]
