"""Ingestion: clean rows, quarantine reasons, the count check and the schema check.

The message lines below are made up for the test.
"""

import pytest
from pyspark.sql import DataFrameWriter

from blogsift.plans import ingest
from blogsift.sources.tables import SchemaMismatch


def test_message_lines_split_into_clean_and_quarantine(spark, workdir):
    values = ["ham\thello", "spam\twin\textra", "Spam\tx", " ham\ty", "ham", "", "ham\t", "unknown\tz", "ham\thello"]
    src = f"{workdir}/lines"
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(src)
    out = ingest.ingest_message_lines(spark, src, f"{workdir}/out", fmt="parquet")
    assert out.n_read == len(values) == out.n_clean + out.n_quarantined
    assert sorted(map(tuple, out.clean.collect())) == [("ham", "hello"), ("ham", "hello"), ("spam", "win")]
    reasons = {r["value"]: r["reason"] for r in out.quarantine.collect()}
    assert reasons == {
        "Spam\tx": "bad_label",
        " ham\ty": "bad_label",
        "ham": "no_tab",
        "": "empty_line",
        "ham\t": "empty_message",
        "unknown\tz": "bad_label",
    }


def test_message_lines_from_text_files(spark, workdir):
    path = f"{workdir}/lines.txt"
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("ham\tone\r\nspam\ttwo\r\nbad line")
    out = ingest.ingest_message_lines(spark, path, f"{workdir}/out", fmt="text")
    assert sorted(map(tuple, out.clean.collect())) == [("ham", "one"), ("spam", "two")]
    assert out.n_quarantined == 1


def test_token_tables_quarantine_missing_text_or_tag(spark, workdir):
    rows = [("u", "a", "NNG", 0), ("u", None, "NNG", 1), ("u", "b", None, 2), ("v", "c", "SF", 0)]
    schema = "url string, name string, type string, pos int"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/normal")
    spark.createDataFrame(rows[:1], schema).write.parquet(f"{workdir}/spam")
    out = ingest.ingest_token_tables(spark, f"{workdir}/normal", f"{workdir}/spam", f"{workdir}/out")
    assert out.n_read == 5 and out.n_clean == 3 and out.n_quarantined == 2
    assert sorted(r["source"] for r in out.clean.collect()) == ["normal", "normal", "spam"]
    assert sorted(r["reason"] for r in out.quarantine.collect()) == ["no_name", "no_type"]


def test_token_table_without_declared_columns_fails(spark, workdir):
    spark.createDataFrame([("u", "a")], "url string, name string").write.parquet(f"{workdir}/bad")
    spark.createDataFrame([("u", "a", "NNG", 0)], "url string, name string, type string, pos int").write.parquet(f"{workdir}/ok")
    with pytest.raises(SchemaMismatch):
        ingest.ingest_token_tables(spark, f"{workdir}/bad", f"{workdir}/ok", f"{workdir}/out")


def test_rows_are_written_without_a_sort_and_never_over_another_output(spark, workdir, monkeypatch):
    schema = "url string, name string, type string, pos int"
    spark.createDataFrame([("u", "a", "NNG", 0), ("u", None, "NNG", 1)], schema).write.parquet(f"{workdir}/tokens")
    partitioned = []
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: partitioned.append(cols) or self)
    out = ingest.ingest_token_tables(spark, f"{workdir}/tokens", f"{workdir}/tokens", f"{workdir}/out")
    assert (out.n_clean, out.n_quarantined, partitioned) == (2, 2, [])
    with pytest.raises(FileExistsError):
        ingest.ingest_token_tables(spark, f"{workdir}/tokens", f"{workdir}/tokens", f"{workdir}/out")
