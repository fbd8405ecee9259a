import os

import duckdb
import pytest

from clicksift.llm import source_divergence as sd

SCHEMA = "value string, text string, lang string, source string, rank int"


def rows_by_statement(path):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(connection.execute(sd.statement()).fetchall())


def found(frame):
    assert frame.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(map(tuple, frame.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("block", [sd.BLOCK_TERMS, 50])
def test_equals_statement(spark, data_root, monkeypatch, folder, block):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    monkeypatch.setattr(sd, "SLOT_SOURCES", 3 if block == 50 else 64)
    data_dir = os.path.join(data_root, folder)
    assert found(sd.document_source_divergence(spark, data_dir)) == rows_by_statement(os.path.join(data_dir, "documents.parquet"))


def test_odd_rows_and_clashing_columns(spark, scratch):
    """Made-up texts: nulls, ties, repeats, a source without words and a language without common terms."""
    rows = [("x", "Tea tea été", "en", "a", 1)] * 12 + [("y", "tea COFFEE", "en", "b", 2)] * 11 + [
        (None, None, "en", "c", None), ("z", "12 ... _", "en", None, 1), ("z", "rare words", "de", "a", 1), ("z", "", "de", "b", 1),
        ("w", "tea " * 50_000 + "ünseen", "en", "b", 0), ("v", "alone", None, None, 0)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    frame.write.parquet(f"{scratch}/documents")
    result = found(sd.source_divergence(frame))
    assert result == rows_by_statement(f"{scratch}/documents/*.parquet")
    assert ("de", "a", "pair", "b", 0, 1) in result and sum(r[0] == "en" and r[2] == "pair" for r in result) == 12


def test_empty_table(spark):
    assert found(sd.source_divergence(spark.createDataFrame([], SCHEMA))) == []
