"""Divergences equal those of the SQL text, for real tables and for odd rows."""

from __future__ import annotations

from collections import Counter

import duckdb

from tarmac.llm import source_divergence as divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(rows: list[tuple]) -> Counter:
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, lang VARCHAR, source VARCHAR)")
    db.executemany("INSERT INTO documents VALUES (?, ?, ?, ?)", [list(r[:4]) for r in rows])
    return Counter(db.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall())


def test_equals_sql(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in docs.collect()]
    got = divergence.source_divergence(docs)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == expected(rows)


def test_odd_rows(spark):
    """Made-up texts: ties, nulls, other alphabets, a source and a language without terms."""
    texts = ["Ab ab İx ÉA", "b,b b_c 1b", "ab b", None, "", "çà ab ÇÀ"]
    rows = [(i, texts[i % 6], ["en", None][i % 7 == 0], ["x", "y", None][i % 3], "t", 1) for i in range(90)]
    rows += [(100, "123 --", "en", "digits", None, None), (101, "rare", "xx", "x", None, None), (102, None, "xx", "y", None, None)]
    rows += rows[:4]
    got = Counter(map(tuple, divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()))
    assert got == expected(rows)
    assert got["xx", "x", "pair", "y", 0, 1] == 1
    assert any(source == "digits" for _, source, *_ in got)


def test_full_tables_are_sent_on(spark):
    rows = [(i, f"w{'abcdefghij'[i % 10]} common", "en", f"s{i % 3}", None, None) for i in range(200)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    parts = divergence.partial_stripes(docs, most_bytes=2000).collect()
    total = sum(e.n for r in parts if r.term == "common" for e in r.entries if e.source is None)
    assert total == 200 and sum(r.term == "common" for r in parts) > 10


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
