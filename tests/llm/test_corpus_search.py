"""Ranked search and the source audit against SQL statements of their results."""

import random
from collections import Counter

import duckdb
import pytest

from starling.llm import divergence, ranked_search

DOCS = "doc_id long, text string, lang string, source string, term string, rank int"
WORDS = ["The", "the", "cat", "sat", "x1", "42", "été", "naïve", "漢字", "on", "mat", "a", "b", "c", "d"]


def invented_documents(n: int) -> list[tuple]:
    """Rows with repeated texts, nulls, empty texts and one very long text."""
    rng = random.Random(7)
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randrange(30))) for _ in range(n)]
    texts += [texts[0]] * 20 + [None, "", "--", "cat " * 50_000]
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, ""]), "own", 0) for i, t in enumerate(texts)]


def compare(tmp_path, sql: str, columns: list[str], got, **tables) -> None:
    con = duckdb.connect()
    for name, df in tables.items():
        df.write.parquet(path := f"{tmp_path}/{name}")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    rows = Counter(map(tuple, got.select(*columns).collect()))
    assert rows and rows == Counter(con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall())


def test_search_equals_sql(spark, tmp_path):
    docs = spark.createDataFrame(invented_documents(400), DOCS).repartition(5)
    items = spark.createDataFrame([(1, "The cat sat"), (2, "the CAT, 42 mats"), (3, "absent words"), (4, None), (5, "c d 漢字 été the"), (6, "the cat sat on a mat")], "item_id long, text string")
    got = ranked_search.search(docs, items)
    compare(tmp_path, ranked_search.BENCHMARK_MATCHES_SQL, ["item_id", "rank", "doc_id", "score"], got, documents=docs, benchmark=items)


def test_search_in_blocks_of_queries(spark, monkeypatch):
    docs = spark.createDataFrame(invented_documents(60), DOCS)
    items = spark.createDataFrame([(i, f"{a} {b}") for i, (a, b) in enumerate(zip(WORDS, WORDS[3:]))], "item_id long, text string")
    at_once = sorted(ranked_search.search(docs, items).collect())
    monkeypatch.setattr(ranked_search, "QUERIES", 5)
    assert sorted(ranked_search.search(docs, items).collect()) == at_once


def test_search_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert ranked_search.search(none, items).collect() == []
    assert ranked_search.search(spark.createDataFrame([(1, None)], none.schema), items).collect() == []
    assert ranked_search.search(spark.createDataFrame([(1, "cat")], none.schema), items.limit(0)).collect() == []


def test_shared_sums_cover_each_query_once():
    rng = random.Random(3)
    queries = [set(rng.sample(range(30), rng.randrange(12))) for _ in range(40)]
    sums, parts = ranked_search.shared_sums(queries, 30)
    terms = {i: [i] for i in range(30)}
    for i, (a, b) in enumerate(sums, 30):
        terms[i] = terms[a] + terms[b]
    assert sums
    for query, entries in zip(queries, parts):
        assert sorted(t for e in entries for t in terms[e]) == sorted(query)


@pytest.mark.parametrize("rows", [400, 3])
def test_audit_equals_sql(spark, tmp_path, rows):
    docs = spark.createDataFrame(invented_documents(rows), DOCS).repartition(5)
    compare(tmp_path, divergence.SOURCE_AUDIT_SQL, ["lang", "source", "part", "item", "value", "rank"], divergence.audit(docs), documents=docs)


def test_audit_without_kept_terms(spark):
    docs = spark.createDataFrame([("rare words", "en", "a"), ("others", "en", "b"), (None, None, "c")], "text string, lang string, source string")
    got = sorted(map(tuple, divergence.audit(docs).select("lang", "source", "part", "item", "value", "rank").collect()))
    assert got == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert divergence.audit(docs.limit(0)).collect() == []
