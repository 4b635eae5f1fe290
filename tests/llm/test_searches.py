"""Lexical search, filter audit and licence scan against SQL and plain versions."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from urlsentry.llm import queries
from urlsentry.llm.filter_audit import FILTER_ORDERS_SQL, audit_filters, audit_text_filters
from urlsentry.llm.lexical_search import TOP_DOCUMENTS_SQL, search_documents
from urlsentry.llm.license_scan import NOTICES, PHRASES, scan_licenses


def sql_rows(sql, **tables):
    con = duckdb.connect()
    for name, table in tables.items():
        con.register(name, table) if not isinstance(table, str) else con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table}'")
    return con.sql(sql).fetchall()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts: null, empty, repeated, tied and long ones, with columns that clash with inner names."""
    long = " ".join(f"word{i % 997}" for i in range(40_000))
    texts = [None, "", "RED green, blue", "red GREEN blue", "red-green_blue!", "rouge été\x00red", "red " * 60, long, long + " red", "12 red $ 12", "ÉTÉ K"]
    rows = [(i, t, f"s{i % 2}" if i % 3 else None) for i, t in enumerate(texts * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {c: F.lit(1) for c in ("n", "part", "rank", "key", "item", "A", "query")}).cache()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,tables", [
    (queries.benchmark_documents, TOP_DOCUMENTS_SQL, ["documents", "benchmark"]),
    (queries.filter_orders, FILTER_ORDERS_SQL, ["documents", "labels"])], ids=["search", "filters"])
def test_results_match_sql(spark, scale, query, sql, tables):
    folder = data_dir(scale)
    assert_same_rows([tuple(r) for r in query(spark, folder).collect()],
                     sql_rows(sql, **{t: os.path.join(folder, f"{t}.parquet") for t in tables}))


def test_search_of_odd_texts(spark, odd_docs):
    items = spark.createDataFrame([(1, "Red, blue & word5"), (2, None), (3, "..."), (4, "nowhere"), (5, "red " * 9), (6, "Été 12")], "item_id long, text string")
    want = sql_rows(TOP_DOCUMENTS_SQL, documents=odd_docs.toPandas(), benchmark=items.toPandas())
    assert_same_rows([tuple(r) for r in search_documents(odd_docs, items).collect()], want)
    assert search_documents(odd_docs.limit(0), items).collect() == []
    assert search_documents(odd_docs, items.limit(0)).collect() == []


def test_search_ranks_repeated_rows_and_rows_without_id(spark, odd_docs):
    docs = spark.createDataFrame([(None, "red"), (7, "red"), (7, "red"), (3, "red"), (9, "grey")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "red"), (None, "RED grey"), (4, "red")], "item_id long, text string")
    found = search_documents(docs, items, k=4).collect()
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["item_id"] == 4] == [3, 7, 7, None]
    assert [r["doc_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["item_id"] is None] == [9, 3, 7, 7]


def test_search_keeps_every_best_text_whatever_its_length(spark):
    """Many vectors of all lengths, so that later buckets are ruled out by what earlier ones hold."""
    docs = spark.range(6000).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(0, CAST(id % 23 AS int)), x -> concat('t', (id * 7 + x * x * 31) % 211))) AS text")
    items = spark.range(25).selectExpr("id AS item_id", "concat_ws(' ', transform(sequence(0, 12), x -> concat('t', (id * 17 + x * 5) % 211))) AS text")
    want = sql_rows(TOP_DOCUMENTS_SQL, documents=docs.toPandas(), benchmark=items.toPandas())
    assert_same_rows([tuple(r) for r in search_documents(docs, items).collect()], want)


def test_filters_on_odd_texts(spark, odd_docs):
    labels = spark.createDataFrame([(0, 1, 1), (6, 1, 0), (7, None, None), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    want = sql_rows(FILTER_ORDERS_SQL, documents=odd_docs.toPandas(), labels=labels.toPandas())
    assert_same_rows([tuple(r) for r in audit_text_filters(odd_docs, labels).collect()], want)
    assert audit_text_filters(odd_docs.limit(0), labels).collect() == []


def test_filters_count_repeated_and_missing_ids_apart(spark):
    rows = spark.createDataFrame([(1, "p", True, False, True), (1, "p", True, True, None), (None, "p", None, True, True)],
                                 "id long, part string, X boolean, Y boolean, seen boolean")
    got = {(r["filter_order"], r["step"]): r for r in audit_filters(rows, "XY", {"seen": "lost"}).collect()}
    assert {k: (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["lost"], r["shapley"]) for k, r in got.items()} == {
        ("XY", 1): (1, 2, 0, 1, 1, 3), ("XY", 2): (0, 1, 1, 1, 1, 3), ("YX", 1): (1, 2, 0, 1, 1, 3), ("YX", 2): (0, 1, 1, 1, 1, 3)}


def places_in(text):
    """Start of every key phrase, found by trying each place."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = "".join(c if c > "\x7f" or c in "abcdefghijklmnopqrstuvwxyz0123456789" else " " for c in lowered).split(" ")
    words = [w for w in words if w]
    return len(words), sorted((n.label, i, n in PHRASES) for n in [*PHRASES, *NOTICES] for p in [n.phrase.split()]
                              for i in range(len(words)) if words[i:i + len(p)] == p)


def test_licences_match_a_search_of_every_place(spark, odd_docs):
    """Made-up notices, some of them broken, joined or repeated."""
    texts = ["CC BY", "cc by cc by-NC 4.0", "All rights. Reserved!", "all rights all rights reserved", "rights reserved", "",
             "GNU General Public License " * 300, "the mit\xa0license", "Released under the MIT License.", "general public general public license",
             "Licensed under the Apache License, Version 2.0; All Rights Reserved", "by cc by", None, "İ cc by İ"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    docs = docs.withColumns({c: F.lit("x") for c in ("key", "found", "base", "word", "places")})
    want = {r["doc_id"]: places_in(r["text"]) for r in docs.collect()}
    got = scan_licenses(docs).collect()
    assert len(got) == len(want)
    for r in got:
        n_words, places = want[r["doc_id"]]
        base = [start for _, start, is_base in places if is_base]
        assert (r["n_words"], sorted((p["label"], p["start"], p["base"]) for p in r["places"])) == (n_words, places)
        assert (r["n_base"], r["first_word"], r["last_word"]) == (len(base), min(base, default=None), max(base, default=None))
        assert r["labels"] == ",".join(sorted({label for label, _, _ in places}))
        assert r["base_labels"] == ",".join(sorted({label for label, _, is_base in places if is_base}))
        assert (0 < r["score"] <= 1) if places else r["score"] == 0
    assert scan_licenses(docs.limit(0)).collect() == []
