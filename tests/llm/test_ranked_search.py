"""Ranked documents against scoring each with each; all texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from tabletree.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranking(docs, queries, k):
    terms = [(i, _terms(t)) for i, t in docs]
    n_docs, n_all = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    df = Counter(t for _, of in terms for t in set(of))
    out = set()
    for item, text in queries:
        scores = []
        for i, of in terms:
            tf, m = Counter(of), 25 + 75 * len(of) * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in _terms(text) if tf[t])
            if score:
                scores.append((-score, i is None, i or 0, i))
        out |= {(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores, key=lambda r: r[:3])[:k], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(6)
    words = [f"W{i}" for i in range(60)] + ["été", "ÉTÉ", "中文", "a_b", "it's", "x" * 300, "7"]
    weight = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 7 - 500, " ".join(draw.choices(words, weight, k=draw.randint(1, 60)))) for i in range(700)]
    docs += [(9001 + i, docs[3][1]) for i in range(40)] + [(9990, None), (9991, ""), (9992, " .,- "), (None, docs[3][1]), (9993, "w1 " * 4000), (2**60, "w5"), (2**60 + 1, "W5")]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 30)))) for i in range(25)]
    queries += [(90, None), (91, ""), (92, "nowhere at all"), (93, docs[3][1]), (94, "w5"), (95, "w1 w1 w1 w2")]
    return docs, queries


def test_ranks_equal_those_of_scoring_all(spark, tables, monkeypatch):
    docs, queries = tables
    # ``score`` and ``rank`` clash with names of the result.
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = _ranking(docs, queries, 10)
    assert {tuple(r) for r in ranked_search.rank_documents(rows, items).collect()} == expected
    monkeypatch.setattr(ranked_search, "BLOCK", 40)
    monkeypatch.setattr(ranked_search, "AT_ONCE", 3)
    monkeypatch.setattr(ranked_search, "TERMS_A_PASS", 60)
    assert {tuple(r) for r in ranked_search.rank_documents(rows, items).collect()} == expected


def test_ranks_equal_the_sql(spark, tables):
    docs = [(i, t) for i, t in tables[0] if i is not None]
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(tables[1], "item_id long, text string"))
    with duckdb.connect() as db:
        db.execute("create table documents (doc_id bigint, text varchar); create table benchmark (item_id bigint, text varchar)")
        db.executemany("insert into documents values (?, ?)", docs)
        db.executemany("insert into benchmark values (?, ?)", tables[1])
        expected = db.execute(ranked_search.RANK_FOR_BENCHMARK).fetchall()
    assert {tuple(r) for r in found.collect()} == {*expected}


def test_empty_tables(spark, tables):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame(tables[1][:3], "item_id long, text string")
    assert ranked_search.rank_documents(none, some).collect() == []
    assert ranked_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), none).collect() == []
