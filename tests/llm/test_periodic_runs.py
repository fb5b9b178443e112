"""Runs of repeated words against a search of every start and period; all texts are made up for the tests."""

import random

from tabletree.llm.periodic_runs import find_runs


def _runs(words):
    """Every run by its definition: (start, length, period)."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end - start), q)
            start = max(start + 1, end - q + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    draw = random.Random(4)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "a b a b a b a", "a b a b a b a b", "x y " * 9, "a " * 500, "a b b " * 300]
    for _ in range(400):
        some = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(1, 25))]
        texts.append(" ".join(draw.choices("abcdefgh", k=draw.randint(0, 9)) + some * draw.randint(1, 9) + draw.choices("ab", k=draw.randint(0, 9))))
    for _ in range(300):
        texts.append(" ".join(draw.choices("ab", k=draw.randint(1, 80))))
    return texts


def test_runs_equal_those_of_a_full_search(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs int, collapsed string")
    found = {r.doc_id: r for r in find_runs(docs.repartition(4)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        runs = _runs(words)
        assert [tuple(r) for r in found[i].runs] == runs, text
        assert found[i].collapsed == _collapsed(words, runs)


def test_long_periods_and_long_texts(spark):
    page = [f"w{i}" for i in range(3000)]
    text = " ".join(["before", *page * 5, *page[:7], "after"])
    same = "again " * 200_000
    rows = {r.doc_id: r for r in find_runs(spark.createDataFrame([(1, text), (2, same), (None, None)], "doc_id long, text string")).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 15_007, 3000)]
    assert rows[1].collapsed == " ".join(["before", *page, "after"])
    assert [tuple(r) for r in rows[2].runs] == [(0, 200_000, 1)] and rows[2].collapsed == "again"
    assert rows[None].runs == [] and rows[None].collapsed == ""


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
