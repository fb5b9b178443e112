"""Best splits of features with many values, against every partition of their values."""

import random
from itertools import combinations

import numpy as np
import pytest

from tabletree.operators import splits


def _impurity(counts, criterion):
    n = counts.sum()
    p = counts[counts > 0] / n
    return 1 - (p * p).sum() if criterion == "gini" else -(p * np.log2(p)).sum()


def _best(counts, criterion):
    """(gain, left side) by trying all; of equal gains the smallest left side."""
    n, k, found = counts.sum(), len(counts), []
    for size in range(k - 1):
        for rest in combinations(range(1, k), size):
            left = counts[[0, *rest]].sum(axis=0)
            right = counts.sum(axis=0) - left
            gain = _impurity(counts.sum(axis=0), criterion) - sum(s.sum() / n * _impurity(s, criterion) for s in (left, right))
            found.append((gain, [0, *rest]))
    top = max(g for g, _ in found)
    return top, min(left for g, left in found if g >= top - 1e-12)


@pytest.mark.parametrize("classes", [1, 2, 3, 4])
def test_planes_find_the_best_partition(classes):
    draw = np.random.default_rng(classes)
    for _ in range(60):
        k = int(draw.integers(2, 9))
        counts = draw.integers(0, draw.integers(2, 40), (k, classes)).astype(float)
        counts[counts.sum(axis=1) == 0, 0] = 1  # many counts are 0, so many points share a plane
        for criterion in ("gini", "entropy"):
            gain, _ = _best(counts, criterion)
            found = max(g for first in range(k) for _, _, g in splits.separable_splits(counts, first, [criterion]))
            assert found == pytest.approx(gain, abs=1e-9), counts


@pytest.mark.parametrize("classes", [2, 4])
def test_few_and_many_values_are_split_alike(spark, monkeypatch, classes):
    draw = random.Random(classes)
    rows = [(f"v{draw.randrange(9)}", f"w{draw.randrange(7)}") for _ in range(3000)]
    rows = [(a, b, (ord(a[1]) * ord(b[1]) + draw.randrange(3)) % classes) for a, b in rows]
    table = spark.createDataFrame(rows, "A1 string, A2 string, class int")
    all_tried = {(r.feature, r.criterion): r for r in splits.best_first_splits(table, ["A1", "A2"], "class").collect()}
    monkeypatch.setattr(splits, "MAX_EXHAUSTIVE_VALUES", 8)
    found = {(r.feature, r.criterion): r for r in splits.best_first_splits(table, ["A1", "A2"], "class").collect()}
    assert found.keys() == all_tried.keys() and len(found) == 4
    for key, r in found.items():
        assert r.left_values == all_tried[key].left_values and r.gain == pytest.approx(all_tried[key].gain, abs=1e-9)


def test_a_feature_of_hundreds_of_values(spark):
    rows = [(f"z{i % 300}", int(i % 300 < 120) if i % 7 else i % 2) for i in range(30_000)]
    (found,) = splits.best_first_splits(spark.createDataFrame(rows, "A1 string, class int"), ["A1"], "class", ["gini"]).collect()
    assert {*found.left_values} == {f"z{i}" for i in range(120)} and found.gain > 0.3
