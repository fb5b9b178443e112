"""The question tree of the cases: every split against all two-way splits, every case followed to its leaf."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tabletree.jobs import cases
from tabletree.sources.tables import CASES_SCHEMA

FIELDS = cases.CASE_ATTRIBUTES


def _impurity(counts):
    n = sum(counts.values())
    return n - sum(c * c for c in counts.values()) / n if n else 0.0  # weighted by size


def _classes(rows):
    return Counter(r["class"] for r in rows)


def _best_gain(rows):
    best = 0.0
    for field in FIELDS:
        groups = defaultdict(list)
        for r in rows:
            groups[r[field]].append(r)
        values = sorted(groups)
        for size in range(1, len(values)):
            for left in itertools.combinations(values, size):
                sides = [_classes(r for r in rows if (r[field] in left) == side) for side in (True, False)]
                best = max(best, _impurity(_classes(rows)) - sum(map(_impurity, sides)))
    return best


def _check(nodes, rows, depth):
    nodes = {n.node_id: n for n in nodes}
    assert [*sorted(nodes)] == [*range(len(nodes))] and nodes[0].parent_id is None and nodes[0].answers is None
    children = defaultdict(list)
    for n in nodes.values():
        children[n.parent_id].append(n)

    def follow(node, rows, level):
        count = _classes(rows)
        assert node.n_rows == len(rows) and node.n_predicted == count[node.prediction] == max(count.values())
        below = children[node.node_id]
        if not below:
            assert node.field is None and node.question is None
            return {node.prediction}
        assert level < depth and len(below) == 2
        parts = [[r for r in rows if r[node.field] in child.answers] for child in below]
        assert sum(map(len, parts)) == len(rows)
        gain = _impurity(count) - sum(_impurity(_classes(p)) for p in parts)
        assert gain == pytest.approx(_best_gain(rows), abs=1e-6) and gain > 0
        found = [follow(child, part, level + 1) for child, part in zip(below, parts)]
        assert len(set.union(*found)) > 1  # siblings that predict one class are one leaf
        return set.union(*found)

    follow(nodes[0], rows, 0)


@pytest.mark.parametrize("classes", [("absent", "present"), ("absent", "present", "unclear", "other")])
def test_every_split_is_the_best_of_all(spark, tmp_path, classes):
    draw = random.Random(len(classes))
    values = [["a", "b", "c", "d", "e"], ["f", "m"], ["x", "y", "z"], ["lo", "hi"], ["u", "v", "w"]]
    rows = []
    for i in range(400):
        traits = [draw.choice(v) for v in values]
        n = sum(map(ord, traits[0] + traits[2])) % len(classes) if draw.random() < 0.7 else draw.randrange(len(classes))
        rows.append((i, *traits, classes[n]))
    folder = str(tmp_path)
    frame = spark.createDataFrame(rows, "id long, A1 string, A2 string, A3 string, A4 string, A5 string, class string")
    frame = frame.selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' as recorded_at").select(*CASES_SCHEMA.names)
    frame.write.parquet(f"{folder}/cases.parquet")
    names = [(2, "What pulse?", "A3"), (1, "Which pulse?", "A3"), (3, "Which age?", "A1")]
    spark.createDataFrame(names, "id long, attribute_name string, attribute_field_name string").write.parquet(f"{folder}/attribute_dictionary.parquet")
    nodes = cases.case_question_tree(spark, folder, depth=4).collect()
    _check(nodes, [dict(zip(("id", *FIELDS, "class"), r)) for r in rows], 4)
    asked = {n.field: n.question for n in nodes if n.field}
    assert asked.items() <= {"A1": "Which age?", "A2": None, "A3": "Which pulse?", "A4": None, "A5": None}.items()


def test_tree_of_the_case_table(spark, sf001):
    rows = [r.asDict() for r in cases.case_decision_table(spark, sf001).rows.collect()]
    _check(cases.case_question_tree(spark, sf001).collect(), rows, 5)
