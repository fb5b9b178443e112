import random
from collections import Counter
from itertools import combinations

from tabletree.jobs import classify, experiments
from tabletree.operators.nominal_tree import grow


def _impurity(rows):
    yes = sum(y for *_, y in rows)
    return 2 * yes * (len(rows) - yes) / len(rows) if rows else 0.0


def _best_gain(rows, n_traits):
    """The largest fall in impurity over all two-way splits of all traits."""
    best = 0.0
    for t in range(n_traits):
        values = sorted({r[t] for r in rows})
        for size in range(1, len(values)):
            for left in combinations(values, size):
                sides = [r for r in rows if r[t] in left], [r for r in rows if r[t] not in left]
                best = max(best, (_impurity(rows) - sum(map(_impurity, sides))) / len(rows))
    return best


def _check(tree, rows, traits, depth):
    """Send the rows down the tree; every node must hold what it says and be split as well as can be."""
    tree = sorted(tree, key=lambda r: r.node_id)
    nodes = {r.node_id: r for r in tree}
    children = {i: [n for n in tree if n.parent_id == i] for i in nodes}
    seen = []

    def visit(i, rows, level):
        node = nodes[i]
        seen.append(i)
        assert (node.n_rows, node.n_yes) == (len(rows), sum(r[-1] for r in rows))
        gain = _best_gain(rows, len(traits))
        if node.field is None:
            assert not children[i] and (level == depth or gain <= 1e-9)
            return
        t = traits.index(node.field)
        assert len(children[i]) == 2 and sorted(children[i][0].answers + children[i][1].answers) == sorted({r[t] for r in rows})
        parts = [[r for r in rows if r[t] in c.answers] for c in children[i]]
        assert abs((_impurity(rows) - sum(map(_impurity, parts))) / len(rows) - gain) < 1e-9
        for child, part in zip(children[i], parts):
            visit(child.node_id, part, level + 1)

    visit(0, rows, 0)
    assert seen == sorted(nodes)


def test_every_split_is_the_best_of_all(spark):
    draw = random.Random(3)
    rows = [(a := draw.choice("abcdefg"), b := draw.choice("xyz"), int(draw.random() < (0.9 if a in "aceg" and b == "y" else 0.3))) for _ in range(300)]
    counts = Counter((a, b) for a, b, _ in rows), Counter((a, b) for a, b, yes in rows if yes)
    patterns = spark.createDataFrame([(*k, n, counts[1][k]) for k, n in counts[0].items()], "first string, second string, n long, yes long")
    _check(grow(patterns, ("first", "second"), 3).collect(), rows, ["first", "second"], 3)


def test_trees_of_one_kind_and_of_nothing(spark):
    schema = "trait string, n long, yes long"
    alike = grow(spark.createDataFrame([("a", 3, 3), ("b", 2, 2)], schema), ("trait",), 2).collect()
    assert [tuple(r) for r in alike] == [(0, None, None, None, 5, 5)]
    assert grow(spark.createDataFrame([], schema), ("trait",), 2).collect() == []


def test_tips_tree_splits_zones_and_accounts_for_all_trips(spark, sf001):
    tree = experiments.explain_tips(spark, sf001).collect()
    for node in tree:
        below = [n for n in tree if n.parent_id == node.node_id]
        assert bool(below) == (node.field is not None)
        if below:
            assert sum(n.n_rows for n in below) == node.n_rows and sum(n.n_tipped for n in below) == node.n_tipped
    assert {n.field for n in tree} & {"PULocationID", "DOLocationID"}


def test_more_traits_never_lower_the_ceiling(spark, sf001, scratch):
    found = {frozenset(r.traits.split(",")): r for r in experiments.choose_traits(spark, sf001).collect()}
    assert len(found) == 31 and len({r.n_test for r in found.values()}) == 1
    for small in found:
        assert all(found[small].n_ceiling <= found[large].n_ceiling for large in found if small < large)
    whole, flagship = found[max(found, key=len)], classify.classify_trips(spark, sf001, work_dir=scratch).first()
    assert (whole.n_test, whole.n_correct) == (flagship.n_test, flagship.n_correct)
