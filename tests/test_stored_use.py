"""Stored trees on current trips: use over time, pruning, and trips with missing traits, each against a plain walk."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import stored as jobs
from tabletree.operators import routing
from tabletree.operators.ingest import PICKUP
from tabletree.operators.prepare import ATTRIBUTES, trip_attributes, trip_decision_rows


class Tree:
    """One stored tree, walked node by node."""

    def __init__(self, nodes, labels):
        self.nodes = {n["id"]: n for n in nodes}
        self.codes = defaultdict(dict)
        for r in labels:
            self.codes[r.column_name][r.label] = r.position
        self.classes = {p: label for label, p in self.codes["class"].items()}

    def label(self, node):
        return self.classes.get(int(self.nodes[node]["prediction"]))

    def next(self, node, values):
        n = self.nodes[node]
        known = self.codes[ATTRIBUTES[n["split"]["featureIndex"]]]
        code = known.get(values[n["split"]["featureIndex"]], len(known))
        return n["leftChild"] if float(code) in n["split"]["leftCategoriesOrThreshold"] else n["rightChild"]

    def path(self, values):
        path = [0]
        while self.nodes[path[-1]]["leftChild"] >= 0:
            path.append(self.next(path[-1], values))
        return path

    def scores(self, node, values, weight=1.0):
        n = self.nodes[node]
        if n["leftChild"] < 0:
            total = sum(n["impurityStats"])
            return Counter({i: weight * s / total if total else 0.0 for i, s in enumerate(n["impurityStats"])})
        if values[n["split"]["featureIndex"]] is not None:
            return self.scores(self.next(node, values), values, weight)
        sizes = [self.nodes[n[c]]["rawCount"] for c in ("leftChild", "rightChild")]
        left = sizes[0] / sum(sizes) if sum(sizes) else 0.5
        out = Counter()
        for child, share in (("leftChild", left), ("rightChild", 1 - left)):
            for i, s in self.scores(n[child], values, weight * share).items():
                out[i] += s
        return out


@pytest.fixture(scope="module")
def trees(spark, sf001):
    good = [r.run_id for r in jobs.tree_node_check(spark, sf001).where("problem is null").collect()]
    by_run = {name: defaultdict(list) for name in ("tree_nodes", "index_labels")}
    for name, rows in by_run.items():
        for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect():
            rows[r.run_id].append(r)
    return {run: Tree([r.asDict(recursive=True) for r in by_run["tree_nodes"][run]], by_run["index_labels"][run]) for run in good}


@pytest.fixture(scope="module")
def rows(spark, sf001):
    text = [F.col(c).cast("string").alias(c) for c in (*ATTRIBUTES, "class")]
    return [(r[0], r[1], tuple(r[2:7]), r[7]) for r in trip_decision_rows(spark.read.parquet(f"{sf001}/trips.parquet"), extra=(PICKUP,)).select("trip_id", PICKUP, *text).collect()]


def test_model_use_equals_a_plain_replay(spark, sf001, trees, rows):
    times = {r.run_id: r.run_ts for r in spark.read.parquet(f"{sf001}/runs.parquet").collect()}
    order = sorted(sorted(trees), key=lambda r: times[r], reverse=True)
    want = defaultdict(lambda: [0, 0, 0])
    for _, at, values, actual in rows:
        used = next((i for i, r in enumerate(order) if times[r] <= at), None)
        if used is not None:
            count = want[order[used]]
            count[0] += 1
            for place, model in enumerate(order[used : used + 2], 1):
                count[place] += trees[model].label(trees[model].path(values)[-1]) == actual
    got = {r.run_id: r for r in jobs.replay_model_use(spark, sf001).collect()}
    assert got and set(got) == set(want)
    for run, (n, right, older) in want.items():
        replaced = order[order.index(run) + 1 :][:1]
        assert (got[run].n_rows, got[run].n_correct, got[run].replaced_run_id) == (n, right, replaced[0] if replaced else None)
        assert got[run].n_correct_replaced == (older if replaced else None)


def test_pruned_trees_are_the_best_and_smallest(spark, sf001, trees, rows, scratch):
    got = defaultdict(dict)
    for r in jobs.prune_stored_trees(spark, sf001, work_dir=scratch).collect():
        got[r.run_id][r.node_id] = (r.is_leaf, r.prediction, r.n_rows, r.n_correct)
    assert set(got) == set(trees)
    patterns = Counter((values, actual) for _, _, values, actual in rows)
    best = {}
    for run, tree in trees.items():
        n, right = Counter(), Counter()
        for (values, actual), times in patterns.items():
            for node in tree.path(values):
                n[node] += times
                right[node] += times * (tree.label(node) == actual)

        def cut(node):
            mine = {node: (True, tree.label(node), n[node], right[node])}
            if tree.nodes[node]["leftChild"] < 0:
                return right[node], mine
            sides = [cut(tree.nodes[node][c]) for c in ("leftChild", "rightChild")]
            if sum(s for s, _ in sides) <= right[node]:
                return right[node], mine
            return sum(s for s, _ in sides), {node: (False, *mine[node][1:]), **sides[0][1], **sides[1][1]}

        best[run], want = cut(0)
        assert got[run] == want
    # The stored result scores trips like any other model folder, and can't be pruned further.
    run = max(got, key=lambda r: len(got[r]))
    nodes, labels = (spark.read.parquet(f"{scratch}/{t}.parquet").where(F.col("run_id") == run) for t in ("tree_nodes", "index_labels"))
    scored = jobs.stored.route(jobs.trip_table(spark, sf001).rows, jobs.stored.compile_tree(nodes, labels, run), ATTRIBUTES)
    assert nodes.count() == len(got[run]) and scored.where(F.col("predicted") == F.col("class").cast("string")).count() == best[run]


def test_without_rows_only_roots_stay(spark, sf001):
    _, nodes, labels = jobs._good_runs(spark, sf001)
    none = spark.createDataFrame([], "pattern array<string>, actual string, n long")
    kept = jobs.pruning.prune(none, nodes, labels).collect()
    assert {(r.node_id, r.is_leaf, r.n_rows) for r in kept} == {(0, True, 0)} and len(kept) == nodes.select("run_id").distinct().count()


def test_missing_traits_go_both_ways(spark, sf001, trees):
    run = jobs.default_run_id(spark, sf001)
    want = {}
    for r in trip_attributes(spark.read.parquet(f"{sf001}/trips.parquet")).collect():
        values = [None if v is None or v != v else repr(v) if isinstance(v, float) else str(v) for v in (r[c] for c in ATTRIBUTES)]
        if None in values:
            scores = trees[run].scores(0, values)
            first = min(i for i, s in scores.items() if s >= max(scores.values()) - 1e-9)
            want[r.trip_id] = trees[run].classes[first], scores[first], str(r["class"])
    got = jobs.score_incomplete_trips(spark, sf001, run).collect()
    assert want and len(got) == len(want)
    for r in got:
        predicted, score, actual = want[r.trip_id]
        assert (r.predicted, r.actual) == (predicted, actual) and math.isclose(r.score, score, abs_tol=1e-9)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_find_their_model_without_a_shuffle(spark):
    models = spark.sql("select timestamp_ntz'2026-03-01 10:00:30' run_ts, 2 place union all select timestamp_ntz'2026-03-01 10:00:50', 1")
    times = ["09:59:59", "10:00:29", "10:00:30", "10:00:50", "23:00:00"]
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("t", "cast('2026-03-01 ' || t as timestamp_ntz) at")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = routing.newest_at(rows, "at", models)
        assert "BroadcastHashJoin" in _plan(found)
        assert sorted((r.t, r.place) for r in found.collect()) == [("10:00:30", 2), ("10:00:50", 1), ("23:00:00", 1)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_patterns_pass_whole_trees_without_a_shuffle(spark, sf001, trees, rows, monkeypatch):
    runs = sorted(trees)[:5]
    nodes, labels = (spark.read.parquet(f"{sf001}/{t}.parquet").where(F.col("run_id").isin(runs)) for t in ("tree_nodes", "index_labels"))
    patterns = sorted({values for _, _, values, _ in rows})[:40] + [("unknown",) * 5]
    asked = spark.createDataFrame([(list(p),) for p in patterns], "pattern array<string>")
    want = {(run, p): trees[run].path(p) for run in runs for p in patterns}
    whole = routing.route_patterns(asked, nodes, labels)
    assert "Exchange hashpartitioning" not in _plan(whole)
    monkeypatch.setattr(routing, "WHOLE", 0)
    for found in (whole, routing.route_patterns(asked, nodes, labels)):
        got = {(r.run_id, tuple(r.pattern)): r for r in found.collect()}
        assert {k: r.path for k, r in got.items()} == want
        assert all(r.leaf_id == r.path[-1] and r.predicted == trees[run].label(r.leaf_id) for (run, _), r in got.items())
