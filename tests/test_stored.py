import pytest
from pyspark.sql import functions as F

from tabletree.jobs import stored as stored_jobs
from tabletree.operators import explain, stored
from tabletree.sources.tables import INDEX_LABELS_SCHEMA, TREE_NODES_SCHEMA


def _brute_force_route(nodes, labels, values):
    by_id = {n["id"]: n for n in nodes}
    codes = {}
    for col, v in values.items():
        known = {lab: pos for (c, pos, lab) in labels if c == col}
        codes[col] = known.get(v, sum(1 for (c, _, _) in labels if c == col))
    node, path = by_id[0], [0]
    while node["leftChild"] != -1:
        col = f"A{node['split']['featureIndex'] + 1}"
        nxt = node["leftChild"] if float(codes[col]) in node["split"]["leftCategoriesOrThreshold"] else node["rightChild"]
        path.append(nxt)
        node = by_id[nxt]
    return node["id"], path


def test_routing_matches_a_plain_walk(spark, sf001):
    run_id = stored_jobs.default_run_id(spark, sf001)
    routed = stored_jobs.prediction_path(spark, sf001, run_id).collect()
    scored = {r.trip_id: r for r in stored_jobs.model_load_score(spark, sf001, run_id).collect()}
    nodes = [r.asDict(recursive=True) for r in spark.read.parquet(f"{sf001}/tree_nodes.parquet").where(F.col("run_id") == run_id).collect()]
    labels = [(r.column_name, r.position, r.label) for r in spark.read.parquet(f"{sf001}/index_labels.parquet").where(F.col("run_id") == run_id).collect()]
    rows = stored_jobs.trip_table(spark, sf001).rows.collect()
    assert len(routed) == len(rows)
    by_trip = {r.trip_id: r for r in routed}
    for row in rows:
        values = {"A1": repr(row.A1), "A2": repr(row.A2), "A3": str(row.A3), "A4": str(row.A4), "A5": repr(row.A5)}
        leaf, path = _brute_force_route(nodes, labels, values)
        assert by_trip[row.trip_id].path == path
        assert scored[row.trip_id].leaf_id == leaf


def test_missing_tree_is_an_error(spark, sf001):
    nodes = spark.read.parquet(f"{sf001}/tree_nodes.parquet")
    labels = spark.read.parquet(f"{sf001}/index_labels.parquet")
    with pytest.raises(stored.StoredModelError):
        stored.compile_tree(nodes, labels, "no-such-run")


def _tree(spark, rows):
    return spark.createDataFrame(rows, TREE_NODES_SCHEMA)


def _labels(spark, run_id, n_values=2, n_classes=2):
    rows = [(run_id, f"A{i}", p, f"v{p}") for i in range(1, 6) for p in range(n_values)]
    rows += [(run_id, "class", p, f"c{p}") for p in range(n_classes)]
    return spark.createDataFrame(rows, INDEX_LABELS_SCHEMA)


def _good_nodes(run_id):
    # Made-up three-node tree: the root splits A1 code 0 left.
    return [
        (run_id, 0, 0.0, 0.5, [6.0, 4.0], 10, 0.1, 1, 2, (0, [0.0], 3)),
        (run_id, 1, 0.0, 0.0, [6.0, 0.0], 6, -1.0, -1, -1, (-1, [], -1)),
        (run_id, 2, 1.0, 0.0, [0.0, 4.0], 4, -1.0, -1, -1, (-1, [], -1)),
    ]


def test_check_trees_finds_each_problem(spark):
    good = _good_nodes("good")
    bad_count = [list(n) for n in _good_nodes("bad_count")]
    bad_count[0][5] = 11
    bad_cats = [list(n) for n in _good_nodes("bad_cats")]
    bad_cats[0][9] = (0, [0.0], 5)
    nodes = _tree(spark, good + [tuple(n) for n in bad_count] + [tuple(n) for n in bad_cats] + _good_nodes("no_labels"))
    labels = _labels(spark, "good").unionByName(_labels(spark, "bad_count")).unionByName(_labels(spark, "bad_cats"))
    runs = spark.createDataFrame([(r,) for r in ("good", "bad_count", "bad_cats", "no_labels", "no_nodes")], "run_id string")
    got = {r.run_id: (r.n_nodes, r.problem) for r in explain.check_trees(runs, nodes, labels).collect()}
    assert got == {
        "good": (3, None),
        "bad_count": (3, "bad_structure"),
        "bad_cats": (3, "bad_structure"),
        "no_labels": (3, "no_labels"),
        "no_nodes": (0, "no_nodes"),
    }


def test_explain_decodes_rules_and_depths(spark):
    nodes = _tree(spark, _good_nodes("t"))
    out = {r.node_id: r for r in explain.explain_trees(nodes, _labels(spark, "t")).collect()}
    assert out[0].depth == 0 and out[0].parent_id is None and out[0].feature == "A1"
    assert out[0].left_values == ["v0"] and out[0].n_rows == out[1].n_rows + out[2].n_rows
    assert out[1].depth == 1 and out[1].is_leaf and out[1].prediction == "c0" and out[2].prediction == "c1"


def test_explain_marks_the_unseen_code(spark):
    nodes = [list(n) for n in _good_nodes("u")]
    nodes[0][9] = (0, [2.0, 0.0], 3)
    out = explain.explain_trees(_tree(spark, [tuple(n) for n in nodes]), _labels(spark, "u")).where("node_id = 0").collect()[0]
    assert out.left_values == ["v0", "<unseen>"]


def test_deep_chain_depths(spark):
    # Made-up left-leaning chain of depth 40 (deeper than one jump round resolves).
    rows = []
    for i in range(40):
        rows.append(("c", 2 * i, 0.0, 0.5, [1.0, 1.0], 2, 0.1, 2 * i + 1, 2 * i + 2, (0, [0.0], 3)))
        rows.append(("c", 2 * i + 1, 0.0, 0.0, [1.0, 0.0], 1, -1.0, -1, -1, (-1, [], -1)))
    rows.append(("c", 80, 1.0, 0.0, [0.0, 1.0], 1, -1.0, -1, -1, (-1, [], -1)))
    depths = {r.id: r.depth for r in explain.depths_from(_tree(spark, rows)).collect()}
    assert depths[80] == 40 and depths[79] == 40 and depths[0] == 0


def test_leaf_rules_spell_out_the_path(spark):
    nodes = _tree(spark, _good_nodes("t"))
    out = {r.leaf_id: r for r in explain.leaf_rules(nodes, _labels(spark, "t")).collect()}
    assert out[1].rule == "A1 in {v0}" and out[2].rule == "A1 not in {v0}"
    assert out[1].depth == 1 and out[1].prediction == "c0" and out[2].n_rows == 4


def test_leaf_rules_agree_with_routing(spark, sf001):
    run_id = stored_jobs.default_run_id(spark, sf001)
    rules = {r.leaf_id: r.rule for r in stored_jobs.leaf_rules(spark, sf001).where(F.col("run_id") == run_id).collect()}
    rows = stored_jobs.trip_table(spark, sf001).rows
    scored = stored_jobs.model_load_score(spark, sf001, run_id).join(rows, ["trip_id"]).limit(300).collect()
    labels = {(r.column_name, r.position): r.label for r in spark.read.parquet(f"{sf001}/index_labels.parquet").where(F.col("run_id") == run_id).collect()}
    known = {c: {lab for (cc, _), lab in labels.items() if cc == c} for c in ("A1", "A2", "A3", "A4", "A5")}
    for r in scored:
        text = {"A1": repr(r.A1), "A2": repr(r.A2), "A3": str(r.A3), "A4": str(r.A4), "A5": repr(r.A5)}
        for clause in rules[r.leaf_id].split(" and "):
            feature, rest = clause.split(" ", 1)
            op, values = rest.rsplit(" {", 1)
            allowed = set(values.rstrip("}").split(", ")) if values != "}" else set()
            value = text[feature] if text[feature] in known[feature] else "<unseen>"
            assert (value in allowed) == (op == "in")


def test_importance_and_class_mix_of_a_small_tree(spark):
    nodes, labels = _tree(spark, _good_nodes("t") * 2), _labels(spark, "t")
    importance = {r.feature: (r.n_splits, r.importance) for r in explain.feature_importance(nodes).collect()}
    assert importance == {"A1": (1, 1.0)} | {f"A{i}": (0, 0.0) for i in range(2, 6)}
    root = [r for r in explain.node_class_mix(nodes, labels).collect() if r.node_id == 0]
    assert sorted((r.class_code, r.label, r.n_rows, r.share) for r in root) == [(0, "c0", 6.0, 0.6), (1, "c1", 4.0, 0.4)]


def test_routing_follows_trees_of_any_depth(spark):
    # Made-up chain of 40 splits that sends the known value right each time; the last leaf has class 1.
    rows = []
    for level in range(40):
        rows += [("t", 2 * level, 0.0, 0.5, [1.0, 1.0], 2, 0.1, 2 * level + 1, 2 * level + 2, (0, [0.0], 3))]
        rows += [("t", 2 * level + 1, 0.0, 0.0, [1.0, 0.0], 1, -1.0, -1, -1, (-1, [], -1))]
    rows += [("t", 80, 1.0, 0.0, [0.0, 1.0], 1, -1.0, -1, -1, (-1, [], -1))]
    tree = stored.compile_tree(_tree(spark, rows), _labels(spark, "t"), "t")
    values = spark.createDataFrame([("v1", "v0", "v0", "v0", "v0")], "A1 string, A2 string, A3 string, A4 string, A5 string")
    assert stored.route(values, tree).select("leaf_id", "predicted").collect() == [(80, "c1")]
