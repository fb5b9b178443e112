"""Stored trees as tables: node explanations and store validation.

A stored tree is a set of node rows (MLlib's node layout: preorder ids,
children ``-1`` at leaves, a split with the feature index and the category
codes that go left) plus, per column, the category label at each code.
Everything here is a join or an aggregate keyed by (run_id, node id), so the
work is spread over all trees of the store at once.

A node's depth is found by pointer jumping: every node starts pointing at its
parent; each round replaces the pointer with the pointer's pointer and adds up
the distances.  ``k`` rounds resolve chains of length ``2**k``, so a tree of
depth 30 needs 5 rounds of one self-join each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

FEATURE_NAMES = ("A1", "A2", "A3", "A4", "A5")
CLASS_NAME = "class"
UNSEEN = "<unseen>"


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows equal in (run_id, id) are copies; keep one."""
    return nodes.dropDuplicates(["run_id", "id"])


def label_maps(labels: DataFrame) -> DataFrame:
    """Per (run_id, column_name): position -> label map and the label count."""
    distinct = labels.dropDuplicates(["run_id", "column_name", "position"])
    return distinct.groupBy("run_id", "column_name").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "label"))).alias("by_position"),
        F.count(F.lit(1)).cast("int").alias("n_labels"),
    )


def parent_links(nodes: DataFrame) -> DataFrame:
    """(run_id, id, parent_id, n_parents) for every node that some node names as a child."""
    edges = nodes.select(
        "run_id", F.col("id").alias("parent_id"), F.explode(F.array("leftChild", "rightChild")).alias("id")
    ).where(F.col("id") >= 0)
    return edges.groupBy("run_id", "id").agg(
        F.min("parent_id").alias("parent_id"), F.count(F.lit(1)).alias("n_parents")
    )


def depths_from(nodes: DataFrame) -> DataFrame:
    """(run_id, id, parent_id, depth): depth 0 at a node without a parent.

    Depth is null where the parent chain is broken or cyclic.
    """
    distinct = distinct_nodes(nodes)
    links = parent_links(distinct)
    linked = distinct.select("run_id", "id").join(links.select("run_id", "id", "parent_id"), ["run_id", "id"], "left")
    return _jump(linked)


def jump_rounds(nodes: DataFrame) -> int:
    """Rounds that resolve the longest chain a tree of the table can have; a cycle never ends by itself."""
    largest = nodes.groupBy("run_id").count().agg(F.max("count")).first()[0]
    return (largest or 0).bit_length()


def _jump(linked: DataFrame) -> DataFrame:
    known_ids = linked.select("run_id", F.col("id").alias("anc"))
    cur = linked.select(
        "run_id",
        "id",
        "parent_id",
        F.col("parent_id").alias("anc"),
        F.when(F.col("parent_id").isNotNull(), 1).otherwise(0).alias("dist"),
        F.lit(False).alias("broken"),
    )
    # A parent id that is not a node of the tree breaks the chain.
    cur = (
        cur.join(known_ids.withColumn("__known", F.lit(True)), ["run_id", "anc"], "left")
        .withColumn("broken", F.col("anc").isNotNull() & F.col("__known").isNull())
        .withColumn("anc", F.when(F.col("broken"), F.lit(None)).otherwise(F.col("anc")))
        .drop("__known")
    )
    # Each round joins the table with itself; a checkpoint in the shared
    # checkpoint folder cuts the lineage so later rounds do not replay earlier ones.
    checkpoint_root(linked.sparkSession)
    cur = cur.checkpoint(eager=True)
    for _ in range(jump_rounds(cur)):
        if cur.where(F.col("anc").isNotNull()).isEmpty():
            break
        target = cur.select(
            "run_id",
            F.col("id").alias("anc"),
            F.col("anc").alias("anc2"),
            F.col("dist").alias("dist2"),
            F.col("broken").alias("broken2"),
        )
        nxt = cur.join(target, ["run_id", "anc"], "left").select(
            "run_id",
            "id",
            "parent_id",
            F.when(F.col("anc").isNotNull(), F.col("anc2")).alias("anc"),
            (F.col("dist") + F.when(F.col("anc").isNotNull(), F.col("dist2")).otherwise(0)).alias("dist"),
            (F.col("broken") | F.coalesce(F.col("broken2"), F.lit(False))).alias("broken"),
        )
        cur = nxt.checkpoint(eager=True)
    result = cur.select(
        "run_id",
        "id",
        "parent_id",
        F.when(F.col("anc").isNull() & ~F.col("broken"), F.col("dist")).cast("int").alias("depth"),
    )
    return result


def feature_importance(nodes: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES) -> DataFrame:
    """(run_id, feature, n_splits, importance): each feature's share of gain times rows over a tree's splits.

    Every tree has a row for every feature; the shares are 0 where no split has gained anything.
    """
    inner = F.col("leftChild") != -1
    tests = [inner & (F.col("split.featureIndex") == i) for i in range(len(feature_names))]
    weight = F.col("gain") * F.col("rawCount")
    per_run = distinct_nodes(nodes).groupBy("run_id").agg(
        F.array(
            *[
                F.struct(F.lit(name).alias("feature"), F.count_if(test).alias("n_splits"), F.coalesce(F.sum(F.when(test, weight)), F.lit(0.0)).alias("weight"))
                for name, test in zip(feature_names, tests)
            ]
        ).alias("features")
    )
    total = F.aggregate("features", F.lit(0.0), lambda sum_, f: sum_ + f["weight"])
    rows = per_run.select("run_id", total.alias("total"), F.inline("features"))
    share = F.when(F.col("total") == 0, 0.0).otherwise(F.try_divide("weight", "total"))
    return rows.select("run_id", "feature", "n_splits", share.alias("importance"))


def node_class_mix(nodes: DataFrame, labels: DataFrame, class_name: str = CLASS_NAME) -> DataFrame:
    """(run_id, node_id, class_code, label, n_rows, share): the training rows of each class at each node."""
    total = F.aggregate("impurityStats", F.lit(0.0), lambda sum_, n: sum_ + F.coalesce(n, F.lit(0.0)))
    rows = distinct_nodes(nodes).select(
        "run_id", F.col("id").cast("int").alias("node_id"), total.alias("total"), F.posexplode("impurityStats").alias("class_code", "n_rows")
    )
    names = labels.where(F.col("column_name") == class_name).groupBy("run_id", F.col("position").alias("class_code")).agg(F.min("label").alias("label"))
    return rows.join(names, ["run_id", "class_code"], "left").select(
        "run_id", "node_id", "class_code", "label", "n_rows", F.when(F.col("total") != 0, F.try_divide("n_rows", "total")).alias("share")
    )


def _feature_name(index: Column, names: Sequence[str]) -> Column:
    """Feature name of a 0-based feature index; null for -1 or out of range."""
    return F.get(F.array(*[F.lit(n) for n in names]), index)


def decode_codes(codes: Column, by_position: Column, n_labels: Column) -> Column:
    """Category codes (ascending) as label texts; the extra code is ``<unseen>``."""
    return F.transform(
        F.array_sort(codes),
        lambda c: F.when(c.cast("int") == n_labels, F.lit(UNSEEN)).otherwise(F.try_element_at(by_position, c.cast("int"))),
    )


def explain_trees(
    nodes: DataFrame,
    labels: DataFrame,
    feature_names: Sequence[str] = FEATURE_NAMES,
    class_name: str = CLASS_NAME,
) -> DataFrame:
    """One row per (run_id, node_id) with parent, depth, rule, prediction, impurity and size."""
    distinct = distinct_nodes(nodes)
    depths = depths_from(distinct)
    maps = label_maps(labels)
    feature = F.when(F.col("leftChild") >= 0, _feature_name(F.col("split.featureIndex"), feature_names))
    base = distinct.join(depths, ["run_id", "id"], "left").withColumn("feature", feature)
    feature_maps = maps.select(
        "run_id", F.col("column_name").alias("feature"), F.col("by_position").alias("f_by_position"), F.col("n_labels").alias("f_n_labels")
    )
    class_maps = maps.where(F.col("column_name") == class_name).select(
        "run_id", F.col("by_position").alias("c_by_position")
    )
    joined = base.join(feature_maps, ["run_id", "feature"], "left").join(class_maps, ["run_id"], "left")
    is_leaf = F.col("leftChild") == -1
    return joined.select(
        "run_id",
        F.col("id").cast("int").alias("node_id"),
        F.col("parent_id").cast("int").alias("parent_id"),
        F.col("depth").cast("int").alias("depth"),
        is_leaf.alias("is_leaf"),
        F.when(~is_leaf, F.col("feature")).alias("feature"),
        F.when(
            ~is_leaf,
            decode_codes(F.col("split.leftCategoriesOrThreshold"), F.col("f_by_position"), F.col("f_n_labels")),
        ).alias("left_values"),
        F.try_element_at(F.col("c_by_position"), F.col("prediction").cast("int")).alias("prediction"),
        F.col("impurity").cast("double").alias("impurity"),
        F.when(~is_leaf, F.col("gain")).cast("double").alias("gain"),
        F.col("rawCount").cast("bigint").alias("n_rows"),
    )


def question_tree(explained: DataFrame, labels: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One tree's explained nodes as questions: what each asks, and which answers lead to it.

    ``dictionary`` names columns (``attribute_field_name``, ``attribute_name``);
    of several rows for one column the smallest id counts.
    """
    names = dictionary.groupBy(F.col("attribute_field_name").alias("feature")).agg(F.min(F.struct("id", "attribute_name")).alias("name"))
    values = labels.groupBy(F.col("column_name").alias("asked")).agg(F.array_sort(F.collect_set("label")).alias("values"))
    parents = explained.where(~F.col("is_leaf")).select(F.col("node_id").alias("parent_id"), F.col("feature").alias("asked"), "left_values")
    # Nodes are numbered in preorder: the left child follows its parent.
    left = F.col("node_id") == F.col("parent_id") + 1
    answers = F.filter("values", lambda v: F.array_contains("left_values", v) == left)
    joined = explained.drop("left_values").join(parents, "parent_id", "left").join(values, "asked", "left").join(names, "feature", "left")
    return joined.select(
        "node_id", "parent_id", answers.alias("answers"), F.col("feature").alias("field"), F.col("name.attribute_name").alias("question"), "prediction", "n_rows"
    )


def check_trees(
    saved_runs: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    feature_names: Sequence[str] = FEATURE_NAMES,
    class_name: str = CLASS_NAME,
) -> DataFrame:
    """Per saved run: node count and the first problem found (null when well formed).

    ``no_nodes``, then ``no_labels``, then ``bad_structure`` when ids are not
    0..n-1, a leaf lacks two ``-1`` children, an internal node lacks two
    existing children with larger ids, a node other than the root has not
    exactly one parent, an internal node's row count differs from its
    children's sum, a left category is not below ``numCategories``, that
    count is not the feature's label count plus one, or the prediction is not
    below the class label count.
    """
    runs = saved_runs.select("run_id").distinct()
    distinct = distinct_nodes(nodes)
    maps = label_maps(labels)
    links = parent_links(distinct)
    child = distinct.select("run_id", F.col("id").alias("cid"), F.col("rawCount").alias("c_raw"))
    left = child.select("run_id", F.col("cid").alias("leftChild"), F.col("c_raw").alias("l_raw"))
    right = child.select("run_id", F.col("cid").alias("rightChild"), F.col("c_raw").alias("r_raw"))
    feature = _feature_name(F.col("split.featureIndex"), feature_names)
    counts = maps.select("run_id", F.col("column_name").alias("feature"), F.col("n_labels").alias("f_n_labels"))
    class_counts = maps.where(F.col("column_name") == class_name).select("run_id", F.col("n_labels").alias("c_n_labels"))
    per_node = (
        distinct.withColumn("feature", feature)
        .join(left, ["run_id", "leftChild"], "left")
        .join(right, ["run_id", "rightChild"], "left")
        .join(links.select("run_id", "id", "n_parents"), ["run_id", "id"], "left")
        .join(counts, ["run_id", "feature"], "left")
        .join(class_counts, ["run_id"], "left")
    )
    leaf = (F.col("leftChild") == -1) & (F.col("rightChild") == -1)
    internal_ok = (
        (F.col("leftChild") > F.col("id"))
        & (F.col("rightChild") > F.col("id"))
        & F.col("l_raw").isNotNull()
        & F.col("r_raw").isNotNull()
        & (F.col("rawCount") == F.col("l_raw") + F.col("r_raw"))
        & F.col("feature").isNotNull()
        & (F.col("split.numCategories") == F.col("f_n_labels") + 1)
        & F.forall(
            F.coalesce(F.col("split.leftCategoriesOrThreshold"), F.array().cast("array<double>")),
            lambda c: (c >= 0) & (c < F.col("split.numCategories")),
        )
    )
    parents = F.coalesce(F.col("n_parents"), F.lit(0))
    parent_ok = F.when(F.col("id") == 0, parents == 0).otherwise(parents == 1)
    prediction_ok = (F.col("prediction") >= 0) & (F.col("prediction") < F.coalesce(F.col("c_n_labels"), F.lit(0)))
    node_ok = F.coalesce((leaf | internal_ok) & parent_ok & prediction_ok, F.lit(False))
    per_run = per_node.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.bool_and(node_ok).alias("nodes_ok"),
    )
    has_labels = labels.select("run_id").distinct().withColumn("has_labels", F.lit(True))
    out = runs.join(per_run, ["run_id"], "left").join(has_labels, ["run_id"], "left")
    n_nodes = F.coalesce(F.col("n_nodes"), F.lit(0)).cast("bigint")
    ids_ok = (F.col("min_id") == 0) & (F.col("max_id") == n_nodes - 1)
    problem = (
        F.when(n_nodes == 0, F.lit("no_nodes"))
        .when(F.col("has_labels").isNull(), F.lit("no_labels"))
        .when(~(ids_ok & F.col("nodes_ok")), F.lit("bad_structure"))
    )
    return out.select("run_id", n_nodes.alias("n_nodes"), problem.alias("problem"))


def _edge_conditions(distinct: DataFrame, maps: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """(run_id, id, parent_id, cond): the test on the edge from a node's parent."""
    feature = _feature_name(F.col("split.featureIndex"), feature_names)
    feature_maps = maps.select(
        "run_id", F.col("column_name").alias("feature"), F.col("by_position").alias("f_by_position"), F.col("n_labels").alias("f_n_labels")
    )
    internal = (
        distinct.where(F.col("leftChild") >= 0)
        .withColumn("feature", feature)
        .join(feature_maps, ["run_id", "feature"], "left")
        .withColumn("values", decode_codes(F.col("split.leftCategoriesOrThreshold"), F.col("f_by_position"), F.col("f_n_labels")))
    )
    sides = F.array(
        F.struct(F.col("leftChild").alias("child"), F.lit("in").alias("op")),
        F.struct(F.col("rightChild").alias("child"), F.lit("not in").alias("op")),
    )
    return internal.select(
        "run_id",
        F.col("id").alias("parent_id"),
        F.inline(
            F.transform(
                sides,
                lambda s: F.struct(
                    s["child"].alias("id"),
                    F.struct(F.col("feature").alias("feature"), s["op"].alias("op"), F.col("values").alias("values")).alias("cond"),
                ),
            )
        ),
    )


def leaf_rules(
    nodes: DataFrame,
    labels: DataFrame,
    feature_names: Sequence[str] = FEATURE_NAMES,
    class_name: str = CLASS_NAME,
) -> DataFrame:
    """One row per stored leaf: the conjunction of tests from the root, as text.

    Every node starts with the test on its own incoming edge and a pointer to
    its parent; each round prepends the pointed-to node's tests and jumps the
    pointer, so a leaf at depth 30 has its whole path after 5 rounds.
    """
    distinct = distinct_nodes(nodes)
    maps = label_maps(labels)
    edges = _edge_conditions(distinct, maps, feature_names).dropDuplicates(["run_id", "id"])
    cond_type = "array<struct<feature:string,op:string,values:array<string>>>"
    cur = distinct.select("run_id", "id").join(edges, ["run_id", "id"], "left").select(
        "run_id",
        "id",
        F.col("parent_id").alias("anc"),
        F.when(F.col("cond").isNotNull(), F.array(F.col("cond"))).otherwise(F.array().cast(cond_type)).alias("conds"),
    )
    checkpoint_root(nodes.sparkSession)
    cur = cur.checkpoint(eager=True)
    for _ in range(jump_rounds(cur)):
        if cur.where(F.col("anc").isNotNull()).isEmpty():
            break
        target = cur.select("run_id", F.col("id").alias("anc"), F.col("anc").alias("anc2"), F.col("conds").alias("conds2"))
        cur = (
            cur.join(target, ["run_id", "anc"], "left")
            .select(
                "run_id",
                "id",
                F.when(F.col("anc").isNotNull(), F.col("anc2")).alias("anc"),
                F.when(F.col("anc").isNotNull(), F.concat(F.coalesce(F.col("conds2"), F.array().cast(cond_type)), F.col("conds")))
                .otherwise(F.col("conds"))
                .alias("conds"),
            )
            .checkpoint(eager=True)
        )
    text = F.transform(
        F.col("conds"),
        lambda c: F.concat(c["feature"], F.lit(" "), c["op"], F.lit(" {"), F.array_join(c["values"], ", "), F.lit("}")),
    )
    class_maps = maps.where(F.col("column_name") == class_name).select("run_id", F.col("by_position").alias("c_by_position"))
    leaves = distinct.where(F.col("leftChild") == -1).select("run_id", "id", "prediction", "rawCount")
    return (
        leaves.join(cur, ["run_id", "id"], "left")
        .join(class_maps, ["run_id"], "left")
        .select(
            "run_id",
            F.col("id").cast("int").alias("leaf_id"),
            F.when(F.col("anc").isNull(), F.size("conds")).cast("int").alias("depth"),
            F.when(F.col("anc").isNull(), F.array_join(text, " and ")).alias("rule"),
            F.try_element_at(F.col("c_by_position"), F.col("prediction").cast("int")).alias("prediction"),
            F.col("rawCount").cast("bigint").alias("n_rows"),
        )
    )
