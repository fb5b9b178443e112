"""Scoring rows with a tree held in the model store's node and label tables.

The tree of one run is compiled into a single row: its nodes as an array
indexed by node id, and per column a map from label text to category code.
That row is the model; its size is bounded by the tree (checked before use).
It enters the scoring plan as one scalar subquery, evaluated once and shipped
with the tasks, and each row is routed by a higher-order ``aggregate`` that
walks from the root to a leaf.  No Python runs per row, no join is planned
and the rows are never shuffled.

Routing follows the stored layout: a value's code is the position of its text
among the column's labels, an unknown value gets the column's label count, and
a row goes left when its code is among the split's left categories.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import label_text
from .explain import CLASS_NAME, FEATURE_NAMES

# A stored tree larger than this doesn't travel with the tasks; ``routing`` serves it level by level.
MAX_TREE_NODES = 1 << 20


class StoredModelError(ValueError):
    """The run has no stored tree, or the tree cannot be used."""


@dataclass
class CompiledTree:
    run_id: str
    row: DataFrame  # one row: run_id, nodes, code maps, label counts, class labels
    n_nodes: int
    steps: int
    feature_names: tuple[str, ...]


def compile_tree(
    nodes: DataFrame,
    labels: DataFrame,
    run_id: str,
    feature_names: Sequence[str] = FEATURE_NAMES,
    class_name: str = CLASS_NAME,
) -> CompiledTree:
    """Compile run ``run_id``'s tree; fails when it has no nodes or no labels."""
    feature_names = tuple(feature_names)
    mine = nodes.where(F.col("run_id") == run_id).dropDuplicates(["id"])
    node_row = mine.groupBy("run_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("id").cast("int").alias("id"),
                    F.col("leftChild").cast("int").alias("left"),
                    F.col("rightChild").cast("int").alias("right"),
                    F.col("split.featureIndex").cast("int").alias("feature"),
                    F.col("split.leftCategoriesOrThreshold").alias("goes_left"),
                    F.col("prediction").cast("int").alias("prediction"),
                )
            )
        ).alias("nodes"),
        F.count(F.lit(1)).alias("n_nodes"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    mine_labels = labels.where(F.col("run_id") == run_id).dropDuplicates(["column_name", "position"])
    first_position = mine_labels.groupBy("run_id", "column_name", "label").agg(F.min("position").alias("position"))
    code_aggs = []
    for name in feature_names:
        code_aggs.append(
            F.map_from_entries(
                F.collect_list(F.when(F.col("column_name") == name, F.struct("label", "position")))
            ).alias(f"codes_{name}")
        )
    code_row = first_position.groupBy("run_id").agg(*code_aggs)
    count_row = mine_labels.groupBy("run_id").agg(
        *[F.count_if(F.col("column_name") == n).cast("int").alias(f"n_{n}") for n in feature_names],
        F.map_from_entries(
            F.collect_list(F.when(F.col("column_name") == class_name, F.struct("position", "label")))
        ).alias("class_labels"),
        F.count(F.lit(1)).alias("n_label_rows"),
    )
    row = node_row.join(code_row, ["run_id"]).join(count_row, ["run_id"])
    stats = (
        node_row.select("run_id", "n_nodes", "min_id", "max_id")
        .join(count_row.select("run_id", "n_label_rows"), ["run_id"], "full")
        .collect()
    )
    n_nodes = int(stats[0]["n_nodes"] or 0) if stats else 0
    n_labels = int(stats[0]["n_label_rows"] or 0) if stats else 0
    if n_nodes == 0:
        raise StoredModelError(f"run {run_id!r} has no stored tree nodes")
    if n_labels == 0:
        raise StoredModelError(f"run {run_id!r} has no stored category labels")
    if stats[0]["min_id"] != 0 or stats[0]["max_id"] != n_nodes - 1:
        raise StoredModelError(f"run {run_id!r} has node ids that are not 0..{n_nodes - 1}")
    if n_nodes > MAX_TREE_NODES:
        raise StoredModelError(f"run {run_id!r} has {n_nodes} nodes, more than {MAX_TREE_NODES}")
    steps = _depth(mine.select("id", "leftChild", "rightChild").collect(), run_id)
    return CompiledTree(run_id, row, n_nodes, steps, feature_names)


def _depth(nodes: Sequence[tuple[int, int, int]], run_id: str) -> int:
    """Steps from the root to the deepest leaf, level by level."""
    children = {node: [c for c in pair if c >= 0] for node, *pair in nodes}
    depth, seen, level = 0, 1, children[0]
    while level:
        depth, seen = depth + 1, seen + len(level)
        if seen > len(children):
            raise StoredModelError(f"run {run_id!r} has nodes that several parents lead to")
        level = [c for node in level for c in children.get(node, ())]
    return depth


def _codes(model: Column, columns: Sequence[str], feature_names: Sequence[str]) -> Column:
    return F.array(
        *[
            F.coalesce(F.try_element_at(model[f"codes_{name}"], label_text(F.col(column))), model[f"n_{name}"])
            for column, name in zip(columns, feature_names)
        ]
    )


def walk(codes: Column, nodes: Column, steps: int, with_path: bool) -> Column:
    """The node a row reaches in ``steps`` steps from the root or before, and optionally all on its way."""
    if with_path:
        start = F.struct(F.lit(0).alias("node"), F.array(F.lit(0)).alias("path"))
    else:
        start = F.struct(F.lit(0).alias("node"))
    if steps <= 0:
        return start

    def step(acc, _):
        node = F.get(nodes, acc["node"])
        code = F.get(codes, node["feature"]).cast("double")
        nxt = F.when(F.array_contains(node["goes_left"], code), node["left"]).otherwise(node["right"])
        if with_path:
            moved = F.struct(nxt.alias("node"), F.concat(acc["path"], F.array(nxt)).alias("path"))
        else:
            moved = F.struct(nxt.alias("node"))
        return F.when(node["left"] < 0, acc).otherwise(moved)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)


def model_column(tree: CompiledTree) -> Column:
    """The compiled tree as one struct-valued scalar subquery."""
    fields = [c for c in tree.row.columns if c != "run_id"]
    return tree.row.select(F.struct(*fields).alias("model")).scalar()


def route(
    rows: DataFrame,
    tree: CompiledTree,
    columns: Sequence[str] = FEATURE_NAMES,
    with_path: bool = False,
) -> DataFrame:
    """Adds ``leaf_id``, ``predicted`` (the leaf's class label) and optionally ``path``.

    ``columns`` are the row columns holding the tree's features, in order.
    """
    model = model_column(tree)
    staged = rows.withColumn("__model", model)
    m = F.col("__model")
    walked = walk(_codes(m, columns, tree.feature_names), m["nodes"], tree.steps, with_path)
    out = staged.withColumn("__walk", walked)
    leaf = F.get(m["nodes"], F.col("__walk.node"))
    out = out.withColumn("leaf_id", F.when(leaf["left"] < 0, F.col("__walk.node")).cast("int")).withColumn(
        "predicted", F.when(leaf["left"] < 0, F.try_element_at(m["class_labels"], leaf["prediction"]))
    )
    if with_path:
        out = out.withColumn("path", F.col("__walk.path"))
    return out.select(*rows.columns, "leaf_id", "predicted", *(["path"] if with_path else []))
