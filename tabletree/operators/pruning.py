"""Cutting stored trees back to the branches that pay on given rows.

From the deepest level up, a node becomes a leaf unless the best its branches can
do predicts more rows correctly than the node itself.  All trees are worked on
at once, a level at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .explain import CLASS_NAME, distinct_nodes
from .routing import numbered, route_patterns, with_counts


def prune(patterns: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """(run_id, node_id, is_leaf, prediction, n_rows, n_correct) of the nodes that stay.

    ``patterns`` holds the rows as (pattern, actual, n).  Every node keeps its
    stored prediction.  Without rows only the roots stay.
    """
    classes = labels.where(F.col("column_name") == CLASS_NAME).groupBy("run_id", F.col("position").alias("code")).agg(F.min("label").alias("prediction"))
    tree = distinct_nodes(nodes).select("run_id", F.col("id").cast("int").alias("node_id"), "leftChild", "rightChild", F.col("prediction").cast("int").alias("code"))
    tree = tree.join(classes, ["run_id", "code"], "left").drop("code").checkpoint()

    routed = route_patterns(with_counts(patterns, "pattern"), nodes, labels, carry=["counts"]).select("run_id", "path", F.inline("counts"))
    ways = routed.groupBy("run_id", "path", "actual").agg(F.sum("n").alias("n"))  # a leaf has one path
    passed = ways.select("run_id", "actual", "n", F.posexplode("path").alias("depth", "node_id"), "path")
    passed = passed.withColumn("parent", F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1)))
    passed = passed.join(tree.select("run_id", "node_id", "prediction"), ["run_id", "node_id"])
    right = F.when(F.col("actual") == F.col("prediction"), F.col("n")).otherwise(0)
    reached = passed.groupBy("run_id", "node_id", "parent", "depth").agg(F.sum("n").alias("n_rows"), F.sum(right).alias("n_correct")).checkpoint()

    deepest = reached.agg(F.max("depth")).first()[0]
    below, inner = None, None
    for depth in range(deepest if deepest is not None else -1, -1, -1):
        level = reached.where(F.col("depth") == depth)
        if below is None:
            level = level.withColumn("branches", F.lit(0).cast("long"))
        else:
            gains = below.groupBy("run_id", F.col("parent").alias("node_id")).agg(F.sum("best").alias("branches"))
            level = level.join(gains, ["run_id", "node_id"], "left").fillna(0, ["branches"])
        below = level.select("run_id", "node_id", "parent", "depth", F.greatest("n_correct", "branches").alias("best"), (F.col("branches") > F.col("n_correct")).alias("pays")).checkpoint()
        paying = below.where("pays").select("run_id", "node_id")
        inner = paying if inner is None else inner.unionByName(paying)

    inner = tree.select("run_id", "node_id").limit(0) if inner is None else inner
    tree = tree.join(inner.withColumn("pays", F.lit(True)), ["run_id", "node_id"], "left").checkpoint()
    level = tree.where("node_id = 0")
    kept = level
    while not (parents := level.where("pays")).isEmpty():
        children = parents.select("run_id", F.explode(F.array("leftChild", "rightChild")).alias("node_id"))
        level = children.join(tree, ["run_id", "node_id"]).select(*tree.columns).checkpoint()
        kept = kept.unionByName(level)
    counts = reached.select("run_id", "node_id", "n_rows", "n_correct")
    zero = F.lit(0).cast("long")
    return kept.join(counts, ["run_id", "node_id"], "left").select(
        "run_id", "node_id", F.col("pays").isNull().alias("is_leaf"), "prediction", F.coalesce("n_rows", zero).alias("n_rows"), F.coalesce("n_correct", zero).alias("n_correct")
    )


def renumbered(kept: DataFrame, nodes: DataFrame) -> DataFrame:
    """The stored rows of the ``kept`` nodes as trees of their own: ids without gaps from 0, new leaves without a split."""
    order = numbered(kept.select("run_id", "node_id", "is_leaf"), ["run_id", "node_id"], "place")
    first = order.groupBy("run_id").agg(F.min("place").alias("first"))
    ids = order.join(first, "run_id").select("run_id", "node_id", "is_leaf", (F.col("place") - F.col("first")).cast("int").alias("new")).checkpoint()
    out = distinct_nodes(nodes).withColumnRenamed("id", "node_id").join(ids, ["run_id", "node_id"])
    for child in ("leftChild", "rightChild"):
        out = out.join(ids.select("run_id", F.col("node_id").alias(child), F.col("new").alias(f"new_{child}")), ["run_id", child], "left")
        out = out.withColumn(child, F.when(F.col("is_leaf"), F.lit(-1)).otherwise(F.col(f"new_{child}")))
    leaf_split = F.struct(F.lit(-1).alias("featureIndex"), F.array().cast("array<double>").alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    out = out.withColumns({"id": F.col("new"), "gain": F.when(F.col("is_leaf"), F.lit(-1.0)).otherwise(F.col("gain")), "split": F.when(F.col("is_leaf"), leaf_split).otherwise(F.col("split"))})
    return out.select(*nodes.columns)
