"""Predictions of one fitted tree at every depth up to its own.

A tree grows level by level, and what it does at one level doesn't depend on how
deep it may go.  So the tree of a smaller maximum depth is the deep one cut off
there, each cut node predicting its commonest class.  One fit serves all depths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from .stored import walk
from .tree import FEATURES_COL, FittedTree


def evaluate_depths(fitted: FittedTree, patterns: DataFrame, depths: Sequence[int], count: str = "n") -> dict[int, tuple[int, int]]:
    """(rows, correctly predicted rows) of a (features, label, count) table, by depth.

    Each pattern passes the tree once; no depth may exceed the tree's own maximum.
    """
    if max(depths) > fitted.params.depth:
        raise ValueError(f"the tree was fitted to depth {fitted.params.depth} only")
    spark = patterns.sparkSession
    path = new_work_dir(spark, "tree")
    fitted.tree.write().save(path)
    node = F.struct(
        F.col("id").cast("int").alias("id"),
        F.col("leftChild").cast("int").alias("left"),
        F.col("rightChild").cast("int").alias("right"),
        F.col("split.featureIndex").cast("int").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("goes_left"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    nodes = spark.read.parquet(f"{path}/data").agg(F.array_sort(F.collect_list(node)).alias("nodes")).scalar()
    coded = patterns
    for stage in fitted.model.stages[: fitted.model.stages.index(fitted.tree)]:
        coded = stage.transform(coded)
    coded = coded.select(F.col(fitted.label).cast("string").alias("label"), F.col(count).alias("n"), vector_to_array(FEATURES_COL).alias("codes"), nodes.alias("nodes"))
    coded = coded.select("label", "n", "nodes", walk(F.col("codes"), F.col("nodes"), max(depths), with_path=True)["path"].alias("path"))
    classes = F.array(*map(F.lit, fitted.class_labels))

    def right(depth: int):
        reached = F.get("path", F.least(F.lit(depth), F.size("path") - 1))
        return F.coalesce(F.get(classes, F.get("nodes", reached)["prediction"]) == F.col("label"), F.lit(False))

    hits = [F.coalesce(F.sum(F.when(right(d), F.col("n"))), F.lit(0)) for d in depths]
    total, *found = coded.agg(F.coalesce(F.sum("n"), F.lit(0)), *hits).first()
    return {d: (int(total), int(n)) for d, n in zip(depths, found)}
