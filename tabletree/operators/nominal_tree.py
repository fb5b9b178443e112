"""A Gini tree for a yes-or-no outcome over nominal traits with any number of values.

With two outcomes, the best two-way split of a trait's values is a cut through
the values ordered by their share of yes.  So each node needs only the counts of
each value, and the search is exact for traits with thousands of values.  A whole
level of the tree is grown at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .routing import numbered

#: Impurities this close count as equal.
TOLERANCE = 1e-9


def _impurity(n: Column, yes: Column) -> Column:
    """Gini impurity times the number of rows."""
    return F.when(n > 0, 2.0 * yes * (n - yes) / n).otherwise(0.0)


def best_cuts(counts: DataFrame) -> DataFrame:
    """(node, field, cut): the best split of each node that has one; values up to ``cut`` go left.

    ``counts`` holds (node, field, value, n, yes).
    """
    trait = Window.partitionBy("node", "field")
    up_to = trait.orderBy("share", "value").rowsBetween(Window.unboundedPreceding, 0)
    cuts = counts.select("node", "field", F.struct("share", "value").alias("cut"), *[
        F.sum(c).over(w).alias(f"{name}_{c}") for name, w in (("left", up_to), ("all", trait)) for c in ("n", "yes")
    ])
    right = _impurity(F.col("all_n") - F.col("left_n"), F.col("all_yes") - F.col("left_yes"))
    gain = (_impurity(F.col("all_n"), F.col("all_yes")) - _impurity(F.col("left_n"), F.col("left_yes")) - right) / F.col("all_n")
    best = cuts.withColumn("gain", gain).where(F.col("gain") > TOLERANCE).groupBy("node").agg(F.max(F.struct("gain", "field", "cut")).alias("best"))
    return best.select("node", "best.field", "best.cut")


def grow(patterns: DataFrame, traits: Sequence[str], depth: int) -> DataFrame:
    """(node_id, parent_id, answers, field, n_rows, n_yes), nodes numbered in preorder from 0.

    ``patterns`` holds the traits as text without nulls, ``n`` rows and ``yes``
    of them.  A node is a leaf at ``depth`` or if no split lowers its impurity.
    No rows give no nodes.
    """
    checkpoint_root(patterns.sparkSession)
    placed = patterns.select(*traits, "n", "yes", F.lit("").alias("node")).checkpoint()
    nodes, answers = None, None
    for level in range(depth + 1):
        sizes = placed.groupBy("node").agg(F.sum("n").alias("n_rows"), F.sum("yes").alias("n_yes"))
        if level == depth:
            found = sizes.withColumn("field", F.lit(None).cast("string")).checkpoint()
            nodes = found if nodes is None else nodes.unionByName(found)
            break
        pairs = placed.select("node", "n", "yes", F.inline(F.array(*[F.struct(F.lit(t).alias("field"), F.col(t).alias("value")) for t in traits])))
        counts = pairs.groupBy("node", "field", "value").agg(F.sum("n").alias("n"), F.sum("yes").alias("yes")).withColumn("share", F.col("yes") / F.col("n")).checkpoint()
        cuts = best_cuts(counts).checkpoint()
        found = sizes.join(cuts.select("node", "field"), "node", "left").checkpoint()
        nodes = found if nodes is None else nodes.unionByName(found)
        if cuts.isEmpty():
            break
        # A path of L and R names each node, so that names in text order are in preorder.
        side = F.when(F.struct("share", "value") <= F.col("cut"), F.lit("L")).otherwise(F.lit("R"))
        ways = counts.join(cuts, ["node", "field"]).select("node", "field", "value", F.concat("node", side).alias("child")).checkpoint()
        listed = ways.groupBy(F.col("child").alias("node")).agg(F.array_sort(F.collect_list("value")).alias("answers"))
        answers = listed if answers is None else answers.unionByName(listed)
        asked = placed.join(cuts.select("node", "field"), "node")
        value = F.coalesce(*[F.when(F.col("field") == t, F.col(t)) for t in traits])
        moved = asked.withColumn("value", value).join(ways, ["node", "field", "value"])
        placed = moved.select(*traits, "n", "yes", F.col("child").alias("node")).checkpoint()
    if answers is None:
        answers = patterns.sparkSession.createDataFrame([], "node string, answers array<string>")
    tree = numbered(nodes.join(answers, "node", "left"), ["node"], "place").withColumn("node_id", F.col("place") - 1).checkpoint()
    parents = tree.select(F.col("node").alias("above"), F.col("node_id").alias("parent_id"))
    above = F.when(F.col("node") != "", F.expr("left(node, length(node) - 1)"))
    return tree.withColumn("above", above).join(parents, "above", "left").select("node_id", "parent_id", "answers", "field", "n_rows", "n_yes")
