"""Routing rows through many stored trees at once, or through one of any size.

Rows are reduced to their distinct feature patterns first.  A tree of up to
``WHOLE`` nodes is one row, and each pattern that meets it goes from the root to a
leaf at once, without a shuffle.  In larger trees the patterns move down one level
at a time: a join with the node table on (run id, node id) tells where each goes
next.  So neither the number of trees nor the size of one is limited.  What every
such level leaves is kept in the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import label_text
from ..session import checkpoint_root
from .explain import CLASS_NAME, FEATURE_NAMES, distinct_nodes


#: Nodes of a tree that is held as one row.
WHOLE = 512


def _tests(nodes: DataFrame, labels: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Every node with its children, the feature it tests and the code of each of that feature's labels."""
    distinct = labels.dropDuplicates(["run_id", "column_name", "position"])
    first = distinct.groupBy("run_id", "column_name", "label").agg(F.min("position").alias("position"), F.count(F.lit(1)).alias("n"))
    codes = first.groupBy("run_id", F.col("column_name").alias("feature")).agg(
        F.map_from_entries(F.collect_list(F.struct("label", "position"))).alias("codes"), F.sum("n").alias("unseen")
    )
    names = F.array(*map(F.lit, feature_names))
    split = nodes.select(
        "run_id",
        F.col("id").cast("int").alias("node"),
        F.col("leftChild").cast("int").alias("left"),
        F.col("rightChild").cast("int").alias("right"),
        F.col("split.featureIndex").cast("int").alias("index"),
        F.get(names, F.col("split.featureIndex")).alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("goes_left"),
        F.col("prediction").cast("int").alias("prediction"),
    )
    return split.join(codes, ["run_id", "feature"], "left").drop("feature")


def _decided(nodes: DataFrame, labels: DataFrame, feature_names: Sequence[str], class_name: str) -> DataFrame:
    """Every node with its children, its class and the ``values`` that go left, or those that don't if unknown ones do."""
    classes = labels.where(F.col("column_name") == class_name).groupBy("run_id", F.col("position").alias("prediction")).agg(F.min("label").alias("predicted"))
    unknown_left = F.array_contains("goes_left", F.coalesce("unseen", F.lit(0)).cast("double"))
    tests = _tests(distinct_nodes(nodes), labels, feature_names).withColumn("unknown_left", F.coalesce(unknown_left, F.lit(False)))
    apart = F.map_filter("codes", lambda _, code: F.array_contains("goes_left", code.cast("double")) != F.col("unknown_left"))
    values = F.coalesce(F.map_keys(apart), F.array().cast("array<string>"))
    return tests.join(classes, ["run_id", "prediction"], "left").select("run_id", "node", "left", "right", "index", values.alias("values"), "unknown_left", "predicted")


def _child(value: Callable[[str], Column]) -> Column:
    """Where the column ``pattern`` goes from a node whose fields ``value`` gives; null at a leaf."""
    listed = F.coalesce(F.array_contains(value("values"), F.get("pattern", value("index"))), F.lit(False))
    return F.when(value("left") >= 0, F.when(listed != value("unknown_left"), value("left")).otherwise(value("right")))


def route_patterns(
    patterns: DataFrame,
    nodes: DataFrame,
    labels: DataFrame,
    feature_names: Sequence[str] = FEATURE_NAMES,
    class_name: str = CLASS_NAME,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(run_id, pattern, leaf_id, predicted, path) of each of ``patterns`` in each tree of ``nodes``.

    ``patterns`` holds ``pattern``, an array of the features' texts in order.  If
    it has a ``run_id`` too, each pattern passes only the trees it is listed with.
    Columns named in ``carry`` stay with their pattern, which has one value of each.
    The trees must be well formed: each child's id is larger than its parent's.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    tests = _decided(nodes, labels, feature_names, class_name).checkpoint()
    listed = "run_id" in patterns.columns
    asked = patterns.select(*(["run_id"] if listed else []), "pattern", *carry).distinct().checkpoint()
    sizes = tests.groupBy("run_id").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    large = sizes.where(F.col("size") > WHOLE).select("run_id")

    fields = F.struct("node", "left", "right", "index", "values", "unknown_left", "predicted")
    trees = tests.join(sizes.where(F.col("size") <= WHOLE), "run_id").groupBy("run_id").agg(F.array_sort(F.collect_list(fields)).alias("tests"))
    if listed:
        met = asked.join(trees, "run_id")
    else:  # every tree scores every pattern, so the trees are dealt over all tasks
        met = trees.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "run_id").checkpoint().crossJoin(asked)

    def step(at: Column, test: Column) -> Column:
        child = _child(lambda name: test[name])
        path = F.when(child.isNull(), at["path"]).otherwise(F.array_append(at["path"], child))
        moved = F.struct(F.coalesce(child, at["node"]).alias("node"), path.alias("path"), test["predicted"].alias("predicted"))
        return F.when(at["node"] == test["node"], moved).otherwise(at)

    # A child comes after its parent, so one pass over the nodes ends at the leaf.
    root = F.struct(F.lit(0).alias("node"), F.array(F.lit(0)).alias("path"), F.lit(None).cast("string").alias("predicted"))
    at_leaf = met.select("run_id", "pattern", *carry, F.aggregate("tests", root, step).alias("end")).select("run_id", "pattern", "end.*", *carry)
    if not large.isEmpty():
        at_leaf = at_leaf.unionByName(_by_level(asked, tests.join(large, "run_id", "left_semi"), carry))
    return at_leaf.select("run_id", "pattern", F.col("node").alias("leaf_id"), "predicted", "path", *carry)


def _by_level(asked: DataFrame, tests: DataFrame, carry: Sequence[str]) -> DataFrame:
    """(run_id, pattern, node, path, predicted) and ``carry``: all patterns move down all trees together."""
    roots = tests.where("node = 0").select("run_id")
    open_ = asked.join(roots, "run_id") if "run_id" in asked.columns else roots.crossJoin(asked)
    open_ = open_.select("run_id", "pattern", *carry, F.lit(0).alias("node"), F.array().cast("array<int>").alias("path"))
    at_leaf = None
    while True:
        path = F.array_append("path", F.col("node"))
        moved = open_.join(tests, ["run_id", "node"]).select("run_id", "pattern", *carry, "node", path.alias("path"), "predicted", _child(F.col).alias("next"))
        moved = moved.checkpoint()
        done = moved.where("next is null").drop("next")
        at_leaf = done if at_leaf is None else at_leaf.unionByName(done)
        open_ = moved.where("next is not null").select("run_id", "pattern", *carry, F.col("next").alias("node"), "path")
        if open_.isEmpty():
            return at_leaf


def score_with_gaps(patterns: DataFrame, nodes: DataFrame, labels: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES, class_name: str = CLASS_NAME) -> DataFrame:
    """(pattern, predicted, score): classes of patterns with missing features, in the one tree of ``nodes``.

    A missing feature is null in ``pattern``.  Where it is tested, the pattern
    goes both ways, weighted by the training rows of either child.  A class's
    score is its share of the leaves reached, by weight.  Scores within 1e-9 are
    equal, and the class that comes first in the labels wins.
    """
    checkpoint_root(nodes.sparkSession)
    distinct = distinct_nodes(nodes)
    sizes = distinct.select(F.col("id").alias("child"), F.col("rawCount").alias("rows"))
    tests = _tests(distinct, labels, feature_names)
    for side in ("left", "right"):
        tests = tests.join(sizes.select(F.col("child").alias(side), F.col("rows").alias(f"{side}_rows")), side, "left")
    tests = tests.drop("run_id", "prediction").checkpoint()
    value = F.get("pattern", F.col("index"))
    code = F.coalesce(F.try_element_at("codes", value).cast("double"), F.col("unseen").cast("double"), F.lit(0.0))
    both = F.col("left_rows") + F.col("right_rows")
    to_left = F.when(value.isNull(), F.when(both > 0, F.col("left_rows") / both).otherwise(0.5)).otherwise(F.array_contains("goes_left", code).cast("double"))
    ways = F.array(F.struct(F.col("left").alias("node"), to_left.alias("part")), F.struct(F.col("right").alias("node"), (1 - to_left).alias("part")))
    open_ = patterns.select("pattern").distinct().select("pattern", F.lit(0).alias("node"), F.lit(1.0).alias("weight"))
    at_leaf = open_.limit(0)
    while not open_.isEmpty():
        met = open_.join(tests, "node").select("pattern", "node", "weight", F.when(F.col("left") >= 0, ways).alias("ways")).checkpoint()
        at_leaf = at_leaf.unionByName(met.where("ways is null").drop("ways"))
        moved = met.where("ways is not null").select("pattern", "weight", F.inline("ways")).where("part > 0")
        open_ = moved.select("pattern", "node", (F.col("weight") * F.col("part")).alias("weight"))
    total = F.aggregate("impurityStats", F.lit(0.0), lambda sum_, n: sum_ + n)
    shares = distinct.select(F.col("id").alias("node"), total.alias("total"), F.posexplode("impurityStats").alias("position", "n"))
    shares = shares.select("node", "position", F.when(F.col("total") > 0, F.col("n") / F.col("total")).otherwise(0.0).alias("share"))
    scores = at_leaf.join(shares, "node").groupBy("pattern", "position").agg(F.sum(F.col("weight") * F.col("share")).alias("score"))
    # One entry per class of the tree.
    ranked = scores.groupBy("pattern").agg(F.array_sort(F.collect_list(F.struct("position", "score"))).alias("scores"), F.max("score").alias("top"))
    winner = ranked.select("pattern", F.get(F.filter("scores", lambda s: s["score"] >= F.col("top") - 1e-9), F.lit(0)).alias("best"))
    classes = labels.where(F.col("column_name") == class_name).groupBy("position").agg(F.min("label").alias("predicted"))
    return winner.select("pattern", "best.*").join(classes, "position", "left").select("pattern", "predicted", "score")


def newest_at(rows: DataFrame, at: str, models: DataFrame) -> DataFrame:
    """``rows`` with ``place``: that of the newest of ``models`` at time ``at``; rows older than all models go.

    ``models`` has ``run_ts`` and ``place``, counted from the newest.  Rows meet
    the models of their own minute, and the last model of any earlier minute.
    """

    def minute(time: str) -> Column:  # as text, which no time zone changes
        return F.substring(F.col(time).cast("string"), 1, 16)

    switches = models.groupBy("run_ts").agg(F.min("place").alias("place"))
    by_minute = switches.groupBy(minute("run_ts").alias("minute")).agg(F.min("place").alias("last"), F.collect_list(F.struct("run_ts", "place")).alias("switches"))
    minutes = by_minute.join(rows.select(minute(at).alias("minute")).distinct(), "minute", "full")
    # One row for each minute of the calendar.
    earlier = F.last("last", ignorenulls=True).over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    minutes = minutes.select("minute", "switches", earlier.alias("earlier"))
    # The rows stay where they are: shuffled, those of a busy time would meet in one task.
    met = rows.withColumn("minute", minute(at)).join(F.broadcast(minutes), "minute")
    same_minute = F.array_min(F.transform(F.filter("switches", lambda s: s["run_ts"] <= F.col(at)), lambda s: s["place"]))
    return met.withColumn("place", F.coalesce(same_minute, "earlier")).where("place is not null").drop("minute", "switches", "earlier")


def with_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, counts) from rows of (keys, actual, n): each key's classes and their rows, to carry along a tree."""
    return rows.groupBy(*keys).agg(F.collect_list(F.struct("actual", "n")).alias("counts"))


def pattern_of(columns: Sequence[str]):
    """The texts of a row's features, as ``route_patterns`` takes them."""
    return F.array(*[label_text(F.col(c)) for c in columns])


def route_rows(rows: DataFrame, nodes: DataFrame, labels: DataFrame, columns: Sequence[str], with_path: bool = False) -> DataFrame:
    """``rows`` with ``leaf_id``, ``predicted`` and optionally ``path`` in the one tree of ``nodes``, whatever its size."""
    keyed = rows.withColumn("pattern", pattern_of(columns))
    routed = route_patterns(keyed, nodes, labels)
    return keyed.join(routed, "pattern").select(*rows.columns, "leaf_id", "predicted", *(["path"] if with_path else []))


def numbered(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """``df`` with ``name``: each row's place from 1 in ``order``, counted across tasks and not by one."""
    checkpoint_root(df.sparkSession)
    # A range must not change when a task runs again, so it is kept in the shared folder.
    ranges = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    # One row for each range.
    before = F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("__range", F.coalesce(before, F.lit(0)).alias("__start"))
    within = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    ranked = ranges.withColumn("__within", within).join(starts, "__range")
    return ranked.withColumn(name, (F.col("__start") + F.col("__within")).cast("int")).drop("__range", "__within", "__start")
