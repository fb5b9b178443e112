"""Jobs over the model store: stored trees, their labels and the run table.

A run id ``R`` picks one stored tree.  When no run id is given, the newest
saved run (by run time, then run id) whose stored tree passes the store check
is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import label_text
from ..operators import explain, pruning, routing, stored
from ..operators.ingest import PICKUP
from ..operators.prepare import ATTRIBUTES, DECISION_COLUMNS, LABEL, TRIP_KEY, TRIP_SOURCE_COLUMNS, is_missing, trip_attributes, trip_decision_rows
from ..operators.tree import accuracy
from ..plans import store
from ..session import new_run_id
from ..sources.tables import read_table, read_trips, table_path
from .common import trip_table, work


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tree_nodes")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_labels")


def _saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.saved_models(read_table(spark, data_dir, "runs"))


def tree_node_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved run: node count and the first structural problem (null when well formed)."""
    return explain.check_trees(_saved_runs(spark, data_dir), _nodes(spark, data_dir), _labels(spark, data_dir))


def default_run_id(spark: SparkSession, data_dir: str, at_once: int = 8) -> str:
    """The newest saved run whose stored tree is well formed.

    Runs that have nodes and labels are checked from the newest on, ever more
    at a time, until a good one is found or none is left.
    """
    nodes, labels = _nodes(spark, data_dir), _labels(spark, data_dir)
    saved = _saved_runs(spark, data_dir)
    stored_runs = saved.join(nodes.select("run_id").distinct(), ["run_id"], "left_semi").join(
        labels.select("run_id").distinct(), ["run_id"], "left_semi"
    )
    tried = 0
    while True:
        newest = store.newest_first(stored_runs).select("run_id").limit(tried + at_once).collect()
        order = [r["run_id"] for r in newest[tried:]]
        if not order:
            raise stored.StoredModelError("the store holds no well-formed saved tree")
        picked = F.col("run_id").isin(order)
        checked = explain.check_trees(saved.where(picked), nodes.where(picked), labels.where(picked))
        good = {r["run_id"] for r in checked.where(F.col("problem").isNull()).collect()}
        for run_id in order:
            if run_id in good:
                return run_id
        tried, at_once = tried + at_once, 8 * at_once


def _compiled(spark: SparkSession, data_dir: str, run_id: str | None) -> stored.CompiledTree:
    run_id = run_id or default_run_id(spark, data_dir)
    return stored.compile_tree(_nodes(spark, data_dir), _labels(spark, data_dir), run_id)


def _routed(spark: SparkSession, data_dir: str, run_id: str | None, with_path: bool = False) -> DataFrame:
    run_id = run_id or default_run_id(spark, data_dir)
    nodes, labels = (t.where(F.col("run_id") == run_id) for t in (_nodes(spark, data_dir), _labels(spark, data_dir)))
    rows = trip_table(spark, data_dir).rows
    if nodes.limit(stored.MAX_TREE_NODES + 1).count() > stored.MAX_TREE_NODES:
        problem = explain.check_trees(nodes.select("run_id").limit(1), nodes, labels).first()["problem"]
        if problem:
            raise stored.StoredModelError(f"run {run_id!r} can't be used: {problem}")
        return routing.route_rows(rows, nodes, labels, ATTRIBUTES, with_path=with_path)
    return stored.route(rows, _compiled(spark, data_dir, run_id), ATTRIBUTES, with_path=with_path)


def model_load_score(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Score every complete decision row with stored tree ``run_id``: leaf and predicted label."""
    routed = _routed(spark, data_dir, run_id)
    return routed.select(TRIP_KEY, "leaf_id", "predicted", label_text(F.col(LABEL)).alias("actual"))


def prediction_path(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The node ids each decision row visits from the root to its leaf."""
    routed = _routed(spark, data_dir, run_id, with_path=True)
    return routed.select(TRIP_KEY, "path", "predicted")


def leaf_profile(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Rows per (leaf, true label) of a stored tree."""
    routed = _routed(spark, data_dir, run_id)
    return routed.groupBy(
        "leaf_id", label_text(F.col(LABEL)).alias("actual"), "predicted"
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def stored_model_accuracy(
    spark: SparkSession, data_dir: str, run_id: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Accuracy of stored tree ``run_id`` on every complete decision row; logs a run row.

    The logged row takes depth, criterion, seed and sampling from the row of the
    run that saved the tree.
    """
    run_id = run_id or default_run_id(spark, data_dir)
    routed = _routed(spark, data_dir, run_id)
    hit = F.coalesce(F.col("predicted") == label_text(F.col(LABEL)), F.lit(False))
    result = routed.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(hit).cast("bigint").alias("n_correct"),
    ).select(F.lit(run_id).alias("run_id"), "n_rows", "n_correct", accuracy(F.col("n_correct"), F.col("n_rows")).alias("accuracy"))
    row = result.collect()[0]
    settings = _saved_runs(spark, data_dir).where(F.col("run_id") == run_id).select("depth", "criterion", "seed", "sampling").first()
    depth, criterion, seed, sampling = settings or (None, None, 0, "none")
    out = work(spark, "stored_model_accuracy", work_dir)
    store.append_runs(
        spark,
        f"{out}/runs",
        [store.run_row(new_run_id(), row["accuracy"], depth, criterion, seed, sampling, None)],
    )
    return spark.createDataFrame([row], result.schema)


def rank_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model's accuracy on the current decision rows, best first.

    Each distinct pattern of traits passes each tree once, whatever the number
    of trips.  Equally good models go by the newest run, then by run id.  A
    saved run whose tree or labels are missing or malformed keeps its row, with
    null counts and rank.
    """
    saved = _saved_runs(spark, data_dir).select("run_id", "run_ts", F.col("accuracy").alias("logged_accuracy"))
    nodes, labels = _nodes(spark, data_dir), _labels(spark, data_dir)
    good = explain.check_trees(saved, nodes, labels).where("problem is null").select("run_id").checkpoint()
    rows = trip_table(spark, data_dir).rows
    patterns = rows.groupBy(routing.pattern_of(ATTRIBUTES).alias("pattern"), label_text(F.col(LABEL)).alias("actual"))
    patterns = patterns.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    n_rows = patterns.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).first()[0]
    counted = routing.with_counts(patterns, "pattern")
    routed = routing.route_patterns(counted, nodes.join(good, "run_id", "left_semi"), labels.join(good, "run_id", "left_semi"), carry=["counts"])
    right = routed.select("run_id", "predicted", F.inline("counts")).where("actual = predicted")
    right = right.groupBy("run_id").agg(F.sum("n").cast("bigint").alias("n_correct"))
    scored = good.join(right, "run_id", "left").select("run_id", F.coalesce("n_correct", F.lit(0).cast("bigint")).alias("n_correct"))
    scored = scored.join(saved.select("run_id", "run_ts"), "run_id")
    ranked = routing.numbered(scored, [F.col("n_correct").desc(), F.col("run_ts").desc(), F.col("run_id").asc()], "rank")
    out = saved.select("run_id", "logged_accuracy").join(ranked.drop("run_ts"), "run_id", "left")
    total = F.when(F.col("rank").isNotNull(), F.lit(n_rows))
    return out.select("run_id", total.alias("n_rows"), "n_correct", accuracy(F.col("n_correct"), total).alias("accuracy"), "logged_accuracy", "rank")


def _good_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The saved runs whose trees are well formed, and the nodes and labels of these."""
    saved, nodes, labels = _saved_runs(spark, data_dir), _nodes(spark, data_dir), _labels(spark, data_dir)
    good = explain.check_trees(saved, nodes, labels).where("problem is null").select("run_id")
    good = saved.select("run_id", "run_ts").join(good, "run_id").checkpoint()
    return good, nodes.join(good, "run_id", "left_semi"), labels.join(good, "run_id", "left_semi")


def replay_model_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did each new model predict its trips better than the one it replaced?

    A trip belongs to the newest saved model at its pickup.  One row per model
    with trips: how many, how many it predicts correctly, the model before it and
    how many of the same trips that one does; the oldest has none before it.
    """
    good, nodes, labels = _good_runs(spark, data_dir)
    models = routing.numbered(good, [F.col("run_ts").desc(), F.col("run_id").asc()], "place").select("place", "run_id", "run_ts").checkpoint()
    rows = routing.newest_at(trip_decision_rows(read_trips(spark, data_dir), extra=(PICKUP,)), PICKUP, models)
    patterns = rows.groupBy("place", routing.pattern_of(ATTRIBUTES).alias("pattern"), label_text(F.col(LABEL)).alias("actual"))
    patterns = patterns.agg(F.count(F.lit(1)).alias("n")).checkpoint()
    asked = patterns.select("pattern", F.explode(F.array("place", F.col("place") + 1)).alias("place")).distinct()
    said = routing.route_patterns(asked.join(models, "place"), nodes, labels).join(models, "run_id").checkpoint()
    own = said.select("place", "pattern", F.col("predicted").alias("own"))
    older = said.select((F.col("place") - 1).alias("place"), "pattern", F.col("predicted").alias("older"))
    scored = patterns.join(own, ["place", "pattern"]).join(older, ["place", "pattern"], "left")

    def hits(by: str):
        return F.sum(F.when(F.col(by) == F.col("actual"), F.col("n")).otherwise(0)).cast("bigint")

    counts = scored.groupBy("place").agg(F.sum("n").cast("bigint").alias("n_rows"), hits("own").alias("n_correct"), hits("older").alias("n_correct_replaced"))
    before = models.select((F.col("place") - 1).alias("place"), F.col("run_id").alias("replaced_run_id"))
    return counts.join(models, "place").join(before, "place", "left").select(
        "run_id", "run_ts", "n_rows", "n_correct", "replaced_run_id", F.when(F.col("replaced_run_id").isNotNull(), F.col("n_correct_replaced")).alias("n_correct_replaced")
    )


def prune_stored_trees(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cut each stored tree back to the branches that still pay on current trips.

    Of all trees that cutting can leave, each run gets the one that predicts most
    trips correctly, and of equally good ones the smallest.  One row per node left:
    whether it is a leaf now, its label, the trips that reach it and those it
    predicts correctly.  The pruned trees are written with their labels as tables
    ``tree_nodes`` and ``index_labels``, numbered anew; the stored ones stay.
    """
    _, nodes, labels = _good_runs(spark, data_dir)
    rows = trip_table(spark, data_dir).rows
    patterns = rows.groupBy(routing.pattern_of(ATTRIBUTES).alias("pattern"), label_text(F.col(LABEL)).alias("actual"))
    kept = pruning.prune(patterns.agg(F.count(F.lit(1)).alias("n")).checkpoint(), nodes, labels).checkpoint()
    out = work(spark, "prune_stored_trees", work_dir)
    pruning.renumbered(kept, nodes).write.parquet(table_path(out, "tree_nodes"))
    labels.write.parquet(table_path(out, "index_labels"))
    return kept


def score_incomplete_trips(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Predict the company of the trips that cleaning drops for a missing trait, with stored tree ``run_id``."""
    run_id = run_id or default_run_id(spark, data_dir)
    nodes, labels = (t.where(F.col("run_id") == run_id) for t in (_nodes(spark, data_dir), _labels(spark, data_dir)))
    trips = trip_attributes(read_trips(spark, data_dir))
    missing = {c: is_missing(trips, c) for c in ATTRIBUTES}
    pattern = F.array(*[F.when(~gone, label_text(F.col(c))) for c, gone in missing.items()])
    rows = trips.select(TRIP_KEY, label_text(F.col(LABEL)).alias("actual"), pattern.alias("pattern"))
    rows = rows.where(F.exists("pattern", lambda v: v.isNull())).dropDuplicates([TRIP_KEY])
    scored = routing.score_with_gaps(rows, nodes, labels)
    return rows.join(scored, "pattern").select(TRIP_KEY, "predicted", "score", "actual")


def unseen_categories(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Decision values that stored model ``run_id`` has no label for, with their row counts."""
    run_id = run_id or default_run_id(spark, data_dir)
    rows = trip_table(spark, data_dir).rows
    pairs = rows.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), label_text(F.col(c)).alias("value")) for c in DECISION_COLUMNS]
            )
        )
    )
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    known = (
        _labels(spark, data_dir)
        .where(F.col("run_id") == run_id)
        .select("column_name", F.col("label").alias("value"))
        .distinct()
    )
    return counts.join(known, ["column_name", "value"], "left_anti")


def tree_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored tree as a table of nodes with readable rules."""
    return explain.explain_trees(_nodes(spark, data_dir), _labels(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each trip trait contributes to the splits of every stored tree."""
    found = explain.feature_importance(_nodes(spark, data_dir))
    source = F.create_map(*[F.lit(x) for pair in zip(ATTRIBUTES, TRIP_SOURCE_COLUMNS) for x in pair])
    return found.select("run_id", "feature", source[F.col("feature")].alias("trip_column"), "n_splits", "importance")


def node_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of each class at every node of every stored tree."""
    return explain.node_class_mix(_nodes(spark, data_dir), _labels(spark, data_dir))


def leaf_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf of every stored tree with its full rule from the root as text."""
    return explain.leaf_rules(_nodes(spark, data_dir), _labels(spark, data_dir))
