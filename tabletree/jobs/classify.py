"""Training and evaluation jobs on the trip and case decision tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import explain
from ..operators.prepare import TRIP_KEY
from ..operators.sampling import SAMPLINGS
from ..operators.tree import PREDICTED_LABEL, TreeParams, correct, evaluate_patterns, fit_tree, scored
from ..operators.tree import accuracy as accuracy_expr
from ..plans import store
from ..plans.training import Evaluation, classify, compare_samplings, log_evaluation, part, split_patterns, split_rows
from ..session import new_run_id
from ..sources.tables import RUNS_SCHEMA
from .common import METRICS_SCHEMA, frame, trip_table, work


def classify_trips(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """Predict a trip's sending company from five nominal trip traits.

    Decision rows (one per trip id, complete only) are split 70/30 by a draw
    on the trip id, a tree is fitted on the training part with codes learned
    there, and the test part is scored.  The encoders and tree are saved as
    one model and a run row is appended to the run table.  Returns
    ``n_train, n_test, n_correct, accuracy``.
    """
    params = TreeParams(depth, criterion)
    out = work(spark, "classify_trips", work_dir)
    evaluation = classify(trip_table(spark, data_dir), seed, params)
    log_evaluation(spark, evaluation, seed, "none", f"{out}/runs", f"{out}/models")
    return frame(
        spark,
        [(evaluation.n_train, evaluation.n_test, evaluation.n_correct, evaluation.accuracy)],
        METRICS_SCHEMA,
    )


def _split_fit(spark: SparkSession, data_dir: str, seed: int, params: TreeParams):
    """The decision table and a tree fitted on its training part.

    The pattern table is cached only for the fit; results built afterwards
    are fresh plans over the source tables.
    """
    table = trip_table(spark, data_dir)
    patterns = split_patterns(table, seed).persist()
    try:
        fitted = fit_tree(part(patterns, "train"), table.features, table.label, params)
    finally:
        patterns.unpersist()
    return table, fitted


def _label_type(table) -> str:
    return table.rows.schema[table.label].dataType.simpleString()


def predict(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Predicted company and its leaf share for every test trip of a freshly fitted tree."""
    table, fitted = _split_fit(spark, data_dir, seed, TreeParams(depth, criterion))
    test = split_rows(table, seed).where(F.col("part") == "test")
    out = scored(fitted, test)
    return out.select(
        TRIP_KEY,
        F.col(PREDICTED_LABEL).try_cast(_label_type(table)).alias("predicted"),
        F.col("probability_max").alias("probability"),
    )


def _test_metrics(spark: SparkSession, data_dir: str, seed: int, params: TreeParams):
    table, fitted = _split_fit(spark, data_dir, seed, params)
    return table, fitted, fitted.transform(part(split_patterns(table, seed), "test"))


def accuracy(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Test rows, correct predictions and accuracy (5 places) of a freshly fitted tree."""
    table, _, test = _test_metrics(spark, data_dir, seed, TreeParams(depth, criterion))
    hit = F.when(correct(table.label), F.col("n")).otherwise(0)
    agg = test.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum(hit), F.lit(0)).cast("bigint").alias("n_correct"),
    )
    return agg.select("n_test", "n_correct", accuracy_expr(F.col("n_correct"), F.col("n_test")).alias("accuracy"))


def confusion_matrix(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Test rows per (true, predicted) company."""
    table, _, test = _test_metrics(spark, data_dir, seed, TreeParams(depth, criterion))
    return test.groupBy(
        F.col(table.label).alias("actual"),
        F.col(PREDICTED_LABEL).try_cast(_label_type(table)).alias("predicted"),
    ).agg(F.sum("n").cast("bigint").alias("n"))


def weighted_tree_fit(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Predictions per distinct test pattern of a tree fitted on weighted training patterns."""
    table, fitted = _split_fit(spark, data_dir, seed, TreeParams(depth, criterion))
    test = part(split_patterns(table, seed), "test").groupBy(*table.features).agg(F.sum("n").cast("bigint").alias("n"))
    out = fitted.transform(test)
    return out.select(*table.features, F.col(PREDICTED_LABEL).try_cast(_label_type(table)).alias("predicted"), "n")


def _node_table(spark: SparkSession, fitted, model_path: str, run_id: str) -> DataFrame:
    nodes = store.saved_tree_nodes(spark, model_path, run_id)
    labels = store.fitted_index_labels(spark, fitted, run_id)
    explained = explain.explain_trees(nodes, labels, feature_names=fitted.features)
    return explained.select(
        "node_id", "parent_id", "depth", "is_leaf", "feature", "left_values", "prediction", "impurity", "n_rows"
    )


def _tree_fit(spark: SparkSession, data_dir: str, seed: int, depth: int | None, criterion: str, work_dir: str | None) -> DataFrame:
    params = TreeParams(depth, criterion)
    out = work(spark, f"tree_fit_{criterion}", work_dir)
    _, fitted = _split_fit(spark, data_dir, seed, params)
    run_id = new_run_id()
    path = store.save_model(fitted, f"{out}/models", run_id)
    return _node_table(spark, fitted, path, run_id)


def tree_fit_gini(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, work_dir: str | None = None) -> DataFrame:
    """A depth-limited Gini tree on the training part, as a table of nodes."""
    return _tree_fit(spark, data_dir, seed, depth, "gini", work_dir)


def tree_fit_entropy(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, work_dir: str | None = None) -> DataFrame:
    """A depth-limited entropy tree on the training part, as a table of nodes."""
    return _tree_fit(spark, data_dir, seed, depth, "entropy", work_dir)


def model_save(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 1, work_dir: str | None = None) -> DataFrame:
    """Fit a shallow Gini tree, save it with its encoders under a new run path, read it back.

    Returns one row per leaf of the saved tree: training rows and predicted label.
    The path is recorded in the run table after the save.
    """
    params = TreeParams(depth, "gini")
    out = work(spark, "model_save", work_dir)
    table, fitted = _split_fit(spark, data_dir, seed, params)
    evaluation = Evaluation(fitted, 0, 0, 0)
    result = evaluate_patterns(fitted, part(split_patterns(table, seed), "test")).collect()[0]
    evaluation.n_test, evaluation.n_correct = int(result["n_test"]), int(result["n_correct"])
    row = log_evaluation(spark, evaluation, seed, "none", f"{out}/runs", f"{out}/models")
    reloaded = store.load_model(row["model_path"])
    classes = next(s for s in reloaded.stages if s.__class__.__name__ == "IndexToString").getLabels()
    nodes = store.saved_tree_nodes(spark, row["model_path"], row["run_id"])
    leaves = nodes.where(F.col("leftChild") == -1)
    names = F.array(*[F.lit(c) for c in classes])
    return leaves.select(
        F.col("id").cast("int").alias("leaf_id"),
        F.col("rawCount").cast("bigint").alias("n_rows"),
        F.get(names, F.col("prediction").cast("int")).alias("prediction"),
    )


def train_evaluate_log(
    spark: SparkSession,
    data_dir: str,
    depth: int | None = 5,
    criterion: str = "gini",
    seed: int = 42,
    sampling: str = "none",
    mode: str = "even",
    work_dir: str | None = None,
) -> DataFrame:
    """Train one tree with the given settings, score the test part, save it and log the run."""
    params = TreeParams(depth, criterion)
    if sampling not in SAMPLINGS:
        raise ValueError(f"unknown sampling {sampling!r}; expected one of {SAMPLINGS}")
    out = work(spark, "train_evaluate_log", work_dir)
    evaluation = compare_samplings(trip_table(spark, data_dir), seed, params, [sampling], mode)[sampling]
    row = log_evaluation(spark, evaluation, seed, sampling, f"{out}/runs", f"{out}/models")
    return spark.createDataFrame([tuple(row[f.name] for f in RUNS_SCHEMA)], RUNS_SCHEMA)


def train_pick_score(
    spark: SparkSession,
    data_dir: str,
    position: int = 0,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """Train, save and log a tree, then pick a saved model from the list and score all trips with it.

    Every training job that is given the same ``work_dir`` saves its models and
    logs its runs there, so models of earlier jobs can be picked too.
    ``position`` counts from the newest, 0 being the tree trained here; one that
    no saved model has is an error.  The model is read back from its stored path
    and sees the five traits only.  Returns one row per decision row: ``trip_id,
    part`` (of this job's split), ``actual, predicted, run_id``.
    """
    params = TreeParams(depth, criterion)
    out = work(spark, "train_pick_score", work_dir)
    table = trip_table(spark, data_dir)
    log_evaluation(spark, classify(table, seed, params), seed, "none", f"{out}/runs", f"{out}/models")
    picked = store.pick_model(store.registered_runs(spark, out), position)
    rows = split_rows(table, seed).select(TRIP_KEY, "part", *table.features, F.col(table.label).alias("actual"))
    return store.load_model(picked["model_path"]).transform(rows).select(
        TRIP_KEY,
        "part",
        "actual",
        F.col(PREDICTED_LABEL).try_cast(_label_type(table)).alias("predicted"),
        F.lit(picked["run_id"]).alias("run_id"),
    )
