"""The model store and run table.

A fitted tree is saved as one ``PipelineModel`` (category encoders, feature
assembler, tree and label decoder) under ``<models_dir>/<run_id>``; Spark
refuses to write over an existing path, so a model is never overwritten.  Each
evaluation appends one typed row to the run table, after the model is saved.
The saved tree can also be exported to two plain tables: its nodes (MLlib's
own node layout plus ``run_id``) and its category labels per column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.prepare import LABEL
from ..operators.tree import FittedTree
from ..sources.tables import INDEX_LABELS_SCHEMA, RUNS_SCHEMA, TREE_NODES_SCHEMA


def now_utc() -> dt.datetime:
    """Current UTC time without a zone (the run table's clock); its fraction keeps runs of one second in order."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def save_model(fitted: FittedTree, models_dir: str, run_id: str) -> str:
    path = f"{models_dir.rstrip('/')}/{run_id}"
    fitted.model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def run_row(
    run_id: str,
    accuracy: float | None,
    depth: int | None,
    criterion: str,
    seed: int,
    sampling: str,
    model_path: str | None,
    run_ts: dt.datetime | None = None,
) -> dict:
    return {
        "run_id": run_id,
        "run_ts": run_ts or now_utc(),
        "accuracy": accuracy,
        "depth": depth,
        "criterion": criterion,
        "seed": int(seed),
        "sampling": sampling,
        "model_path": model_path,
    }


def append_runs(spark: SparkSession, runs_path: str, rows: list[dict]) -> DataFrame:
    """Append run rows to the Parquet run table and return them as a frame."""
    frame = spark.createDataFrame([tuple(r[f.name] for f in RUNS_SCHEMA) for r in rows], RUNS_SCHEMA)
    frame.write.mode("append").parquet(runs_path)
    return frame


def distinct_runs(runs: DataFrame) -> DataFrame:
    """A retried append repeats a run row exactly; keep one per run id."""
    return runs.dropDuplicates(["run_id"])


def newest_first(runs: DataFrame) -> DataFrame:
    return runs.orderBy(F.col("run_ts").desc(), F.col("run_id").asc())


def saved_models(runs: DataFrame) -> DataFrame:
    """The runs that saved their model, one row each."""
    return distinct_runs(runs).where(F.col("model_path").isNotNull())


def pick_model(runs: DataFrame, position: int) -> Row:
    """The run row of the saved model at ``position`` of the newest-first list; out of range is an error."""
    if isinstance(position, bool) or not isinstance(position, int) or position < 0:
        raise IndexError(f"model position must be a non-negative integer, got {position!r}")
    picked = newest_first(saved_models(runs)).offset(position).first()
    if picked is None:
        raise IndexError(f"no saved model at position {position}")
    return picked


def registered_runs(spark: SparkSession, work_dir: str) -> DataFrame:
    """The run table that all jobs given the folder ``work_dir`` append to."""
    return spark.read.schema(RUNS_SCHEMA).parquet(f"{work_dir.rstrip('/')}/runs")


def saved_tree_nodes(spark: SparkSession, model_path: str, run_id: str) -> DataFrame:
    """The saved tree's nodes in the store layout; ``rawCount`` counts training rows.

    MLlib writes the nodes in preorder (root 0) with ``-1`` children at the
    leaves.  The tree is fitted on weighted patterns, so the stored per-node
    instance count is recomputed as the summed class weights, i.e. rows.
    """
    data = spark.read.parquet(f"{model_path.rstrip('/')}/stages/*DecisionTreeClassifier*/data")
    return data.select(
        F.lit(run_id).alias("run_id"),
        F.col("id").cast("int"),
        "prediction",
        "impurity",
        "impurityStats",
        F.round(F.aggregate("impurityStats", F.lit(0.0), lambda a, x: a + x)).cast("bigint").alias("rawCount"),
        "gain",
        F.col("leftChild").cast("int"),
        F.col("rightChild").cast("int"),
        F.col("split").cast(TREE_NODES_SCHEMA["split"].dataType),
    )


def fitted_index_labels(spark: SparkSession, fitted: FittedTree, run_id: str, names: tuple[str, ...] | None = None) -> DataFrame:
    """Category labels of a fitted tree, one row per (column, position)."""
    names = names or tuple(fitted.features)
    rows = []
    for name, column in zip(names, fitted.features):
        rows.extend((run_id, name, i, v) for i, v in enumerate(fitted.feature_labels[column]))
    rows.extend((run_id, LABEL, i, v) for i, v in enumerate(fitted.class_labels))
    return spark.createDataFrame(rows, INDEX_LABELS_SCHEMA)
