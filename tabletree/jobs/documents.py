"""Classification of any decision table: documents and their quality labels.

The document table is turned into a decision table of five nominal traits of
each labelled document, keyed by document id, with the quality label as text:

* ``lang`` and ``source`` as stored;
* ``size_band``: ``short`` under 500 characters, ``medium`` under 3,000, else ``long``;
* ``has_at``: 1 when the text contains '@';
* ``has_sentence``: 1 when the text contains '. '.

The text is reduced to the two flags in the scan's projection, so the join
with the labels shuffles a few small columns, never the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.prepare import drop_incomplete
from ..operators.tree import TreeParams
from ..plans.training import DecisionTable, classify, log_evaluation
from ..sources.tables import read_table
from .common import METRICS_SCHEMA, frame, work

DOC_FEATURES = ("lang", "source", "size_band", "has_at", "has_sentence")


def docs_table(spark: SparkSession, data_dir: str) -> DecisionTable:
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        F.when(F.col("n_chars") < 500, "short").when(F.col("n_chars") < 3000, "medium").when(F.col("n_chars") >= 3000, "long").alias("size_band"),
        (F.instr("text", "@") > 0).cast("int").alias("has_at"),
        (F.instr("text", ". ") > 0).cast("int").alias("has_sentence"),
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("string").alias("quality"))
    rows = drop_incomplete(documents.join(labels, ["doc_id"]), [*DOC_FEATURES, "quality"])
    return DecisionTable(rows, "doc_id", DOC_FEATURES, "quality")


def classify_table(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """Held-out accuracy of a tree predicting a document's quality from five traits."""
    out = work(spark, "classify_table", work_dir)
    evaluation = classify(docs_table(spark, data_dir), seed, TreeParams(depth, criterion))
    log_evaluation(spark, evaluation, seed, "none", f"{out}/runs", f"{out}/models")
    return frame(spark, [(evaluation.n_train, evaluation.n_test, evaluation.n_correct, evaluation.accuracy)], METRICS_SCHEMA)
