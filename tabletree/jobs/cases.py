"""Jobs over the raw case intake and the declared case and attribute tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cases as case_ops
from ..operators import catalog, explain, prepare
from ..operators.encode import learn_labels
from ..operators.runlog import path_exists
from ..operators.tree import TreeParams, exact_search, fit_tree
from ..plans import store as model_store
from ..plans.keyed_table import KeyedTable
from ..plans.training import DecisionTable, classify, log_evaluation
from ..session import checkpoint_root, new_run_id
from ..sources.tables import CASES_SCHEMA, read_table
from .common import METRICS_SCHEMA, frame, work

CASE_ATTRIBUTES = ("A1", "A2", "A3", "A4", "A5")
MANIFEST_SCHEMA = "version long, buckets int, bucket int, folder string"
QUESTION_TREE_SCHEMA = (
    "node_id int, parent_id int, answers array<string>, field string, question string, prediction string, n_rows bigint, n_predicted bigint"
)


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cases")


def clean_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case row with its values trimmed, lower-cased and missing tokens nulled."""
    cleaned = case_ops.clean_case_values(_cases(spark, data_dir))
    return cleaned.select("id", *case_ops.CASE_VALUES, "recorded_at")


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations per declared rule of the case table, over the raw rows."""
    return case_ops.rule_violations(_cases(spark, data_dir))


def attribute_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (case id, attribute) with the value and its readable name."""
    latest = case_ops.latest_per_id(_cases(spark, data_dir))
    pairs = latest.select(
        "id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in CASE_ATTRIBUTES])),
    )
    dictionary = read_table(spark, data_dir, "attribute_dictionary")
    # At most one name per attribute field (the lowest dictionary id), so the
    # broadcast side holds at most five rows whatever the dictionary's size.
    names = (
        dictionary.where(F.col("attribute_field_name").isin(*CASE_ATTRIBUTES))
        .groupBy(F.col("attribute_field_name").alias("field"))
        .agg(F.min(F.struct("id", "attribute_name")).alias("__d"))
        .select("field", F.col("__d.attribute_name").alias("attribute_name"))
    )
    return pairs.join(F.broadcast(names), ["field"], "left").select("id", "field", "attribute_name", "value")


def upsert_cases(spark: SparkSession, data_dir: str, batches: int = 3, work_dir: str | None = None) -> DataFrame:
    """Merge the case rows by id into a stored case table, in batches and twice."""
    out = work(spark, "upsert_cases", work_dir)
    store = CaseStore(spark, out)
    raw = _cases(spark, data_dir)
    store.reject(raw.where(F.col("id").isNull()))
    for _ in range(2):
        for b in range(batches):
            batch = raw.where(F.pmod(F.coalesce(F.col("id"), F.lit(0)), F.lit(batches)) == b)
            store.merge(batch)
    return spark.table(store.table)


class CaseStore:
    """A case table keyed by id whose merges replace older versions of a case.

    The ids are dealt to buckets, each a folder of its own, and a manifest names
    every bucket's current folder.  A merge reads and writes only the buckets of
    its ids, in new folders, and then adds their names to the manifest in one
    append.  So a failed merge leaves the table as it was, and a repeated one
    changes nothing.  A store opened on a folder that holds one goes on with it.
    Null-id rows are left out; ``reject`` reports rows.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest = f"{self.root}/cases/manifest"
        self.table = f"cases_{uuid.uuid4().hex[:12]}"
        self.buckets, self.version, self.folders = buckets, 0, {}
        if path_exists(spark, self.manifest):
            for r in spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).orderBy("version").collect():
                self.buckets, self.version = r["buckets"], r["version"]
                self.folders[r["bucket"]] = r["folder"]
        self.read().createOrReplaceTempView(self.table)

    def read(self) -> DataFrame:
        """The table as of the last merge; also the temporary view ``table``."""
        if not self.folders:
            return self.spark.createDataFrame([], CASES_SCHEMA)
        return self.spark.read.schema(CASES_SCHEMA).parquet(*self.folders.values())

    def reject(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/rejected")

    def merge(self, batch: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")
        batch = batch.select(*CASES_SCHEMA.names).where(F.col("id").isNotNull())
        touched = [r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        held = [self.folders[b] for b in touched if b in self.folders]
        if held:
            batch = self.spark.read.schema(CASES_SCHEMA).parquet(*held).unionByName(batch)
        target = f"{self.root}/cases/v-{uuid.uuid4().hex[:12]}"
        merged = case_ops.latest_per_id(batch).withColumn("bucket", bucket).hint("rebalance", "bucket")
        merged.write.partitionBy("bucket").parquet(target)
        self._publish({b: f"{target}/bucket={b}" for b in touched})

    def _publish(self, folders: dict[int, str]) -> None:
        named = F.explode(F.create_map(*[F.lit(x) for b, folder in folders.items() for x in (b, folder)])).alias("bucket", "folder")
        rows = self.spark.range(1, numPartitions=1).select(F.lit(self.version + 1).cast("long").alias("version"), F.lit(self.buckets).alias("buckets"), named)
        rows.write.mode("append").parquet(self.manifest)
        self.version += 1
        self.folders |= folders
        self.read().createOrReplaceTempView(self.table)


def table_create(spark: SparkSession, data_dir: str, namespace: str | None = None, work_dir: str | None = None) -> DataFrame:
    """Create the typed case table and attribute dictionary; read their columns back."""
    out = work(spark, "table_create", work_dir)
    namespace = namespace or f"tabletree_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, namespace, out)
    tables = {"case_table": catalog.CASE_TABLE_COLUMNS, "attribute": catalog.ATTRIBUTE_TABLE_COLUMNS}
    rows = []
    for name, columns in tables.items():
        catalog.create_table(spark, f"{namespace}.{name}", columns)
        rows.extend((name, c, p, t, nullable) for c, p, t, nullable in catalog.declared_columns(spark, f"{namespace}.{name}"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean"
    )


def table_insert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the dictionary in two batches into the declared attribute table; read it back."""
    out = work(spark, "table_insert", work_dir)
    namespace = f"tabletree_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, namespace, out)
    table = f"{namespace}.attribute"
    catalog.create_table(spark, table, catalog.ATTRIBUTE_TABLE_COLUMNS)
    widths = catalog.widths_of(catalog.ATTRIBUTE_TABLE_COLUMNS)
    columns = [c for c, _, _ in catalog.ATTRIBUTE_TABLE_COLUMNS]
    rows = catalog.rejections(read_table(spark, data_dir, "attribute_dictionary"), "id", widths)
    for batch in (F.col("id") <= 6, ~(F.col("id") <= 6) | F.col("id").isNull()):
        part = rows.where(F.coalesce(batch, F.lit(False)))
        part.where(F.col("rule").isNotNull()).select("id", "column_name", "rule").write.mode("append").parquet(
            f"{out}/rejected"
        )
        catalog.insert_by_columns(spark, table, part.where(F.col("rule").isNull()), columns)
    return spark.table(table).select(F.col("id").cast("bigint"), "attribute_name", "attribute_field_name")


def load_cases_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Create the declared case table and insert the raw rows that satisfy its rules.

    Rows are taken in time order; a row is rejected when its id is null, a
    value is wider than declared, or an earlier accepted row took its id.
    Rejected rows are written with the rule they break.
    """
    out = work(spark, "load_cases_table", work_dir)
    namespace = f"tabletree_{uuid.uuid4().hex[:12]}"
    catalog.create_namespace(spark, namespace, out)
    table = f"{namespace}.case_table"
    catalog.create_table(spark, table, catalog.CASE_TABLE_COLUMNS)
    widths = catalog.widths_of(catalog.CASE_TABLE_COLUMNS)
    tagged = catalog.rejections(_cases(spark, data_dir).withColumn("__row", F.monotonically_increasing_id()), "id", widths)
    tagged = tagged.persist()
    try:
        valid = tagged.where(F.col("rule").isNull())
        accepted_ids = case_ops.first_accepted_per_id(valid, "__row")
        marked = tagged.join(accepted_ids.withColumn("__accepted", F.lit(True)), ["__row"], "left")
        accepted = marked.where(F.col("__accepted").isNotNull())
        rejected = marked.where(F.col("__accepted").isNull()).withColumn(
            "rule", F.coalesce(F.col("rule"), F.lit("unique"))
        ).withColumn("column_name", F.coalesce(F.col("column_name"), F.lit("id")))
        rejected.drop("__row", "__accepted").write.parquet(f"{out}/rejected")
        columns = [c for c, _, _ in catalog.CASE_TABLE_COLUMNS]
        catalog.insert_by_columns(spark, table, accepted, columns)
    finally:
        tagged.unpersist()
    return spark.table(table).select(*columns)


def load_cases_by_month(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the raw cases month by month into one table with unique ids, and report each load.

    One row per month with cases: how many rows came, were stored, or were
    rejected for a null id, a value wider than declared or an id that is taken,
    and the size of the table afterwards.  Given the same ``work_dir`` again,
    months that are loaded stay as they are and missing ones are added.
    """
    raw, out = _cases(spark, data_dir), work(spark, "load_cases_by_month", work_dir)
    table = KeyedTable(spark, f"{out}/cases")
    months = raw.select(F.trunc(F.to_date("recorded_at"), "month").alias("month")).distinct().where("month is not null")
    report = []
    for month in sorted(r["month"] for r in months.collect()):
        after = (month + dt.timedelta(days=31)).replace(day=1)
        start, end = (F.to_timestamp_ntz(F.lit(f"{day} 00:00:00")) for day in (month, after))
        done = table.load(month.isoformat(), raw.where((F.col("recorded_at") >= start) & (F.col("recorded_at") < end)))
        report.append((month, *(done[n] for n in ("n_rows", "n_stored", "n_null_id", "n_too_long", "n_taken", "n_total"))))
    return frame(spark, report, "month date, n_rows bigint, n_stored bigint, n_null_id bigint, n_too_long bigint, n_taken bigint, n_total bigint")


def case_decision_table(spark: SparkSession, data_dir: str) -> DecisionTable:
    """Cleaned cases, the latest row per id, complete rows only."""
    cleaned = case_ops.clean_case_values(_cases(spark, data_dir))
    latest = case_ops.latest_per_id(cleaned)
    complete = prepare.drop_incomplete(latest, case_ops.CASE_VALUES)
    return DecisionTable(complete, "id", CASE_ATTRIBUTES, "class")


def classify_cases(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """Predict a case's outcome class from its five cleaned traits; held-out accuracy."""
    params = TreeParams(depth, criterion)
    out = work(spark, "classify_cases", work_dir)
    evaluation = classify(case_decision_table(spark, data_dir), seed, params)
    log_evaluation(spark, evaluation, seed, "none", f"{out}/runs", f"{out}/models")
    return frame(spark, [(evaluation.n_train, evaluation.n_test, evaluation.n_correct, evaluation.accuracy)], METRICS_SCHEMA)


def case_question_tree(spark: SparkSession, data_dir: str, depth: int | None = 5, work_dir: str | None = None) -> DataFrame:
    """The case table as a readable tree: what to ask next, where each answer leads, and the class predicted there.

    All complete cases train one Gini tree whose every split is the best of all
    two-way splits of one attribute.  One row per node, numbered in preorder from
    0: the answers to the parent's question that lead there, the attribute asked
    about next with its question (null at a leaf), the predicted class, the cases
    at the node and those of that class.  Without complete cases there is no tree
    and no row.
    """
    table = case_decision_table(spark, data_dir)
    patterns = table.rows.groupBy(*table.features, table.label).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        labels = learn_labels(patterns, [*table.features, table.label], weight="n", by_value=[table.label])
        classes = labels.pop(table.label)
        if not classes:
            return frame(spark, [], QUESTION_TREE_SCHEMA)
        max_bins, classes = exact_search(labels, classes)
        fitted = fit_tree(patterns, table.features, table.label, TreeParams(depth, "gini", max_bins), feature_labels=labels, class_labels=classes)
    finally:
        patterns.unpersist()
    run_id = new_run_id()
    path = model_store.save_model(fitted, f"{work(spark, 'case_question_tree', work_dir)}/models", run_id)
    nodes = model_store.saved_tree_nodes(spark, path, run_id)
    index_labels = model_store.fitted_index_labels(spark, fitted, run_id)
    questions = explain.question_tree(
        explain.explain_trees(nodes, index_labels, feature_names=table.features), index_labels, read_table(spark, data_dir, "attribute_dictionary")
    )
    predicted = nodes.select(F.col("id").alias("node_id"), F.round(F.get("impurityStats", F.col("prediction").cast("int"))).cast("bigint").alias("n_predicted"))
    return questions.join(predicted, "node_id").select("node_id", "parent_id", "answers", "field", "question", "prediction", "n_rows", "n_predicted")


def predict_open_cases(spark: SparkSession, data_dir: str, depth: int | None = 5, work_dir: str | None = None) -> DataFrame:
    """Predict every case without an outcome, and name the question that would take it further.

    An open case follows the question tree of the complete cases as far as its
    answers lead.  One row per open case: the node where it stopped, that node's
    prediction and counts, and the trait to ask for next with its question, both
    null at a leaf.  Without complete cases all but the id is null.
    """
    checkpoint_root(spark)
    latest = case_ops.latest_per_id(case_ops.clean_case_values(_cases(spark, data_dir)))
    open_cases = latest.where(F.col("class").isNull()).select("id", F.array(*CASE_ATTRIBUTES).alias("traits"))
    tree = case_question_tree(spark, data_dir, depth, work_dir).checkpoint()
    place = F.array_position(F.array(*map(F.lit, CASE_ATTRIBUTES)), F.col("field")).cast("int")
    at = tree.select("node_id", (place - 1).alias("place"))
    answers = tree.select(F.col("parent_id").alias("node_id"), F.explode("answers").alias("answer"), F.col("node_id").alias("next"))
    # Cases with equal traits take the same way.
    moving = open_cases.select("traits").distinct().withColumn("node_id", F.lit(0))
    stopped = moving.limit(0)
    while not moving.isEmpty():
        asked = moving.join(at, "node_id").withColumn("answer", F.get("traits", F.col("place")))
        moved = asked.join(answers, ["node_id", "answer"], "left").select("traits", "node_id", "next").checkpoint()
        stopped = stopped.unionByName(moved.where("next is null").drop("next"))
        moving = moved.where("next is not null").select("traits", F.col("next").alias("node_id"))
    found = stopped.join(tree, "node_id").select(
        "traits",
        "node_id",
        F.col("prediction").alias("predicted"),
        "n_rows",
        "n_predicted",
        F.col("field").alias("next_field"),
        F.col("question").alias("next_question"),
    )
    return open_cases.join(found, "traits", "left").drop("traits")
