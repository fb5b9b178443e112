"""The run table and the old one-line-per-run text log.

Old workstations wrote each evaluation as a text line:

    YYYY-MM-DD HH:MM:SS | accuracy = 0.12345 | depth = D | criterion = C | seed = S | sampling = M

``parse_lines`` turns such lines into typed rows (null accuracy for ``nan``,
null depth for ``None``) and flags the rest; ``format_line`` writes a run row
back in that format.  The run table is a managed table that only ever gains
run ids it does not hold yet, so retried or repeated merges change nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import RUNS_SCHEMA

# One log line: time, accuracy, depth, criterion, seed, sampling, separated by '|'.
LINE_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})[ \t]*\|"
    r"[ \t]*accuracy[ \t]*=[ \t]*(nan|[0-9]+(?:\.[0-9]+)?)[ \t]*\|"
    r"[ \t]*depth[ \t]*=[ \t]*(None|[0-9]+)[ \t]*\|"
    r"[ \t]*criterion[ \t]*=[ \t]*(gini|entropy)[ \t]*\|"
    r"[ \t]*seed[ \t]*=[ \t]*(-?[0-9]+)[ \t]*\|"
    r"[ \t]*sampling[ \t]*=[ \t]*(none|oversampling|undersampling)$"
)
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

PARSED_COLUMNS = ("line_id", "log_file", "line_no", "run_ts", "accuracy", "depth", "criterion", "seed", "sampling")


def parse_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Adds the parsed fields and ``ok`` (the line parsed) to each log line row."""
    clean = F.regexp_replace(F.col(text), _EDGE_SPACE, "")
    staged = lines.withColumn("__clean", clean)

    def group(i: int) -> Column:
        return F.regexp_extract(F.col("__clean"), LINE_PATTERN, i)

    matched = F.col("__clean").rlike(LINE_PATTERN)
    out = staged.select(
        "*",
        matched.alias("__matched"),
        group(1).try_cast("timestamp_ntz").alias("run_ts"),
        group(2).alias("__acc"),
        group(3).alias("__depth"),
        group(4).alias("criterion"),
        group(5).try_cast("bigint").alias("seed"),
        group(6).alias("sampling"),
    )
    accuracy = F.when(F.col("__acc") != "nan", F.col("__acc").try_cast("double"))
    depth = F.when(F.col("__depth") != "None", F.col("__depth").try_cast("int"))
    ok = (
        F.col("__matched")
        & F.col("run_ts").isNotNull()
        & F.col("seed").isNotNull()
        & ((F.col("__acc") == "nan") | accuracy.isNotNull())
        & ((F.col("__depth") == "None") | depth.isNotNull())
    )
    return (
        out.withColumn("accuracy", accuracy)
        .withColumn("depth", depth)
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
        .drop("__clean", "__matched", "__acc", "__depth")
    )


def format_line(run_ts: Column, accuracy: Column, depth: Column, criterion: Column, seed: Column, sampling: Column) -> Column:
    """A run row as one text log line (five-place accuracy, 'nan' and 'None' for nulls)."""
    acc = F.when(accuracy.isNull() | F.isnan(accuracy), F.lit("nan")).otherwise(F.format_string("%.5f", accuracy))
    return F.concat(
        F.substring(run_ts.cast("string"), 1, 19),
        F.lit(" | accuracy = "),
        acc,
        F.lit(" | depth = "),
        F.coalesce(depth.cast("string"), F.lit("None")),
        F.lit(" | criterion = "),
        criterion,
        F.lit(" | seed = "),
        seed.cast("string"),
        F.lit(" | sampling = "),
        sampling,
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_log_lines(runs: DataFrame, log_dir: str) -> int:
    """Append one line per run not yet in the log; returns how many were new.

    ``<log_dir>/records`` holds (run_id, line) and decides what is new;
    ``<log_dir>/text`` holds the same lines as plain text for old tools.
    """
    spark = runs.sparkSession
    records_path = f"{log_dir.rstrip('/')}/records"
    lines = runs.select(
        "run_id",
        format_line(F.col("run_ts"), F.col("accuracy"), F.col("depth"), F.col("criterion"), F.col("seed"), F.col("sampling")).alias("line"),
    ).dropDuplicates(["run_id"])
    if path_exists(spark, records_path):
        known = spark.read.parquet(records_path).select("run_id")
        lines = lines.join(known, ["run_id"], "left_anti")
    batch = uuid.uuid4().hex[:12]
    staged = lines.withColumn("batch", F.lit(batch)).persist()
    try:
        n = staged.count()
        if n:
            staged.write.mode("append").parquet(records_path)
            staged.select("line").write.mode("append").text(f"{log_dir.rstrip('/')}/text")
        return n
    finally:
        staged.unpersist()


def read_log_records(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(f"{log_dir.rstrip('/')}/records").select("run_id", "line")


def create_run_table(spark: SparkSession, location: str, namespace: str | None = None) -> str:
    """Create a namespace (at ``location``) holding an empty typed run table; returns its name."""
    namespace = namespace or f"tabletree_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location.rstrip('/')}/{namespace}.db'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RUNS_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.runs ({columns}) USING parquet")
    return f"{namespace}.runs"


def merge_runs(spark: SparkSession, table: str, batch: DataFrame) -> int:
    """Insert the batch's runs whose run_id the table does not hold; idempotent."""
    incoming = batch.select(*[F.col(f.name).cast(f.dataType) for f in RUNS_SCHEMA]).dropDuplicates(["run_id"])
    new = incoming.join(spark.table(table).select("run_id"), ["run_id"], "left_anti").persist()
    try:
        n = new.count()
        if n:
            new.select(*[f.name for f in RUNS_SCHEMA]).write.insertInto(table)
        return n
    finally:
        new.unpersist()
