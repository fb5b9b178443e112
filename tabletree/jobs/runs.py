"""Jobs over the run table and the old text run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import runlog
from ..plans.store import distinct_runs, newest_first, pick_model, saved_models
from ..sources.tables import read_table
from .common import work


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_runs(read_table(spark, data_dir, "runs"))


def _saved(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved_models(read_table(spark, data_dir, "runs"))


def model_top_n(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` newest saved models, numbered from 0."""
    top = newest_first(_saved(spark, data_dir)).limit(int(n))
    # The window runs over at most n rows, after the top-n.
    order = Window.orderBy(F.col("run_ts").desc(), F.col("run_id").asc())
    return top.select(
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        "run_id",
        "run_ts",
        "model_path",
        "accuracy",
        "depth",
        "criterion",
        "sampling",
    )


def model_pick(spark: SparkSession, data_dir: str, position: int = 0) -> DataFrame:
    """The saved model at ``position`` of the newest-first list; out of range is an error."""
    picked = pick_model(read_table(spark, data_dir, "runs"), position)
    return spark.createDataFrame([(position, picked["run_id"], picked["model_path"])], "position int, run_id string, model_path string")


def latest_model_per_sampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest saved run per sampling mode (ties: smallest run id).

    One aggregate with a struct minimum: partial aggregation keeps a hot
    sampling mode from landing in one task.
    """
    saved = _saved(spark, data_dir)
    key = F.struct(
        (F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) - F.col("run_ts").cast("timestamp_ntz")).alias("neg_ts"),
        F.col("run_id"),
        F.col("run_ts"),
        F.col("model_path"),
        F.col("accuracy"),
    )
    best = saved.groupBy("sampling").agg(F.min(key).alias("b"))
    return best.select(
        "sampling",
        F.col("b.run_id").alias("run_id"),
        F.col("b.run_ts").alias("run_ts"),
        F.col("b.model_path").alias("model_path"),
        F.col("b.accuracy").alias("accuracy"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per (criterion, sampling, depth): counts and accuracy."""
    runs = _runs(spark, data_dir)
    return runs.groupBy("criterion", "sampling", "depth").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.count(F.col("accuracy")).cast("bigint").alias("n_scored"),
        F.avg("accuracy").alias("mean_accuracy"),
        F.max("accuracy").alias("max_accuracy"),
    )


def run_table_merge(spark: SparkSession, data_dir: str, batches: int = 3, work_dir: str | None = None) -> DataFrame:
    """Merge the run rows into a managed run table in batches, twice; no run is stored twice."""
    out = work(spark, "run_table_merge", work_dir)
    table = runlog.create_run_table(spark, out)
    runs = read_table(spark, data_dir, "runs")
    for _ in range(2):
        for b in range(batches):
            batch = runs.where(F.pmod(F.xxhash64("run_id"), F.lit(batches)) == b)
            runlog.merge_runs(spark, table, batch)
    return spark.table(table)


def run_log_append(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Write each run once as a line of the old text log; returns (run_id, line)."""
    out = work(spark, "run_log_append", work_dir)
    runs = _runs(spark, data_dir)
    runlog.append_log_lines(runs, f"{out}/run_log")
    runlog.append_log_lines(runs, f"{out}/run_log")
    return runlog.read_log_records(spark, f"{out}/run_log")


def parse_run_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed run rows from the old text logs; lines that do not parse go to quarantine."""
    out = work(spark, "parse_run_log", work_dir)
    lines = read_table(spark, data_dir, "run_log_lines")
    parsed = runlog.parse_lines(lines).persist()
    parsed.where(~F.col("ok")).select("line_id", "log_file", "line_no", "line").write.parquet(f"{out}/quarantine")
    good = parsed.where(F.col("ok")).select(*runlog.PARSED_COLUMNS)
    good.write.parquet(f"{out}/parsed")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/parsed")
