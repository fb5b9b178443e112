"""Streaming parse of run log lines as workstations append them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import runlog
from ..sources.tables import RUN_LOG_LINES_SCHEMA
from .sinks import BATCH_BYTES, batch_writer, read_output, run_to_end, stream_path


def run_log_stream(spark: SparkSession, source: str, out: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    """Start the parse stream: parsed rows to ``<out>/parsed``, the rest to ``<out>/quarantine``."""
    lines = spark.readStream.schema(RUN_LOG_LINES_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    parsed = runlog.parse_lines(lines)
    writer = batch_writer(
        {
            f"{out}/parsed": lambda b: b.where(F.col("ok")).select(*runlog.PARSED_COLUMNS),
            f"{out}/quarantine": lambda b: b.where(~F.col("ok")).select("line_id", "log_file", "line_no", "line"),
        }
    )
    builder = parsed.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/checkpoint/runlog")
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(processingTime="10 seconds")
    return builder.start()


def stream_run_log(spark: SparkSession, data_dir: str, out: str, source: str | None = None) -> DataFrame:
    run_to_end(run_log_stream(spark, source or stream_path(data_dir, "run_log_lines"), out))
    return read_output(spark, f"{out}/parsed").select(*runlog.PARSED_COLUMNS)
