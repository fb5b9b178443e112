"""Streaming jobs run over the tables available now (an available-now trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import runlog as runlog_stream
from ..streaming import trips as trip_streams
from .common import work
from .stored import _compiled

DATA_MONTH = "2026-03"


def stream_trip_ingest(spark: SparkSession, data_dir: str, month: str = DATA_MONTH, work_dir: str | None = None) -> DataFrame:
    """Clean trips (first copy only, valid only) as the streaming ingest keeps them."""
    return trip_streams.stream_trip_ingest(spark, data_dir, work(spark, "stream_trip_ingest", work_dir), month)


def stream_class_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Hourly distinct trips per company, kept by a stateful stream."""
    return trip_streams.stream_class_counts(spark, data_dir, work(spark, "stream_class_counts", work_dir))


def stream_score_trips(
    spark: SparkSession, data_dir: str, run_id: str | None = None, month: str = DATA_MONTH, work_dir: str | None = None
) -> DataFrame:
    """One prediction per new valid trip from stored tree ``run_id``."""
    tree = _compiled(spark, data_dir, run_id)
    return trip_streams.stream_score_trips(spark, data_dir, work(spark, "stream_score_trips", work_dir), tree, month)


def stream_run_log(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Typed run rows parsed from log lines by a stream."""
    return runlog_stream.stream_run_log(spark, data_dir, work(spark, "stream_run_log", work_dir))
