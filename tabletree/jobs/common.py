"""Shared pieces of the jobs: the trip decision table and result frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.prepare import ATTRIBUTES, LABEL, TRIP_KEY, trip_decision_rows
from ..plans.training import DecisionTable
from ..session import new_work_dir
from ..sources.tables import read_trips

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("n_correct", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)


def trip_table(spark: SparkSession, data_dir: str) -> DecisionTable:
    rows = trip_decision_rows(read_trips(spark, data_dir))
    return DecisionTable(rows, TRIP_KEY, ATTRIBUTES, LABEL)


def work(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or new_work_dir(spark, name)


def frame(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A small result frame built from values the job computed with Spark."""
    return spark.createDataFrame(rows, schema)
