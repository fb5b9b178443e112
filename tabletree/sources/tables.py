"""Declared schemas of the workflow's tables and readers that check them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
    ]
)

CASES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("A1", T.StringType()),
        T.StructField("A2", T.StringType()),
        T.StructField("A3", T.StringType()),
        T.StructField("A4", T.StringType()),
        T.StructField("A5", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("seed", T.LongType()),
        T.StructField("sampling", T.StringType()),
        T.StructField("model_path", T.StringType()),
    ]
)

RUN_LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("featureIndex", T.IntegerType()),
        T.StructField("leftCategoriesOrThreshold", T.ArrayType(T.DoubleType())),
        T.StructField("numCategories", T.IntegerType()),
    ]
)

TREE_NODES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("impurity", T.DoubleType()),
        T.StructField("impurityStats", T.ArrayType(T.DoubleType())),
        T.StructField("rawCount", T.LongType()),
        T.StructField("gain", T.DoubleType()),
        T.StructField("leftChild", T.IntegerType()),
        T.StructField("rightChild", T.IntegerType()),
        T.StructField("split", SPLIT_SCHEMA),
    ]
)

INDEX_LABELS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("label", T.StringType()),
    ]
)

ATTRIBUTE_DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("attribute_name", T.StringType()),
        T.StructField("attribute_field_name", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")
