"""Trip ingest: schema checks, de-duplication of re-sent copies, validity rules.

A trip is invalid when its pickup falls outside the data month or its
drop-off is strictly earlier than its pickup.  Re-sent copies of a trip are
identical, so one row per trip id is kept with an aggregate keyed by trip id
(combined map-side, so a trip re-sent many times stays cheap).
"""

from __future__ import annotations

import datetime as dt

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import TRIPS_SCHEMA

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def month_bounds(month: str) -> tuple[dt.datetime, dt.datetime]:
    """[first instant, first instant of the next month) of a 'YYYY-MM' month."""
    start = dt.datetime.strptime(month, "%Y-%m")
    end = dt.datetime(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return start, end


def invalid_reason(month: str) -> Column:
    """'pickup_outside_month', else 'dropoff_before_pickup', else null (valid)."""
    start, end = month_bounds(month)
    # From text: a datetime literal would be read in the session's time zone.
    lo = F.to_timestamp_ntz(F.lit(start.isoformat(" ")))
    hi = F.to_timestamp_ntz(F.lit(end.isoformat(" ")))
    pickup, dropoff = F.col(PICKUP), F.col(DROPOFF)
    outside = pickup.isNull() | (pickup < lo) | (pickup >= hi)
    return F.when(outside, F.lit("pickup_outside_month")).when(dropoff < pickup, F.lit("dropoff_before_pickup"))


def one_per_trip(trips: DataFrame, key: str = "trip_id") -> DataFrame:
    """One row per trip id (copies are identical)."""
    return trips.dropDuplicates([key])


def copies_per_trip(trips: DataFrame, columns: list[str], key: str = "trip_id") -> DataFrame:
    """One row per trip id with the stored values and how many rows arrived."""
    return trips.groupBy(key).agg(
        *[F.any_value(F.col(c)).alias(c) for c in columns], F.count(F.lit(1)).cast("bigint").alias("n_copies")
    )


def split_valid(trips: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with ``reason``)."""
    tagged = trips.withColumn("reason", invalid_reason(month))
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet data files under ``path`` (a file or a folder), via the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return [str(hpath)]
    out = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        p = it.next().getPath()
        name = p.getName()
        if not name.startswith(("_", ".")):
            out.append(str(p))
    return sorted(out)


def _common_schema(spark: SparkSession, files: list[str]) -> T.StructType | None:
    """The schema of all ``files`` together; ``None`` when two of them give a column different types."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(*files).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" in str(error):
            return None
        raise


def check_files(spark: SparkSession, path: str, declared: T.StructType = TRIPS_SCHEMA) -> tuple[list[str], list[str]]:
    """Split the files under ``path`` into (accepted, rejected) by the schema in their footers.

    A file is rejected when it gives a declared column another type. A column
    that it lacks is read as null.  Spark reads the footers of many files in
    one job; a group with a wrong type is halved until its bad files are found.
    """
    types = {f.name: f.dataType for f in declared}
    good, bad, groups = [], [], [list_files(spark, path)]
    while groups:
        files = groups.pop()
        found = _common_schema(spark, files) if files else []
        if found is not None and all(types.get(f.name, f.dataType) == f.dataType for f in found):
            good += files
        elif len(files) == 1:
            bad += files
        else:
            groups += [files[: len(files) // 2], files[len(files) // 2 :]]
    return sorted(good), sorted(bad)
