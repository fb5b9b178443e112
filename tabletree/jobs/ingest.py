"""Batch ingest of raw trip files into a clean table and a quarantine table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import ingest
from ..sources.tables import TRIPS_SCHEMA, read_trips, table_path
from .common import work

DATA_MONTH = "2026-03"
TRIP_COLUMNS = [f.name for f in TRIPS_SCHEMA]


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip id with its company, pickup, total and how often it arrived."""
    trips = read_trips(spark, data_dir)
    return ingest.copies_per_trip(trips, ["VendorID", "tpep_pickup_datetime", "total_amount"])


def quarantine_trips(spark: SparkSession, data_dir: str, month: str = DATA_MONTH) -> DataFrame:
    """Invalid trips (one per trip id) with the reason they are set aside."""
    trips = ingest.one_per_trip(read_trips(spark, data_dir).select("trip_id", ingest.PICKUP, ingest.DROPOFF))
    _, invalid = ingest.split_valid(trips, month)
    return invalid.select("trip_id", "reason", ingest.PICKUP, ingest.DROPOFF)


def ingest_trip_files(
    spark: SparkSession,
    data_dir: str,
    month: str = DATA_MONTH,
    source: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Read raw trip files with the declared schema, drop copies, quarantine invalid rows.

    Files whose column types differ from the declared schema are rejected
    whole before any row is read.  Each run writes a new version folder
    (``<work>/ingest-<id>/trips``) holding the clean table (``part=clean``) and
    the quarantine with reasons (``part=quarantine``), each partitioned by
    pickup date; nothing earlier is touched, and a rerun or a restart produces
    an equal table with one row per trip id.
    Returns the clean table of this run.
    """
    run = f"{work(spark, 'ingest_trip_files', work_dir)}/ingest-{uuid.uuid4().hex[:12]}"
    out = f"{run}/trips"
    source = source or table_path(data_dir, "trips")
    good, bad = ingest.check_files(spark, source)
    if bad:
        spark.createDataFrame([(f,) for f in bad], "file string").write.parquet(f"{run}/rejected_files")
    if not good:
        raise ValueError(f"no trip file under {source} has the declared schema")
    trips = spark.read.schema(TRIPS_SCHEMA).parquet(*good)
    tagged = ingest.one_per_trip(trips).withColumn("reason", ingest.invalid_reason(month))
    tagged = tagged.withColumn("part", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    # Both tables come from one write. Rows of a date meet in few tasks, so that
    # files don't multiply; Spark splits a date that is too large for one.
    dated = tagged.withColumn("pickup_date", F.to_date(F.col(ingest.PICKUP))).hint("rebalance", "part", "pickup_date")
    dated.write.partitionBy("part", "pickup_date").parquet(out)
    stored = T.StructType([*TRIPS_SCHEMA.fields, T.StructField("part", T.StringType()), T.StructField("pickup_date", T.DateType())])
    return spark.read.schema(stored).parquet(out).where("part = 'clean'").select(*TRIP_COLUMNS, "pickup_date")
