"""Streaming trip jobs: ingest, hourly company counts and scoring with a stored tree.

Each stream de-duplicates on trip id with Spark's stateful ``dropDuplicates``,
so a copy that arrives days after the first is dropped; the state is
checkpointed with the query, and a restart resumes from the last committed
batch.  The state holds every trip id seen (no watermark can bound it, since
copies may arrive arbitrarily late); on large streams use the RocksDB state
store provider.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, prepare, stored
from ..sources.tables import TRIPS_SCHEMA
from .sinks import BATCH_BYTES, batch_writer, latest_epoch, read_output, run_to_end, stream_path, write_epoch

CLEAN_COLUMNS = ("trip_id", "VendorID", "tpep_pickup_datetime", "PULocationID", "payment_type", "total_amount")


def trip_stream(spark: SparkSession, source: str, columns: Iterable[str], batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The given columns only: a stream shuffles and keeps whatever it has read."""
    trips = spark.readStream.schema(TRIPS_SCHEMA).option("maxBytesPerTrigger", batch_bytes).parquet(source)
    return trips.select(*dict.fromkeys(columns))


def ingest_stream(
    spark: SparkSession, source: str, out: str, month: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True
):
    """Start the ingest stream: clean rows to ``<out>/clean``, invalid ones to ``<out>/quarantine``."""
    trips = trip_stream(spark, source, (*CLEAN_COLUMNS, ingest.DROPOFF), batch_bytes)
    tagged = ingest.one_per_trip(trips).withColumn(
        "reason", ingest.invalid_reason(month)
    )
    writer = batch_writer(
        {
            f"{out}/clean": lambda b: b.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS),
            f"{out}/quarantine": lambda b: b.where(F.col("reason").isNotNull()).select(
                "trip_id", "reason", ingest.PICKUP, ingest.DROPOFF
            ),
        }
    )
    builder = tagged.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/checkpoint/ingest")
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(processingTime="10 seconds")
    return builder.start()


def stream_trip_ingest(spark: SparkSession, data_dir: str, out: str, month: str = "2026-03", source: str | None = None) -> DataFrame:
    """Run the ingest stream over every available file and return the clean table."""
    run_to_end(ingest_stream(spark, source or stream_path(data_dir, "trips"), out, month))
    return read_output(spark, f"{out}/clean").select(*CLEAN_COLUMNS)


def class_count_stream(spark: SparkSession, source: str, out: str, batch_bytes: int = BATCH_BYTES, available_now: bool = True):
    """Start the hourly counts stream; each batch writes the (small) complete result of its epoch."""
    counts = (
        ingest.one_per_trip(trip_stream(spark, source, ("trip_id", "VendorID", ingest.PICKUP), batch_bytes))
        .groupBy(F.window(F.col(ingest.PICKUP), "1 hour").start.alias("hour_start"), "VendorID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_trips"))
    )

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out}/counts", epoch_id)

    builder = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint/counts")
    )
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(processingTime="10 seconds")
    return builder.start()


def stream_class_counts(spark: SparkSession, data_dir: str, out: str, source: str | None = None) -> DataFrame:
    """Hourly trips per company as the stream is read; copies count once."""
    run_to_end(class_count_stream(spark, source or stream_path(data_dir, "trips"), out))
    return latest_epoch(spark, f"{out}/counts")


def score_stream(
    spark: SparkSession,
    source: str,
    out: str,
    tree: stored.CompiledTree,
    month: str,
    batch_bytes: int = BATCH_BYTES,
    available_now: bool = True,
):
    """Start the scoring stream: valid, complete, first-seen trips routed through the stored tree."""
    columns = (prepare.TRIP_KEY, *prepare.TRIP_SOURCE_COLUMNS, ingest.PICKUP, ingest.DROPOFF)
    fresh = ingest.one_per_trip(trip_stream(spark, source, columns, batch_bytes))
    valid = fresh.where(ingest.invalid_reason(month).isNull())
    rows = prepare.drop_incomplete(prepare.trip_attributes(valid), prepare.DECISION_COLUMNS)
    routed = stored.route(rows, tree, prepare.ATTRIBUTES)
    writer = batch_writer({f"{out}/predictions": lambda b: b.select("trip_id", "leaf_id", "predicted")})
    builder = routed.writeStream.foreachBatch(writer).option("checkpointLocation", f"{out}/checkpoint/score")
    builder = builder.trigger(availableNow=True) if available_now else builder.trigger(processingTime="10 seconds")
    return builder.start()


def stream_score_trips(
    spark: SparkSession, data_dir: str, out: str, tree: stored.CompiledTree, month: str = "2026-03", source: str | None = None
) -> DataFrame:
    run_to_end(score_stream(spark, source or stream_path(data_dir, "trips"), out, tree, month))
    return read_output(spark, f"{out}/predictions").select("trip_id", "leaf_id", "predicted")
