import datetime as dt

from pyspark.sql import functions as F

from tabletree.jobs import ingest as ingest_jobs
from tabletree.operators import runlog
from tabletree.streaming import runlog as runlog_stream
from tabletree.streaming import trips as trip_streams
from tabletree.streaming.sinks import latest_epoch, read_output, recorded, run_to_end, write_epoch


def _split_into_files(spark, df, folder, parts, order):
    """Write ``df`` as ``parts`` files that arrive one after another."""
    df = df.withColumn("__part", F.pmod(F.col(order), F.lit(parts)))
    for p in range(parts):
        df.where(F.col("__part") == p).drop("__part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def test_stream_ingest_survives_a_restart_and_matches_batch(spark, sf001, tmp_path, scratch):
    trips = spark.read.parquet(f"{sf001}/trips.parquet")
    # Copies of some trips arrive again in a later file.
    late = trips.orderBy("trip_id").limit(50)
    source = tmp_path / "arrivals"
    _split_into_files(spark, trips, str(source), 3, "trip_id")
    late.coalesce(1).write.parquet(str(source / "part-999"))
    out = f"{scratch}/stream"
    files = sorted(next(d.glob("*.parquet")) for d in source.iterdir())
    # First run sees the first two files only; the restart sees the rest.
    staging = tmp_path / "visible"
    staging.mkdir()
    for i, f in enumerate(files[:2]):
        (staging / f"file-{i:03d}.parquet").symlink_to(f)
    run_to_end(trip_streams.ingest_stream(spark, str(staging), out, "2026-03"))
    for i, f in enumerate(files[2:], start=2):
        (staging / f"file-{i:03d}.parquet").symlink_to(f)
    run_to_end(trip_streams.ingest_stream(spark, str(staging), out, "2026-03"))
    run_to_end(trip_streams.ingest_stream(spark, str(staging), out, "2026-03"))
    streamed = read_output(spark, f"{out}/clean").select(*trip_streams.CLEAN_COLUMNS)
    batch = ingest_jobs.ingest_trip_files(spark, sf001, work_dir=f"{scratch}/batch").select(*trip_streams.CLEAN_COLUMNS)
    assert streamed.count() == streamed.select("trip_id").distinct().count()
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_hourly_counts_equal_a_batch_count(spark, sf001, scratch):
    out = trip_streams.stream_class_counts(spark, sf001, f"{scratch}/counts")
    trips = spark.read.parquet(f"{sf001}/trips.parquet").dropDuplicates(["trip_id"])
    batch = trips.groupBy(F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz").alias("hour_start"), "VendorID").count()
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in batch.collect())


def test_run_log_stream_equals_batch_parse(spark, sf001, scratch):
    streamed = runlog_stream.stream_run_log(spark, sf001, f"{scratch}/log")
    lines = spark.read.parquet(f"{sf001}/run_log_lines.parquet")
    batch = runlog.parse_lines(lines).where("ok").select(*runlog.PARSED_COLUMNS)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert dt.datetime(2000, 1, 1) < streamed.agg(F.min("run_ts")).collect()[0][0]


def test_streamed_scores_equal_batch_scores_of_valid_trips(spark, sf001, scratch):
    from tabletree.jobs import stored as stored_jobs
    from tabletree.operators import ingest

    run_id = stored_jobs.default_run_id(spark, sf001)
    tree = stored_jobs._compiled(spark, sf001, run_id)
    streamed = trip_streams.stream_score_trips(spark, sf001, f"{scratch}/score", tree)
    valid = ingest.one_per_trip(spark.read.parquet(f"{sf001}/trips.parquet")).where(ingest.invalid_reason("2026-03").isNull())
    batch = stored_jobs.model_load_score(spark, sf001, run_id).join(valid.select("trip_id"), ["trip_id"], "left_semi")
    assert sorted(streamed.collect()) == sorted(batch.select("trip_id", "leaf_id", "predicted").collect())


def test_replayed_epochs_count_once(spark, scratch):
    table = f"{scratch}/out"
    write_epoch(spark.range(5), table, 0)
    # An attempt that stopped before it was recorded left its rows behind.
    spark.range(5, 10).write.parquet(f"{table}/epoch-1.interrupted")
    write_epoch(spark.range(5, 10), table, 1)
    write_epoch(spark.range(5, 10), table, 1)
    assert sorted(r.id for r in read_output(spark, table).collect()) == list(range(10))
    assert sorted(r.id for r in latest_epoch(spark, table).collect()) == list(range(5, 10))


def test_small_files_are_scored_in_one_batch(spark, sf001, scratch):
    from tabletree.jobs import stored as stored_jobs

    spark.read.parquet(f"{sf001}/trips.parquet").limit(90).repartition(3).write.parquet(f"{scratch}/trips.parquet")
    tree = stored_jobs._compiled(spark, sf001, None)
    trip_streams.stream_score_trips(spark, scratch, f"{scratch}/out", tree)
    assert len(recorded(spark, f"{scratch}/out/predictions")) == 1


def test_small_files_are_ingested_in_one_batch(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/trips.parquet").limit(90).repartition(3).write.parquet(f"{scratch}/trips.parquet")
    trip_streams.stream_trip_ingest(spark, scratch, f"{scratch}/out")
    assert len(recorded(spark, f"{scratch}/out/clean")) == 1


def test_small_files_are_counted_in_one_batch(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/trips.parquet").limit(90).repartition(3).write.parquet(f"{scratch}/trips.parquet")
    trip_streams.stream_class_counts(spark, scratch, f"{scratch}/out")
    assert len(recorded(spark, f"{scratch}/out/counts")) == 1


def test_ingest_reads_only_the_columns_it_keeps(spark, sf001, scratch, monkeypatch):
    seen = []

    def write(batch, epoch_id):
        batch.count()
        seen.append({*batch.columns})

    monkeypatch.setattr(trip_streams, "batch_writer", lambda outputs: write)
    run_to_end(trip_streams.ingest_stream(spark, f"{sf001}/trips.parque[t]", scratch, "2026-03"))
    assert seen == [{*trip_streams.CLEAN_COLUMNS, "tpep_dropoff_datetime", "reason"}]
