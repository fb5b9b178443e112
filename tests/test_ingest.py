import datetime as dt

from pyspark.sql import functions as F

from tabletree.jobs import ingest as ingest_jobs
from tabletree.operators import ingest
from tabletree.sources.tables import TRIPS_SCHEMA


def _trip(trip_id, pickup, dropoff, vendor=2):
    return (trip_id, vendor, pickup, dropoff, 1.0, 1.0, 1.0, "N", 1, 2, 1, 5.0, 0.0, 0.5, 1.0, 0.0, 0.3, 6.8, 2.5, 0.0)


MARCH = dt.datetime(2026, 3, 5, 12, 0)


def _rows():
    # Made-up trips: valid, a copy, a stray year, a drop-off before pickup, April.
    return [
        _trip(1, MARCH, MARCH + dt.timedelta(minutes=10)),
        _trip(1, MARCH, MARCH + dt.timedelta(minutes=10)),
        _trip(2, dt.datetime(2009, 3, 5), dt.datetime(2009, 3, 5, 0, 10)),
        _trip(3, MARCH, MARCH - dt.timedelta(minutes=1)),
        _trip(4, dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 1, 0, 5)),
        _trip(5, MARCH, MARCH),
    ]


def test_invalid_reasons(spark):
    df = ingest.one_per_trip(spark.createDataFrame(_rows(), TRIPS_SCHEMA))
    valid, invalid = ingest.split_valid(df, "2026-03")
    assert sorted(r.trip_id for r in valid.collect()) == [1, 5]
    assert {r.trip_id: r.reason for r in invalid.collect()} == {
        2: "pickup_outside_month",
        3: "dropoff_before_pickup",
        4: "pickup_outside_month",
    }


def test_month_bounds_roll_over_the_year():
    assert ingest.month_bounds("2026-12") == (dt.datetime(2026, 12, 1), dt.datetime(2027, 1, 1))


def test_ingest_rejects_a_mismatched_file_and_reruns_the_same(spark, tmp_path, scratch):
    source = tmp_path / "incoming"
    good = spark.createDataFrame(_rows(), TRIPS_SCHEMA)
    good.coalesce(1).write.parquet(str(source / "a"))
    # A file whose payment type arrives as text is rejected whole.
    bad = good.withColumn("payment_type", F.col("payment_type").cast("string")).withColumn("trip_id", F.col("trip_id") + 100)
    bad.coalesce(1).write.parquet(str(source / "b"))
    first = ingest_jobs.ingest_trip_files(spark, str(tmp_path), source=str(source), work_dir=scratch).collect()
    again = ingest_jobs.ingest_trip_files(spark, str(tmp_path), source=str(source), work_dir=scratch).collect()
    assert sorted(r.trip_id for r in first) == [1, 5] == sorted(r.trip_id for r in again)
    import glob

    rejected = glob.glob(f"{scratch}/ingest-*/rejected_files")
    assert len(rejected) == 2 and all(spark.read.parquet(p).count() == 1 for p in rejected)
    assert {r.pickup_date for r in first} == {dt.date(2026, 3, 5)}


def test_dedupe_counts_copies(spark, sf001):
    out = ingest_jobs.dedupe_trips(spark, sf001)
    total = spark.read.parquet(f"{sf001}/trips.parquet").count()
    assert out.agg(F.sum("n_copies")).collect()[0][0] == total
    assert out.count() == out.select("trip_id").distinct().count()


def test_a_file_is_judged_alike_whatever_lies_beside_it(spark, tmp_path):
    good = spark.createDataFrame(_rows(), TRIPS_SCHEMA).coalesce(1)
    files = {
        "whole": good,
        "lacking": good.drop("airport_fee"),
        "wrong": good.withColumn("payment_type", F.col("payment_type").cast("string")),
    }
    for mix in (["lacking"], ["whole", "lacking"], ["whole", "lacking", "wrong"], ["wrong"]):
        folder = tmp_path / "-".join(mix)
        for name in mix:
            files[name].write.parquet(str(folder / name))
        accepted, rejected = ingest.check_files(spark, str(folder))
        assert [f.split("/")[-2] for f in accepted] == sorted(set(mix) - {"wrong"})
        assert [f.split("/")[-2] for f in rejected] == [n for n in mix if n == "wrong"]


def test_ingest_writes_one_file_per_date_and_keeps_all_trips(spark, tmp_path, scratch):
    import glob

    days = [_trip(i, MARCH + dt.timedelta(days=i % 40), MARCH + dt.timedelta(days=i % 40, minutes=5)) for i in range(400)]
    spark.createDataFrame(days, TRIPS_SCHEMA).repartition(16).write.parquet(str(tmp_path / "in"))
    clean = ingest_jobs.ingest_trip_files(spark, str(tmp_path), source=str(tmp_path / "in"), work_dir=scratch)
    assert clean.count() == sum(5 + i % 40 <= 31 for i in range(400))
    files = glob.glob(f"{scratch}/ingest-*/trips/part=*/pickup_date=*/*.parquet")
    assert len(files) == 40 and spark.read.parquet(*files).count() == 400
