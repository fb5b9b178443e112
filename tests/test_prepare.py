import math

from pyspark.sql import functions as F

from tabletree.operators import prepare


def test_binarize_edge_values(spark):
    df = spark.createDataFrame([(2.5,), (0.0,), (-1.0,), (None,), (float("nan"),)], "t double")
    flags = [r.f for r in df.select(prepare.binarize(F.col("t")).alias("f")).collect()]
    assert flags == [1, 0, 0, 0, 1]


def test_nan_is_kept_by_not_null_filter_and_dropped_by_completeness(spark):
    df = spark.createDataFrame([(1, float("nan"), 1), (2, 1.0, None), (3, None, 1), (4, 2.0, 2)], "k int, x double, y int")
    assert sorted(r.k for r in prepare.filter_not_null(df, "x").collect()) == [1, 2, 4]
    assert [r.k for r in prepare.drop_incomplete(df, ["x", "y"]).collect()] == [4]


def test_rename_by_position_keeps_types(spark):
    df = spark.createDataFrame([(1, 2.0, 3)], "a long, b double, c long")
    out = prepare.rename_columns(df, ["b", "c"], ["A1", "class"], keep=["a"])
    assert out.columns == ["a", "A1", "class"]
    assert out.schema["A1"].dataType.simpleString() == "double"


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1)], "v string, k int")
    assert prepare.union_all(a, b).count() == 3


def test_limit_rows_is_the_same_at_any_partitioning(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003)
    a = [r.k for r in prepare.limit_rows(df, 10, ["k"]).collect()]
    b = [r.k for r in prepare.limit_rows(df.repartition(13), 10, ["k"]).collect()]
    assert a == b == sorted(a)


def test_trip_decision_rows_dedupes_and_drops_incomplete(spark):
    # Made-up trip rows: a re-sent copy, a NaN tip, a null airport fee.
    rows = [
        (1, 1.0, 1.0, 1, 2.0, 0.0, 2),
        (1, 1.0, 1.0, 1, 2.0, 0.0, 2),
        (2, 2.0, 1.0, 2, float("nan"), 1.75, 1),
        (3, 1.0, 1.0, 1, None, None, 2),
        (4, 1.0, 99.0, 2, -1.0, 0.0, 6),
    ]
    schema = "trip_id long, passenger_count double, RatecodeID double, payment_type long, tip_amount double, airport_fee double, VendorID long"
    out = prepare.trip_decision_rows(spark.createDataFrame(rows, schema)).orderBy("trip_id").collect()
    assert [r.trip_id for r in out] == [1, 2, 4]
    assert [r.A4 for r in out] == [1, 1, 0]
    assert not any(r.A1 is None or (isinstance(r.A1, float) and math.isnan(r.A1)) for r in out)
