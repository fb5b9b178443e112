import math

from pyspark.sql import functions as F

from tabletree.operators import sampling

from .sample_tables import class_sizes


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = spark.range(0, 20000)
    a = dict(sampling.with_split(df, "id", 42).select("id", "part").collect())
    b = dict(sampling.with_split(df.repartition(11), "id", 42).select("id", "part").collect())
    assert a == b and len(a) == 20000
    share = sum(v == "train" for v in a.values()) / len(a)
    assert abs(share - 0.7) < 4 * math.sqrt(0.21 / 20000)
    c = dict(sampling.with_split(df, "id", 43).select("id", "part").collect())
    assert c != a


def test_sample_without_replacement_bounds_and_supersets(spark):
    df = spark.range(0, 10000)
    assert sampling.sample_without_replacement(df, "id", 0.0, 1).count() == 0
    assert sampling.sample_without_replacement(df, "id", 1.0, 1).count() == 10000
    small = {r.id for r in sampling.sample_without_replacement(df, "id", 0.1, 1).collect()}
    large = {r.id for r in sampling.sample_without_replacement(df, "id", 0.3, 1).collect()}
    assert small <= large
    assert abs(len(small) - 1000) < 4 * math.sqrt(10000 * 0.09)


def test_sample_with_replacement_totals(spark):
    df = spark.range(0, 10000)
    out = sampling.sample_with_replacement(df, "id", 2.5, 3)
    total, n, low = out.agg(F.sum("copies"), F.count("*"), F.min("copies")).collect()[0]
    assert low >= 1
    assert abs(total - 25000) < 4 * math.sqrt(25000)
    p = math.exp(-2.5)
    assert abs((10000 - n) / 10000 - p) < 4 * math.sqrt(p * (1 - p) / 10000)


def test_oversample_even_and_extremes(spark):
    df = class_sizes(spark, {"a": 600, "b": 300, "c": 100})
    even = sampling.oversample(df, "id", "class", 5)
    totals = dict(even.groupBy("class").agg(F.sum("copies")).collect())
    for c, n in {"a": 600, "b": 300, "c": 100}.items():
        assert abs(totals[c] - 600) <= 2 * math.sqrt(n) + 1
    per_row = even.groupBy("class").agg(F.min("copies"), F.max("copies")).collect()
    bounds = {r["class"]: (r[1], r[2]) for r in per_row}
    assert bounds["a"] == (1, 1) and bounds["b"] == (2, 2) and set(bounds["c"]) <= {6}
    extremes = dict(sampling.oversample(df, "id", "class", 5, mode="extremes").groupBy("class").agg(F.sum("copies")).collect())
    assert extremes["a"] == 600 and extremes["b"] == 300 and abs(extremes["c"] - 700) <= 4 * math.sqrt(600)


def test_undersample_even_and_extremes(spark):
    df = class_sizes(spark, {"a": 600, "b": 300, "c": 100})
    even = dict(sampling.undersample(df, "id", "class", 5).groupBy("class").count().collect())
    assert even["c"] == 100
    assert abs(even["a"] - 100) <= 4 * math.sqrt(100) and abs(even["b"] - 100) <= 4 * math.sqrt(100)
    extremes = dict(sampling.undersample(df, "id", "class", 5, mode="extremes").groupBy("class").count().collect())
    assert "b" not in extremes and extremes["c"] == 100 and abs(extremes["a"] - 100) <= 40


def test_balanced_or_single_class_input_is_unchanged(spark):
    df = class_sizes(spark, {"a": 50, "b": 50})
    assert sampling.undersample(df, "id", "class", 1).count() == 100
    assert sampling.oversample(df, "id", "class", 1).agg(F.sum("copies")).collect()[0][0] == 100
    one = class_sizes(spark, {"a": 30})
    assert sampling.undersample(one, "id", "class", 1).count() == 30


def test_rebalancing_is_narrow(spark):
    df = class_sizes(spark, {"a": 60, "b": 20})
    plan = sampling.oversample(df, "id", "class", 1)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan and "PythonUDF" not in plan


def test_a_label_of_many_classes_is_rebalanced(spark):
    # One class holds a third of the rows; 20,000 others have one or two each.
    n = 20_000
    rare = spark.range(n).selectExpr("id", "concat('c', id) as class")
    twice = spark.range(n, n + 5000).selectExpr("id", f"concat('c', id - {n}) as class")
    hot = spark.range(n + 5000, n + 15_000).selectExpr("id", "'hot' as class")
    df = rare.unionByName(twice).unionByName(hot)
    totals = sampling.oversample(df, "id", "class", 5).groupBy("class").agg(F.sum("copies").alias("n"))
    low, high, classes = totals.agg(F.min("n"), F.max("n"), F.count("*")).first()
    assert (low, high, classes) == (10_000, 10_000, n + 1)
    kept = dict(sampling.undersample(df, "id", "class", 5).groupBy("class").count().collect())
    assert all(kept[f"c{i}"] == 1 for i in range(5000, n)) and kept.get("hot", 0) <= 8
    again = sampling.repeat_rarest(df, "class").groupBy("class").count().where("class = 'c9999' or class = 'c9998'").collect()
    assert dict(again) == {"c9999": 2, "c9998": 1}


def test_rows_without_a_class(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, class string")
    over = {r.id: r.copies for r in sampling.oversample(df, "id", "class", 1).collect()}
    assert over == {1: 1, 2: 1, 3: 2, 4: 1}
    assert 4 not in {r.id for r in sampling.undersample(df, "id", "class", 1).collect()}
    none = df.where("class is null")
    assert sampling.undersample(none, "id", "class", 1).count() == 0 and sampling.oversample(none, "id", "class", 1).count() == 1
