import math

from pyspark.sql import functions as F

from tabletree.functions.draws import poisson, poisson_thresholds, uniform
from tabletree.functions.impurity import impurity_of_counts
from tabletree.functions.text import clean_category


def test_uniform_is_in_unit_interval_and_repeatable(spark):
    df = spark.range(0, 20000).select(uniform("split", 42, "id").alias("u"))
    stats = df.agg(F.min("u"), F.max("u"), F.avg("u")).collect()[0]
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.5) < 0.02
    again = spark.range(0, 20000).repartition(7).select("id", uniform("split", 42, "id").alias("u"))
    first = dict(spark.range(0, 20000).select("id", uniform("split", 42, "id").alias("u")).collect())
    assert dict(again.collect()) == first


def test_salts_and_seeds_give_different_draws(spark):
    df = spark.range(0, 1000).select(
        uniform("split", 1, "id").alias("a"), uniform("split", 2, "id").alias("b"), uniform("sample", 1, "id").alias("c")
    )
    r = df.agg(F.count_if(F.col("a") == F.col("b")), F.count_if(F.col("a") == F.col("c"))).collect()[0]
    assert r[0] < 5 and r[1] < 5


def test_poisson_thresholds_reach_one():
    t = poisson_thresholds(2.5)
    assert all(a <= b for a, b in zip(t, t[1:]))
    assert 1 - t[-1] < 2.0**-32
    assert abs(t[0] - math.exp(-2.5)) < 1e-15


def test_poisson_counts_have_the_right_mean(spark):
    df = spark.range(0, 40000).withColumn("u", uniform("sample", 7, "id")).select(poisson(F.col("u"), 2.5).alias("k"))
    mean, var = df.agg(F.avg("k"), F.var_samp("k")).collect()[0]
    assert abs(mean - 2.5) < 4 * math.sqrt(2.5 / 40000)
    assert abs(var - 2.5) < 0.15


def test_clean_category_trims_lowers_and_nulls_tokens(spark):
    # Made-up raw values with odd spacing and case.
    values = ["  Elderly ", " MALE ", "n/a", "N/A", "?", "", "  ", "fast  lane", None, "young\t\r"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(clean_category(F.col("v")).alias("v"))
    got = [r.v for r in once.collect()]
    assert got == ["elderly", "male", None, None, None, None, None, "fast  lane", None, "young"]
    twice = once.select(clean_category(F.col("v")).alias("v"))
    assert [r.v for r in twice.collect()] == got


def test_impurity_of_counts(spark):
    df = spark.createDataFrame([([50.0, 13.0],), ([10.0, 0.0],), ([],)], "c array<double>")
    rows = df.select(impurity_of_counts(F.col("c"), "gini").alias("g"), impurity_of_counts(F.col("c"), "entropy").alias("e")).collect()
    assert abs(rows[0].g - 0.327538) < 1e-6 and abs(rows[0].e - 0.734446) < 1e-6
    assert rows[1].g == 0.0 and rows[1].e == 0.0
    assert rows[2].g is None
