from pyspark.sql import functions as F

from tabletree.operators import encode


def test_ties_go_in_text_order(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (2.0,), (10.0,)], "x double")
    labels = encode.learn_labels(df, ["x"])["x"]
    assert labels == ["1.0", "10.0", "2.0"]


def test_codes_follow_falling_frequency_and_unseen_get_k(spark):
    train = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), ("c",), ("c",)], "x string")
    labels = encode.learn_labels(train, ["x"])
    assert labels["x"] == ["c", "b", "a"]
    later = spark.createDataFrame([("a",), ("z",), ("c",)], "x string")
    codes = [r.x_index for r in encode.index_categories(later, ["x"], labels).collect()]
    assert codes == [2.0, 3.0, 0.0]


def test_index_map_positions_have_no_gaps(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).alias("a"), (F.col("id") % 3).cast("string").alias("b"))
    m = encode.category_index_map(encode.category_counts(df, ["a", "b"])).collect()
    for col in ("a", "b"):
        assert sorted(r.position for r in m if r.column_name == col) == list(range(len([r for r in m if r.column_name == col])))


def test_assembled_features_are_ordered_and_nominal(spark):
    df = spark.createDataFrame([("x", "p"), ("y", "p"), ("x", "q")], "a string, b string")
    coded = encode.index_categories(df, ["a", "b"])
    vec = encode.assemble_features(coded, ["a_index", "b_index"], as_array=False)
    attrs = vec.schema["features"].metadata["ml_attr"]["attrs"]
    assert "nominal" in attrs
    arr = encode.assemble_features(coded, ["a_index", "b_index"]).collect()
    assert [r.features for r in arr] == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]


def test_a_column_of_many_values_is_coded(spark):
    import pytest

    from tabletree.operators.tree import fit_tree

    # 700,000 values once each, one value in a third of the rows, and a null.
    n = 700_000
    rows = spark.range(n).selectExpr("id", "lpad(id, 7, '0') as x", "'p' as y")
    hot = spark.range(n, n + n // 2).selectExpr("id", "'hot' as x", "'q' as y")
    null = spark.range(-1, 0).selectExpr("id", "cast(null as string) as x", "'q' as y")
    df = rows.unionByName(hot).unionByName(null)
    coded = encode.index_categories(df, ["x", "y"])
    wrong = "x_index != case when id >= 700000 then 0 when id = -1 then 700001 else id + 1 end"
    assert coded.where(f"x_index is null or {wrong}").count() == 0
    assert coded.count() == n + n // 2 + 1
    assert coded.where("y_index != if(y = 'p', 0, 1)").count() == 0
    with pytest.raises(ValueError, match="700001 categories"):
        fit_tree(df.selectExpr("x", "y", "1 as n"), ["x"], "y")
