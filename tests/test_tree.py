import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import functions as F

from tabletree.operators import encode
from tabletree.operators.tree import TreeParams, check_bins, evaluate_patterns, fit_tree, scored
from tabletree.plans.training import DecisionTable, classify, compare_samplings

from .sample_tables import N_PARCELS, PARCEL_PATTERNS, parcels

FEATURES = ("A1", "A2", "A3", "A4", "A5")


def _patterns(df, features=FEATURES, label="class"):
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).alias("n"))


def _row_fit(df, fitted, depth, criterion, max_bins=32):
    """The same tree fitted by MLlib on every row, with the same codes."""
    x = encode.apply_indexers(df, encode.indexers(fitted.feature_labels))
    x = StringIndexerModel.from_labels(fitted.class_labels, inputCol="class", outputCol="li").transform(x)
    x = VectorAssembler(inputCols=[f"{c}_index" for c in fitted.features], outputCol="features").transform(x)
    return DecisionTreeClassifier(labelCol="li", maxDepth=depth, impurity=criterion, maxBins=max_bins).fit(x)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
@pytest.mark.parametrize("depth", [0, 1, 3, 6])
def test_weighted_fit_equals_row_fit(spark, depth, criterion):
    # Made-up three-class rows with repeated patterns.
    rows = spark.range(0, 3000).select(
        (F.col("id") % 5).cast("string").alias("A1"),
        ((F.col("id") * 7) % 3).cast("string").alias("A2"),
        ((F.col("id") * 11) % 4).cast("string").alias("A3"),
        ((F.col("id") * 13) % 2).cast("string").alias("A4"),
        ((F.col("id") * 17) % 6).cast("string").alias("A5"),
        F.when((F.col("id") % 5) + ((F.col("id") * 11) % 4) > 4, "x").when(F.col("id") % 7 == 0, "y").otherwise("z").alias("class"),
    )
    fitted = fit_tree(_patterns(rows), FEATURES, "class", TreeParams(depth, criterion))
    row_model = _row_fit(rows, fitted, depth, criterion)
    assert fitted.tree.toDebugString.split("\n", 1)[1] == row_model.toDebugString.split("\n", 1)[1]


def test_weighted_fit_equals_row_fit_with_few_patterns(spark):
    # Fewer distinct patterns than bins: the fit splits patterns into pieces.
    rows = spark.createDataFrame([("a", "p", "x")] * 40 + [("b", "p", "y")] * 25 + [("c", "q", "x")] * 5 + [("c", "p", "y")] * 9, "A1 string, A2 string, class string")
    fitted = fit_tree(_patterns(rows, ("A1", "A2")), ("A1", "A2"), "class", TreeParams(3, "gini"))
    row_model = _row_fit(rows, fitted, 3, "gini")
    assert fitted.tree.toDebugString.split("\n", 1)[1] == row_model.toDebugString.split("\n", 1)[1]


def test_accuracy_without_splits_and_with_all(spark):
    df = parcels(spark)
    commonest = max(sum(p[-2] for p in PARCEL_PATTERNS), sum(p[-1] for p in PARCEL_PATTERNS))
    for depth, correct in ((0, commonest), (10, sum(max(p[-2:]) for p in PARCEL_PATTERNS))):
        fitted = fit_tree(_patterns(df), FEATURES, "class", TreeParams(depth))
        r = evaluate_patterns(fitted, _patterns(df)).collect()[0]
        assert (r.n_test, r.n_correct) == (N_PARCELS, correct)


def test_one_class_gives_one_leaf(spark):
    df = parcels(spark).withColumn("class", F.lit("late"))
    fitted = fit_tree(_patterns(df), FEATURES, "class", TreeParams(5))
    assert fitted.tree.numNodes == 1 and fitted.class_labels == ["late"]


def test_unseen_values_are_scored_and_unseen_labels_count_as_wrong(spark):
    train = spark.createDataFrame([("a", "x")] * 5 + [("b", "y")] * 5, "A1 string, class string")
    fitted = fit_tree(_patterns(train, ("A1",)), ("A1",), "class", TreeParams(2))
    test = spark.createDataFrame([("zzz", "x", 1), ("a", "w", 1), ("a", "x", 1)], "A1 string, class string, n long")
    out = scored(fitted, test).collect()
    assert all(r.predicted_label in ("x", "y") for r in out)
    r = evaluate_patterns(fitted, test).collect()[0]
    assert r.n_test == 3 and r.n_correct <= 2


def test_parameters_are_checked():
    with pytest.raises(ValueError):
        TreeParams(31)
    with pytest.raises(ValueError):
        TreeParams(-1)
    with pytest.raises(ValueError):
        TreeParams(5, "misclassification")
    assert TreeParams(None).depth == 5


def test_bins_check_names_the_feature():
    with pytest.raises(ValueError, match="'A1'"):
        check_bins({"A1": [str(i) for i in range(25)], "A2": ["a"]}, 20)
    check_bins({"A1": [str(i) for i in range(19)]}, 20)


def test_classify_and_compare_samplings_share_the_test_part(spark):
    rows = parcels(spark)
    table = DecisionTable(rows, "id", FEATURES, "class")
    plain = classify(table, 7, TreeParams(3))
    results = compare_samplings(table, 7, TreeParams(3))
    assert results["none"].n_test == plain.n_test == results["oversampling"].n_test == results["undersampling"].n_test
    assert results["none"].n_correct == plain.n_correct
    assert results["oversampling"].n_train >= results["none"].n_train >= results["undersampling"].n_train
    assert plain.n_train + plain.n_test == N_PARCELS


@pytest.mark.parametrize("n_rows", [0, 1, 5])
def test_tables_of_a_few_rows_can_be_fitted(spark, n_rows):
    # Made-up rows of one pattern.
    schema = "a string, b string, class bigint, n bigint"
    train = spark.createDataFrame([("u", "v", 7, 1)] * n_rows, schema)
    fitted = fit_tree(train, ["a", "b"], "class", TreeParams(3))
    test = spark.createDataFrame([("u", "v", 7, 4)], schema)
    assert tuple(evaluate_patterns(fitted, test).first()) == (4, 4 if n_rows else 0)
    assert tuple(evaluate_patterns(fitted, test.limit(0)).first()) == (0, 0)


def test_equally_common_classes_go_to_the_smallest_number(spark):
    rows = spark.createDataFrame([("u", 10, 3), ("u", 2, 3)], "a string, class bigint, n bigint")
    fitted = fit_tree(rows, ["a"], "class", TreeParams(0))
    assert {r.predicted_label for r in fitted.transform(rows).collect()} == {"2"}
