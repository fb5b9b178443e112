import math

from pyspark.sql import functions as F

from tabletree.operators import profile, splits

from .sample_tables import N_PARCELS, PARCEL_PATTERNS, parcel_rows, parcels


def test_null_profile_of_an_empty_table_is_zero(spark):
    df = spark.createDataFrame([], "a double, b long")
    rows = {r.column_name: (r.n_null, r.n_nan) for r in profile.null_profile(df, {"A1": "a", "A2": "b"}).collect()}
    assert rows == {"A1": (0, 0), "A2": (0, 0)}


def test_profile_table_counts_nan_once_and_nulls_apart(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (float("nan"),), (None,), (-0.0,), (0.0,)], "x double")
    r = profile.profile_table(df).collect()[0]
    assert (r.n_rows, r.n_null, r.n_nan, r.n_distinct) == (6, 1, 2, 3)


def test_distinct_profile_ignores_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "b")], "x int, y string")
    r = profile.distinct_profile(df, ["x", "y"]).collect()[0]
    assert (r.x, r.y) == (3, 2)


def test_approx_distinct_is_exact_for_small_counts(spark):
    df = spark.range(0, 20000).select((F.col("id") % 97).alias("a"), (F.col("id") % 97).cast("double").alias("b"))
    rows = {r.column_name: r.approx_distinct for r in profile.approx_distinct_profile(df).collect()}
    assert rows == {"a": 97, "b": 97}


def test_minority_and_majority_break_ties_in_opposite_directions(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5)], "class string, n long")
    assert profile.majority_class(counts).collect()[0]["class"] == "a"
    assert profile.minority_class(counts).collect()[0]["class"] == "b"


def test_root_impurity_matches_its_definition(spark):
    counts = profile.class_counts(parcels(spark), "class")
    r = profile.root_impurity(counts).collect()[0]
    late = sum(p[-1] for p in PARCEL_PATTERNS) / N_PARCELS
    assert r.n_rows == N_PARCELS and r.n_classes == 2
    assert abs(r.gini - 2 * late * (1 - late)) < 1e-6
    assert abs(r.entropy + late * math.log2(late) + (1 - late) * math.log2(1 - late)) < 1e-6


def test_root_impurity_is_null_when_empty(spark):
    counts = spark.createDataFrame([], "class string, n long")
    r = profile.root_impurity(counts).collect()[0]
    assert (r.n_rows, r.n_classes, r.gini, r.entropy) == (0, 0, None, None)


def test_pattern_conflicts_bound_training_accuracy(spark):
    df = parcels(spark)
    patterns = profile.pattern_weights(df, ["A1", "A2", "A3", "A4", "A5"], "class")
    conflicts = profile.pattern_conflicts(patterns, ["A1", "A2", "A3", "A4", "A5"], "class").collect()
    lost = sum(r.n_rows - r.n_majority for r in conflicts)
    assert len(conflicts) == sum(min(p[-2:]) > 0 for p in PARCEL_PATTERNS)
    assert lost == sum(min(p[-2:]) for p in PARCEL_PATTERNS)


def test_best_first_split_of_each_feature_beats_every_other_cut(spark):
    import itertools

    out = splits.best_first_splits(parcels(spark), ["A1", "A2", "A3", "A4", "A5"], "class").where("criterion = 'gini'").collect()

    def gini(labels):
        late = labels.count("late") / len(labels)
        return 2 * late * (1 - late)

    rows = parcel_rows()
    for r in out:
        column = int(r.feature[1:])
        values, gains = sorted({x[column] for x in rows}), []
        for k in range(1, len(values)):
            for left in itertools.combinations(values, k):
                sides = [[x[-1] for x in rows if (x[column] in left) == side] for side in (True, False)]
                gains.append(gini([x[-1] for x in rows]) - sum(len(s) / len(rows) * gini(s) for s in sides))
        assert abs(r.gain - max(gains)) < 1e-9
    assert len(out) == 5


def test_best_first_split_matches_brute_force(spark):
    import itertools

    # Made-up three-class rows over a four-valued feature.
    rows = [("a", "x")] * 5 + [("a", "y")] * 2 + [("b", "y")] * 4 + [("c", "z")] * 3 + [("c", "x")] + [("d", "z")] * 2
    df = spark.createDataFrame(rows, "f string, cls string")
    got = {r.criterion: r for r in splits.best_first_splits(df, ["f"], "cls").collect()}

    def impurity(labels, crit):
        n = len(labels)
        ps = [labels.count(c) / n for c in set(labels)]
        return 1 - sum(p * p for p in ps) if crit == "gini" else -sum(p * math.log2(p) for p in ps)

    values = sorted({v for v, _ in rows})
    for crit in ("gini", "entropy"):
        best = None
        allrows = [c for _, c in rows]
        for k in range(0, len(values) - 1):
            for rest in itertools.combinations(values[1:], k):
                left = {values[0], *rest}
                lrows = [c for v, c in rows if v in left]
                rrows = [c for v, c in rows if v not in left]
                gain = impurity(allrows, crit) - len(lrows) / len(rows) * impurity(lrows, crit) - len(rrows) / len(rows) * impurity(rrows, crit)
                cand = (-round(gain, 12), sorted(left))
                best = cand if best is None or cand < best else best
        assert abs(got[crit].gain + best[0]) < 1e-9
        assert got[crit].left_values == best[1]


def test_single_valued_feature_has_no_split(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y")], "f string, cls string")
    r = splits.best_first_splits(df, ["f"], "cls").collect()
    assert all(x.left_values is None and x.gain == 0.0 for x in r) and len(r) == 2


def test_rows_are_counted_three_ways(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, "a"), (float("nan"), "b"), (2.0, None)], "A1 double, class string")
    assert tuple(profile.row_count(df, "A1", "class", "a").first()) == (4, 3, 2)
    assert tuple(profile.row_count(df.limit(0), "A1", "class", "a").first()) == (0, 0, 0)
