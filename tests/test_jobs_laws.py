"""Invariants of the training jobs on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import classify, experiments, trips
from tabletree.plans import store


def test_classification_counts_add_up_and_repeat(spark, sf001, scratch):
    a = classify.classify_trips(spark, sf001, seed=3, work_dir=f"{scratch}/a").collect()[0]
    b = classify.classify_trips(spark, sf001, seed=3, work_dir=f"{scratch}/b").collect()[0]
    n_rows = trips.prepare_decision_table(spark, sf001, work_dir=f"{scratch}/d").count()
    assert a == b and a.n_train + a.n_test == n_rows
    runs = spark.read.parquet(f"{scratch}/a/runs").collect()
    assert len(runs) == 1 and runs[0].model_path.endswith(runs[0].run_id)


def test_sampling_comparison_laws(spark, sf001, scratch):
    rows = {r.sampling: r for r in experiments.compare_sampling(spark, sf001, work_dir=scratch).collect()}
    assert len({r.n_test for r in rows.values()}) == 1
    assert rows["oversampling"].n_train >= rows["none"].n_train >= rows["undersampling"].n_train
    assert spark.read.parquet(f"{scratch}/runs").count() == 3


def test_oversampling_totals_on_trips(spark, sf001):
    out = trips.oversample(spark, sf001)
    per = out.groupBy("class").agg(
        F.count("*").alias("n"), F.sum("copies").alias("c"), F.min("copies").alias("lo"), F.max("copies").alias("hi")
    ).collect()
    n_maj = max(r.n for r in per)
    for r in per:
        assert abs(r.c - n_maj) <= 2 * math.sqrt(r.n) + 1
        assert r.hi - r.lo <= 1 and r.lo == n_maj // r.n


def test_tree_node_table_laws(spark, sf001, scratch):
    nodes = {r.node_id: r for r in classify.tree_fit_entropy(spark, sf001, depth=4, work_dir=scratch).collect()}
    n_train = classify.classify_trips(spark, sf001, work_dir=f"{scratch}/c").collect()[0].n_train
    assert nodes[0].n_rows == n_train and nodes[0].parent_id is None
    children = {}
    for n in nodes.values():
        if n.parent_id is not None:
            children.setdefault(n.parent_id, []).append(n)
    for parent, kids in children.items():
        assert sum(k.n_rows for k in kids) == nodes[parent].n_rows and len(kids) == 2
        leaves = [k for k in kids if k.is_leaf]
        assert len(leaves) < 2 or leaves[0].prediction != leaves[1].prediction
    assert max(n.depth for n in nodes.values()) <= 4


def test_depth_zero_predicts_the_commonest_label_under_both_criteria(spark, sf001, scratch):
    rows = {(r.depth, r.criterion): r for r in experiments.depth_criterion_sweep(spark, sf001, max_depth=1, work_dir=scratch).collect()}
    assert rows[(0, "gini")].n_correct == rows[(0, "entropy")].n_correct
    assert len({r.n_test for r in rows.values()}) == 1


def test_seed_repeats_equal_single_runs(spark, sf001, scratch):
    rows = {r.seed: r for r in experiments.seed_stability(spark, sf001, seeds=(0, 5), work_dir=scratch).collect()}
    for seed, r in rows.items():
        alone = classify.classify_trips(spark, sf001, seed=seed, work_dir=f"{scratch}/{seed}").collect()[0]
        assert (r.n_train, r.n_test, r.n_correct) == (alone.n_train, alone.n_test, alone.n_correct)


def test_saved_model_predicts_the_same_after_reload(spark, sf001, scratch):
    leaves = classify.model_save(spark, sf001, work_dir=scratch).collect()
    run = spark.read.parquet(f"{scratch}/runs").collect()[0]
    reloaded = store.load_model(run.model_path)
    rows = classify.trip_table(spark, sf001).rows
    again = reloaded.transform(rows).select("trip_id", "predicted_label")
    fresh = classify._split_fit(spark, sf001, 42, classify.TreeParams(1, "gini"))[1].transform(rows).select("trip_id", "predicted_label")
    assert again.exceptAll(fresh).count() == 0 and fresh.exceptAll(again).count() == 0
    assert sum(r.n_rows for r in leaves) == classify.classify_trips(spark, sf001, work_dir=f"{scratch}/c").collect()[0].n_train


def test_predictions_are_leaf_shares(spark, sf001):
    out = classify.predict(spark, sf001).join(classify.trip_table(spark, sf001).rows, ["trip_id"])
    bad = out.where((F.col("probability") <= 0) | (F.col("probability") > 1)).count()
    per_pattern = out.groupBy("A1", "A2", "A3", "A4", "A5").agg(F.countDistinct("predicted").alias("k"))
    assert bad == 0 and per_pattern.where(F.col("k") > 1).count() == 0


def test_grid_with_too_few_bins_names_the_feature(spark, sf001, scratch):
    with pytest.raises(ValueError, match="'A1'"):
        experiments.cv_grid_search(spark, sf001, depths=(2,), bins=(5,), work_dir=scratch)


def test_extreme_rebalancing_comparison(spark, sf001, scratch):
    rows = {r.sampling: r for r in experiments.compare_sampling_extremes(spark, sf001, work_dir=scratch).collect()}
    plain = {r.sampling: r for r in experiments.compare_sampling(spark, sf001, work_dir=f"{scratch}/even").collect()}
    assert rows["none"] == plain["none"]
    assert rows["oversampling"].n_train > rows["none"].n_train > rows["undersampling"].n_train
    assert len({r.n_test for r in rows.values()}) == 1


def test_classification_does_not_depend_on_partitioning(spark, sf001):
    from tabletree.operators.tree import TreeParams
    from tabletree.plans.training import DecisionTable, classify as classify_table

    table = classify.trip_table(spark, sf001)
    spread = DecisionTable(table.rows.repartition(13), table.key, table.features, table.label)
    a, b = classify_table(table, 9, TreeParams(4)), classify_table(spread, 9, TreeParams(4))
    assert (a.n_train, a.n_test, a.n_correct) == (b.n_train, b.n_test, b.n_correct)


def test_sketch_profile_is_close_to_exact(spark, sf01):
    exact = {r.column_name: r.n_distinct for r in trips.profile_table(spark, sf01).collect()}
    approx = {r.column_name: r.approx_distinct for r in trips.approx_distinct_profile(spark, sf01).collect()}
    for column, n in exact.items():
        if n < 100:
            assert approx[column] == n
        else:
            assert abs(approx[column] - n) <= 0.05 * n


def test_sampled_class_shares_are_within_bounds(spark, sf01):
    f = 0.05
    shares = {r["class"]: r.share for r in trips.approx_class_share(spark, sf01, fraction=f).collect()}
    counts = {r["class"]: r.n for r in trips.class_counts(spark, sf01).collect()}
    total = sum(counts.values())
    for c, share in shares.items():
        p = counts[c] / total
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / (f * total)) + 1 / (f * total)


def test_training_share_at_scale(spark, data_root, scratch):
    r = classify.classify_trips(spark, f"{data_root}/sf0.1", work_dir=scratch).collect()[0]
    total = r.n_train + r.n_test
    assert total > 100_000 and abs(r.n_train / total - 0.7) <= 0.005


def test_depth_zero_counts_the_commonest_training_label(spark, sf001, scratch):
    from tabletree.plans.training import split_rows

    rows = {(r.depth, r.criterion): r for r in experiments.depth_criterion_sweep(spark, sf001, max_depth=0, work_dir=scratch).collect()}
    split = split_rows(classify.trip_table(spark, sf001), 42)
    train = {r["class"]: r["count"] for r in split.where("part = 'train'").groupBy("class").count().collect()}
    commonest = min(train, key=lambda c: (-train[c], c))
    expected = split.where(f"part = 'test' AND class = {commonest}").count()
    assert rows[(0, "gini")].n_correct == rows[(0, "entropy")].n_correct == expected
