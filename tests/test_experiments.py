"""Tuning and sweeps against a plain loop that fits every setting by itself."""

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import experiments
from tabletree.jobs.common import trip_table
from tabletree.operators.depths import evaluate_depths
from tabletree.operators.sampling import with_fold
from tabletree.operators.tree import TreeParams, evaluate_patterns, fit_tree
from tabletree.plans import store
from tabletree.plans.training import part, split_patterns, split_rows


def test_a_grid_equals_a_loop_of_fits(spark, sf001, scratch):
    found = {(r.max_depth, r.max_bins): r.mean_accuracy for r in experiments.cv_grid_search(spark, sf001, depths=(2, 6), bins=(20, 30), work_dir=scratch).collect()}
    table = trip_table(spark, sf001)
    rows = with_fold(split_rows(table, 42).where("part = 'train'"), table.key, 42, 3)
    patterns = rows.groupBy("fold", *table.features, table.label).agg(F.count("*").alias("n")).persist()
    for depth, bins in found:
        scores = []
        for fold in range(3):
            train, test = patterns.where(F.col("fold") != fold), patterns.where(F.col("fold") == fold)
            result = evaluate_patterns(fit_tree(train, table.features, table.label, TreeParams(depth, "gini", bins)), test).first()
            scores.append(result.n_correct / result.n_test)
        assert found[depth, bins] == pytest.approx(sum(scores) / 3)
    # The best setting, fitted on the whole training part.
    best = experiments.best_model_holdout(spark, sf001, depths=(2, 6), bins=(20, 30), work_dir=f"{scratch}/best").first()
    assert (best.max_depth, best.max_bins) == min(found, key=lambda s: (-found[s], s))
    patterns = split_patterns(table, 42)
    fitted = fit_tree(part(patterns, "train"), table.features, table.label, TreeParams(best.max_depth, "gini", best.max_bins))
    assert (best.n_test, best.n_correct) == tuple(evaluate_patterns(fitted, part(patterns, "test")).first())
    assert best.accuracy == best.n_correct / best.n_test
    assert store.pick_model(store.registered_runs(spark, f"{scratch}/best"), 0).depth == best.max_depth


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_one_fit_serves_every_depth(spark, sf001, criterion):
    table = trip_table(spark, sf001)
    patterns = split_patterns(table, 7).persist()
    train, test = part(patterns, "train"), part(patterns, "test")
    deep = fit_tree(train, table.features, table.label, TreeParams(8, criterion))
    found = evaluate_depths(deep, test, [0, 1, 3, 8])
    for depth, counts in found.items():
        alone = fit_tree(train, table.features, table.label, TreeParams(depth, criterion))
        assert counts == tuple(evaluate_patterns(alone, test).first())
    assert evaluate_depths(deep, test.limit(0), [0, 2]) == {0: (0, 0), 2: (0, 0)}
    with pytest.raises(ValueError):
        evaluate_depths(deep, test, [9])
