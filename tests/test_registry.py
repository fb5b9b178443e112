"""Models of several jobs in one folder: listed, picked and used again."""

import pytest
from pyspark.sql import functions as F

from tabletree.jobs import classify, stored
from tabletree.operators import routing
from tabletree.plans import store


def test_a_model_scores_as_it_did_before_it_was_saved(spark, sf001, scratch):
    rows = classify.train_pick_score(spark, sf001, work_dir=scratch).collect()
    before = {r.trip_id: r.predicted for r in classify.predict(spark, sf001).collect()}
    test = {r.trip_id: r.predicted for r in rows if r.part == "test"}
    assert before == test and len(rows) == stored.trip_table(spark, sf001).rows.count()
    run = store.registered_runs(spark, scratch).collect()
    right = sum(r.actual == r.predicted for r in rows if r.part == "test") / len(test)
    assert len(run) == 1 and run[0].run_id == rows[0].run_id and abs(run[0].accuracy - right) < 1e-5


def test_models_of_earlier_jobs_can_be_picked(spark, sf001, scratch):
    first = classify.train_evaluate_log(spark, sf001, depth=0, work_dir=scratch).first()
    classify.classify_trips(spark, sf001, depth=2, work_dir=scratch)
    rows = classify.train_pick_score(spark, sf001, position=2, work_dir=scratch).select("run_id", "predicted").distinct().collect()
    assert [r.run_id for r in rows] == [first.run_id]  # a tree of depth 0 predicts one company
    listed = store.newest_first(store.saved_models(store.registered_runs(spark, scratch))).collect()
    assert [r.depth for r in listed] == [5, 2, 0]
    with pytest.raises(IndexError):
        store.pick_model(store.registered_runs(spark, scratch), 3)


def test_ranked_models_agree_with_each_model_alone(spark, sf001):
    ranked = stored.rank_stored_models(spark, sf001).collect()
    for r in [r for r in ranked if r.rank in (1, 2, 5)]:
        alone = stored.stored_model_accuracy(spark, sf001, r.run_id).first()
        assert (alone.n_rows, alone.n_correct, alone.accuracy) == (r.n_rows, r.n_correct, r.accuracy)
    ranks = sorted(r.rank for r in ranked if r.rank)
    assert ranks == [*range(1, len(ranks) + 1)] and len({r.run_id for r in ranked}) == len(ranked)


def test_a_tree_of_any_size_is_routed(spark, sf001, monkeypatch):
    small = {tuple(map(str, r)) for r in stored.prediction_path(spark, sf001).collect()}
    monkeypatch.setattr(stored.stored, "MAX_TREE_NODES", 2)
    assert {tuple(map(str, r)) for r in stored.prediction_path(spark, sf001).collect()} == small


def test_places_are_counted_across_tasks(spark):
    rows = spark.range(1000).withColumn("v", F.col("id") % 7)
    placed = routing.numbered(rows, [F.desc("v"), F.asc("id")], "place").collect()
    expected = sorted(((r.v, r.id) for r in placed), key=lambda r: (-r[0], r[1]))
    assert [(r.v, r.id) for r in sorted(placed, key=lambda r: r.place)] == expected and {r.place for r in placed} == {*range(1, 1001)}
