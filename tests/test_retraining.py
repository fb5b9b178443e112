"""Weekly retraining against a fit of its own for every week."""

import datetime as dt

from pyspark.sql import functions as F

from tabletree.jobs import experiments
from tabletree.operators.ingest import PICKUP
from tabletree.operators.prepare import ATTRIBUTES, LABEL, trip_decision_rows
from tabletree.operators.tree import TreeParams, evaluate_patterns, fit_tree
from tabletree.sources.tables import read_trips


def _patterns(spark, folder, first, last):
    trips = read_trips(spark, folder).where(F.col(PICKUP).between(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz")))
    trips = trips.where("tpep_dropoff_datetime >= tpep_pickup_datetime")
    return trip_decision_rows(trips).groupBy(*ATTRIBUTES, LABEL).agg(F.count("*").alias("n"))


def test_weeks_equal_single_fits(spark, sf001):
    rows = {r.week_start: r for r in experiments.retrain_by_week(spark, sf001).collect()}
    assert [*sorted(rows)] == [dt.date(2026, 3, d) for d in (8, 15, 22, 29)]
    for day in (8, 22):
        train = _patterns(spark, sf001, "2026-03-01 00:00:00", f"2026-03-{day - 1:02d} 23:59:59.999999")
        test = _patterns(spark, sf001, f"2026-03-{day:02d} 00:00:00", f"2026-03-{day + 6:02d} 23:59:59.999999")
        result = evaluate_patterns(fit_tree(train, ATTRIBUTES, LABEL, TreeParams()), test).first()
        row = rows[dt.date(2026, 3, day)]
        assert (row.n_train, row.n_test, row.n_correct) == (train.agg(F.sum("n")).first()[0], result.n_test, result.n_correct)
    assert rows[dt.date(2026, 3, 8)].n_correct == rows[dt.date(2026, 3, 8)].n_correct_first
    ordered = [rows[d] for d in sorted(rows)]
    assert all(a.n_train + a.n_test == b.n_train for a, b in zip(ordered, ordered[1:]))


def test_a_month_without_trips_has_all_its_weeks(spark, sf001):
    rows = experiments.retrain_by_week(spark, sf001, month="2025-02").collect()
    assert {tuple(r) for r in rows} == {(dt.date(2025, 2, d), 0, 0, None, None) for d in (8, 15, 22)}
