"""Experiment jobs on the trip decision table: sampling, tuning, sweeps, seeds."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.impurity import CRITERIA
from ..functions.text import label_text
from ..operators.ingest import PICKUP, invalid_reason, month_bounds
from ..operators.nominal_tree import grow
from ..operators.prepare import ATTRIBUTES, LABEL, TIP_COLUMN, TRIP_KEY, binarize, drop_incomplete, trip_decision_rows
from ..operators.sampling import SAMPLINGS
from ..operators.tree import TreeParams, evaluate_patterns, fit_tree
from ..plans import experiments, store
from ..plans.training import Evaluation, compare_samplings, log_evaluation, part, split_patterns
from ..session import new_run_id
from ..sources.tables import read_trips
from .common import frame, trip_table, work
from .ingest import DATA_MONTH

TIP_TRAITS = ("passenger_count", "RatecodeID", "payment_type", "airport_fee", "VendorID", "PULocationID", "DOLocationID")


def compare_sampling(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    mode: str = "even",
    work_dir: str | None = None,
) -> DataFrame:
    """Test accuracy of trees fitted on the plain, oversampled and undersampled training part."""
    params = TreeParams(depth, criterion)
    out = work(spark, "compare_sampling", work_dir)
    results = compare_samplings(trip_table(spark, data_dir), seed, params, SAMPLINGS, mode)
    rows = []
    for s in SAMPLINGS:
        e = results[s]
        log_evaluation(spark, e, seed, s, f"{out}/runs")
        rows.append((s, e.n_train, e.n_test, e.n_correct, e.accuracy))
    return frame(spark, rows, "sampling string, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def cv_grid_search(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    criterion: str = "gini",
    depths: tuple[int, ...] = (5, 10, 15),
    bins: tuple[int, ...] = (20, 30, 40),
    folds: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Mean 3-fold accuracy on the training part per (depth, bins); recorded with seed and criterion."""
    out = work(spark, "cv_grid_search", work_dir)
    results, patterns, _, _ = experiments.cross_validate(trip_table(spark, data_dir), seed, criterion, depths, bins, folds)
    patterns.unpersist()
    rows = [(r.max_depth, r.max_bins, r.mean_accuracy) for r in results]
    result = frame(spark, rows, "max_depth int, max_bins int, mean_accuracy double")
    result.withColumn("seed", F.lit(int(seed)).cast("bigint")).withColumn("criterion", F.lit(criterion)).write.parquet(
        f"{out}/tuning"
    )
    return result


def best_model_holdout(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    criterion: str = "gini",
    depths: tuple[int, ...] = (5, 10, 15),
    bins: tuple[int, ...] = (20, 30, 40),
    folds: int = 3,
    work_dir: str | None = None,
) -> DataFrame:
    """Refit the best cross-validated setting on the whole training part and score the test part.

    The refitted model is saved with its encoders and the tuned run is logged.
    """
    out = work(spark, "best_model_holdout", work_dir)
    table = trip_table(spark, data_dir)
    results, cv_patterns, _, _ = experiments.cross_validate(table, seed, criterion, depths, bins, folds)
    cv_patterns.unpersist()
    best = experiments.best_setting(results)
    params = TreeParams(best.max_depth, criterion, best.max_bins)
    patterns = split_patterns(table, seed).persist()
    fitted = fit_tree(part(patterns, "train"), table.features, table.label, params)
    r = evaluate_patterns(fitted, part(patterns, "test")).collect()[0]
    evaluation = Evaluation(fitted, 0, int(r["n_test"]), int(r["n_correct"]))
    patterns.unpersist()
    log_evaluation(spark, evaluation, seed, "none", f"{out}/runs", f"{out}/models")
    return frame(
        spark,
        [(best.max_depth, best.max_bins, evaluation.n_test, evaluation.n_correct, evaluation.accuracy)],
        "max_depth int, max_bins int, n_test bigint, n_correct bigint, accuracy double",
    )


def depth_criterion_sweep(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    max_depth: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Test accuracy for every depth 0..max_depth under both criteria on one split."""
    out = work(spark, "depth_criterion_sweep", work_dir)
    settings = [TreeParams(d, c) for d in range(max_depth + 1) for c in CRITERIA]
    results = experiments.sweep(trip_table(spark, data_dir), seed, settings)
    rows, runs = [], []
    for p, e in zip(settings, results):
        rows.append((p.depth, p.criterion, e.n_test, e.n_correct, e.accuracy))
        runs.append(store.run_row(new_run_id(), e.accuracy_rounded, p.depth, p.criterion, seed, "none", None))
    store.append_runs(spark, f"{out}/runs", runs)
    return frame(spark, rows, "depth int, criterion string, n_test bigint, n_correct bigint, accuracy double")


def seed_stability(
    spark: SparkSession,
    data_dir: str,
    seeds: tuple[int, ...] = tuple(range(10)),
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """The flagship classification once per split seed, one row per seed."""
    out = work(spark, "seed_stability", work_dir)
    params = TreeParams(depth, criterion)
    results = experiments.seed_repeats(trip_table(spark, data_dir), seeds, params)
    rows, runs = [], []
    for s in seeds:
        e = results[s]
        rows.append((int(s), e.n_train, e.n_test, e.n_correct, e.accuracy))
        runs.append(store.run_row(new_run_id(), e.accuracy_rounded, params.depth, params.criterion, s, "none", None))
    store.append_runs(spark, f"{out}/runs", runs)
    return frame(spark, rows, "seed bigint, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def compare_sampling_extremes(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    depth: int | None = 5,
    criterion: str = "gini",
    work_dir: str | None = None,
) -> DataFrame:
    """The sampling comparison with extreme-class rebalancing.

    Oversampling adds about as many copies of the rarest training class as the
    commonest class has rows, and undersampling keeps only the rarest class and
    a sample of the commonest; other classes are left alone (oversampling) or
    dropped (undersampling).
    """
    return compare_sampling(spark, data_dir, seed, depth, criterion, "extremes", work_dir)


def retrain_by_week(spark: SparkSession, data_dir: str, month: str = DATA_MONTH, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Does weekly retraining pay? Each week's trips, scored by a tree of all earlier weeks and by the first week's.

    Weeks are seven days from the first of ``month``, by pickup; the last may be
    shorter.  Only valid trips of the month count.  One row for every week after
    the first: ``week_start, n_train, n_test, n_correct, n_correct_first``; a
    count is null where its tree had nothing to learn from.
    """
    start, end = month_bounds(month)
    trips = read_trips(spark, data_dir).where(invalid_reason(month).isNull())
    rows = trip_decision_rows(trips, extra=(PICKUP,))
    week = F.floor(F.date_diff(F.to_date(PICKUP), F.to_date(F.lit(start.date().isoformat()))) / 7).cast("int")
    patterns = rows.groupBy(week.alias("period"), *ATTRIBUTES, LABEL).agg(F.count(F.lit(1)).alias("n")).persist()
    try:
        weeks = -(-(end - start).days // 7)
        results = experiments.retrain_each_period(patterns, weeks, ATTRIBUTES, LABEL, TreeParams(depth, criterion))
    finally:
        patterns.unpersist()
    out = [(start.date() + dt.timedelta(weeks=w), r.n_train, r.n_test, r.n_correct, r.n_correct_first) for w, r in enumerate(results, 1)]
    return frame(spark, out, "week_start date, n_train bigint, n_test bigint, n_correct bigint, n_correct_first bigint")


def choose_traits(spark: SparkSession, data_dir: str, seed: int = 42, depth: int | None = 5, criterion: str = "gini") -> DataFrame:
    """Which traits can be left out? A tree on every set of the trip traits, scored on one test part.

    One row per set: its test rows, those predicted correctly, and the most rows
    of both parts that any rule on these traits could get right.
    """
    table = trip_table(spark, data_dir)
    patterns = split_patterns(table, seed).persist()
    sets = [traits for size in range(1, len(ATTRIBUTES) + 1) for traits in combinations(ATTRIBUTES, size)]
    try:
        listed = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in sets])).alias("traits")
        value = F.array(*[F.when(F.array_contains("traits", a), label_text(F.col(a))) for a in ATTRIBUTES])
        counts = patterns.select("*", listed).groupBy("traits", value.alias("values"), LABEL).agg(F.sum("n").alias("n"))
        ceilings = counts.groupBy("traits", "values").agg(F.max("n").alias("n")).groupBy("traits").agg(F.sum("n").alias("n"))
        ceiling = {tuple(r["traits"]): r["n"] for r in ceilings.collect()}

        def evaluate(traits: tuple[str, ...]) -> tuple[int, int]:
            merged = patterns.groupBy("part", *traits, LABEL).agg(F.sum("n").alias("n")).persist()
            try:
                fitted = fit_tree(part(merged, "train"), traits, LABEL, TreeParams(depth, criterion))
                r = evaluate_patterns(fitted, part(merged, "test")).first()
                return int(r["n_test"]), int(r["n_correct"])
            finally:
                merged.unpersist()

        results = experiments.run_parallel([lambda s=s: evaluate(s) for s in sets])
    finally:
        patterns.unpersist()
    rows = [(",".join(s), *r, ceiling.get(s, 0)) for s, r in zip(sets, results)]
    return frame(spark, rows, "traits string, n_test bigint, n_correct bigint, n_ceiling bigint")


def explain_tips(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """Which trips are tipped? A readable tree over nominal traits, zones with hundreds of values among them.

    All trips without a missing trait train it.  One row per node: the answers
    to the parent's question that lead there, the trait asked about next, the
    trips at the node and how many of them were tipped.
    """
    trips = drop_incomplete(read_trips(spark, data_dir).select(TRIP_KEY, TIP_COLUMN, *TIP_TRAITS), TIP_TRAITS).dropDuplicates([TRIP_KEY])
    patterns = trips.groupBy(*[label_text(F.col(t)).alias(t) for t in TIP_TRAITS]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(binarize(F.col(TIP_COLUMN))).alias("yes")
    )
    return grow(patterns, TIP_TRAITS, depth).withColumnRenamed("n_yes", "n_tipped")
