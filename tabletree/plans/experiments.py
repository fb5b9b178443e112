"""Experiments over many fits: cross-validation, depth sweeps, seed repeats.

Every experiment reduces the decision rows once to a small pattern table that
carries the split part (and fold, or seed) with each pattern; all fits then
read that table.  Independent fits run as concurrent Spark jobs from a small
thread pool, as MLlib's own cross-validator does with ``parallelism``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import SPLIT, uniform
from ..operators.depths import evaluate_depths
from ..operators.encode import check_bins, learn_labels
from ..operators.sampling import with_fold
from ..operators.tree import TreeParams, correct, evaluate_patterns, fit_tree
from .training import DecisionTable, Evaluation, split_rows

PARALLELISM = 4


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = PARALLELISM) -> list:
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda t: t(), tasks))


@dataclass
class GridResult:
    max_depth: int
    max_bins: int
    fold_accuracies: list[float | None]

    @property
    def mean_accuracy(self) -> float | None:
        scored = [a for a in self.fold_accuracies if a is not None]
        return sum(scored) / len(scored) if scored else None


def cross_validate(
    table: DecisionTable,
    seed: int = 42,
    criterion: str = "gini",
    depths: Sequence[int] = (5, 10, 15),
    bins: Sequence[int] = (20, 30, 40),
    folds: int = 3,
    train_fraction: float = 0.7,
    parallelism: int = PARALLELISM,
) -> tuple[list[GridResult], DataFrame, dict, list]:
    """Mean fold accuracy per (depth, bins) on the training part; test rows are never read.

    Category codes are learned once on the whole training part.  A setting
    whose bins cannot hold some feature's categories fails before any fit.
    Returns the results plus the training patterns (with ``fold``) and codes.
    """
    rows = split_rows(table, seed, train_fraction).where(F.col("part") == "train")
    rows = with_fold(rows, table.key, seed, folds)
    patterns = rows.groupBy("fold", *table.features, table.label).agg(F.count(F.lit(1)).alias("n")).persist()
    feature_labels = learn_labels(patterns, table.features, weight="n", max_bins=min(bins))
    class_labels = learn_labels(patterns, [table.label], weight="n", by_value=[table.label])[table.label]
    for b in bins:
        check_bins(feature_labels, b)
    def one(b: int, k: int) -> dict[int, float | None]:
        """Accuracy on fold ``k`` by depth, from one fit."""
        fitted = fit_tree(
            patterns.where(F.col("fold") != k).drop("fold"),
            table.features,
            table.label,
            TreeParams(max(depths), criterion, b),
            feature_labels=feature_labels,
            class_labels=class_labels,
        )
        found = evaluate_depths(fitted, patterns.where(F.col("fold") == k).drop("fold"), depths)
        return {d: n_correct / n if n else None for d, (n, n_correct) in found.items()}

    scores = run_parallel([lambda b=b, k=k: one(b, k) for b in bins for k in range(folds)], parallelism)
    by_bins = {b: scores[i * folds : (i + 1) * folds] for i, b in enumerate(bins)}
    results = [GridResult(d, b, [of_fold[d] for of_fold in by_bins[b]]) for d in depths for b in bins]
    return results, patterns, feature_labels, class_labels


def best_setting(results: Sequence[GridResult]) -> GridResult:
    """Highest mean accuracy; ties to the smaller depth, then the smaller bins."""
    return min(results, key=lambda r: (-(r.mean_accuracy if r.mean_accuracy is not None else -1.0), r.max_depth, r.max_bins))


def sweep(
    table: DecisionTable,
    seed: int,
    settings: Sequence[TreeParams],
    train_fraction: float = 0.7,
    parallelism: int = PARALLELISM,
) -> list[Evaluation]:
    """One split shared by every setting; settings that differ in depth alone share one fit, their deepest."""
    patterns = (
        split_rows(table, seed, train_fraction)
        .groupBy("part", *table.features, table.label)
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    train = patterns.where(F.col("part") == "train").drop("part")
    test = patterns.where(F.col("part") == "test").drop("part")
    feature_labels = learn_labels(train, table.features, weight="n", max_bins=min(s.max_bins for s in settings))
    class_labels = learn_labels(train, [table.label], weight="n", by_value=[table.label])[table.label]
    n_train = int(train.agg(F.sum("n")).collect()[0][0] or 0)

    depths: dict[tuple[str, int], list[int]] = {}
    for s in settings:
        depths.setdefault((s.criterion, s.max_bins), []).append(s.depth)

    def one(kind: tuple[str, int]) -> dict[TreeParams, Evaluation]:
        params = TreeParams(max(depths[kind]), *kind)
        fitted = fit_tree(train, table.features, table.label, params, feature_labels=feature_labels, class_labels=class_labels)
        found = evaluate_depths(fitted, test, depths[kind])
        return {TreeParams(d, *kind): Evaluation(fitted, n_train, *counts) for d, counts in found.items()}

    try:
        results = run_parallel([lambda kind=kind: one(kind) for kind in depths], parallelism)
        found = {params: evaluation for of_kind in results for params, evaluation in of_kind.items()}
        return [found[s] for s in settings]
    finally:
        patterns.unpersist()


def seed_repeats(
    table: DecisionTable,
    seeds: Sequence[int],
    params: TreeParams,
    train_fraction: float = 0.7,
    parallelism: int = PARALLELISM,
) -> dict[int, Evaluation]:
    """The whole classification once per split seed, from one pass over the rows.

    Each row is drawn once per seed (a narrow explode) and the patterns are
    grouped by (seed, part); every seed's fit and test then read that table.
    """
    draws = F.explode(
        F.array(
            *[
                F.struct(F.lit(int(s)).cast("bigint").alias("seed"), (uniform(SPLIT, s, table.key) < F.lit(train_fraction)).alias("train"))
                for s in seeds
            ]
        )
    )
    exploded = table.rows.select(*table.features, table.label, draws.alias("d"))
    patterns = (
        exploded.groupBy(F.col("d.seed").alias("seed"), F.col("d.train").alias("train"), *table.features, table.label)
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )

    sizes = {
        r["seed"]: int(r["n"] or 0)
        for r in patterns.where(F.col("train")).groupBy("seed").agg(F.sum("n").alias("n")).collect()
    }

    def one(s: int) -> Evaluation:
        mine = patterns.where(F.col("seed") == s)
        train = mine.where(F.col("train")).drop("seed", "train")
        test = mine.where(~F.col("train")).drop("seed", "train")
        fitted = fit_tree(train, table.features, table.label, params)
        r = evaluate_patterns(fitted, test).collect()[0]
        return Evaluation(fitted, sizes.get(s, 0), int(r["n_test"]), int(r["n_correct"]))

    try:
        results = run_parallel([lambda s=s: one(s) for s in seeds], parallelism)
        return dict(zip(seeds, results))
    finally:
        patterns.unpersist()


@dataclass
class PeriodResult:
    """A period's rows, those of all earlier ones, and how many the retrained and the first tree predict."""

    n_train: int
    n_test: int
    n_correct: int | None
    n_correct_first: int | None


def retrain_each_period(
    patterns: DataFrame, periods: int, features: Sequence[str], label: str, params: TreeParams, parallelism: int = PARALLELISM
) -> list[PeriodResult]:
    """Fit a tree on all rows before each period but the first, and score the period with it and with the first tree.

    ``patterns`` holds (period from 0, features, label, n): every fit sums up
    what it needs from this one aggregate, so the rows are read once.
    """
    sizes = {r["period"]: int(r["n"]) for r in patterns.groupBy("period").agg(F.sum("n").alias("n")).collect()}
    before = [sum(sizes.get(p, 0) for p in range(period)) for period in range(periods)]

    def hits(period: int) -> dict[int, int]:
        """Rows that the tree of all earlier periods predicts: by period for the first tree, else in ``period``."""
        if not before[period]:
            return {}
        train = patterns.where(F.col("period") < period).groupBy(*features, label).agg(F.sum("n").alias("n"))
        fitted = fit_tree(train, features, label, params)
        scored = fitted.transform(patterns.where(F.col("period") >= 1 if period == 1 else F.col("period") == period))
        return {r["period"]: int(r["n"]) for r in scored.groupBy("period").agg(F.sum(F.when(correct(label), F.col("n")).otherwise(0)).alias("n")).collect()}

    found = run_parallel([lambda p=p: hits(p) for p in range(1, periods)], parallelism)
    return [
        PeriodResult(
            before[p],
            sizes.get(p, 0),
            found[p - 1].get(p, 0) if before[p] else None,
            found[0].get(p, 0) if before[1] else None,
        )
        for p in range(1, periods)
    ]
