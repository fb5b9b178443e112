"""Train, evaluate and log decision trees on a decision table.

The table is reduced once to a pattern table: rows grouped by split part,
attributes and label with their counts.  Every fit and every evaluation then
reads that small table.  Rebalancing needs a second pass, because a row's copy
count depends on its own draw; it is folded into the same kind of aggregate
(summed copies per pattern), so the training rows are never materialised as
copies.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sampling import SAMPLINGS, with_copies, with_split
from ..operators.tree import FittedTree, TreeParams, evaluate_patterns, fit_tree, python_accuracy
from . import store


@dataclass(frozen=True)
class DecisionTable:
    """A decision table: a key, nominal attribute columns and a label."""

    rows: DataFrame
    key: str
    features: tuple[str, ...]
    label: str


@dataclass
class Evaluation:
    fitted: FittedTree
    n_train: int
    n_test: int
    n_correct: int

    @property
    def accuracy(self) -> float | None:
        """n_correct / n_test; None when there are no test rows."""
        return self.n_correct / self.n_test if self.n_test else None

    @property
    def accuracy_rounded(self) -> float | None:
        """The accuracy rounded half away from zero to 5 places, as the run table keeps it."""
        return python_accuracy(self.n_correct, self.n_test)


def split_rows(table: DecisionTable, seed: int, train_fraction: float = 0.7) -> DataFrame:
    return with_split(table.rows, table.key, seed, train_fraction)


def split_patterns(table: DecisionTable, seed: int, train_fraction: float = 0.7) -> DataFrame:
    """(part, attributes, label, n): one aggregate over the split rows."""
    rows = split_rows(table, seed, train_fraction)
    return rows.groupBy("part", *table.features, table.label).agg(F.count(F.lit(1)).alias("n"))


def part(patterns: DataFrame, name: str) -> DataFrame:
    return patterns.where(F.col("part") == name).drop("part")


def training_weights(
    table: DecisionTable,
    train_rows: DataFrame,
    seed: int,
    samplings: Sequence[str],
    mode: str = "even",
) -> DataFrame:
    """Training patterns with ``n`` and one summed copy count ``w_<sampling>`` per sampling."""
    rows = with_copies(train_rows, table.key, table.label, seed, {f"w_{s}": s for s in samplings}, mode)
    sums = [F.sum(f"w_{s}").cast("bigint").alias(f"w_{s}") for s in samplings]
    return rows.groupBy(*table.features, table.label).agg(F.count(F.lit(1)).alias("n"), *sums)


def fit_and_evaluate(
    train: DataFrame, test: DataFrame, table: DecisionTable, params: TreeParams, weight: str = "n"
) -> Evaluation:
    fitted = fit_tree(train, table.features, table.label, params, count="n", weight=weight)
    result = evaluate_patterns(fitted, test).collect()[0]
    n_train = train.agg(F.sum(weight)).collect()[0][0] or 0
    return Evaluation(fitted, int(n_train), int(result["n_test"]), int(result["n_correct"]))


def classify(table: DecisionTable, seed: int = 42, params: TreeParams = TreeParams(), train_fraction: float = 0.7) -> Evaluation:
    """Seeded split, fit on the training part, score the test part."""
    patterns = split_patterns(table, seed, train_fraction).persist()
    try:
        return fit_and_evaluate(part(patterns, "train"), part(patterns, "test"), table, params)
    finally:
        patterns.unpersist()


def compare_samplings(
    table: DecisionTable,
    seed: int = 42,
    params: TreeParams = TreeParams(),
    samplings: Sequence[str] = SAMPLINGS,
    mode: str = "even",
    train_fraction: float = 0.7,
) -> dict[str, Evaluation]:
    """One split; the training part rebalanced each way; all scored on one test part."""
    # The rows are read again for the copy counts, rather than kept: only patterns are cached.
    rows = split_rows(table, seed, train_fraction)
    test = part(split_patterns(table, seed, train_fraction), "test").persist()
    weights = training_weights(table, rows.where(F.col("part") == "train"), seed, samplings, mode).persist()
    try:
        from .experiments import run_parallel

        results = run_parallel([lambda s=s: fit_and_evaluate(weights, test, table, params, weight=f"w_{s}") for s in samplings])
        return dict(zip(samplings, results))
    finally:
        weights.unpersist()
        test.unpersist()


def log_evaluation(
    spark: SparkSession,
    evaluation: Evaluation,
    seed: int,
    sampling: str,
    runs_path: str,
    models_dir: str | None = None,
    run_id: str | None = None,
) -> dict:
    """Save the model (when ``models_dir`` is given), then append its run row."""
    from ..session import new_run_id

    run_id = run_id or new_run_id()
    path = store.save_model(evaluation.fitted, models_dir, run_id) if models_dir else None
    row = store.run_row(
        run_id,
        evaluation.accuracy_rounded,
        evaluation.fitted.params.depth,
        evaluation.fitted.params.criterion,
        seed,
        sampling,
        path,
    )
    store.append_runs(spark, runs_path, [row])
    return row
