"""Decision-tree fitting, scoring and evaluation on MLlib.

Categorical training rows repeat heavily, so a tree is fitted on the distinct
(features, label) patterns with their row counts as instance weights.  MLlib
computes every split statistic as a weighted sum, so the tree equals the tree
fitted on the rows themselves, while the fit reads a table of a few thousand
patterns instead of every row.  The one pass over the rows is the aggregation
that builds the pattern table; it is combined map-side, so a hot pattern never
concentrates in one task.

Two details keep the weighted fit identical to a row fit:

* MLlib caps the number of bins at the number of input rows, so each pattern is
  split into as many equal pieces as it takes to reach ``max_bins`` rows.  Even
  a table of one row can then be fitted; one of none gives a single leaf that
  predicts no class.
* Patterns whose weight is 0 (rows dropped by undersampling) are left out,
  because MLlib still counts zero-weight instances.

Category codes are learned from the training rows (the pattern counts, never
the rebalanced weights), with an extra code for values unseen in training.
The fitted :class:`FittedTree` wraps a ``PipelineModel`` that takes raw
attribute columns and returns ``prediction``, ``probability`` and the decoded
``predicted_label``; it is saved and loaded as one unit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.impurity import check_criterion
from .encode import check_bins, indexers, learn_labels

DEFAULT_DEPTH = 5
MAX_DEPTH = 30
FEATURES_COL = "features"
PATTERNS_PER_PARTITION = 20_000
# Values of a feature, the unseen one included, whose splits can all be tried.
MAX_VALUES_EXACT = 14
PREDICTED_LABEL = "predicted_label"
# What a tree without training rows predicts; no label equals it.
NO_CLASS = ""


@dataclass(frozen=True)
class TreeParams:
    """Depth 0-30 (``None`` means the default 5), criterion gini/entropy, bins."""

    depth: int | None = DEFAULT_DEPTH
    criterion: str = "gini"
    max_bins: int = 32

    def __post_init__(self):
        depth = DEFAULT_DEPTH if self.depth is None else self.depth
        if isinstance(depth, bool) or not isinstance(depth, int) or not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"depth must be an integer from 0 to {MAX_DEPTH}, got {self.depth!r}")
        object.__setattr__(self, "depth", depth)
        check_criterion(self.criterion)
        if not isinstance(self.max_bins, int) or self.max_bins < 2:
            raise ValueError("max_bins must be an integer of at least 2")


def exact_search(feature_labels: Mapping[str, Sequence[str]], class_labels: Sequence[str]) -> tuple[int, list[str]]:
    """(max_bins, class labels) with which MLlib tries every two-way split of each feature at each node.

    It does so with three or more classes only, if there are bins for all splits;
    their number doubles with every value.  With two classes it tries the cuts in
    the order of one class's rows, which can miss the best split, so a third
    class without rows is declared.
    """
    column, values = max(((c, len(v) + 1) for c, v in feature_labels.items()), key=lambda x: x[1])
    if values > MAX_VALUES_EXACT:
        raise ValueError(f"feature {column!r} has {values - 1} values, too many to try every split of them")
    return max(TreeParams.max_bins, 2**values), [*class_labels, NO_CLASS] if len(class_labels) == 2 else [*class_labels]


@dataclass
class FittedTree:
    model: PipelineModel
    features: tuple[str, ...]
    label: str
    feature_labels: dict[str, list[str]]
    class_labels: list[str]
    params: TreeParams
    extras: dict = field(default_factory=dict)

    @property
    def tree(self) -> DecisionTreeClassificationModel:
        return next(s for s in self.model.stages if isinstance(s, DecisionTreeClassificationModel))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)


def _pieces(patterns: DataFrame, weight: str, n_patterns: int, max_bins: int) -> DataFrame:
    """Split each pattern into equal pieces, so that there are at least ``max_bins`` rows.

    The number of pieces is a power of two (one for most tables), so the
    weights still add up exactly.
    """
    pieces = 1 << (-(-max_bins // max(1, n_patterns)) - 1).bit_length()
    split = patterns.withColumn("__piece", F.explode(F.array_repeat(F.lit(0), pieces)))
    return split.withColumn(weight, F.col(weight) / pieces).drop("__piece")


def fit_tree(
    patterns: DataFrame,
    features: Sequence[str],
    label: str,
    params: TreeParams = TreeParams(),
    count: str = "n",
    weight: str | None = None,
    feature_labels: Mapping[str, Sequence[str]] | None = None,
    class_labels: Sequence[str] | None = None,
) -> FittedTree:
    """Fit a tree on a pattern table (features, label, ``count`` rows, ``weight``).

    ``count`` is the number of training rows in a pattern and decides the
    category codes; ``weight`` is the number of copies the fit sees (``count``
    itself when not given, i.e. without rebalancing).  The pattern table is
    read two or three times, so callers should pass a cached one.
    """
    features = tuple(features)
    weight = weight or count
    if feature_labels is None or class_labels is None:
        learned = learn_labels(patterns, [*features, label], weight=count, by_value=[label], max_bins=params.max_bins)
        feature_labels = feature_labels if feature_labels is not None else {c: learned[c] for c in features}
        class_labels = class_labels if class_labels is not None else learned[label]
    feature_labels = {c: list(feature_labels[c]) for c in features}
    class_labels = list(class_labels)
    if not class_labels:
        class_labels = [NO_CLASS]
        blank = [F.lit(None).cast("string").alias(c) for c in features]
        patterns = patterns.sparkSession.range(1).select(*blank, F.lit(NO_CLASS).alias(label), F.lit(1).alias(weight))
    check_bins(feature_labels, params.max_bins)

    feature_indexers = indexers(feature_labels)
    label_indexer = StringIndexerModel.from_labels(
        class_labels, inputCol=label, outputCol="__label_index", handleInvalid="error"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_index" for c in features], outputCol=FEATURES_COL)
    fit_input = patterns.where(F.col(weight) > 0).select(*features, label, F.col(weight).cast("double").alias("__w"))
    for stage in (*feature_indexers, label_indexer, assembler):
        fit_input = stage.transform(fit_input)
    # The input is read once per tree level; it is small, so it is built
    # once, packed into few partitions and cached for the fit.
    fit_input = fit_input.select(FEATURES_COL, "__label_index", "__w").persist()
    n_patterns = fit_input.count()
    prepared = fit_input.coalesce(max(1, n_patterns // PATTERNS_PER_PARTITION))
    prepared = _pieces(prepared, "__w", n_patterns, params.max_bins)
    classifier = DecisionTreeClassifier(
        featuresCol=FEATURES_COL,
        labelCol="__label_index",
        weightCol="__w",
        maxDepth=params.depth,
        maxBins=params.max_bins,
        impurity=params.criterion,
        seed=0,
    )
    try:
        tree = classifier.fit(prepared)
    finally:
        fit_input.unpersist()
    decoder = IndexToString(inputCol="prediction", outputCol=PREDICTED_LABEL, labels=class_labels)
    model = PipelineModel([*feature_indexers, assembler, tree, decoder])
    return FittedTree(model, features, label, feature_labels, class_labels, params)


def scored(fitted: FittedTree, df: DataFrame) -> DataFrame:
    """Rows plus ``predicted_label`` and ``probability_max`` (share of it at the leaf)."""
    out = fitted.transform(df)
    return out.withColumn("probability_max", F.array_max(vector_to_array(F.col("probability"))))


def correct(label: str) -> Column:
    """Predicted label text equals the true label text; an unseen label never matches."""
    return F.coalesce(F.col(PREDICTED_LABEL) == F.col(label).cast("string"), F.lit(False))


def evaluate_patterns(fitted: FittedTree, patterns: DataFrame, count: str = "n") -> DataFrame:
    """One row: n_test and n_correct over a (features, label, count) table."""
    out = fitted.transform(patterns.select(*fitted.features, fitted.label, count))
    return out.agg(
        F.coalesce(F.sum(count), F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce(F.sum(F.when(correct(fitted.label), F.col(count)).otherwise(0)), F.lit(0)).cast("bigint").alias("n_correct"),
    )


def accuracy(n_correct: Column, n_total: Column) -> Column:
    """n_correct / n_total rounded half away from zero to 5 places; null on no rows."""
    return F.when(n_total > 0, F.round(n_correct.cast("double") / n_total.cast("double"), 5))


def python_accuracy(n_correct: int, n_total: int) -> float | None:
    """The same rounding as :func:`accuracy`, for values already on the driver."""
    from decimal import ROUND_HALF_UP, Decimal

    if not n_total:
        return None
    return float(Decimal(repr(n_correct / n_total)).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP))
