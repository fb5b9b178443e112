"""Best two-way split of each nominal feature at the root of a tree.

For a feature with few values every partition into two non-empty sets is scored
(``2**(k-1) - 1`` for ``k`` values), so the answer is exact for any number of
classes.  The candidates are generated as bit masks with the value that sorts
first always on the left; class counts per (feature, mask) come from one join
of the masks with the (feature, value, class) histogram, which is itself a
small aggregate of the rows.

With more values, only partitions that a plane separates are scored.  Think of
each value as a point whose coordinates are its class shares: both criteria are
concave, so one of the best partitions always has a plane between its sides.  A
plane can be turned until it passes through as many points as there are classes
less one.  So it is enough to try the planes through each such choice of points,
with these points on either side: about ``k**(classes - 1)`` partitions, which
for two classes are the cuts in the order of the class share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, islice, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.impurity import check_criterion
from ..functions.text import label_text
from ..session import checkpoint_root

# Features of up to this many values have all their 2**(k-1) - 1 partitions scored.
MAX_EXHAUSTIVE_VALUES = 20
# Planes scored at a time.
PLANES_AT_ONCE = 20_000
TIE_TOLERANCE = 1e-12


def _xlog2x(x):
    return F.when(x > 0, x * F.log2(x)).otherwise(F.lit(0.0))


def _gini(sum_sq, size):
    return F.lit(1.0) - sum_sq / (size * size)


def _entropy(sum_xlogx, size):
    return F.log2(size) - sum_xlogx / size


def _purity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Size less weighted impurity of each row of class counts; higher is better."""
    size = np.maximum(counts.sum(axis=-1), 1e-300)
    if criterion == "gini":
        return (counts * counts).sum(axis=-1) / size
    logs = np.log2(np.maximum(counts, 1e-300))
    return (counts * logs).sum(axis=-1) - size * np.log2(size)


def separable_splits(counts: np.ndarray, first: int, criteria: Sequence[str]) -> Iterator[tuple[str, np.ndarray, float]]:
    """(criterion, left side, gain): the best partitions by planes whose lowest point is value ``first``.

    ``counts`` has a row for each value and a column for each class.  Equally good
    partitions are all returned; the left side is the one with value 0.
    """
    k, classes = counts.shape
    # Points of one plane too many are moved apart by less than any gain shows.
    points = counts / counts.sum(axis=1, keepdims=True) + np.random.default_rng(k).normal(0, 1e-9, counts.shape)
    sides = np.array([*product([False, True], repeat=classes - 1)])
    whole, n = counts.sum(axis=0), counts.sum()
    best: dict[str, list[tuple[float, bytes]]] = {c: [] for c in criteria}

    def keep(left: np.ndarray) -> None:
        left = left ^ ~left[:, :1]
        left = left[~left.all(axis=1)]
        sums = left.astype(float) @ counts
        for c in criteria:
            gains = (_purity(sums, c) + _purity(whole - sums, c) - _purity(whole, c)) / n
            top = max([gains.max(initial=-1.0), *(g for g, _ in best[c])])
            found = {(float(gains[i]), left[i].tobytes()) for i in np.flatnonzero(gains >= top - TIE_TOLERANCE)}
            best[c] = [b for b in {*best[c], *found} if b[0] >= top - TIE_TOLERANCE]

    if first == 0:
        keep(np.arange(k)[None, :] == 0)
    others = combinations(range(first + 1, k), classes - 2) if classes > 1 else iter(())
    while chosen := [*islice(others, PLANES_AT_ONCE)]:
        on = np.array([(first, *rest) for rest in chosen])
        minors = [np.linalg.det(np.delete(points[on], c, axis=2)) * (-1) ** c for c in range(classes)]
        above = np.stack(minors, axis=1) @ points.T > 0
        for side in sides:
            above[np.arange(len(on))[:, None], on] = side
            keep(above)
    for c in criteria:
        for gain, left in best[c]:
            yield c, np.frombuffer(left, bool), gain


def _many_valued(hist: DataFrame, criteria: Sequence[str]) -> DataFrame:
    """(feature, criterion, left_values, gain) for the features in ``hist``: each task tries the planes of some values."""
    classes = hist.groupBy("feature").agg(F.array_sort(F.collect_set("cls")).alias("classes"))
    rows = hist.groupBy("feature", "value").agg(F.map_from_entries(F.collect_list(F.struct("cls", "n"))).alias("n")).join(classes, "feature")
    rows = rows.select("feature", "value", F.transform("classes", lambda c: F.coalesce(F.try_element_at("n", c), F.lit(0.0))).alias("n"))
    features = rows.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("value", "n"))).alias("v"))
    features = features.select("feature", F.col("v.value").alias("values"), F.col("v.n").alias("counts"))
    tries = features.select("*", F.explode(F.sequence(F.lit(0), F.size("values") - 1)).alias("first"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = separable_splits(np.stack([*row.counts]), row.first, criteria)
                out = [(row.feature, c, [v for v, l in zip(row.values, left) if l], gain) for c, left, gain in found]
                yield pd.DataFrame(out, columns=["feature", "criterion", "left_values", "gain"])

    # A value's planes are one row of work, so the rows are dealt out.
    spread = tries.repartition(hist.sparkSession.sparkContext.defaultParallelism, "feature", "first")
    found = spread.mapInPandas(search, "feature string, criterion string, left_values array<string>, gain double").checkpoint()
    top = found.groupBy("feature", "criterion").agg(F.max("gain").alias("top"))
    near = found.join(top, ["feature", "criterion"]).where(F.col("gain") >= F.col("top") - F.lit(TIE_TOLERANCE))
    return near.groupBy("feature", "criterion").agg(F.min(F.struct("left_values", "gain")).alias("pick")).select("feature", "criterion", "pick.*")


def best_first_splits(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    criteria: Sequence[str] = ("gini", "entropy"),
) -> DataFrame:
    """(feature, criterion, left_values, gain) with the highest-gain split per pair.

    ``left_values`` is the side holding the value that sorts first, in text
    order.  Equal gains (within 1e-12) go to the smallest sorted left list.
    A feature with one value gives null ``left_values`` and gain 0.
    """
    for c in criteria:
        check_criterion(c)
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(f).alias("feature"), label_text(F.col(f)).alias("value"), F.col(label).alias("cls"))
                    for f in features
                ]
            )
        )
    )
    # The (feature, value, class) histogram is small and every later step reads
    # it, so it is computed once and checkpointed in the shared folder.
    checkpoint_root(df.sparkSession)
    hist = pairs.groupBy("feature", "value", "cls").agg(F.count(F.lit(1)).cast("double").alias("n")).checkpoint(eager=True)
    values = hist.select("feature", "value").distinct()
    ranked = values.withColumn(
        "r", (F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1).cast("int")
    ).withColumn("k", F.count(F.lit(1)).over(Window.partitionBy("feature")))
    many = [r["feature"] for r in ranked.where(F.col("k") > MAX_EXHAUSTIVE_VALUES).select("feature").distinct().collect()]
    ranked = ranked.where(~F.col("feature").isin(many))
    per_feature = ranked.groupBy("feature").agg(F.max("k").alias("k"))
    masks = per_feature.where(F.col("k") >= 2).select(
        "feature",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr("shiftleft(CAST(1 AS BIGINT), k - 1)") - 2)).alias("m"),
    )
    classes = hist.groupBy("feature", "cls").agg(F.sum("n").alias("t"))
    with_rank = hist.join(ranked.select("feature", "value", "r"), ["feature", "value"])
    in_left = (F.col("r") == 0) | (F.expr("shiftright(m, r - 1) & 1") == 1)
    left = (
        masks.join(with_rank, ["feature"])
        .where(in_left)
        .groupBy("feature", "m", "cls")
        .agg(F.sum("n").alias("l"))
    )
    grid = masks.join(classes, ["feature"]).join(left, ["feature", "m", "cls"], "left").fillna(0.0, ["l"])
    grid = grid.withColumn("rr", F.col("t") - F.col("l"))
    sums = grid.groupBy("feature", "m").agg(
        F.sum("t").alias("n"),
        F.sum("l").alias("nl"),
        F.sum("rr").alias("nr"),
        F.sum(F.col("t") * F.col("t")).alias("st2"),
        F.sum(F.col("l") * F.col("l")).alias("sl2"),
        F.sum(F.col("rr") * F.col("rr")).alias("sr2"),
        F.sum(_xlog2x(F.col("t"))).alias("et"),
        F.sum(_xlog2x(F.col("l"))).alias("el"),
        F.sum(_xlog2x(F.col("rr"))).alias("er"),
    )
    n, nl, nr = F.col("n"), F.col("nl"), F.col("nr")
    gains = []
    for c in criteria:
        if c == "gini":
            g = _gini(F.col("st2"), n) - nl / n * _gini(F.col("sl2"), nl) - nr / n * _gini(F.col("sr2"), nr)
        else:
            g = _entropy(F.col("et"), n) - nl / n * _entropy(F.col("el"), nl) - nr / n * _entropy(F.col("er"), nr)
        gains.append(F.struct(F.lit(c).alias("criterion"), g.alias("gain")))
    scored = sums.select("feature", "m", F.inline(F.array(*gains)))
    best = scored.groupBy("feature", "criterion").agg(F.max("gain").alias("best"))
    near = scored.join(best, ["feature", "criterion"]).where(F.col("gain") >= F.col("best") - F.lit(TIE_TOLERANCE))
    named = (
        near.join(ranked.select("feature", "value", "r"), ["feature"])
        .where(in_left)
        .groupBy("feature", "criterion", "m", "gain")
        .agg(F.array_sort(F.collect_list("value")).alias("left_values"))
    )
    chosen = named.groupBy("feature", "criterion").agg(
        F.min(F.struct("left_values", "gain")).alias("pick")
    ).select("feature", "criterion", F.col("pick.left_values").alias("left_values"), F.col("pick.gain").alias("gain"))
    single = per_feature.where(F.col("k") < 2).select(
        "feature",
        F.explode(F.array(*[F.lit(c) for c in criteria])).alias("criterion"),
        F.lit(None).cast("array<string>").alias("left_values"),
        F.lit(0.0).alias("gain"),
    )
    found = chosen.unionByName(single)
    return found.unionByName(_many_valued(hist.where(F.col("feature").isin(many)), criteria)) if many else found
