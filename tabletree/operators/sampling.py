"""Seeded splits, samples and class rebalancing.

All draws come from :mod:`tabletree.functions.draws`, so they depend on the
seed and the row key only.  Rebalancing needs the number of rows in each class.
The sizes of the commonest classes travel with the plan, so that a label of few
classes is rebalanced without a shuffle; those of all others are joined.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.draws import REBALANCE, SAMPLE, SPLIT, bernoulli, poisson, uniform
from ..session import checkpoint_root
from .lookup import join_entries

# Sizes of this many classes, the commonest, travel with the plan. Any other class holds under 1 % of the rows.
COMMON_CLASSES = 100

SAMPLINGS = ("none", "oversampling", "undersampling")
MODES = ("even", "extremes")


def with_split(df: DataFrame, key: str, seed: int, train_fraction: float = 0.7, part: str = "part") -> DataFrame:
    """Adds ``part``: 'train' with probability ``train_fraction`` by a draw on seed and key."""
    u = uniform(SPLIT, seed, key)
    return df.withColumn(part, F.when(u < F.lit(float(train_fraction)), F.lit("train")).otherwise(F.lit("test")))


def with_fold(df: DataFrame, key: str, seed: int, folds: int, fold: str = "fold") -> DataFrame:
    """Adds an integer ``fold`` in [0, folds) by a second, independent draw."""
    from ..functions.draws import FOLD

    return df.withColumn(fold, F.floor(uniform(FOLD, seed, key) * F.lit(int(folds))).cast("int"))


def sample_without_replacement(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Each key kept with probability ``fraction``; a larger fraction keeps a superset."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    return df.where(bernoulli(uniform(SAMPLE, seed, key), fraction))


def sample_with_replacement(df: DataFrame, key: str, fraction: float, seed: int, copies: str = "copies") -> DataFrame:
    """Each key gets a Poisson(``fraction``) number of copies; keys with none are left out."""
    if fraction <= 0:
        raise ValueError("fraction must be positive")
    import math

    drawn = df.withColumn("__u", uniform(SAMPLE, seed, key))
    # At least one copy exactly when u >= P(X = 0); filtering on that single
    # comparison keeps the threshold sum out of the pushed-down filter.
    kept = drawn.where(F.col("__u") >= F.lit(math.exp(-fraction)))
    return kept.withColumn(copies, poisson(F.col("__u"), fraction)).drop("__u")


@dataclass(frozen=True)
class ClassSizes:
    """Rows per class: the commonest as a map, any others as a table (value, class_rows)."""

    common: Mapping
    others: DataFrame | None
    rarest: object
    fewest: int
    commonest: object
    most: int


def class_sizes(df: DataFrame, label: str) -> ClassSizes | None:
    """Rows per class; ``None`` without any class.

    Equally rare classes: the greatest label is the rarest; equally common
    ones: the smallest is the commonest.
    """
    value, rows = F.col("value"), F.col("class_rows")
    sizes = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("value")).agg(F.count(F.lit(1)).alias("class_rows"))
    top = sizes.orderBy(rows.desc(), value.asc()).limit(COMMON_CLASSES + 1).collect()
    if not top:
        return None
    common = {r["value"]: r["class_rows"] for r in top[:COMMON_CLASSES]}
    others, last = None, max(top, key=lambda r: (-r["class_rows"], r["value"]))
    if len(top) > COMMON_CLASSES:
        checkpoint_root(df.sparkSession)
        sizes = sizes.checkpoint()
        others = sizes.where(~value.isin(*common))
        last = sizes.agg(F.max(F.struct((-rows).alias("n"), "value")).alias("r")).select("r.value", (-F.col("r.n")).alias("class_rows")).first()
    return ClassSizes(common, others, last["value"], last["class_rows"], top[0]["value"], top[0]["class_rows"])


def _with_class_rows(df: DataFrame, label: str, sizes: ClassSizes) -> DataFrame:
    """Adds ``__class_rows``: how many rows the row's class has."""
    c = F.col(label)
    listed = F.element_at(F.create_map(*[F.lit(x) for item in sizes.common.items() for x in item]), c).cast("bigint")
    if sizes.others is None:
        return df.withColumn("__class_rows", listed)
    found = join_entries(df, c, c.isNotNull() & ~c.isin(*sizes.common), sizes.others, "class_rows")
    return found.withColumn("__class_rows", F.coalesce("class_rows", listed)).drop("class_rows")


def _spread(u: Column, factor: Column) -> Column:
    """floor(factor) copies, plus one more with probability frac(factor)."""
    whole = F.floor(factor)
    return (whole + F.when(u < factor - whole, F.lit(1)).otherwise(F.lit(0))).cast("int")


def _copies(c: Column, u: Column, sizes: ClassSizes, sampling: str, mode: str) -> Column:
    """Copies of a row of class ``c`` with draw ``u``."""
    rows = F.col("__class_rows")
    if sampling == "none":
        return F.lit(1)
    if sampling == "oversampling":
        if mode == "even":
            return F.coalesce(_spread(u, F.lit(float(sizes.most)) / rows), F.lit(1))
        extra = _spread(u, F.lit(sizes.most / sizes.fewest))
        return F.when(c == F.lit(sizes.rarest), F.lit(1) + extra).otherwise(F.lit(1)).cast("int")
    if mode == "even":
        return F.when(u < F.lit(float(sizes.fewest)) / rows, F.lit(1)).otherwise(F.lit(0))
    keep_commonest = F.when(u < F.lit(sizes.fewest / sizes.most), F.lit(1)).otherwise(F.lit(0))
    return (
        F.when(c == F.lit(sizes.rarest), F.lit(1))
        .when(c == F.lit(sizes.commonest), keep_commonest)
        .otherwise(F.lit(0))
    )


def with_copies(df: DataFrame, key: str, label: str, seed: int, samplings: Mapping[str, str], mode: str = "even") -> DataFrame:
    """Adds the copies of each row after rebalancing, in one column for each of ``samplings`` {column: sampling}.

    ``even`` brings every class to about the commonest (oversampling) or the
    rarest (undersampling) class size.  ``extremes`` touches only the rarest
    and commonest classes: oversampling adds about as many copies of the
    rarest class as the commonest has rows; undersampling keeps the rarest
    whole, cuts the commonest to about its size and drops every other class.
    Rows without a class are oversampled once and dropped by undersampling.
    """
    for s in samplings.values():
        if s not in SAMPLINGS:
            raise ValueError(f"unknown sampling {s!r}; expected one of {SAMPLINGS}")
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")
    sizes = class_sizes(df, label) if set(samplings.values()) != {"none"} else None
    if sizes is None:
        return df.withColumns({out: F.lit(0 if s == "undersampling" else 1) for out, s in samplings.items()})
    u = uniform(REBALANCE, seed, key)
    copies = {out: _copies(F.col(label), u, sizes, s, mode) for out, s in samplings.items()}
    return _with_class_rows(df, label, sizes).withColumns(copies).drop("__class_rows")


def oversample(df: DataFrame, key: str, label: str, seed: int, mode: str = "even") -> DataFrame:
    """Key, label and copy count per row (every row keeps at least one copy)."""
    return with_copies(df, key, label, seed, {"copies": "oversampling"}, mode).select(key, label, "copies")


def undersample(df: DataFrame, key: str, label: str, seed: int, mode: str = "even") -> DataFrame:
    """The rows kept by undersampling; no row is added."""
    return with_copies(df, key, label, seed, {"__copies": "undersampling"}, mode).where("__copies = 1").drop("__copies")


def repeat_rarest(df: DataFrame, label: str) -> DataFrame:
    """All rows, those of the rarest class twice, in one pass."""
    sizes = class_sizes(df, label)
    if sizes is None:
        return df
    times = F.when(F.col(label) == F.lit(sizes.rarest), F.lit(2)).otherwise(F.lit(1))
    return df.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), times))).drop("__copy")
