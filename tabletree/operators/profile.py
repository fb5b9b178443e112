"""Profiles of a table: counts, nulls, distinct values, class histograms, impurity.

Every profile is one aggregation pass.  Where many columns are profiled at once
the counts are computed in a single ``agg`` and turned into rows afterwards
(``stack``), so the table is read once, not once per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.draws import SAMPLE, bernoulli, uniform


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def _rows_from_one(one_row: DataFrame, names: Sequence[str], fields: Sequence[str], key: str = "column_name") -> DataFrame:
    """Turn a one-row frame of ``<name>__<field>`` columns into one row per name."""
    structs = [
        F.struct(F.lit(name).alias(key), *[F.col(f"`{name}__{f}`").alias(f) for f in fields]) for name in names
    ]
    return one_row.select(F.inline(F.array(*structs)))


def distinct_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact count of distinct non-null values per column, as one row.

    Categorical columns repeat heavily, so the rows are first reduced to their
    distinct combinations (a map-side combined aggregate); the per-column
    distinct counts then run over that small table instead of expanding every
    input row once per column.
    """
    combos = df.select(*columns).distinct()
    return combos.agg(*[F.count_distinct(F.col(c)).alias(c) for c in columns])


def null_profile(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Null and NaN counts per column; ``columns`` maps output name to input column."""
    aggs = []
    for name, source in columns.items():
        aggs.append(F.count_if(F.col(source).isNull()).alias(f"{name}__n_null"))
        if _floating(df, source):
            aggs.append(F.count_if(F.isnan(F.col(source))).alias(f"{name}__n_nan"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"{name}__n_nan"))
    one = df.agg(*aggs)
    return _rows_from_one(one, list(columns), ["n_null", "n_nan"]).select(
        "column_name", F.col("n_null").cast("bigint"), F.col("n_nan").cast("bigint")
    )


def _distinct_input(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if _floating(df, name):
        # -0.0 and 0.0 are one value; NaN stays one value.
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c


def profile_table(df: DataFrame) -> DataFrame:
    """Rows, nulls, NaN and exact distinct non-null values (NaN as one value) per column.

    The plain counts and the distinct counts are two aggregates: distinct
    counts expand every row once per column, and carrying the plain counts
    through that expansion would multiply their cost too.  Each aggregate is
    one row; both are turned into per-column rows and merged by column name.
    """
    names = df.columns
    plain = [F.count(F.lit(1)).cast("bigint").alias("__rows")]
    for name in names:
        plain.append(F.count_if(F.col(name).isNull()).cast("bigint").alias(f"{name}__n_null"))
        nan = F.count_if(F.isnan(F.col(name))) if _floating(df, name) else F.lit(0)
        plain.append(nan.cast("bigint").alias(f"{name}__n_nan"))
    counts = df.agg(*plain).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.col("__rows").alias("n_rows"),
                        F.col(f"`{name}__n_null`").alias("n_null"),
                        F.col(f"`{name}__n_nan`").alias("n_nan"),
                        F.lit(None).cast("bigint").alias("n_distinct"),
                    )
                    for name in names
                ]
            )
        )
    )
    distinct = df.agg(*[F.count_distinct(_distinct_input(df, n)).cast("bigint").alias(f"{n}__n_distinct") for n in names])
    distinct_rows = distinct.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column_name"),
                        F.lit(None).cast("bigint").alias("n_rows"),
                        F.lit(None).cast("bigint").alias("n_null"),
                        F.lit(None).cast("bigint").alias("n_nan"),
                        F.col(f"`{name}__n_distinct`").alias("n_distinct"),
                    )
                    for name in names
                ]
            )
        )
    )
    return (
        counts.unionByName(distinct_rows)
        .groupBy("column_name")
        .agg(*[F.max(c).alias(c) for c in ("n_rows", "n_null", "n_nan", "n_distinct")])
    )


def _sketch_input(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return F.col(name).cast("bigint")
    if isinstance(dtype, T.StringType):
        return F.col(name)
    return _distinct_input(df, name).cast("string")


def approx_distinct_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column from HLL sketches.

    The sketches merge across partitions in one pass with constant memory per
    column.  Below a few thousand values a sketch holds the values' hashes
    themselves, so small counts come out exact; larger ones have a relative
    standard error of about ``1.04 / sqrt(2**lg_config_k)`` (0.8% by default).
    """
    names = df.columns
    one = df.agg(
        *[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, n), lg_config_k)).alias(f"{n}__approx_distinct") for n in names]
    )
    return _rows_from_one(one, names, ["approx_distinct"]).select(
        "column_name", F.col("approx_distinct").cast("bigint")
    )


def row_count(df: DataFrame, first_column: str, label: str, value) -> DataFrame:
    """All rows, rows with ``first_column`` present, and rows whose label is ``value``."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.col(first_column)).cast("bigint").alias("n_with_a1"),
        F.count_if(F.col(label) == F.lit(value)).cast("bigint").alias("n_in_class"),
    )


def class_counts(df: DataFrame, label: str, name: str = "class") -> DataFrame:
    """Rows per label value: a partial/final aggregate, skew-safe."""
    return df.groupBy(F.col(label).alias(name)).agg(F.count(F.lit(1)).alias("n"))


def class_labels(df: DataFrame, label: str) -> DataFrame:
    return df.select(F.col(label).cast("string").alias("label")).distinct()


def minority_class(counts: DataFrame, label: str = "class", count: str = "n") -> DataFrame:
    """The rarest class; ties go to the greatest label."""
    return counts.orderBy(F.col(count).asc(), F.col(label).desc()).limit(1)


def majority_class(counts: DataFrame, label: str = "class", count: str = "n") -> DataFrame:
    """The commonest class; ties go to the smallest label."""
    return counts.orderBy(F.col(count).desc(), F.col(label).asc()).limit(1)


def root_impurity(counts: DataFrame, count: str = "n") -> DataFrame:
    """Gini and entropy (log base 2) of a class histogram; null when it is empty."""
    total = F.sum(F.col(count)).over(_whole())
    with_share = counts.select((F.col(count) / total).alias("p"), F.col(count))
    agg = with_share.agg(
        F.sum(F.col(count)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_classes"),
        (F.lit(1.0) - F.sum(F.col("p") * F.col("p"))).alias("gini"),
        (-F.sum(F.when(F.col("p") > 0, F.col("p") * F.log2(F.col("p"))).otherwise(0.0))).alias("entropy"),
    )
    empty = F.col("n_classes") == 0
    return agg.select(
        F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
        "n_classes",
        F.when(~empty, F.col("gini")).alias("gini"),
        F.when(~empty, F.col("entropy")).alias("entropy"),
    )


def _whole():
    from pyspark.sql import Window

    # The histogram has one row per class, so a window over all of it is tiny.
    return Window.partitionBy(F.lit(0))


def pattern_weights(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Distinct (features, label) patterns with their row counts."""
    return df.groupBy(*features, label).agg(F.count(F.lit(1)).alias("n"))


def pattern_conflicts(patterns: DataFrame, features: Sequence[str], label: str, count: str = "n") -> DataFrame:
    """Feature patterns that carry two or more labels, with their majority size."""
    return (
        patterns.groupBy(*features)
        .agg(
            F.sum(count).cast("bigint").alias("n_rows"),
            F.count(F.col(label)).cast("bigint").alias("n_labels"),
            F.max(count).cast("bigint").alias("n_majority"),
        )
        .where(F.col("n_labels") >= 2)
    )


def sampled_class_share(df: DataFrame, key: str, label: str, fraction: float, seed: int) -> DataFrame:
    """Label shares in a seeded Bernoulli sample of keys (each kept with ``fraction``)."""
    sample = df.where(bernoulli(uniform(SAMPLE, seed, key), fraction))
    counts = sample.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select("class", (F.col("n") / total).alias("share"))
