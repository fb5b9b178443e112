"""Projection, renaming, binarizing and cleaning into a decision table.

A decision table has a key, five nominal attributes ``A1``..``A5`` and a label
``class``.  For trip records the attributes are passenger count, rate code,
payment type, a tip flag and the airport fee, and the label is the sending
company (``VendorID``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ATTRIBUTES = ("A1", "A2", "A3", "A4", "A5")
LABEL = "class"
DECISION_COLUMNS = (*ATTRIBUTES, LABEL)

# Trip columns used by the classifier, in attribute order, then the label.
TRIP_SOURCE_COLUMNS = ("passenger_count", "RatecodeID", "payment_type", "tip_amount", "airport_fee", "VendorID")
TRIP_KEY = "trip_id"
TIP_COLUMN = "tip_amount"


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating-point column."""
    c = F.col(name)
    if _is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.select(*names)


def rename_columns(df: DataFrame, old: Sequence[str], new: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rename ``old`` to ``new`` by position in one projection, keeping ``keep`` first."""
    if len(old) != len(new):
        raise ValueError("old and new column lists differ in length")
    return df.select(*keep, *[F.col(o).alias(n) for o, n in zip(old, new)])


def binarize(c: Column, threshold: float = 0.0) -> Column:
    """1 when the value is above ``threshold`` (NaN counts as above), else 0; null gives 0."""
    return F.when(c > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is not null; NaN is kept."""
    return df.where(F.col(column).isNotNull())


def filter_class(df: DataFrame, label: str, value) -> DataFrame:
    return df.where(F.col(label) == F.lit(value))


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, in any of ``columns``."""
    keep = F.lit(True)
    for name in columns:
        keep = keep & ~is_missing(df, name)
    return df.where(keep)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` then rows of ``b``, matched by column name, duplicates kept."""
    return a.unionByName(b)


def limit_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by``: a top-n without a global sort."""
    return df.orderBy(*order_by).limit(int(n))


def trip_attributes(trips: DataFrame, tip_threshold: float = 0.0, extra: Sequence[str] = ()) -> DataFrame:
    """Trip key plus A1..A5 and class, with the tip amount binarized, before cleaning."""
    renamed = rename_columns(trips, TRIP_SOURCE_COLUMNS, DECISION_COLUMNS, keep=(TRIP_KEY, *extra))
    return renamed.withColumn("A4", binarize(F.col("A4"), tip_threshold))


def trip_decision_rows(trips: DataFrame, tip_threshold: float = 0.0, extra: Sequence[str] = ()) -> DataFrame:
    """One complete decision row per trip id.

    Re-sent copies of a trip are identical, so incomplete rows are dropped
    first (a narrow filter) and only the survivors are de-duplicated, which
    is the one shuffle, keyed by trip id and combined map-side.
    """
    rows = trip_attributes(trips, tip_threshold, extra)
    rows = drop_incomplete(rows, DECISION_COLUMNS)
    return rows.dropDuplicates([TRIP_KEY])
