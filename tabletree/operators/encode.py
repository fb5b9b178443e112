"""Category codes: numbering each column's values by falling frequency.

Codes are learned from one aggregate per table: the attribute columns are
unpivoted into (column, value text) pairs and counted.  Partial aggregation
collapses the pairs map-side, so the shuffle carries only distinct values.
The learned order (count descending, then text ascending) is applied with
MLlib's ``StringIndexerModel``, one per column, so the codes carry nominal
metadata and a decision tree splits them as sets of categories.  A column may
have any number of values: beyond the commonest, codes are joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.text import label_text
from ..session import checkpoint_root
from .lookup import join_entries

# Codes of this many values, the commonest, travel with the plan.
COMMON_VALUES = 10_000


@dataclass(frozen=True)
class Codes:
    """Code order of each column's values: the commonest as lists, any others as a table."""

    labels: Mapping[str, Sequence[str]]
    sizes: Mapping[str, int]
    others: DataFrame | None = None


def category_counts(df: DataFrame, columns: Sequence[str], weight: str | None = None) -> DataFrame:
    """Rows (or summed ``weight``) per (column_name, label) over non-null values."""
    w = F.col(weight) if weight else F.lit(1)
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), label_text(F.col(c)).alias("label"), w.cast("bigint").alias("w"))
                    for c in columns
                ]
            )
        )
    )
    return pairs.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.sum("w").cast("bigint").alias("n"))


def category_index_map(counts: DataFrame) -> DataFrame:
    """Adds ``position``: rank by falling n, ties by ascending label text, from 0.

    The values are sorted across tasks, ranked within each range and moved up
    by the sizes of the ranges before it, so that no task holds a whole column.
    """
    checkpoint_root(counts.sparkSession)
    order = [F.col("n").desc(), F.col("label").asc()]
    ranges = counts.repartitionByRange("column_name", *order).withColumn("__range", F.spark_partition_id())
    # Kept in the shared folder: a range must not change when a task runs again.
    ranges = ranges.checkpoint()
    earlier = Window.partitionBy("column_name").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("column_name", "__range").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select("column_name", "__range", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    rank = F.row_number().over(Window.partitionBy("column_name", "__range").orderBy(*order)) - 1
    ranked = ranges.withColumn("__rank", rank).join(starts, ["column_name", "__range"])
    return ranked.withColumn("position", (F.col("__start") + F.col("__rank")).cast("int")).drop("__range", "__rank", "__start")


def check_bins(feature_labels: Mapping[str, Sequence[str]], max_bins: int) -> None:
    """Refuse a fit whose bin limit is below some feature's category count (plus one for unseen values)."""
    _check_sizes({c: len(v) for c, v in feature_labels.items()}, max_bins)


def _check_sizes(sizes: Mapping[str, int], max_bins: int) -> None:
    for column, n in sizes.items():
        if n + 1 > max_bins:
            raise ValueError(f"feature {column!r} has {n} categories and needs {n + 1} bins, more than max_bins={max_bins}")


def _in_code_order(rows: Sequence, columns: Sequence[str], numeric: Sequence[str] = ()) -> dict[str, list[str]]:
    labels: dict[str, list[str]] = {c: [] for c in columns}

    def place(r):
        return r["column_name"], -r["n"], float(r["label"]) if r["column_name"] in numeric else 0.0, r["label"].encode("utf-8")

    for r in sorted(rows, key=place):
        labels[r["column_name"]].append(r["label"])
    return labels


def learn_labels(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    by_value: Sequence[str] = (),
    max_bins: int | None = None,
) -> dict[str, list[str]]:
    """Per column, its value texts in code order (what a StringIndexer would learn).

    Equally frequent values follow each other by text, or by number in the
    numeric columns of ``by_value``.  The lists are for a model, which holds
    them whole; ``max_bins`` refuses columns too long for a tree's features
    (all but ``by_value``) before their values are fetched.
    """
    numeric = {c for c in by_value if isinstance(df.schema[c].dataType, NumericType)}
    counts = category_counts(df, columns, weight)
    rows = counts.limit(COMMON_VALUES + 1).collect()
    if len(rows) > COMMON_VALUES:
        if max_bins is not None:
            sizes = dict(counts.groupBy("column_name").count().collect())
            _check_sizes({c: sizes.get(c, 0) for c in columns if c not in by_value}, max_bins)
        rows = counts.collect()
    return _in_code_order(rows, columns, numeric)


def learn_codes(df: DataFrame, columns: Sequence[str]) -> Codes:
    """The codes of every value of ``columns``, however many there are."""
    counts = category_counts(df, columns)
    rows = counts.limit(COMMON_VALUES + 1).collect()
    if len(rows) <= COMMON_VALUES:
        labels = _in_code_order(rows, columns)
        return Codes(labels, {c: len(v) for c, v in labels.items()})
    codes = category_index_map(counts).checkpoint()
    common = COMMON_VALUES // len(columns)
    labels = _in_code_order(codes.where(F.col("position") < common).collect(), columns)
    sizes = dict(codes.groupBy("column_name").count().collect())
    return Codes(labels, {c: sizes.get(c, 0) for c in columns}, codes.where(F.col("position") >= common))


def indexers(labels: Mapping[str, Sequence[str]], suffix: str = "_index", handle_invalid: str = "keep") -> list[StringIndexerModel]:
    """One ``StringIndexerModel`` per column from learned label lists.

    With ``keep`` a value outside the list gets code ``len(labels)``, and the
    column's nominal metadata has one extra category for it.
    """
    out = []
    for column, values in labels.items():
        out.append(
            StringIndexerModel.from_labels(
                list(values), inputCol=column, outputCol=f"{column}{suffix}", handleInvalid=handle_invalid
            )
        )
    return out


def apply_indexers(df: DataFrame, models: Sequence[StringIndexerModel]) -> DataFrame:
    for m in models:
        df = m.transform(df)
    return df


def index_categories(
    df: DataFrame, columns: Sequence[str], codes: Codes | Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Adds ``<column>_index`` codes; they are learned from ``df`` unless given.

    Nulls and values without a code get the number of the column's values.
    """
    if codes is None:
        codes = learn_codes(df, columns)
    elif not isinstance(codes, Codes):
        codes = Codes(codes, {c: len(v) for c, v in codes.items()})
    df = apply_indexers(df, indexers({c: codes.labels[c] for c in columns}))
    for c in columns:
        listed = len(codes.labels[c])
        if codes.sizes[c] > listed:
            entries = codes.others.where(F.col("column_name") == c).select(F.col("label").alias("value"), "position")
            wanted = (F.col(f"{c}_index") == listed) & F.col(c).isNotNull()
            df = join_entries(df, label_text(F.col(c)), wanted, entries, "position")
            code = F.coalesce(F.col("position").cast("double"), F.lit(float(codes.sizes[c])))
            df = df.withColumn(f"{c}_index", F.when(F.col(f"{c}_index") == listed, code).otherwise(F.col(f"{c}_index"))).drop("position")
    return df


def assemble_features(df: DataFrame, index_columns: Sequence[str], out: str = "features", as_array: bool = True) -> DataFrame:
    """Packs the codes into one vector (nominal metadata kept); optionally as an array."""
    assembled = VectorAssembler(inputCols=list(index_columns), outputCol=out).transform(df)
    if as_array:
        assembled = assembled.withColumn(out, vector_to_array(F.col(out), "float64"))
    return assembled
