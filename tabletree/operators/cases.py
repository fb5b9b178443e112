"""Raw case intake: cleaning values, choosing one row per id, checking declared rules.

Among rows of one id the kept row is the one recorded last; on equal times
the row smallest by (A1..A5, class) with nulls first.  That choice is one
``min`` over a struct whose first field is the negated time, so it is a
partial/final aggregate: an id repeated a million times is combined
map-side, never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_category

CASE_VALUES = ("A1", "A2", "A3", "A4", "A5", "class")

# Declared widths of the case table's text columns, in characters.
CASE_WIDTHS = {"A1": 12, "A2": 8, "A3": 7, "A4": 7, "A5": 7, "class": 8}


def clean_case_values(cases: DataFrame, columns: Sequence[str] = CASE_VALUES) -> DataFrame:
    """Trim, lower-case and null the missing tokens of each value column."""
    return cases.select(*[clean_category(F.col(c)).alias(c) if c in columns else F.col(c) for c in cases.columns])


def _newest_first(ts: str) -> Column:
    """An interval that falls as the time rises, whatever the session's time zone."""
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) - F.col(ts).cast("timestamp_ntz")


def latest_per_id(
    cases: DataFrame,
    key: str = "id",
    ts: str = "recorded_at",
    values: Sequence[str] = CASE_VALUES,
) -> DataFrame:
    """One row per non-null id: latest ``ts``; ties to the smallest values, nulls first."""
    order = F.struct(
        _newest_first(ts).alias("__neg_ts"),
        *[F.col(v) for v in values],
        F.col(ts),
    )
    best = cases.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias("__b"))
    return best.select(key, *[F.col(f"__b.{v}").alias(v) for v in values], F.col(f"__b.{ts}").alias(ts))


def first_accepted_per_id(
    cases: DataFrame,
    row_id: str,
    key: str = "id",
    ts: str = "recorded_at",
    values: Sequence[str] = CASE_VALUES,
) -> DataFrame:
    """Per id, the row taken first in time order (ties: smallest values); returns ``row_id``s."""
    order = F.struct(F.col(ts).alias("__ts"), *[F.col(v) for v in values], F.col(row_id))
    best = cases.groupBy(key).agg(F.min(order).alias("__b"))
    return best.select(F.col(f"__b.{row_id}").alias(row_id))


def rule_violations(cases: DataFrame, key: str = "id", widths: Mapping[str, int] = CASE_WIDTHS) -> DataFrame:
    """Violations per declared rule: null id, repeated id, and each column's width."""
    row_counts = cases.agg(
        F.count_if(F.col(key).isNull()).cast("bigint").alias("not_null"),
        *[F.count_if(F.char_length(F.col(c)) > F.lit(w)).cast("bigint").alias(f"len_{c}") for c, w in widths.items()],
    )
    repeated = (
        cases.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).cast("bigint").alias("unique"))
    )
    def rule(name: str, column: str, width, count: str) -> Column:
        return F.struct(
            F.lit(name).alias("rule"),
            F.lit(column).alias("column_name"),
            F.lit(width).cast("int").alias("max_chars"),
            F.col(count).alias("n_violations"),
        )

    per_row = row_counts.select(
        F.inline(F.array(rule("not_null", key, None, "not_null"), *[rule("max_length", c, w, f"len_{c}") for c, w in widths.items()]))
    )
    per_id = repeated.select(F.inline(F.array(rule("unique", key, None, "unique"))))
    return per_row.unionByName(per_id)
