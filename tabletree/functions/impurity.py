"""Node impurity of class counts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CRITERIA = ("gini", "entropy")


def check_criterion(name: str) -> str:
    if name not in CRITERIA:
        raise ValueError(f"unknown split criterion {name!r}; expected one of {CRITERIA}")
    return name


def impurity_of_counts(counts: Column, criterion: str) -> Column:
    """Gini (1 - sum p^2) or entropy (-sum p log2 p) of an array of class counts."""
    check_criterion(criterion)
    total = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + x)
    if criterion == "gini":
        sq = F.aggregate(counts, F.lit(0.0), lambda acc, x: acc + (x / total) * (x / total))
        value = F.lit(1.0) - sq
    else:
        value = -F.aggregate(
            counts,
            F.lit(0.0),
            lambda acc, x: acc + F.when(x > 0, (x / total) * F.log2(x / total)).otherwise(F.lit(0.0)),
        )
    return F.when(total > 0, value)
