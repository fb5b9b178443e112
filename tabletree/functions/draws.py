"""Seeded, partition-independent random draws.

A draw depends only on a salt, a seed and the row's key, never on the order or
partitioning of the rows, so a rerun or a repartitioned table makes the same
choices.  The hash is ``md5`` because every SQL engine has it, which lets plain
SQL reproduce a draw exactly:

    h = first 8 hex digits of md5(concat_ws('|', salt, seed, key...))
    u = h / 2**32                      -- uniform on [0, 1)

Different purposes use different salts (``split``, ``sample``, ``fold``,
``rebalance``) so that, for example, the training rows (all with a split draw
below 0.7) are not also the rows with small sample draws.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = "split"
SAMPLE = "sample"
FOLD = "fold"
REBALANCE = "rebalance"

_TWO_32 = float(2**32)


def uniform(salt: str, seed: int, *keys: str | Column) -> Column:
    """Uniform draw in [0, 1) from ``salt``, ``seed`` and the key columns."""
    parts = [F.lit(str(salt)), F.lit(str(int(seed)))]
    for key in keys:
        column = F.col(key) if isinstance(key, str) else key
        parts.append(column.cast("string"))
    digest = F.substring(F.md5(F.concat_ws("|", *parts)), 1, 8)
    return F.conv(digest, 16, 10).cast("bigint") / F.lit(_TWO_32)


def bernoulli(u: Column, p: float | Column) -> Column:
    """True with probability ``p`` for a uniform ``u``."""
    return u < (p if isinstance(p, Column) else F.lit(float(p)))


def poisson_thresholds(mean: float) -> list[float]:
    """Cumulative Poisson(mean) probabilities P(X <= k) for k = 0, 1, ...

    A draw ``u`` has a resolution of 2**-32, so the list stops once the
    remaining tail is below that: its length grows like
    ``mean + 7 * sqrt(mean)``.  It is a parameter of the draw, not of the data.
    """
    if mean <= 0:
        raise ValueError("the Poisson mean must be positive")
    resolution = 2.0**-33
    log_p = -mean
    cdf = 0.0
    out: list[float] = []
    k = 0
    while True:
        cdf += math.exp(log_p)
        out.append(min(cdf, 1.0))
        if k >= mean and 1.0 - cdf < resolution:
            break
        k += 1
        log_p += math.log(mean) - math.log(k)
    return out


def poisson(u: Column, mean: float) -> Column:
    """Poisson(mean) count by inverting the CDF at the uniform draw ``u``.

    The count is the number of cumulative probabilities at or below ``u``,
    written as a flat sum of comparisons so it stays in generated code.
    ``u`` should be a column reference (computed once per row).
    """
    total = F.lit(0)
    for t in poisson_thresholds(mean):
        total = total + (u >= F.lit(t)).cast("int")
    return total.cast("int")


def poisson_sql(u_sql: str, mean: float) -> str:
    """The same inverse-CDF count as a SQL expression over ``u_sql``."""
    terms = " + ".join(f"CAST({u_sql} >= {t!r} AS INT)" for t in poisson_thresholds(mean))
    return f"({terms})"


def uniform_sql(salt: str, seed: int, *keys: str) -> str:
    """The draw of :func:`uniform` written in portable SQL (DuckDB dialect)."""
    parts = ", ".join([f"'{salt}'", f"'{int(seed)}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5(concat_ws('|', {parts})), 1, 8)) AS BIGINT) / 4294967296.0)"
