"""Looking rows up in a table of any length, when a few values hold most rows.

Entries of the commonest values are few and travel with the plan; only the
other rows have to find their entry by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 100_000


def join_entries(df: DataFrame, value: Column, wanted: Column, entries: DataFrame, out: str) -> DataFrame:
    """Adds ``out`` from ``entries`` (value, ``out``) to the rows that are ``wanted``; null to all others.

    Rows that are not wanted are dealt over many keys that no entry has, so
    that they don't meet in one task.
    """
    dealt = F.lit(1) + F.pmod(F.xxhash64(*df.columns), F.lit(SPREAD))
    keyed = df.withColumn("__value", F.when(wanted, value)).withColumn("__deal", F.when(wanted, F.lit(0)).otherwise(dealt))
    found = entries.select(F.col("value").alias("__value"), F.lit(0).cast("bigint").alias("__deal"), out)
    return keyed.join(found, ["__value", "__deal"], "left").drop("__value", "__deal")
