"""A filter of fixed size for keys, to leave rows out of later steps before anything is shuffled.

The keys are hashed to the bits of a bitmap. A test against it never misses a
key and now and then lets another one through, so what passes still needs an
exact step. The bitmap has the same size for any number of keys; with very many
it lets more through, which costs time and never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of Spark's bitmaps.
PART_BITS = 32768
#: Bitmaps of a filter: 2**23 bits, 1 MB.
PARTS = 256


def _place(keys: tuple[Column, ...]) -> tuple[Column, Column]:
    slot = F.pmod(F.xxhash64(*keys), F.lit(PARTS * PART_BITS))
    return F.floor(slot / PART_BITS).cast("int"), F.pmod(slot, F.lit(PART_BITS)).cast("int")


def bitmap(keys: DataFrame) -> Column:
    """The filter of all rows of ``keys``, as a scalar subquery for ``may_hold``."""
    part, bit = _place(tuple(F.col(c) for c in keys.columns))
    parts = keys.select(part.alias("part"), bit.cast("long").alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return parts.agg(F.map_from_entries(F.collect_list(F.struct("part", "bits")))).scalar()


def may_hold(filter_: Column, *keys: Column) -> Column:
    """Whether the filter may hold these keys; false only if it doesn't."""
    part, bit = _place(keys)
    byte = F.substring(F.try_element_at(filter_, part), F.floor(bit / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.expr("true") & (F.floor(value / F.pow(F.lit(2), bit % 8)) % 2 == 1), F.lit(False))
