"""Find documents of equal text by progressive refinement, in DataFrame operations only.

Texts are first told apart by their length, then by a hash of their beginning;
only those that still have a partner are hashed in full. What each step keeps is
handed on as a filter of fixed size, so texts are never shuffled: only ids and
hashes are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .membership import bitmap, may_hold

#: Characters of the prefix.
PREFIX = 128


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: dict[str, Column] | None = None) -> DataFrame:
    """(id, keep_id, group_size, kept) and the columns of ``carry``, for every row.

    Texts are equal if they are the same but for the case of A-Z; nulls count as
    empty. Of equal texts the row with the largest id stays, one row only if ids
    are repeated; null ids come last. ``carry`` adds columns worked out from the
    row, under names of its own.
    """
    text = lower_ascii(F.col(text_col))
    size = F.octet_length(F.col(text_col).cast("string"))
    size = F.coalesce(size, F.lit(0))
    head = F.xxhash64(lower_ascii(F.substring(F.col(text_col).cast("string"), 1, PREFIX)))

    sizes = docs.groupBy(size.alias("size")).count().where("count > 1").select("size")
    same_size = may_hold(bitmap(sizes), size)
    heads = docs.where(same_size).groupBy(size.alias("size"), head.alias("head")).count().where("count > 1").select("size", "head")
    same_head = may_hold(bitmap(heads), size, head)

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.when(same_size & same_head, F.sha2(text, 256)).alias("digest"),
        F.struct(F.lit(0), *[column.alias(name) for name, column in (carry or {}).items()]).alias("carried"),
    )
    # Rows that have no partner get a key of their own, so that they are spread over the tasks.
    rows = rows.withColumn("digest", F.coalesce("digest", F.col("row").cast("string")))
    groups = (
        rows.where(F.length("digest") == 64)
        .groupBy(F.col("digest"))
        .agg(F.max(F.struct("id", "row")).alias("last"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("last").isNull(), F.col("id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("last.row") == F.col("row"), F.lit(True)).alias("kept"),
        *[F.col(f"carried.{name}") for name in carry or {}],
    )
