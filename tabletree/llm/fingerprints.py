"""Document fingerprints: the smallest hashes of a text's word groups, in DataFrame operations only.

A fingerprint holds the ``SIZE`` smallest hashes of a text's distinct groups of
five words. Fingerprints of parts merge to that of the whole, up to groups that
cross the parts, and tell how alike two texts are, how far one holds the other
and how many distinct groups a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SIZE = 128
WORDS = 5
_BLANKS = " \t\n\x0b\f\r"
_LOWEST = -(1 << 63)


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """Smallest hashes in rising order. A text of fewer words is one group; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(_BLANKS))
    groups = F.transform(
        F.array(F.split(trimmed, "[ \t-\r]+")),  # one element, so that the words are split once
        lambda all_words: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(all_words) - (words - 1), F.lit(1))),
            lambda i: F.xxhash64(F.slice(all_words, i, words)),
        ),
    )[0]
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(F.slice(F.sort_array(F.array_distinct(groups)), 1, size))


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of all groups of both."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common groups among all groups of both texts; two empty texts are alike."""
    both = merge(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def distinct_groups(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct groups; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") - float(_LOWEST)) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the groups of ``a`` that ``b`` has too; an empty text is held by any."""
    alike = resemblance(a, b, size) * distinct_groups(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), alike / distinct_groups(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of hexadecimal hashes."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, Window]:
    """Rows spread by ranges of their id, and the window in which each row is followed by the next lower id.

    After the lowest id comes the highest. The first row of each range is also
    put, marked ``guest``, behind the range that comes before it, so no step
    needs the whole table in order. Null ids count as the lowest; rows of equal
    id follow each other by a hash of their text.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_LOWEST))
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = F.percentile_approx(key, [i / parts for i in range(1, parts)], 20 * parts)
    cuts = sorted({*(docs.agg(asked).first()[0] or [])})
    ranges = F.lit(0)
    if cuts:
        # Binary search for the number of cuts below the key.
        jumps = [1 << i for i in range(len(cuts).bit_length() - 1, -1, -1)]
        bounds = F.array(*map(F.lit, cuts))
        ranges = F.aggregate(
            F.array(*map(F.lit, jumps)),
            F.lit(0),
            lambda at, jump: F.when((at + jump <= len(cuts)) & (F.try_element_at(bounds, F.least(at + jump, F.lit(len(cuts)))) < key), at + jump).otherwise(at),
        )
    rows = docs.select(key.alias("key"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), ranges.alias("range"))
    tops = sorted((r["range"], r["top"]) for r in rows.groupBy("range").agg(F.max("key").alias("top")).collect())
    if tops:
        after = [r for r, _ in tops[1:]] + [tops[0][0]]
        host = F.create_map(*[F.lit(x) for (r, _), a in zip(tops, after, strict=True) for x in (r, a)])
        top = F.create_map(*[F.lit(x) for r, t in tops for x in (r, t)])
        own = F.struct(F.col("range"), F.lit(False).alias("guest"))
        guest = F.struct(F.element_at(host, F.col("range")).alias("range"), F.lit(True).alias("guest"))
        places = F.when(F.col("key") == F.element_at(top, F.col("range")), F.array(own, guest)).otherwise(F.array(own))
        rows = rows.withColumn("place", F.explode(places)).select("key", "id", "text", "place.*")
    else:
        rows = rows.withColumn("guest", F.lit(False))
    return rows, Window.partitionBy("range").orderBy("guest", F.desc("key"), F.xxhash64("text"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both with each other and with the next document.

    The edited copy has its last third replaced by the beginning of the next
    document by falling id. Columns: id, n_chars, edited, fingerprint,
    edited_fingerprint (arrays), near_edited, near_next. Null texts count as empty.
    """
    rows, order = with_next(docs, id_col, text_col)
    third = F.floor(F.length("text") / 3).cast("int")
    kept = F.substring("text", F.lit(1), F.length("text") - third)
    edited = F.concat(kept, F.substring(F.lead("text").over(order), F.lit(1), third))
    rows = rows.withColumn("edited", edited)
    rows = rows.withColumns({"fingerprint": fingerprint(F.col("text")), "edited_fingerprint": F.when(~F.col("guest"), fingerprint(F.col("edited")))})
    rows = rows.withColumn("next", F.lead("fingerprint").over(order)).where(~F.col("guest"))
    return rows.select(
        F.col("id").alias(id_col),
        F.length("text").cast("long").alias("n_chars"),
        "edited",
        "fingerprint",
        "edited_fingerprint",
        resemblance(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        resemblance(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
