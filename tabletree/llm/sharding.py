"""Shuffle a table into shards in two passes.

The first pass scatters the records with seeded hashes: the key decides the
shard, and a further hash one of the shard's buckets, each small enough for the
memory of one task. The second pass shuffles every bucket by Fisher and Yates
and writes it. No task holds more than a bucket and only one shuffle moves the
records. With one more shard, records move into that shard only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import free_name

#: Bytes of text meant for one bucket.
BUCKET_BYTES = 16 << 20
#: Buckets of a shard at least, so that small tables are dealt to several tasks too.
LEAST_BUCKETS = 4


def shard_of(key: Column, shards: int) -> Column:
    """The shard with the highest hash for this key; a new shard takes keys only where its own is highest."""
    best = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(key, s), s.alias("shard"))))
    return best["shard"]


def shuffle_buckets(batches: Iterator[pa.RecordBatch], seed: int, bucket_col: str = "bucket", first_col: str = "first_slot") -> Iterator[pa.RecordBatch]:
    """Shuffle each bucket of a partition sorted by bucket; a bucket's first row holds its first slot."""

    def shuffled(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts)
        shard, bucket, first = (rows.column(n)[0].as_py() for n in ("shard", bucket_col, first_col))
        rows = rows.slice(1).drop([bucket_col, first_col])
        order = np.arange(len(rows))
        np.random.default_rng([seed, shard, bucket]).shuffle(order)  # Fisher-Yates
        slots = pa.array(np.arange(first, first + len(rows)), pa.int64())
        yield from rows.take(pa.array(order)).append_column("slot", slots).to_batches(max_chunksize=1024)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(first_col).is_valid().to_numpy(zero_copy_only=False))
        begin = 0
        for start in starts.tolist():
            if start > begin:
                held.append(batch.slice(begin, start - begin))
            if held:
                yield from shuffled(held)
            held, begin = [], start
        held.append(batch.slice(begin))
    if held:
        yield from shuffled(held)


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Write ``docs`` to ``path`` in ``shards`` folders and return the written table.

    Columns ``shard`` and ``slot`` (the place in the shard, without gaps from 0)
    are added; input columns of these names are left out. Every row is written
    once, null texts and repeated rows too; rows of one id share a bucket, and
    rows without an id share a shard. An empty table gives an empty one.
    """
    spark: SparkSession = docs.sparkSession
    docs = docs.drop("shard", "slot")
    bucket, first_slot = free_name(docs, "bucket"), free_name(docs, "first_slot")
    total = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    buckets = max(LEAST_BUCKETS, -(-total // (shards * BUCKET_BYTES)))
    places = docs.withColumns(
        {
            "shard": shard_of(F.col(id_col), shards),
            bucket: F.pmod(F.xxhash64(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.col(text_col).cast("string"))), F.lit(buckets)),
        }
    )
    # Where each bucket starts in its shard: one row per bucket, sent along as the bucket's first row.
    counts = places.groupBy("shard", bucket).count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy(bucket)) - F.col("count")
    first = counts.select("shard", bucket, before.alias(first_slot))
    rows = (
        places.withColumn(first_slot, F.lit(None).cast("long"))
        .unionByName(first, allowMissingColumns=True)
        .repartition(_tasks(spark, shards * buckets), "shard", bucket)
        .sortWithinPartitions("shard", bucket, F.col(first_slot).asc_nulls_last(), id_col)
    )
    kept = [f for f in rows.schema if f.name not in (bucket, first_slot)]
    schema = T.StructType([*kept, T.StructField("slot", T.LongType())])
    written = rows.mapInArrow(lambda batches: shuffle_buckets(batches, seed, bucket, first_slot), schema)
    written.write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _tasks(spark: SparkSession, buckets: int) -> int:
    return max(1, min(buckets, max(buckets // 2, int(spark.conf.get("spark.sql.shuffle.partitions")))))
