"""A table whose key stays unique over many loads.

Every load has a name and is stored in a folder of its own, next to the rows it
rejected.  It counts once its row stands in the manifest, which is written last:
a load that stopped halfway leaves the table as it was, and one that is repeated
changes nothing.

Each version of the table keeps a filter of its keys, with a bit set for each.
Most new keys miss it, so they are known to be free without a look at the table;
only the others are looked up.  The filter grows with the table.  One load runs
at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog
from ..operators.cases import first_accepted_per_id
from ..operators.runlog import path_exists
from ..session import checkpoint_root

MANIFEST_SCHEMA = (
    "position int, name string, folder string, filter string, slices long, "
    "n_rows long, n_stored long, n_null_id long, n_too_long long, n_taken long, n_total long"
)
FILTER_SCHEMA = "slice long, bits binary"
#: Bits of one row of a filter, and how many bits a key has at least.
SLICE_BITS, BITS_PER_KEY = 32768, 8


def _place(key: str, slices: int) -> tuple[Column, Column]:
    h = F.xxhash64(key)
    return F.pmod(h, F.lit(slices)).alias("slice"), F.pmod(F.shiftrightunsigned(h, 40), F.lit(SLICE_BITS)).alias("bit")


def _has(bits: str, bit: str) -> Column:
    byte = F.substring(F.col(bits), F.floor(F.col(bit) / 8).cast("int") + 1, F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (F.col(bit) % 8).cast("int")) == 1


class KeyedTable:
    """Opens the table below ``root``, or starts one there.

    ``columns`` are declared as for ``catalog.create_table``; the one that may
    not be null is the key.
    """

    def __init__(self, spark: SparkSession, root: str, columns: Sequence[tuple[str, str, bool]] = catalog.CASE_TABLE_COLUMNS):
        checkpoint_root(spark)
        self.spark, self.root = spark, root.rstrip("/")
        self.key = next(name for name, _, nullable in columns if not nullable)
        self.widths = catalog.widths_of(columns)
        self.schema = ", ".join(f"`{name}` {'string' if name in self.widths else kind}" for name, kind, _ in columns)
        self.names = [name for name, _, _ in columns]
        self.manifest = f"{self.root}/manifest"
        self.loads: list[Row] = []
        if path_exists(spark, self.manifest):
            self.loads = spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest).orderBy("position").collect()

    def read(self) -> DataFrame:
        folders = [f"{load['folder']}/reason=stored" for load in self.loads if load["n_stored"]]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def rejected(self) -> DataFrame:
        """(load, reason, the table's columns) of every row that was left out."""
        parts = [
            self.spark.read.option("basePath", load["folder"]).parquet(load["folder"]).where("reason != 'stored'").select(F.lit(load["name"]).alias("load"), "reason", *self.names)
            for load in self.loads
            if load["n_stored"] < load["n_rows"]
        ]
        out = self.spark.createDataFrame([], f"load string, reason string, {self.schema}")
        for part in parts:
            out = out.unionByName(part)
        return out

    def load(self, name: str, rows: DataFrame, ts: str = "recorded_at") -> Row:
        """Store the rows that keep the table's rules and report what became of all of them.

        Of several rows with one key, the first by ``ts`` is taken (then the one
        with the smallest values), unless the table holds that key already.
        """
        for done in self.loads:
            if done["name"] == name:
                return done
        # A row's number must stay the same if a task runs again.
        arrived = catalog.rejections(rows.withColumn("__row", F.monotonically_increasing_id()), self.key, self.widths).checkpoint()
        values = [n for n in self.names if n != self.key]
        first = first_accepted_per_id(arrived.where("rule is null"), "__row", self.key, ts, values).withColumn("first", F.lit(True))
        marked = arrived.join(first, "__row", "left")
        held = self._held(marked.where("first").select(self.key))
        if held is not None:
            marked = marked.join(held.withColumn("held", F.lit(True)), self.key, "left")
        free = F.col("first").isNotNull() & (F.col("held").isNull() if held is not None else F.lit(True))
        reason = F.when(F.col("rule") == "not_null", "null_id").when(F.col("rule") == "max_length", "too_long").when(free, "stored").otherwise("taken")
        folder = f"{self.root}/loads/{uuid.uuid4().hex}"
        marked.select(*self.names, reason.alias("reason")).write.partitionBy("reason").parquet(folder)
        counts = dict.fromkeys(("stored", "null_id", "too_long", "taken"), 0)
        counts |= dict(self.spark.read.schema(f"{self.schema}, reason string").parquet(folder).groupBy("reason").count().collect())
        total = counts["stored"] + (self.loads[-1]["n_total"] if self.loads else 0)
        filter_, slices = self._extend_filter(folder, counts["stored"], total)
        done = (len(self.loads), name, folder, filter_, slices, sum(counts.values()), *counts.values(), total)
        entry = self.spark.createDataFrame([done], MANIFEST_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(self.manifest)
        self.loads.append(Row(*entry.columns)(*done))
        return self.loads[-1]

    def _held(self, keys: DataFrame) -> DataFrame | None:
        """Those of ``keys`` that the table holds; None if there are none."""
        if not self.loads or not self.loads[-1]["n_total"]:
            return None
        last = self.loads[-1]
        asked = keys.select(self.key, *_place(self.key, last["slices"]))
        suspects = asked.join(self.spark.read.schema(FILTER_SCHEMA).parquet(last["filter"]), "slice").where(_has("bits", "bit")).select(self.key).checkpoint()
        return None if suspects.isEmpty() else self.read().select(self.key).join(suspects, self.key, "left_semi")

    def _extend_filter(self, folder: str, n_new: int, total: int) -> tuple[str | None, int]:
        """Where the filter of all keys is once those stored in ``folder`` are added, and its number of slices."""
        last = self.loads[-1] if self.loads else None
        if not n_new:
            return (last["filter"], last["slices"]) if last else (None, 0)
        keys = self.spark.read.schema(self.schema).parquet(f"{folder}/reason=stored").select(self.key)
        slices = last["slices"] if last else 0
        grown = slices * SLICE_BITS < BITS_PER_KEY * total
        if grown:  # made anew, with room for as many keys again
            slices = 1 << (2 * BITS_PER_KEY * total // SLICE_BITS).bit_length()
            keys = self.read().select(self.key).unionByName(keys)
        bits = keys.select(*_place(self.key, slices)).groupBy("slice").agg(F.bitmap_construct_agg("bit").alias("bits"))
        if not grown:
            bits = bits.unionByName(self.spark.read.schema(FILTER_SCHEMA).parquet(last["filter"])).groupBy("slice").agg(F.bitmap_or_agg("bits").alias("bits"))
        path = f"{self.root}/filters/{uuid.uuid4().hex}"
        bits.write.parquet(path)
        return path, slices
