"""Find near copies: fast similarity sketches, banding, and a check of every link on the full sets.

A text's set holds its distinct groups of consecutive words. The sketch puts the
set's members into bins, round after round with new hashes, until every bin is
filled; a bin keeps its smallest value of the earliest round. Sets that agree on
a band of bins meet in a bucket. There they are compared with one leader only,
which joins what is alike. Comparing all others with each other would not end in
a large bucket. But two linked sets that the leader doesn't join differ from it
in the same members, in part. So they meet anew by their differences from the
leader, which edits made at random seldom share. No link is lost between sets
that share a bucket, however large the bucket is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import light_slices
from .hashing import Stretches, mix
from .membership import bitmap, may_hold
from .storage import stored

#: Two sets of similarity 0.85 miss each other in all bands once in a million times, those of 0.8 once in 16,000.
BANDS, BINS_PER_BAND = 36, 7
BINS = BANDS * BINS_PER_BAND
#: Sets far from the leader that a bucket may have for them to meet all others there; so many times more from turn to turn.
FEW = 16
_ODD = np.random.default_rng(11).integers(1, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def word_group_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's groups of ``words`` words, A-Z in lower case.

    A text of fewer words is one group; without words the set is empty.
    """
    data = np.frombuffer(b"\n".join((t or "").encode() for t in texts) + b"\n", np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    edge = np.diff(_BLANK[data].astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    hashes = Stretches(data)(starts, ends)
    groups = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        groups[: len(hashes) - k] += hashes[k:] * _ODD[k]
    groups = mix(groups)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len((t or "").encode()) + 1 for t in texts])).tolist()
    out = []
    for first, last in zip(bounds, bounds[1:]):
        if last - first >= words or last == first:
            out.append(np.unique(groups[first : max(first, last - words + 1)]))
        else:
            out.append(mix((hashes[first:last] * _ODD[: last - first]).sum(keepdims=True) + np.uint64(last - first)))
    return out


def set_key(members: np.ndarray) -> tuple[np.uint64, np.uint64]:
    return mix(members).sum(), np.bitwise_xor.reduce(members)


def sketch(members: np.ndarray) -> np.ndarray:
    """One value per bin; two sets agree in a bin with the probability of their similarity."""
    bins = np.full(BINS, ~np.uint64(0))
    at_once = max(1, 2 * BINS // len(members))
    for first in range(0, BINS, at_once):
        rounds = np.arange(first, min(first + at_once, BINS), dtype=np.uint64)[:, None]
        h = mix(members + (rounds + np.uint64(1)) * _ODD[40])
        np.minimum.at(bins, (h % np.uint64(BINS)).astype(np.int64).ravel(), (rounds << np.uint64(54) | h >> np.uint64(10)).ravel())
        if bins.max() < ~np.uint64(0):
            return bins
    for empty in np.flatnonzero(bins == ~np.uint64(0)):  # a last round puts every member into each bin
        bins[empty] = mix(members + np.array([empty]).astype(np.uint64) * _ODD[41]).min() | np.uint64(1 << 63)
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    rows = bins.reshape(BANDS, BINS_PER_BAND)
    return mix((rows * _ODD[:BINS_PER_BAND]).sum(axis=1) + np.arange(BANDS, dtype=np.uint64) * _ODD[42])


def components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each node of the columns a and b can reach.

    Labels sink along the edges and are then looked up in themselves, so that
    the number of rounds grows with the logarithm of the longest way.
    """
    both = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")), "labels")
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("seen"))
        next_ = labels.join(seen, "node").select("node", "label", F.least("label", "seen").alias("low"))
        up = labels.select(F.col("node").alias("low"), F.col("label").alias("top"))
        next_ = stored(next_.join(up, "low").select("node", F.col("top").alias("label"), (F.col("top") != F.col("label")).alias("moved")), "labels")
        if not next_.where("moved").limit(1).count():
            return next_.select("node", "label")
        labels = next_.select("node", "label")


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row.

    Texts are linked if their sets share at least ``percent`` in a hundred of
    all their members. ``component_id`` is the smallest id that links lead to.
    Texts without words, null ones too, have an empty set and no links. Ids are
    integers; rows of one id and different texts are told apart by their sets.
    Rows without an id are linked like all others. They are kept only where
    nothing they are linked with has an id, and then one of them.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = rows.withColumn("mark", F.xxhash64("id", "text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches):
            sets = word_group_sets(batch.column(1).to_pylist(), words)
            keys = np.array([set_key(s) for s in sets], np.uint64).view(np.int64)
            bands = [band_keys(sketch(s)).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
            columns = [batch.column(0), batch.column(2), pa.array(map(len, sets), pa.int64()), *map(pa.array, keys.T), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "n", "key", "key2", "bands"])

    found = rows.mapInArrow(summarise, "id long, mark long, n long, key long, key2 long, bands array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "sketches")

    # Equal sets are one class, which the number of its first row stands for: ids may be null or shared.
    classes = found.where("n > 0").groupBy("key", "key2", "n").agg(
        F.min(F.struct("row", "mark", "bands")).alias("first"), F.min("id").alias("id"), F.count("*").alias("size")
    )
    classes = stored(classes.select("key", "key2", "n", "size", "id", "first.*"), "classes")
    places = classes.select("row", "n", F.explode("bands").alias("bucket"))
    shared = stored(places.groupBy("bucket").count().where("count > 1"), "buckets")
    members = stored(places.where(may_hold(bitmap(shared.select("bucket")), F.col("bucket"))).join(shared, "bucket"), "members")
    # The set that meets most others is the most central one of its kind: it leads.
    weights = stored(members.groupBy("row").agg(F.sum("count").alias("weight")), "weights")
    members = members.join(weights, "row").select("bucket", F.col("row").alias("id"), "n", "weight")
    wanted = classes.join(weights, "row", "left_semi")
    labels = _join_members(members, _full_sets(rows, wanted, words), percent)

    # Only classes that stand for others or have joined some need to be looked up.
    joined = classes.join(labels, F.col("row") == F.col("node"), "left").where("size > 1 or node is not null")
    joined = stored(joined.select("key", "key2", "id", F.coalesce("label", "row").alias("label")), "joined")
    lowest = joined.groupBy("label").agg(F.min("id").alias("component"))
    joined = joined.select("key", "key2", "label").join(lowest, "label")
    looked_up = may_hold(bitmap(joined.select("key")), F.col("key")) & (F.col("n") > 0)
    found = found.select("id", "n", "row", F.when(looked_up, F.col("key")).otherwise(F.xxhash64("row")).alias("key"), F.when(looked_up, F.col("key2")).alias("key2"))
    # A label is the number of the first row of its component.
    kept = F.when(F.col("label").isNull(), True).when(F.col("component").isNull(), F.col("row") == F.col("label"))
    return found.join(joined, ["key", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        kept.otherwise(F.col("component").eqNullSafe(F.col("id"))).alias("kept"),
    )


def _full_sets(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(id, members): the whole set of each class in ``wanted``, under the number of its first row."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches):
            sets = word_group_sets(batch.column(1).to_pylist(), words)
            keys = np.array([set_key(s) for s in sets], np.uint64).view(np.int64)
            columns = [*map(pa.array, keys.T), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "key2", "members"])

    sets = rows.where(may_hold(bitmap(wanted.select("mark")), F.col("mark"))).mapInArrow(full_sets, "key long, key2 long, members array<long>")
    # Rows equal in id and text pass together; one set of each class is enough.
    sets = sets.groupBy("key", "key2").agg(F.first("members").alias("members"))
    return stored(sets.join(wanted.select("key", "key2", F.col("row").alias("id")), ["key", "key2"]).select("id", "members"), "sets")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` with what each set of b has and lacks beside that of a, the count of both (``apart``) and whether they are linked."""
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "compared")
    sets = sets.where(may_hold(bitmap(ids), F.col("id")))  # only the sets of these pairs are shuffled
    both = pairs.join(sets.select(F.col("id").alias("b"), F.col("members").alias("b_set")), "b")
    both = both.join(sets.select(F.col("id").alias("a"), F.col("members").alias("a_set")), "a")
    both = both.withColumn("more", F.array_except("b_set", "a_set")).withColumn("less", F.array_except("a_set", "b_set")).drop("a_set", "b_set")
    both = both.withColumn("apart", F.size("more") + F.size("less"))
    return both.withColumn("linked", F.expr(f"apart * {100 + percent} <= (n + a_n) * {100 - percent}"))


def _places(found: DataFrame, labels: DataFrame) -> DataFrame:
    """(bucket, id, n, weight, label, far, core, left, over): each set under the first of its differences from its leader."""
    rows = found.join(labels, found.b == labels.node, "left").withColumn("label", F.coalesce("label", "b"))
    rows = rows.select("a", "b", "n", "weight", "label", (~F.col("linked")).alias("far"), "apart", "core", "over", F.posexplode("first").alias("place", "member"))
    return rows.select(
        F.xxhash64("a", "member").alias("bucket"), F.col("b").alias("id"), "n", "weight", "label", "far",
        (F.col("place") < F.col("core")).alias("core"), (F.col("apart") - F.col("place")).alias("left"), "over",
    )


def _join_members(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, label) for the classes in ``members`` (bucket, id, n, weight) that have links within their buckets.

    Let a and b differ from their leader in d(a) and d(b) members, s of them the
    same. Then a and b differ in d(a) + d(b) - 2 s members, and are linked if
    that is at most r (n(a) + n(b)), r being (100 - percent) / (100 + percent).
    Where one of them isn't linked with the leader, s is more than half of
    d(b) + r (n(leader) - n(b)), and at least d(a) - r (n(a) + n(b)). So in any
    one order of the differences the first that they share is among the first
    of both.
    """
    spark, whole, part = members.sparkSession, 100 + percent, 100 - percent
    links = spark.createDataFrame([], "a long, b long")
    labels = spark.createDataFrame([], "node long, label long")
    most_far = FEW
    while True:
        # Leaders come in order of their weight: those of later turns have less, so that no two sets are compared for ever.
        leaders = members.groupBy("bucket").agg(F.max(F.struct("weight", "id", "n")).alias("leader"))
        pairs = members.join(leaders, "bucket").where("id != leader.id")
        pairs = stored(pairs.select(F.col("leader.id").alias("a"), F.col("leader.n").alias("a_n"), F.col("id").alias("b"), "n", "weight").distinct(), "pairs")
        found = _compared(pairs, sets, percent)
        core = F.expr(f"apart - (apart * {whole} + (a_n - n) * {part}) div {2 * whole}")
        most = F.expr(f"(n + n * 100 div {percent}) * {part} div {whole} + 1")
        found = found.withColumn("core", F.least(core, most)).withColumn("over", F.expr(f"apart * {whole} - n * {part}"))
        first = F.slice(F.concat("more", "less"), F.lit(1), F.when(F.col("linked"), F.col("core")).otherwise(F.least(most, "apart")).cast("int"))
        found = stored(found.select("a", "b", "n", "weight", "linked", "apart", "core", "over", first.alias("first")), "differences")
        new = found.where("linked").select("a", "b")
        if new.limit(1).count():
            links = links.union(new)
            labels = components(links)

        places = _places(found, labels)
        shared = places.groupBy("bucket").agg(
            F.count("*").alias("size"), F.count_if("far").alias("n_far"), F.max("core").alias("any"), F.min("label").alias("low"), F.max("label").alias("high")
        )
        shared = stored(shared.where("size > 1 and n_far > 0 and any and low != high").select("bucket", "n_far"), "buckets")
        places = stored(places.where(may_hold(bitmap(shared.select("bucket")), F.col("bucket"))).join(shared, "bucket"), "members")
        # Where few sets are far from the leader, these meet all others; elsewhere a new leader joins what is alike.
        few = places.where(F.col("n_far") <= most_far)
        one, other = few.where("far").alias("one"), few.alias("other")
        meet = F.expr(
            "one.bucket = other.bucket and one.label != other.label and (not other.far or one.id < other.id)"
            f" and 100 * least(one.n, other.n) >= {percent} * greatest(one.n, other.n)"
            f" and {2 * whole} * least(one.left, other.left) >= one.over + other.over"
        )
        pairs = one.join(other, meet).select(F.col("one.id").alias("a"), F.col("one.n").alias("a_n"), F.col("other.id").alias("b"), F.col("other.n").alias("n"))
        pairs = stored(pairs.distinct(), "pairs")
        last = stored(_compared(pairs, sets, percent).where("linked").select("a", "b"), "links")
        members = places.where(F.col("n_far") > most_far).select("bucket", "id", "n", "weight")
        if last.limit(1).count():
            links = links.union(last)
            labels = components(links)
        if not members.limit(1).count():
            return labels
        most_far *= FEW
