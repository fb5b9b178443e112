"""Remove passages that occur more than once, within a document or across documents.

A passage is any string of ``length`` bytes. Every such string is filed under
the smallest hash of the short strings in it, so equal passages are filed alike;
neighbours under one hash form a segment. Most repeats show in equal segments
and are found by counting hashes. Where unequal segments share a hash, their
bytes go to one shard, whose suffix array, built by induced sorting, and common
prefixes tell which strings occur twice. A shard too large for one task has its
strings counted by hash instead. Texts that hold no repeat are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .bpe import slices
from .hashing import Stretches
from .membership import bitmap, may_hold
from .storage import stored
from .suffixes import common_prefixes, suffix_array

#: Bytes of the short strings.
ANCHOR = 64
#: Bytes sorted together at most, and strings looked at together.
SHARD_BYTES = 4 << 20
PIECE = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of strings filed under one anchor: first start, number of strings, the anchor's and the run's hash."""
    parts = []
    width = length - ANCHOR + 1
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        hashes = Stretches(piece)
        at = np.arange(len(piece) - ANCHOR + 1)
        short = hashes(at, at + ANCHOR)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        marked = np.full(-(-len(at) // width) * width, ~np.uint64(0))
        marked[: len(at)] = (short & ~_PLACE) | at.astype(np.uint64)
        blocks = marked.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        count = len(piece) - length + 1
        lowest = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
        starts = np.flatnonzero(np.diff(lowest, prepend=~lowest[:1]))
        ends = np.append(starts[1:], count)
        anchors = short[(lowest[starts] & _PLACE).astype(np.int64)]
        parts.append((begin + starts, ends - starts, anchors, hashes(starts, ends + length - 1)))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 4


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, where strings of ``length`` bytes start that occur at another place in the pieces too."""
    data = np.frombuffer(b"\0".join(pieces), np.uint8)
    shared = common_prefixes(data, suffix_array(data), length) >= length
    # Strings that would run over the end of their piece are none; their like may still lie within others.
    out, begin = [], 0
    for piece in pieces:
        out.append(np.flatnonzero(shared[begin : begin + max(0, len(piece) - length + 1)]))
        begin += len(piece) + 1
    return out


def _runs(starts: np.ndarray) -> list[dict[str, int]]:
    """Runs of consecutive numbers, ends exclusive."""
    cuts = np.flatnonzero(np.diff(starts) != 1) + 1
    return [{"first": int(r[0]), "last": int(r[-1]) + 1} for r in np.split(starts, cuts) if len(r)]


def _compare_segments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sort the bytes of whole anchors' segments, several anchors together; rows come in order of anchor."""
    runs = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def compare(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([r[2] for r in rows], length)
        columns = [pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]), pa.array([_runs(f) for f in found], runs)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "segment", "runs"])

    held: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > SHARD_BYTES // 4 and row[0] != held[-1][0]:
                yield compare(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield compare(held)


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """The runs of ``_compare_segments`` for anchors with more bytes than a task should hold."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = np.arange(len(piece) - length + 1)
                found = Stretches(np.frombuffer(piece, np.uint8))(at, at + length).view(np.int64)
                columns = [pa.array([anchor] * len(at)), pa.array([segment] * len(at)), pa.array(at), pa.array(found)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "segment", "first", "string"])

    strings = stored(pieces.mapInArrow(hashes, "anchor long, segment long, first long, string long"), "strings")
    twice = strings.groupBy("string").count().where("count > 1").select("string")
    run = F.struct(F.col("first").cast("int").alias("first"), (F.col("first") + 1).cast("int").alias("last"))
    return strings.join(twice, "string").groupBy("anchor", "segment").agg(F.collect_list(run).alias("runs"))


def find_repeats(rows: DataFrame, length: int) -> DataFrame:
    """(row_key, spans): for each text of (row_key, text) that holds repeats, the byte ranges they cover."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts])
            first, count, anchor, segment = segments(np.frombuffer(b"".join(texts), np.uint8), length)
            # Cut the runs where a string would reach into the next text.
            text = np.searchsorted(ends, first, side="right")
            whole = first + count + length - 1 <= ends[np.minimum(text, len(ends) - 1)]
            extra = []
            for i in np.flatnonzero(~whole):
                data, t = None, int(text[i])
                while t < len(texts) and ends[t] - len(texts[t]) < first[i] + count[i]:
                    begin = max(int(first[i]), int(ends[t]) - len(texts[t]))
                    stop = min(int(first[i] + count[i]), int(ends[t]) - length + 1)
                    if stop > begin:
                        offset = begin - int(ends[t]) + len(texts[t])
                        data = np.frombuffer(texts[t], np.uint8)[offset : offset + stop - begin + length - 1]
                        extra.append((t, offset, stop - begin, anchor[i], Stretches(data)(np.array([0]), np.array([len(data)]))[0]))
                    t += 1
            keys = np.array(batch.column(0).to_pylist(), np.int64)
            start = first - np.append(0, ends)[text]
            columns = [x[whole] for x in (text, start, count, anchor, segment)]
            if extra:
                columns = [np.concatenate([c, np.array(e).astype(c.dtype)]) for c, e in zip(columns, zip(*extra, strict=True), strict=True)]
            text, start, count, anchor, segment = columns
            arrays = [keys[text], start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), segment.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, arrays)], ["row_key", "start", "n", "anchor", "segment"])

    filed = stored(rows.mapInArrow(file, "row_key long, start int, n int, anchor long, segment long"), "segments")
    twice = stored(filed.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    filed = stored(filed.where(may_hold(bitmap(twice), F.col("anchor"))).join(twice, "anchor"), "shared-segments")

    kinds = filed.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "n")).alias("at"))
    kinds = stored(kinds.select("anchor", "segment", "copies", "at.*"), "segment-kinds")
    whole = kinds.where("copies > 1").select("anchor", "segment", F.array(F.struct(F.lit(0).alias("first"), F.col("n").alias("last"))).alias("runs"))
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + length - 1).alias("bytes")).where("kinds > 1")
    asked = kinds.join(mixed, "anchor").groupBy("row_key").agg(F.collect_list(F.struct("anchor", "segment", "start", "n", "bytes", "copies")).alias("asked"))
    asked = stored(asked, "asked-segments")
    texts = rows.where(may_hold(bitmap(asked.select("row_key")), F.col("row_key"))).join(asked, "row_key").dropDuplicates(["row_key"])
    piece = F.substring(F.col("text").cast("binary"), F.col("asked.start") + 1, F.col("asked.n") + length - 1)
    pieces = texts.select("text", F.explode("asked").alias("asked")).select("asked.anchor", "asked.segment", piece.alias("piece"), "asked.bytes")
    pieces = stored(pieces, "pieces")
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = pieces.where(F.col("bytes") <= SHARD_BYTES).drop("bytes").repartition(tasks, "anchor").sortWithinPartitions("anchor")
    runs = "array<struct<first:int,last:int>>"
    compared = shards.mapInArrow(lambda batches: _compare_segments(batches, length), f"anchor long, segment long, runs {runs}")
    counted = _count_strings(pieces.where(F.col("bytes") > SHARD_BYTES).drop("bytes"), length)
    found = whole.union(compared.where(F.size("runs") > 0)).union(counted)
    spans = (
        filed.join(found, ["anchor", "segment"])
        .select("row_key", "start", F.explode("runs").alias("run"))
        .select("row_key", F.struct((F.col("start") + F.col("run.first")).alias("start"), (F.col("start") + F.col("run.last") + length - 1).alias("end")).alias("span"))
    )
    return stored(spans.groupBy("row_key").agg(F.collect_set("span").alias("spans")), "repeats")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row; ``kept`` holds the bytes that are left.

    Every byte goes that is covered by a string of ``length`` UTF-8 bytes that
    starts at another place too; all its occurrences go. Null texts are empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # Rows that are alike in id and text share a key, and their places: each is a repeat of the other.
    rows = docs.select(F.xxhash64(F.col(id_col), text).alias("row_key"), text.alias("text"), F.col(id_col).alias("id"))
    spans = find_repeats(rows.select("row_key", "text"), length)
    has_repeats: Column = may_hold(bitmap(spans.select("row_key")), F.col("row_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for text, own in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                data, left, free, removed, runs = text.encode(), [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in own or []):
                    if start > free or not runs:
                        left.append(data[free:start])
                        runs += 1
                    removed += max(0, end - max(start, free))
                    free = max(free, end)
                out.append((len(data), removed, runs, b"".join([*left, data[free:]])))
            columns = [pa.array(x) for x in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    some = rows.where(has_repeats).join(spans, "row_key", "left").select("id", "text", "spans")
    some = some.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    none = rows.where(~has_repeats).select("id", F.octet_length("text").cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.col("text").cast("binary"))
    return some.union(none).withColumnRenamed("id", id_col)
