"""Rank all documents for many queries by the terms they share, best first.

Documents are cut into blocks. A block holds, for each term of the queries, the
documents with that term and what it adds to their scores, with a sparse table
that gives the largest of these impacts between any two documents at once. The
sum of the largest impacts of a query's terms bounds every document of an
interval. The search takes the intervals of the highest bounds, splits each at
the document of its largest impact, scores that document, and ends once no
interval can hold a better one than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Documents of a block at most.
BLOCK = 5_000
#: Terms of the queries that one pass over the documents serves; more queries take more passes.
TERMS_A_PASS = 500_000
#: Intervals that are split at a time.
AT_ONCE = 256
#: Bytes of terms: digits, letters and all of other characters' UTF-8; A-Z in lower case, all others become blanks.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

_BLOCK_SCHEMA = "ids array<long>, n_terms array<int>, terms array<int>, found_in array<int>, docs array<int>, times array<int>, n_docs long, n_all long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item, term, times) for the terms of each query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                terms, times = np.unique(np.array(terms_of(text), object), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(terms), pa.int64()), pa.array(terms, pa.binary()), pa.array(times, pa.int64())], ["item", "term", "times"]
                )

    rows = queries.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).cast("string").cast("binary").alias("text"))
    return rows.where("item is not null").mapInArrow(split, "item long, term binary, times long").groupBy("item", "term").agg(F.sum("times").alias("times"))


def _blocks(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """One row per block of documents: their ids and lengths, and where the numbered terms occur."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, texts = batch.column(0)[start : start + BLOCK], batch.column(1)[start : start + BLOCK]
                lengths, found = [], []
                for text in texts:
                    terms = terms_of(text.as_py())
                    lengths.append(len(terms))
                    found.append(np.fromiter(map(number.get, terms, repeat(-1)), np.int64, len(terms)))
                term, doc = np.concatenate(found), np.repeat(np.arange(len(ids)), lengths)
                pairs, times = np.unique(term[term >= 0] * len(ids) + doc[term >= 0], return_counts=True)
                terms, found_in = np.unique(pairs // len(ids), return_counts=True)
                lists = [lengths, terms, found_in, pairs % len(ids), times]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids.to_pylist()], pa.list_(pa.int64())),
                        *[pa.array([np.asarray(v, np.int32)], pa.list_(pa.int32())) for v in lists],
                        pa.array([np.count_nonzero(lengths)], pa.int64()),
                        pa.array([sum(lengths)], pa.int64()),
                    ],
                    ["ids", "n_terms", "terms", "found_in", "docs", "times", "n_docs", "n_all"],
                )

    return docs.mapInArrow(collect, _BLOCK_SCHEMA)


class Block:
    """Posting lists of one block, each with its range-maximum table, all in one row of numbers."""

    def __init__(self, terms: np.ndarray, found_in: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int, n_terms: int):
        ends = np.zeros(n_terms + 1, np.int64)
        ends[terms + 1] = found_in
        self._first = np.cumsum(ends)
        self._docs, self._impacts, self._n_docs = docs, impacts, n_docs
        # Row k gives the place of the largest impact among 2**k postings from each place on.
        self._largest = [np.arange(len(docs), dtype=np.int32)]
        width = 1
        while 2 * width <= max(found_in, default=0):
            last = self._largest[-1]
            one, other = last, np.append(last[width:], last[-width:])
            self._largest.append(np.where(impacts[one] >= impacts[other], one, other))
            width *= 2
        self._largest = np.stack(self._largest)

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and documents of the ``k`` best of at least ``least``; of equal scores, the first documents."""
        held = self._first[terms + 1] > self._first[terms]
        terms, times = terms[held], times[held][:, None]
        scores, found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return scores, found
        # place[t, d]: the first posting of term t in document d or behind it.
        firsts, sizes = self._first[terms], self._first[terms + 1] - self._first[terms]
        place = np.zeros((len(terms), self._n_docs + 1), np.int32)
        postings = np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
        place[np.repeat(np.arange(len(terms)), sizes), self._docs[postings] + 1] = 1
        place = np.cumsum(place, axis=1, out=place) + firsts[:, None]

        def bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            """(bound, document of the largest impact, left, right) for intervals [left, right) that can still win."""
            start, stop = place[:, left], place[:, right]
            row = np.frexp(np.maximum(stop - start, 1))[1] - 1
            one = self._largest[row, np.minimum(start, len(self._docs) - 1)]
            other = self._largest[row, np.maximum(stop - (1 << row), 0)]
            most = np.where(self._impacts[one] >= self._impacts[other], one, other)
            impact = np.where(stop > start, self._impacts[most], 0) * times
            top = impact.argmax(axis=0)
            bound = impact.sum(axis=0)
            new = np.stack([bound, self._docs[most[top, np.arange(len(left))]], left, right])
            return new[:, bound >= max(least, 1)]

        open_ = bounds(np.array([0]), np.array([self._n_docs]))
        while open_.shape[1]:
            if open_.shape[1] > AT_ONCE:
                order = np.argpartition(-open_[0], AT_ONCE)
                now, open_ = open_[:, order[:AT_ONCE]], open_[:, order[AT_ONCE:]]
            else:
                now, open_ = open_, open_[:, :0]
            _, middle, left, right = now
            at = place[:, middle]
            score = (np.where(place[:, middle + 1] > at, self._impacts[np.minimum(at, len(self._docs) - 1)], 0) * times).sum(axis=0)
            scores, found = np.append(scores, score), np.append(found, middle)
            order = np.lexsort((found, -scores))[:k]
            scores, found = scores[order], found[order]
            if len(scores) == k:
                least = max(least, int(scores[-1]))
                open_ = open_[:, open_[0] >= least]
            left, right = np.append(left, middle + 1), np.append(middle, right)
            some = left < right
            if some.any():
                open_ = np.append(open_, bounds(left[some], right[some]), axis=1)
        good = scores >= max(least, 1)
        return scores[good], found[good]


def _search(blocks: DataFrame, weights: np.ndarray, n_docs: int, n_all: int, items: list[tuple[int, np.ndarray, np.ndarray]], k: int) -> DataFrame:
    """(item, id, score): the best documents of each task's blocks for each item."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(len(items), np.int64)  # the k-th best score of earlier blocks
        best = [np.zeros(0, np.int64)] * len(items)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column(0)[row].values
                lengths, terms, found_in, docs, times = (batch.column(c)[row].values.to_numpy() for c in range(1, 6))
                # Documents in the order of their ids, those without one last, so that ties fall to the first.
                order = np.lexsort((ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)))
                rank = np.empty(len(ids), np.int64)
                rank[order] = np.arange(len(ids))
                by_id = np.lexsort((rank[docs], np.repeat(terms, found_in)))
                docs, times = rank[docs][by_id], times[by_id].astype(np.int64)
                shortness = 100 - 75 + 75 * lengths[order].astype(np.int64) * n_docs // max(n_all, 1)
                impacts = np.repeat(weights[terms], found_in) * (1_000_000_000 * times // (1000 * times + 8 * shortness[docs]))
                if not len(docs):
                    continue
                block, names = Block(terms, found_in, docs, impacts, len(ids), len(weights)), ids.take(pa.array(order))
                for i, (item, item_terms, item_times) in enumerate(items):
                    scores, found = block.best(item_terms, item_times, k, int(least[i]))
                    if len(scores):
                        best[i] = -np.sort(-np.append(best[i], scores))[:k]
                        least[i] = best[i][-1] if len(best[i]) == k else 0
                        yield pa.RecordBatch.from_arrays([pa.array([item] * len(scores), pa.int64()), names.take(pa.array(found)), pa.array(scores)], ["item", "id", "score"])

    return blocks.mapInArrow(search, "item long, id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, rank, id, score): the ``k`` documents that score highest for each query, if above 0.

    Terms are stretches of letters and digits, A-Z in lower case; all characters
    beyond ASCII belong to terms. Rare terms count for more, repeats within a
    document for ever less, and more so in long documents. Equal scores go by
    rising id, null ids last. Null and empty texts have no terms: such a document
    is never found and doesn't count, such a query finds nothing. Queries need an
    id; several rows of one id are one query. Repeated documents are ranked each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    wanted = stored(_query_terms(queries, item_col, text_col), "query-terms")
    passes = max(1, math.ceil(wanted.count() / TERMS_A_PASS))
    results = spark.createDataFrame([], "item long, id long, score long")
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toPandas()
        terms = {term: i for i, term in enumerate(part["term"].map(bytes).unique())}
        part["number"] = part["term"].map(bytes).map(terms).astype("int64")
        items = [(int(item), of["number"].to_numpy(), of["times"].to_numpy(np.int64)) for item, of in part.groupby("item")]
        blocks = stored(_blocks(rows, terms), "postings")
        size = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_all"), F.lit(0))).first()
        spread = blocks.select(F.explode(F.arrays_zip("terms", "found_in")).alias("t")).groupBy("t.terms").agg(F.sum("t.found_in").alias("df"))
        weights = np.zeros(len(terms), np.int64)
        for term, df in spread.toPandas().itertuples(index=False):
            weights[term] = math.floor(1000 * math.log((2 * size[0] + 2) / (2 * df + 1)))
        results = results.unionByName(_search(blocks, weights, *size, items, k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = results.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


#: The same ranking of ``documents`` for ``benchmark``, for small tables.
RANK_FOR_BENCHMARK = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), asked as (
    select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), sizes as (
    select doc_id, count(*)::bigint as n from words group by doc_id
), whole as (
    select count(*)::bigint as n_docs, sum(n)::bigint as n_all from sizes
), counts as (
    select doc_id, term, count(*)::bigint as tf from words group by doc_id, term
), weights as (
    select term, floor(1000 * ln((2 * any_value(n_docs) + 2)::double / (2 * count(*) + 1)::double))::bigint as w
    from counts, whole group by term
), scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_docs) // n_all))))::bigint as score
    from asked join counts using (term) join weights using (term) join sizes using (doc_id), whole
    group by item_id, doc_id
)
select item_id, row_number() over (partition by item_id order by score desc, doc_id)::int as rank, doc_id, score
from scores where score > 0
qualify rank <= 10
"""
