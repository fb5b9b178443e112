"""Find words that repeat with a period, and collapse such runs to one turn.

A run is a stretch of words in which those ``q`` places apart are equal, ``q``
being its smallest period, that no neighbouring word prolongs. Only runs of
``REPEATS`` periods and ``SHORTEST`` words count. Each of their words therefore
occurs ``REPEATS`` times within the run. So a text is split at all rarer words,
the pieces are split by their own counts, and so on until nothing changes. What
is left, little in ordinary texts, is scanned lag by lag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .bpe import slices

REPEATS, SHORTEST = 4, 6
_WORD = re.compile("[^\x20\x09-\x0d]+")


def surviving(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """Stretches [start, end) of the numbered ``words`` that may hold runs; ``texts`` numbers each word's text."""
    place, part = np.arange(len(words)), texts
    while len(place):
        _, word, count = np.unique(part * (words.max() + 1) + words[place], return_inverse=True, return_counts=True)
        keep = count[word] >= REPEATS
        place, part = place[keep], part[keep]
        new = (np.diff(place, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0)
        part = np.cumsum(new) - 1
        long = np.bincount(part)[part] >= SHORTEST if len(part) else new
        if keep.all() and long.all():
            starts = np.flatnonzero(new)
            return list(zip(place[starts].tolist(), (place[np.append(starts[1:], len(place)) - 1] + 1).tolist()))
        place, part = place[long], part[long]
    return []


def possible_lags(words: np.ndarray) -> Iterator[np.ndarray]:
    """(place, lag) pairs by rising lag, at least one within each run of period ``lag``.

    A run of a period from z to 2z - 1 holds a multiple of z where z words equal
    those one period later. Equal stretches of z words have equal names, and the
    names of 2z words come from those of z, so no hash can confuse them.
    """
    names, z = words, 1
    while REPEATS * z <= len(words):
        at, lag = np.arange(0, len(names), z)[:, None], np.arange(z, 2 * z)
        later = at + lag
        inside = later < len(names)
        equal = inside & (names[np.where(inside, later, 0)] == names[at])
        at, lag = np.nonzero(equal)
        yield np.stack([at * z, lag + z], axis=1)[np.argsort(lag, kind="stable")]
        if len(names) <= z:
            return
        names = np.unique(names[:-z] * (names.max() + 1) + names[z:], return_inverse=True)[1]
        z *= 2


def runs_of(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in one stretch of numbered words."""
    found: dict[tuple[int, int], int] = {}
    # The period and end of the run found last at each place: its multiples aren't scanned again.
    period, end = np.ones(len(words), np.int64), np.zeros(len(words), np.int64)
    for pairs in possible_lags(words):
        scanned = 0
        for at, lag in pairs.tolist():
            if lag == scanned or (at + lag <= end[at] and lag % period[at] == 0):
                continue
            scanned = lag
            edge = np.diff((words[:-lag] == words[lag:]).astype(np.int8), prepend=0, append=0)
            starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + lag
            long = ends - starts >= max(SHORTEST, REPEATS * lag)
            for start, stop in zip(starts[long].tolist(), ends[long].tolist()):
                if (start, stop) not in found:
                    found[start, stop] = lag
                    period[start:stop], end[start:stop] = lag, stop
    return sorted(((start, stop - start, lag) for (start, stop), lag in found.items()), key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for every row.

    ``runs`` lists (start, length, period) in words by start, then period.
    ``collapsed`` holds the text's words, one blank apart, without those that
    stand behind the first period of a run. Words are set apart by blanks, tabs
    and line breaks. Null texts and texts without words have no runs and an empty
    ``collapsed``. Other columns are left out, so their names can't clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([rows.schema["id"], T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    arrow_runs = pa.list_(pa.struct([(name, pa.int64()) for name in run.names]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [_WORD.findall(t or "") for t in batch.column(1).to_pylist()]
            number: dict[str, int] = {}
            words = np.array([number.setdefault(w, len(number)) for text in texts for w in text], np.int64)
            sizes = [len(text) for text in texts]
            first = np.cumsum([0, *sizes])
            runs: list[list[dict]] = [[] for _ in texts]
            kept = np.ones(len(words), bool)
            for start, end in surviving(words, np.repeat(np.arange(len(texts)), sizes)):
                text = int(np.searchsorted(first, start, side="right")) - 1
                stretch = np.unique(words[start:end], return_inverse=True)[1]
                for at, length, period in runs_of(stretch):
                    kept[start + at + period : start + at + length] = False
                    runs[text].append({"start": start + at - int(first[text]), "length": length, "period": period})
            collapsed = [
                " ".join(w for w, k in zip(text, kept[f : f + len(text)].tolist()) if k) if runs_ else " ".join(text)
                for text, runs_, f in zip(texts, runs, first.tolist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, arrow_runs), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
