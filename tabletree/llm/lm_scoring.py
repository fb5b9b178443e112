"""Score texts with a hashed maximum-entropy language model.

A token is a word in lower case or the end of a text. Its probability is that of
its class given the two tokens before it, times that of the word in its class.
Classes are the commonest word endings. The class model is a softmax over hashed
features of the last token (n-gram) and the one before it (skip); Spark sums
each step's gradient terms over the texts. Words in a class are weighed by their
counts in all training texts.

The counts grow with the texts, so only the most frequent words, as many as
``HEAD`` allows, are sent to every task; all other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import Stretches
from .storage import stored

#: Words sent to every task at most: 12 MB.
HEAD = 1_000_000
CLASSES, SLOTS, STEPS = 32, 1024, 4
#: Texts and tokens looked at together.
TEXTS, TOKENS = 2048, 1 << 15
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_ENDING = np.uint64(0xFFFF)
#: The end of a text; no word has its last two bytes.
END = np.uint64(0x5EED << 16)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens in order, and the text of each; a key's low 16 bits are the word's last two bytes."""
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8).copy()
    data[(data >= 65) & (data <= 90)] += 32
    edge = np.diff(_BLANK[data].astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    last = data[ends - 1].astype(np.uint64) | np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64) << np.uint64(8)
    text = np.searchsorted(np.cumsum([len(e) + 1 for e in encoded]), starts, side="right")
    keys = np.full(len(starts) + len(texts), END)
    keys[np.arange(len(starts)) + text] = (Stretches(data)(starts, ends) & ~_ENDING) | last
    sizes = np.bincount(text, minlength=len(texts)) + 1
    return keys, np.repeat(np.arange(len(texts)), sizes)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS):
            yield batch.slice(start, TEXTS)


@dataclass
class ClassModel:
    """The softmax over classes: class of each word ending, weights by feature slot, and each class's log10 total."""

    class_of: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    totals: np.ndarray

    def contexts(self, keys: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Piece by piece: classes, both feature slots and class probabilities of the tokens."""
        slot = (keys >> np.uint64(20)).astype(np.int64) % (SLOTS - 1) + 1
        before, skip = np.zeros(len(keys), np.int64), np.full(len(keys), SLOTS)
        same = text[1:] == text[:-1]
        before[1:] = np.where(same, slot[:-1], 0)
        same = text[2:] == text[:-2]
        skip[2:] += np.where(same, slot[:-2], 0)
        classes = self.class_of[(keys & _ENDING).astype(np.int64)]
        for at in range(0, len(keys), TOKENS):
            a, b = before[at : at + TOKENS], skip[at : at + TOKENS]
            odds = self.weights[a] + self.weights[b]
            odds += self.bias
            np.exp(odds, out=odds)
            odds /= odds.sum(axis=1, keepdims=True)
            yield classes[at : at + TOKENS], a, b, odds

    def log10_classes(self, keys: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Of each token: log10 of its class's probability, less the log10 total of the class."""
        parts = [np.log10(p[np.arange(len(c)), c]) - self.totals[c] for c, _, _, p in self.contexts(keys, text)]
        return np.concatenate(parts) if parts else np.zeros(0)


@dataclass
class LanguageModel:
    classes: ClassModel
    counts: DataFrame  # word, n
    n_tokens: int
    n_words: int
    head: tuple[np.ndarray, np.ndarray]
    least_in_head: int


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of the one text column; the end of each text counts as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            words, n = np.unique(tokens(batch.column(0).to_pylist())[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _step(texts: DataFrame, model: ClassModel) -> np.ndarray:
    """Observed and expected number of each class beside each feature."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names = [f"{kind}{c}" for kind in "oe" for c in range(CLASSES)]

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 * SLOTS, 2 * CLASSES))
        for batch in _batches(batches):
            for classes, *slots, expected in shared.value.contexts(*tokens(batch.column(0).to_pylist())):
                for slot in slots:
                    observed = np.bincount(slot * CLASSES + classes, minlength=2 * SLOTS * CLASSES)
                    total[:, :CLASSES] += observed.reshape(-1, CLASSES)
                    order = np.argsort(slot.astype(np.uint16), kind="stable")
                    starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
                    total[slot[order[starts]], CLASSES:] += np.add.reduceat(expected[order], starts, axis=0)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows, c].astype(np.float32)) for c in range(2 * CLASSES))], ["slot", *names])

    rows = texts.mapInArrow(gradient, "slot long, " + ", ".join(f"{n} float" for n in names))
    out = np.zeros((2 * SLOTS, 2, CLASSES))
    sums = rows.groupBy("slot").agg(*map(F.sum, names)).toArrow()  # a row per slot at most
    slot, *sums = (c.to_numpy() for c in sums.columns)
    out[slot] = np.stack(sums, axis=1).reshape(-1, 2, CLASSES)
    return out


def fit(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from every row. Null texts count as empty: they have an end and no words."""
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    counts = stored(count_words(texts), "word-counts")
    endings = counts.groupBy(F.col("word").bitwiseAND(0xFFFF).alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    ending, n, words = (c.to_numpy() for c in endings.toArrow().columns)  # 65,536 rows at most
    order = np.lexsort((ending, -n, ending != 0))
    class_of = np.full(1 << 16, CLASSES - 1)
    class_of[ending[order]] = np.minimum(np.arange(len(order)), CLASSES - 1)
    sums = np.stack([np.bincount(class_of[ending], of, CLASSES) for of in (n, words)], axis=1)
    # Unseen words have the weight of one more occurrence in each class.
    model = ClassModel(class_of, np.log(sums[:, 0] + 1).astype(np.float32), np.zeros((2 * SLOTS, CLASSES), np.float32), np.log10(sums.sum(axis=1) + 1))
    model.bias -= np.log(sums[:, 0].sum() + CLASSES).astype(np.float32)
    part = F.pmod(F.xxhash64("text"), F.lit(STEPS))
    for step in range(STEPS):  # each text takes part in one step
        observed, expected = np.moveaxis(_step(texts.where(part == step), model), 1, 0)
        # The gradient is observed less expected; as a ratio, halved for two features, no step overshoots.
        model.weights += (0.5 * np.log((observed + 5) / (expected + 5))).astype(np.float32)

    by_count = counts.groupBy("n").agg(F.count("*").alias("words"))
    frequent = by_count.groupBy(F.floor(F.log2("n") * 8).alias("level")).agg(F.min("n").alias("n"), F.sum("words").alias("words"))
    least, held = 1 << 62, 0
    for row in sorted(frequent.collect(), key=lambda r: -r["n"]):  # a few hundred levels at most
        held += row["words"]
        if held > HEAD:
            break
        least = row["n"]
    top = counts.where(F.col("n") >= least).toArrow()
    head = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(head[0])
    return LanguageModel(model, counts, int(sums[:, 0].sum()), int(sums[:, 1].sum()), (head[0][order], head[1][order]), least)


def score(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every row, scores as log10 probabilities of the whole text.

    ``base_score`` takes the tokens one by one with one added to each count. A
    null text is empty: its only token is the end.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = rows.sparkSession.sparkContext.broadcast((model.classes, *model.head))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, known, counts = shared.value
        for batch in _batches(batches):
            keys, text = tokens(batch.column(1).to_pylist())
            words, at = np.unique(keys, return_inverse=True)
            place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            hit = known[place] == words if len(known) else np.zeros(len(words), bool)
            weight = np.zeros(len(words))
            weight[hit] = np.log10(counts[place[hit]] + 1)
            n = batch.num_rows
            rest = ~hit[at]
            bounds = np.concatenate([[0], np.cumsum(np.bincount(text[rest], minlength=n))]).astype(np.int32)
            columns = [
                np.bincount(text, minlength=n),
                np.bincount(text[~rest], minlength=n),
                np.bincount(text, weight[at], n),
                np.bincount(text, classes.log10_classes(keys, text), n),
            ]
            others = pa.ListArray.from_arrays(pa.array(bounds), pa.array(keys[rest].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns), others], ["id", "n_tokens", "n_known", "words", "classes", "others"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(sums, f"id {kind}, n_tokens long, n_known long, words double, classes double, others array<long>")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "text-sums")
    rare = model.counts.where(F.col("n") < model.least_in_head)
    others = found.select("row", F.explode("others").alias("word")).join(rare, "word")
    others = others.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_words"))
    words = F.col("words") + F.coalesce("more_words", F.lit(0.0))
    return found.drop("others").join(others, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (words - F.col("n_tokens") * F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))).alias("base_score"),
        (words + F.col("classes")).alias("score"),
    )
