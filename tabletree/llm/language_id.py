"""Identify the language of texts with one character model per language.

Each language has an interpolated Kneser-Ney model of four letters, learned from
a bounded sample of labelled texts and stored in sorted arrays of packed letter
groups. A text gets the language under which its cross-entropy per letter is
lowest. It is rejected if even that one lies above what calibration texts of the
language show.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import light_slices

ORDER = 4
UNKNOWN = "und"
_BITS = np.uint64(16)
#: Letters in lower case stay, all else separates words.
_IS_LETTER = np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_groups(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of each text packed with the three characters before it, and the text's number."""
    gap = "\0" * (ORDER - 1)
    joined = gap + gap.join((t or "").lower().replace("\0", " ") + "\0" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), "<u4")
    text = np.cumsum(codes == 0) // ORDER
    letter = _IS_LETTER[codes]
    codes = np.where(codes > 0xFFFF, codes & 0x7FFF | 0x8000, codes)  # 16 bits per character
    codes = np.where(letter | (codes == 0), codes, 32)
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes, text = codes[keep].astype(np.uint64), text[keep]
    packed = codes[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= codes[ORDER - 1 - back : len(codes) - back] << (_BITS * np.uint64(back))
    letters = codes[ORDER - 1 :] > 32
    return packed[letters], text[ORDER - 1 :][letters]


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


@dataclass
class LanguageModels:
    """For each order from the longest: sorted keys, log probabilities by language, and the same for contexts."""

    languages: list[str]
    orders: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    floor: float
    limits: np.ndarray | None = None

    def log_probabilities(self, groups: np.ndarray) -> np.ndarray:
        """Natural logarithms, a row for each group and a column for each language."""
        out = np.zeros((len(groups), len(self.languages)), np.float32)
        todo, keys = np.arange(len(groups)), groups
        for order, (known, values, contexts, weights) in zip(range(ORDER, 0, -1), self.orders, strict=True):
            at, hit = _find(known, keys)
            if order == ORDER and hit.all():
                return values[at]
            out[todo[hit]] += values[at[hit]]
            todo, keys = todo[~hit], keys[~hit]
            at, hit = _find(contexts, keys >> _BITS)
            out[todo[hit]] += weights[at[hit]]
            keys = keys & ((np.uint64(1) << (_BITS * np.uint64(order - 1))) - np.uint64(1))
        out[todo] += self.floor
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: cross-entropy per letter under each language, and its number of letters."""
        groups, text = letter_groups(texts)
        sizes = np.bincount(text, minlength=len(texts))[: len(texts)]
        total = np.zeros((len(texts), len(self.languages)))
        if len(groups):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            total[text[starts]] = np.add.reduceat(self.log_probabilities(groups), starts, axis=0, dtype=np.float64)
        return -total / np.maximum(sizes, 1)[:, None], sizes


def fit_counts(counts: pd.DataFrame) -> LanguageModels:
    """Models from the columns lang, letters (packed groups of four) and n."""
    languages = sorted(counts.lang.unique())
    floor = -float(np.log(1 + len(np.unique(counts.letters.to_numpy().astype(np.uint64) & np.uint64(0xFFFF)))))
    levels = []  # by language, from one letter to four: keys, counts
    for lang in languages:
        own = counts[counts.lang == lang]
        keys = own.letters.to_numpy().astype(np.uint64)
        order = np.argsort(keys)
        grams = [(keys[order], own.n.to_numpy(np.float64)[order])]
        for n in range(ORDER - 1, 0, -1):  # shorter groups count the characters met before them
            short = grams[0][0] & ((np.uint64(1) << (_BITS * np.uint64(n))) - np.uint64(1))
            grams.insert(0, tuple(x.astype(t) for x, t in zip(np.unique(short, return_counts=True), (np.uint64, np.float64), strict=True)))
        levels.append(grams)
    orders: list = []
    for n in range(1, ORDER + 1):
        known = np.unique(np.concatenate([g[n - 1][0] for g in levels]))
        contexts = np.unique(known >> _BITS)
        values, weights = np.zeros((len(known), len(languages))), np.zeros((len(contexts), len(languages)))
        lower = LanguageModels(languages, orders[::-1], floor)
        below = known & ((np.uint64(1) << (_BITS * np.uint64(n - 1))) - np.uint64(1))
        for k, grams in enumerate(levels):
            keys, count = grams[n - 1]
            discount = (count == 1).sum() / max(1, (count == 1).sum() + 2 * (count == 2).sum())
            discount = min(max(discount, 0.1), 0.9)
            context = np.searchsorted(contexts, keys >> _BITS)
            total = np.bincount(context, count, len(contexts))
            kinds = np.bincount(context, minlength=len(contexts))
            weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
            direct = np.zeros(len(known))
            direct[np.searchsorted(known, keys)] = (count - discount) / total[context]
            rest = np.exp(_lower(lower, below, n)[:, k])
            values[:, k] = np.log(direct + weight[np.searchsorted(contexts, known >> _BITS)] * rest)
            weights[:, k] = np.log(weight)
        orders.append((known, values.astype(np.float32), contexts, weights.astype(np.float32)))
    return LanguageModels(languages, orders[::-1], floor)


def _lower(models: LanguageModels, keys: np.ndarray, n: int) -> np.ndarray:
    """Log probabilities of the next shorter order; every key has been counted there."""
    if n == 1:
        return np.full((len(keys), len(models.languages)), models.floor)
    known, values, *_ = models.orders[0]
    return values[np.searchsorted(known, keys)]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400) -> LanguageModels:
    """Learn from about ``texts_per_language`` whole texts of each language, chosen by a hash of the text.

    A fifth of them set the limits for rejection and take no part in the counts.
    Copies of a text count once, so that none outweighs the others. Rows without
    a text or a language are left out. Without any such row, or any letter in them,
    the models know no language.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([], [], 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < F.element_at(share, F.col("lang"))).distinct().withColumn("calibrates", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches):
            langs = np.array(batch.column(0).to_pylist(), object)
            groups, text = letter_groups(batch.column(1).to_pylist())
            for lang in {*langs}:
                keys, n = np.unique(groups[langs[text] == lang], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["lang", "letters", "n"])

    learned = sample.where(~F.col("calibrates") | (F.element_at(share, F.col("lang")) == 1)).select("lang", "text")
    counts = learned.mapInArrow(count, "lang string, letters long, n long").groupBy("lang", "letters").agg(F.sum("n").alias("n"))
    counts = counts.toPandas()
    if not len(counts):
        return LanguageModels([], [], 0.0)
    models = fit_counts(counts)
    shown = entropies(sample.where("calibrates").select("text", "lang"), models, "text").where("n_letters > 0")
    names = models.languages
    own = F.element_at("entropies", F.array_position(F.array(*map(F.lit, names)), F.col("lang")).cast("int"))
    medians = [F.median(F.col("entropies")[k]) for k in range(len(names))]
    seen = {lang: rest for lang, *rest in shown.groupBy("lang").agg(F.max(own), F.stddev_pop(own), *medians).collect()}
    # A language's limit lies above its own texts and not below what texts of other languages reach.
    highest = [seen[k][0] + 4 * seen[k][1] if k in seen else np.inf for k in names]
    foreign = [min((m[2 + i] for lang, m in seen.items() if lang != k), default=0.0) for i, k in enumerate(names)]
    models.limits = np.maximum(highest, foreign)
    return models


def entropies(rows: DataFrame, models: LanguageModels, text_col: str) -> DataFrame:
    """``rows`` without the text, with ``entropies`` (one for each language) and ``n_letters``."""
    shared = rows.sparkSession.sparkContext.broadcast(models)
    others = [c for c in rows.columns if c != text_col]
    rows = rows.select(*others, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in light_slices(batches):
            found, sizes = shared.value.cross_entropy(batch.column(len(others)).to_pylist())
            columns = [*batch.columns[:-1], pa.array([*found], pa.list_(pa.float64())), pa.array(sizes.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, [*others, "entropies", "n_letters"])

    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("entropies", T.ArrayType(T.DoubleType())), T.StructField("n_letters", T.LongType())])
    return rows.mapInArrow(score, schema)


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, rejected) for every row.

    ``score`` is the share of the best language in the likelihood of the text.
    Texts that are null or have no letter get the language ``und``, score 0 and
    are rejected, and so are all texts if the models know no language. Equal
    entropies go to the first language by name.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    if not models.languages:
        return rows.select(F.col("id").alias(id_col), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    rows = entropies(rows, models, "text")
    best = F.array_min("entropies")
    place = F.array_position("entropies", best).cast("int")
    limits = F.array(*[F.lit(float(x)) for x in (models.limits if models.limits is not None else [np.inf] * len(models.languages))])
    odds = F.aggregate("entropies", F.lit(0.0), lambda total, e: total + F.exp((best - e) * F.col("n_letters")))
    blank = F.col("n_letters") == 0
    return rows.select(
        F.col("id").alias(id_col),
        F.when(blank, UNKNOWN).otherwise(F.element_at(F.array(*map(F.lit, models.languages)), place)).alias("lang_pred"),
        F.when(blank, 0.0).otherwise(1 / odds).alias("score"),
        (blank | (best > F.element_at(limits, place))).alias("rejected"),
    )
