"""BPE encoding and decoding with a tokenization automaton.

The merge list of a tokenizer file is compiled into a deterministic automaton
over tokens: every token has a state, and an arc leaves a state for each token
that may follow it in a correct tokenization. One gadget is added per merge, in
merge order. The gadget for ``a + b`` takes the arc ``b`` out of the state of
``a``, adds an arc ``ab`` wherever an arc ``a`` leaves, and gives ``ab`` a copy
of the state of ``b``. Copies share their arcs, so the automaton takes one
record per merge. A word then has exactly one accepted path, which the encoder
finds by table-driven transitions; the labels of its arcs are the tokens.

Rules: null texts count as empty and have no tokens. Special tokens of the
tokenizer file are recognised in a text, as its own library does.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import give_back, keep
from .hashing import Stretches

WORD_END = "</w>"
#: Remembered words per Python worker; the memory starts anew beyond it.
REMEMBERED = 200_000
#: Words learned at a time: the tables for them take some 300 bytes a word.
LEARNED = 32_768
#: Bytes of a word that is searched alone.
LONG = 48
#: Rows given back to Spark at a time.
ROWS = 512

#: Texts of these characters only are already normalised but for their case.
_OTHER = re.compile(r"[^\t-\r -~À-ÖØ-öø-ÿ]")
_LETTER = "a-zß-öø-ÿ"
_PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[0-9]|[^\s0-9{_LETTER}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _stretches_of(words: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of words with one blank between them, and where each word starts and ends."""
    data = np.frombuffer(words.encode(), np.uint8)
    blanks = np.flatnonzero(data == 32)
    return data, np.concatenate([[0], blanks + 1]), np.concatenate([blanks, [len(data)]])


class Automaton:
    """The compiled tokenizer. ``definition`` is the text of its JSON file."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model = spec["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("needs a BPE tokenizer with word ends")
        self._definition = definition
        # Normalising and splitting need no vocabulary, which would take memory a second time.
        rules = Tokenizer.from_str(json.dumps({**spec, "added_tokens": [], "post_processor": None, "model": {**model, "vocab": {}, "merges": []}}))
        self._normalizer, self._pre_tokenizer = rules.normalizer, rules.pre_tokenizer
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.labels = [""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for text, token in [*vocabulary.items(), *self.special.items()]:
            self.labels[token] = text
        self._bytes = byte_characters()

        size = len(self.labels)
        self._born, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        self._cut: dict[tuple[int, int], int] = {}
        self._tokens = {x: vocabulary[x] for c in self._bytes for x in (c, c + WORD_END) if x in vocabulary}
        for step, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(step, a, b, vocabulary)
        self._longest = max(len(t.removesuffix(WORD_END)) for t in self._tokens)
        self._tabulate()
        self._words: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Any:
        """The whole tokenizer as its own library has it, loaded when first asked for."""
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self._definition)

    def _add_gadget(self, step: int, a: str, b: str, vocabulary: dict[str, int]) -> None:
        x, y = self._tokens.get(a), self._tokens.get(b)
        if x is None or y is None or not self._follows(x, y, step):
            return  # no path holds this pair, so the merge never applies
        new = vocabulary[a + b]
        self._cut[x, y] = step
        self._born[new], self._left[new], self._right[new] = step, x, y
        self._tokens[a + b] = new

    def _follows(self, x: int, y: int, step: int) -> bool:
        """Whether arc ``y`` leaves the state of ``x`` once the gadgets before ``step`` are in."""
        while True:
            if self._cut.get((x, y), step) < step:
                return False
            older, newer = self._born[x], self._born[y]
            if older < 0 and newer < 0:
                return True
            if newer > older:  # y came where its left part had an arc, after the cut of its own gadget
                y, step = self._left[y], newer + 1
            else:  # the state of x is a copy of its right part's, before the cut
                y = self._left[y] if older == newer else y
                x, step = self._right[x], older

    def word(self, text: str) -> list[int]:
        """Tokens of one pre-split word, given in byte characters; takes steps back where a label was too long."""
        n, path, dead = len(text), [], set()
        at, before, end = 0, -1, min(len(text), self._longest)
        while at < n:
            while end > at:
                token = self._tokens.get(text[at:end] if end < n else text[at:] + WORD_END)
                if token is not None and end not in dead and (before < 0 or self._follows(before, token, 1 << 40)):
                    break
                end -= 1
            if end > at:
                path.append((token, at))
                at, before, end = end, token, min(n, end + self._longest)
            elif path:  # one path only reaches each place, so this place leads nowhere
                dead.add(at)
                end = at - 1
                _, at = path.pop()
                before = path[-1][0] if path else -1
            else:
                raise ValueError(f"the vocabulary can't spell {text!r}")
        return [t for t, _ in path]

    def _tabulate(self) -> None:
        """Tables of the automaton for many words at once: labels by hash, and what each gadget did."""
        byte = {c: b for b, c in enumerate(self._bytes)}
        self._tables = []
        for last in (False, True):
            own = {t.removesuffix(WORD_END): i for t, i in self._tokens.items() if t.endswith(WORD_END) == last}
            data = np.array([byte[c] for t in own for c in t], np.uint8)
            ends = np.cumsum([len(t) for t in own])
            hashes = Stretches(data).raw(ends - np.array([len(t) for t in own]), ends)
            order = np.argsort(hashes)
            self._tables.append((hashes[order], np.array(list(own.values()))[order]))
        pairs = np.array([x << 20 | y for x, y in self._cut], np.int64)
        order = np.argsort(pairs)
        self._cuts = pairs[order], np.array(list(self._cut.values()), np.int64)[order]
        self._history = tuple(np.array(x, np.int64) for x in (self._born, self._left, self._right))
        self._arcs = np.full(1 << 20, -1, np.int64)

    def _open(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Which arcs ``y`` leave the states ``x``: from the table of arcs met before, or worked out."""
        key = x << 20 | y
        slot = (key * 0x9E3779B97F4A7 >> 20) & (len(self._arcs) - 1)
        held = self._arcs[slot]
        todo = np.flatnonzero(held >> 1 != key)
        if len(todo):
            new = self._follow(x[todo], y[todo])
            held[todo] = key[todo] << 1 | new
            self._arcs[slot[todo]] = held[todo]
        return (held & 1).astype(bool)

    def _follow(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """``_follows`` for many arcs of the finished automaton."""
        (pairs, steps), (born, left, right) = self._cuts, self._history
        out, at = np.ones(len(x), bool), np.arange(len(x))
        step = np.full(len(x), 1 << 40)
        while len(at):
            key = x << 20 | y
            i = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            cut = (pairs[i] == key) & (steps[i] < step)
            out[at[cut]] = False
            older, newer = born[x], born[y]
            go = ~cut & ((older >= 0) | (newer >= 0))
            at, x, y, older, newer = at[go], x[go], y[go], older[go], newer[go]
            later = newer > older
            step = np.where(later, newer + 1, older)
            x, y = np.where(later, x, right[x]), np.where(newer >= older, left[y], y)
        return out

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many pre-split words, given as stretches of a byte buffer, and each word's number of tokens.

        All words move together. A word takes the longest label that spells
        what comes next and whose arc is open; where none is, it steps back and
        tries shorter ones. One path only reaches each place in a word, so no
        place is tried twice. Very long words are left to ``word``.
        """
        sizes = ends - starts
        long_words = np.flatnonzero(sizes > LONG)
        active = np.flatnonzero(sizes <= LONG)
        stretches, width = Stretches(data), int(sizes[active].max(initial=0))
        path = np.zeros((len(starts), width + 1), np.int32)
        taken = np.zeros((len(starts), width + 1), np.int8)
        depth, at = np.zeros(len(starts), np.int64), starts.copy()
        most = np.full(len(starts), self._longest)
        while len(active):
            rest = ends[active] - at[active]
            before = np.where(depth[active] > 0, path[active, depth[active] - 1], -1).astype(np.int64)
            token, length = np.full(len(active), -1), np.minimum(most[active], rest)
            left = np.arange(len(active))
            for size in range(int(length.max()), 0, -1):
                i = left[length[left] >= size]
                here = at[active[i]]
                hashes, whole = stretches.raw(here, here + size), rest[i] == size
                for last, (known, tokens) in enumerate(self._tables):
                    j = np.flatnonzero(whole == bool(last))
                    k = np.minimum(np.searchsorted(known, hashes[j]), len(known) - 1)
                    hit = known[k] == hashes[j]
                    j, found = i[j[hit]], tokens[k[hit]]
                    ok = (before[j] < 0) | self._open(np.maximum(before[j], 0), found)
                    token[j[ok]], length[j[ok]] = found[ok], size
                left = left[token[left] < 0]
            on, w = token >= 0, active[token >= 0]
            path[w, depth[w]], taken[w, depth[w]] = token[on], length[on]
            at[w] += length[on]
            depth[w] += 1
            most[w] = self._longest
            w = active[left]
            if len(w):
                depth[w] -= 1
                if depth[w].min() < 0:
                    raise ValueError("the vocabulary can't spell every word")
                size = taken[w, depth[w]].astype(np.int64)
                at[w] -= size
                most[w] = size - 1
            active = active[at[active] < ends[active]]
        flat = path[:, :width][np.arange(width) < depth[:, None]]
        if len(long_words):
            parts = np.split(flat, np.cumsum(depth)[:-1])
            for w in long_words:
                parts[w] = np.array(self.word("".join([self._bytes[b] for b in data[starts[w] : ends[w]]])))
                depth[w] = len(parts[w])
            flat = np.concatenate(parts)
        return flat, depth

    def learn(self, chunks: list[str]) -> None:
        """Remember the tokens of texts without white space, in lower case."""
        for start in range(0, len(chunks), LEARNED):
            self._learn(chunks[start : start + LEARNED])

    def _learn(self, chunks: list[str]) -> None:
        text = " ".join(chunks)
        data, starts, ends = _stretches_of(" ".join(_PIECES.findall(text)))
        token, counts = self.words(data, starts, ends)
        # A chunk's last piece ends where the chunk's bytes end, blanks left out.
        _, chunk_starts, chunk_ends = _stretches_of(text)
        last = np.searchsorted(np.cumsum(ends - starts), np.cumsum(chunk_ends - chunk_starts))
        ids, start = token.astype("<u4").tobytes(), 0
        for chunk, end in zip(chunks, (4 * np.cumsum(counts)[last]).tolist(), strict=True):
            self._words[chunk] = ids[start:end]
            start = end

    def _part(self, text: str) -> bytes:
        if _OTHER.search(text):
            pieces = self._pre_tokenizer.pre_tokenize_str(self._normalizer.normalize_str(text))
            return np.array([t for piece, _ in pieces for t in self.word(piece)], "<u4").tobytes()
        chunks = text.lower().split()
        try:
            return b"".join(map(self._words.__getitem__, chunks))
        except KeyError:
            self.learn([*{*chunks}])
            return b"".join(map(self._words.__getitem__, chunks))

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """``encode`` for many texts; words not met before are learned together."""
        needed: set[str] = set()
        for text in texts:
            if text and not _OTHER.search(text):
                needed.update(text.lower().split())
        new = needed.difference(self._words)
        if len(self._words) + len(new) > REMEMBERED:
            self._words.clear()
            new = needed
        if new:
            self.learn([*new])
        return [self.encode(t) for t in texts]

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if self._special and "<" in text and self._special.search(text):
            return b"".join(
                np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._part(p)
                for p in self._special.split(text)
                if p
            )
        return self._part(text)

    def decode(self, ids: bytes) -> str:
        """The labels along the path, set apart by blanks."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_definition(tokenizer: str) -> str:
    """Text of a tokenizer's JSON file, or of ``word_bpe_49k.json`` in a folder."""
    path = os.path.join(tokenizer, "word_bpe_49k.json") if os.path.isdir(tokenizer) else tokenizer
    with open(path, encoding="utf-8") as f:
        return f.read()


def automaton(definition: str) -> Automaton:
    """The automaton of a definition, compiled once for tasks that follow each other in a Python process."""
    return keep(("automaton", hash(definition)), lambda: Automaton(definition))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
    give_back()


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of each whole text, as little-endian unsigned 32-bit integers in a binary.

    One row per input row, repeated and null ids included; a null text has no
    tokens. Other columns are left out, so their names can't clash.
    """
    definition = read_definition(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton(definition)
        for batch in slices(batches):
            ids = pa.array(known.encode_all(batch.column(1).to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])

    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded): the text that the labels of each row's ``ids`` spell; null ids give an empty text."""
    definition = read_definition(tokenizer)
    rows = encoded.select(F.col(id_col).alias("id"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton(definition)
        for batch in slices(batches):
            texts = pa.array([known.decode(i or b"") for i in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "ids", "decoded"])

    schema = T.StructType([rows.schema["id"], rows.schema["ids"], T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
