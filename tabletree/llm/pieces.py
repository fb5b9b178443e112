"""SentencePiece ids through a table of distinct chunks: each marked word is segmented once.

SentencePiece turns blanks into markers and joins neighbours into pieces, best
score first. Where no piece holds a marker behind another character, no id can
reach from one marked word into the next. So a text is cut before each marker
that follows another character, every distinct chunk is segmented once per
Python process, and the ids are joined again in the order of the chunks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from .bpe import slices

MARKER = "▁"
_CHUNK = re.compile(" +[^ ]*")
#: Chunks that a process keeps; a full table starts anew, which costs time only.
REMEMBERED = 400_000
#: Characters of a chunk that is segmented together with others; longer ones are segmented alone.
SHORT = 24
#: Chunks of about one length that are segmented together.
TOGETHER = 2_000
_POINTS, _NEVER = 0x110000, np.iinfo(np.int32).max


class PieceTable:
    """The ids of every chunk met so far, and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        numbers = range(library.get_piece_size())
        special = {i for i in numbers if library.is_control(i) or library.is_unknown(i)}
        self._byte_ids = [i for i in numbers if library.is_byte(i)]
        plain = {library.id_to_piece(i): i for i in numbers if i not in special and not library.is_byte(i)}
        if any(MARKER in piece.lstrip(MARKER) for piece in plain):
            raise ValueError("a piece of this model reaches across words")
        if len(self._byte_ids) != 256 or any(map(library.is_unused, numbers)) or library.normalize("  Ａ ") != f"{MARKER * 3}Ａ{MARKER}":
            raise ValueError("only models that keep texts as they are and spell unknown characters in bytes are supported")
        self._ids = plain
        self._rank = {piece: -library.get_score(i) for piece, i in plain.items()}
        self._chunks: dict[str, bytes] = {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        self._labels = [b""] * len(numbers)
        for piece, i in plain.items():
            self._labels[i] = piece.replace(MARKER, " ").encode()
        for value, i in enumerate(self._byte_ids):
            self._labels[i] = bytes([value])
        # Symbols are pieces by id, and behind them all characters that are no piece.
        self._symbol_of = np.arange(_POINTS) + len(numbers)
        for piece, i in plain.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = i
        symbol = {chr(c): int(self._symbol_of[c]) for piece in plain for c in map(ord, piece)} | plain
        pairs = {}
        place = {score: n for n, score in enumerate(sorted({*self._rank.values()}))}
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = symbol.get(piece[:cut]), symbol.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[self._pair(left, right)] = place[self._rank[piece]], i
        # A last entry that no pair equals, so that every search ends inside.
        self._pairs = np.array(sorted(pairs) + [np.iinfo(np.int64).max])
        self._joined = np.array([pairs[p] for p in sorted(pairs)] + [(_NEVER, 0)], np.int32)

    def _pair(self, left, right):
        return left * (len(self._labels) + _POINTS) + right

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How early each pair of symbols is joined, and the piece that it makes."""
        pairs = self._pair(left, right)
        at = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[at] == pairs, self._joined[at, 0], _NEVER), self._joined[at, 1]

    def segment_all(self, chunks: list[str]) -> list[list[int]]:
        """Ids of short chunks: all of them join their best pair at the same time, until none has any."""
        sizes = np.array([*map(len, chunks)])
        points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        inside = np.arange(sizes.max() + 1) < sizes[:, None]
        # No pair holds the symbol behind a chunk's end.
        symbols = np.full(inside.shape, len(self._labels) + _POINTS - 1, np.int64)
        symbols[inside] = self._symbol_of[points]
        rank, piece = self._join(symbols[:, :-1], symbols[:, 1:])
        columns, open_ = np.arange(symbols.shape[1]), np.arange(len(chunks))
        done = np.empty_like(symbols)
        while len(open_):
            row, best = np.arange(len(open_)), rank.argmin(axis=1)
            ended = rank[row, best] == _NEVER
            if ended.any():
                done[open_[ended]] = symbols[ended]
                open_, symbols, rank, piece, best = open_[~ended], symbols[~ended], rank[~ended], piece[~ended], best[~ended]
                row = np.arange(len(open_))
            sizes[open_] -= 1
            symbols[row, best] = piece[row, best]
            # The joined symbol's right part and its pair leave; all behind them move up.
            from_ = np.minimum(columns + (columns > best[:, None]), columns[-1])
            symbols = np.take_along_axis(symbols, from_, axis=1)
            from_ = np.minimum(from_[:, :-1], columns[-2])
            rank, piece = np.take_along_axis(rank, from_, axis=1), np.take_along_axis(piece, from_, axis=1)
            for at in (np.maximum(best - 1, 0), best):
                rank[row, at], piece[row, at] = self._join(symbols[row, at], symbols[row, at + 1])
        known = len(self._labels)
        out = [symbols_[:size] for symbols_, size in zip(done.tolist(), sizes.tolist())]
        for n in np.flatnonzero((done >= known).astype(np.int8).argmax(axis=1) < sizes).tolist():
            out[n] = [i for s in out[n] for i in ([s] if s < known else map(self._byte_ids.__getitem__, chr(s - known).encode()))]
        return out

    def segment(self, chunk: str) -> list[int]:
        """Ids of one chunk: join the neighbours that make the best piece, leftmost first, until none do."""
        parts, n = list(chunk), len(chunk)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        rank = self._rank.get
        joins = []
        for i in range(n - 1):
            score = rank(piece := parts[i] + parts[i + 1])
            if score is not None:
                joins.append((score, i, piece))
        heapify(joins)
        while joins:
            _, i, piece = heappop(joins)
            j = after[i]
            if not parts[i] or j == n or parts[i] + parts[j] != piece:
                continue  # one of the two has been joined with another since
            parts[i], parts[j] = piece, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    score = rank(piece := parts[left] + parts[right])
                    if score is not None:
                        heappush(joins, (score, left, piece))
        ids = []
        for part in filter(None, parts):
            known = self._ids.get(part)
            ids += [known] if known is not None else [self._byte_ids[b] for b in part.encode()]
        return ids

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as little-endian unsigned 32-bit integers, without begin and end."""
        chunks = [_CHUNK.findall(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        needed = {*chain.from_iterable(chunks)}
        new = needed.difference(self._chunks)
        if len(self._chunks) + len(new) > REMEMBERED:
            self._chunks.clear()
            new = needed
        short = sorted((chunk for chunk in new if len(chunk) <= SHORT), key=len)
        for start in range(0, len(short), TOGETHER):
            some = short[start : start + TOGETHER]
            ids = self.segment_all([chunk.replace(" ", MARKER) for chunk in some])
            self._chunks.update(zip(some, (array("I", i).tobytes() for i in ids)))
        for chunk in new:
            if len(chunk) > SHORT:
                self._chunks[chunk] = array("I", self.segment(chunk.replace(" ", MARKER))).tobytes()
        return [b"".join(map(self._chunks.__getitem__, of)) for of in chunks]

    def decode(self, ids: bytes) -> str:
        """The text that ids spell, without the blank that encoding puts before it."""
        text = b"".join(map(self._labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")
        return text.removeprefix(" ")


def read_model(model: str) -> bytes:
    """Bytes of a model file, or of ``piece_bpe_32k.model`` in a folder."""
    path = os.path.join(model, "piece_bpe_32k.model") if os.path.isdir(model) else model
    with open(path, "rb") as f:
        return f.read()


_tables: dict[bytes, PieceTable] = {}


def piece_table(model: bytes) -> PieceTable:
    """The table of a model, one per Python process."""
    if model not in _tables:
        _tables.clear()
        _tables[model] = PieceTable(model)
    return _tables[model]


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): begin, the token ids of each whole text, end; little-endian unsigned 32-bit integers in a binary.

    One row per input row, repeated and null ids included; a null text is an
    empty one. Other columns are left out, so their names can't clash.
    """
    definition = read_model(model)
    piece_table(definition)  # refuse an unsuitable model before any task starts
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in slices(batches):
            ids = [table.begin + i + table.end for i in table.encode_all(batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["id", "ids"])

    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.BinaryType())])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, model: str, id_col: str = "doc_id") -> DataFrame:
    """(id, ids, decoded): the text that each row's ``ids`` spell; null ids give an empty text."""
    definition = read_model(model)
    rows = encoded.select(F.col(id_col).alias("id"), "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in slices(batches):
            texts = pa.array([table.decode(i or b"") for i in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "ids", "decoded"])

    schema = T.StructType([rows.schema["id"], rows.schema["ids"], T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(decode, schema).withColumnRenamed("id", id_col)
