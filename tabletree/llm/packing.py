"""Pack documents into training sequences of several lengths.

Documents are cut to the longest context and what remains of each is routed to
the tier of the smallest context that holds it. Long windows come first and
their gaps are filled with the best fitting remainders of shorter tiers; what is
left fills windows of the shorter tiers. A document is cut once more only where
no whole one fits. Windows of one tier are dealt to step groups so that each
group has about the same attention cost.

Packing is local to the partitions Spark reads, in blocks of bounded size, so
nothing is shuffled and a lost task packs its rows again in the same way. Null
and empty texts are documents of the end token alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import give_back
from .bpe import automaton, read_definition, slices

#: Context sizes, longest first; each is a power of two.
TIERS = (2048, 1024, 512, 256)
#: Tokens packed together by one task.
BLOCK_TOKENS = 2_000_000
#: Windows given back to Spark at a time.
SENT_WINDOWS = 64
#: Windows in a step group.
STEP_WINDOWS = 32
#: A gap of fewer tokens in a longest window is padded rather than filled with a scrap.
SCRAP = 8


class _Remainders:
    """Pieces by length, with the lengths present as the bits of one integer."""

    def __init__(self, longest: int):
        self.by_length: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self.present = 0

    def add(self, length: int, piece: tuple[int, int]) -> None:
        self.by_length[length].append(piece)
        self.present |= 1 << length

    def take(self, most: int) -> tuple[int, tuple[int, int]] | None:
        """The longest piece of at most ``most`` tokens."""
        length = (self.present & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        piece = self.by_length[length].pop()
        if not self.by_length[length]:
            self.present ^= 1 << length
        return length, piece

    def cut(self, gap: int) -> tuple[int, tuple[int, int]]:
        """``gap`` tokens from the front of the longest piece, whose rest stays."""
        length, (doc, start) = self.take(len(self.by_length) - 1)
        self.add(length - gap, (doc, start + gap))
        return gap, (doc, start)


def pack_lengths(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[tuple[int, int, int]]]:
    """Windows as lists of (document, start, length) that hold every token of every document once."""
    longest = tiers[0]
    windows: list[list[tuple[int, int, int]]] = []
    rest = _Remainders(longest)
    for doc, n in enumerate(lengths):
        whole = n - n % longest
        windows += [[(doc, start, longest)] for start in range(0, whole, longest)]
        if n > whole:
            rest.add(n - whole, (doc, whole))
    for tier, shorter in zip(tiers, [*tiers[1:], 0], strict=True):
        # A tier's windows open with its own documents; the last tier takes all that is left.
        while rest.present.bit_length() - 1 > shorter:
            window, gap = [], tier
            while gap and rest.present:
                found = rest.take(gap)
                if found is None:
                    if tier == longest and gap < SCRAP:
                        break
                    found = rest.cut(gap)
                length, (doc, start) = found
                window.append((doc, start, length))
                gap -= length
            windows += [window] if gap < SCRAP and tier == longest or not gap else _powers_of_two(window)
    return windows


def _powers_of_two(window: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut the last, partly filled window into windows whose lengths are powers of two."""
    out, left = [], sum(length for *_, length in window)
    pieces = window[::-1]
    while left:
        size = 1 << left.bit_length() - 1
        part, gap = [], size
        while gap:
            doc, start, length = pieces.pop()
            part.append((doc, start, min(length, gap)))
            if length > gap:
                pieces.append((doc, start + gap, length - gap))
            gap -= part[-1][2]
        out.append(part)
        left -= size
    return out


def step_groups(windows: list[list[tuple[int, int, int]]]) -> list[int]:
    """A step group for each window: groups hold windows of one size and about the same attention cost."""
    groups, first = [0] * len(windows), 0
    sizes = [1 << (sum(p[2] for p in w) - 1).bit_length() for w in windows]
    for size in sorted({*sizes}, reverse=True):
        own = [i for i, s in enumerate(sizes) if s == size]
        own.sort(key=lambda i: -sum(p[2] ** 2 for p in windows[i]))
        n = -(-len(own) // STEP_WINDOWS)
        for rank, i in enumerate(own):  # there and back again over the groups
            lap, place = divmod(rank, n)
            groups[i] = first + (place if lap % 2 == 0 else n - 1 - place)
        first += n
    return groups


def pack_documents(
    docs: DataFrame, tokenizer: str, end_token: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: (id, start, length, ids, doc_tokens, sequence_id, offset, step).

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` holds little-endian unsigned 32-bit token ids. Sequences
    have at most ``TIERS[0]`` tokens.
    """
    definition = read_definition(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_token], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton(definition)
        sequence = step = TaskContext.get().partitionId() << 40
        doc_ids, tokens, held = [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step
            windows = pack_lengths([len(t) // 4 for t in tokens])
            groups = step_groups(windows)
            ids = pa.concat_arrays(doc_ids)
            for first in range(0, len(windows), SENT_WINDOWS):
                out = []
                for number, window in enumerate(windows[first : first + SENT_WINDOWS], first):
                    offset = 0
                    for doc, start, length in window:
                        piece = tokens[doc][4 * start : 4 * (start + length)]
                        total = len(tokens[doc]) // 4
                        out.append((doc, start, length, piece, total, sequence + number, offset, step + groups[number]))
                        offset += length
                doc, *columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), *map(pa.array, columns, kinds)], names)
            sequence, step = sequence + len(windows), step + max(groups) + 1

        for batch in slices(batches):
            doc_ids.append(batch.column(0))
            tokens += [t + end for t in known.encode_all(batch.column(1).to_pylist())]
            held = held + sum(len(t) for t in tokens[-batch.num_rows :]) // 4
            if held >= BLOCK_TOKENS:
                yield from block()
                doc_ids, tokens, held = [], [], 0
                give_back()
        if tokens:
            yield from block()
            doc_ids, tokens = [], []
        give_back()

    long = T.LongType()
    schema = T.StructType([rows.schema["id"], *(T.StructField(n, T.BinaryType() if n == "ids" else long) for n in names[1:])])
    return rows.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
