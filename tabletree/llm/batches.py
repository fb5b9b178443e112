"""Arrow batches cut so small that work on their texts fits into a task's memory, and what a Python process may keep."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable, Iterator
from typing import Any

import pyarrow as pa

#: Rows and bytes of a slice; a single row may be larger.
ROWS, BYTES = 512, 1 << 18

_kept: dict[Hashable, Any] = {}


def keep(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once and kept for the next tasks of this Python process.

    Only the newest is kept, and none once a task begins that works in light slices.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def give_back() -> None:
    """Return unused memory to the system: a Python worker that waits for its next task would keep it from the executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def light_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of few rows and few bytes; what other tasks kept goes first, unused memory at the end."""
    if _kept:
        _kept.clear()
        give_back()
    for batch in batches:
        waiting = [batch.slice(start, ROWS) for start in range(0, batch.num_rows, ROWS)][::-1]
        while waiting:
            part = waiting.pop()
            if part.num_rows > 1 and part.nbytes > BYTES:
                half = part.num_rows // 2
                waiting += [part.slice(half), part.slice(0, half)]
            else:
                yield part
    give_back()
