"""Suffix arrays by induced sorting, in numpy.

Suffixes are classed as falling (L) or rising (S). The leftmost rising ones
split the text into substrings, which are sorted and named; the shorter string
of names is sorted in turn, and the order of all suffixes is then induced from
it. Each pass goes over the buckets of first letters and moves a bucket's
suffixes together. The string of names has too many letters for that; its
suffixes are sorted by doubling the length compared.
"""

from __future__ import annotations

import numpy as np

from .hashing import Stretches


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in the order that the order of ``seeds`` induces."""
    by_letter = np.split(seeds[np.argsort(text[seeds], kind="stable")], np.cumsum(np.bincount(text[seeds], minlength=letters))[:-1])

    def spread(found: list[np.ndarray], into: list[list[np.ndarray]]) -> None:
        positions = np.concatenate(found)
        if len(positions):
            letter = text[positions]
            order = np.argsort(letter, kind="stable")
            positions, letter = positions[order], letter[order]
            cuts = np.flatnonzero(np.diff(letter)) + 1
            for first, part in zip([0, *cuts], np.split(positions, cuts)):
                into[letter[first]].append(part)

    falls: list[list[np.ndarray]] = [[] for _ in range(letters)]
    rises: list[list[np.ndarray]] = [[] for _ in range(letters)]
    none = np.zeros(0, np.int64)
    for c in range(letters):
        found, wave = [none], np.concatenate([none, *falls[c]])
        while len(wave):  # a run of one letter puts suffixes into the bucket at hand
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            same = text[before] == c
            found.append(before[~same])
            wave = before[same]
            falls[c].append(wave)
        before = by_letter[c][by_letter[c] > 0] - 1
        found.append(before[~rising[before]])
        spread(found, falls)
    rises[0].append(np.array([len(text) - 1]))  # the end, which no suffix follows
    for c in range(letters - 1, -1, -1):  # from the last suffix to the first
        found, wave = [none], np.concatenate([none, *rises[c]])
        while len(wave):
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            same = text[before] == c
            found.append(before[~same])
            wave = before[same]
            rises[c].append(wave)
        last = np.concatenate([none, *falls[c]])[::-1]
        before = last[last > 0] - 1
        found.append(before[rising[before]])
        spread(found, rises)
    return np.concatenate([x for c in range(letters) for x in (*falls[c], np.concatenate([none, *rises[c]])[::-1])])


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Suffix array of a string with many letters."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[: len(rank) - step] = rank[step:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        step *= 2
        if new[-1] == len(rank) - 1 or step >= len(rank):
            return order


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte buffer in lexical order; a suffix comes before those it begins."""
    if not len(data):
        return np.zeros(0, np.int64)
    text = np.append(data.astype(np.int64) + 1, 0)  # the end is the lowest letter
    n = len(text)
    # A suffix rises if the next other letter is higher; the end itself rises.
    differs = np.flatnonzero(text[:-1] != text[1:])
    rising = np.ones(n, bool)
    rising[:-1] = (text[differs] < text[differs + 1])[np.searchsorted(differs, np.arange(n - 1))]
    left_most = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1

    order = _induce(text, rising, left_most, 257)
    is_left_most = np.zeros(n, bool)
    is_left_most[left_most] = True
    order = order[is_left_most[order]]
    ends = np.full(n, n)
    ends[left_most[:-1]] = left_most[1:] + 1
    hashes = Stretches(np.append(data, 0).astype(np.uint8)).raw(order, np.minimum(ends[order], n))
    sizes = ends[order] - order + n * (ends[order] == n)  # the end is no byte of the data
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (sizes[1:] != sizes[:-1])
    names = np.empty(n, np.int64)
    names[order] = np.cumsum(new) - 1
    if not new.all():
        order = left_most[_sort_names(names[left_most])]
    return _induce(text, rising, order, 257)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place in the text, the longest prefix its suffix shares with a neighbour in ``order``, up to ``most``."""
    stretches, n = Stretches(data), len(data)
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for bit in range(most.bit_length() - 1, -1, -1):
        longer = shared + (1 << bit)
        fits = (longer <= most) & (np.maximum(a, b) + longer <= n)
        at = np.flatnonzero(fits)
        same = stretches.raw(a[at], a[at] + longer[at]) == stretches.raw(b[at], b[at] + longer[at])
        shared[at[same]] = longer[at[same]]
    out = np.zeros(n, np.int64)
    out[b] = shared
    out[a] = np.maximum(out[a], shared)
    return out
