"""Suffix order of a byte array by induced sorting with queues on disk.

A suffix is smaller than the one after it (rising) or larger (falling).  Once
the rising suffixes that follow a falling one are in order, the order of all
others can be read off: going through the sorted suffixes, each one's
predecessor joins the queue of its first byte.  Those first suffixes are
ordered by names for the pieces between them, which a first round of the same
induction yields, and by doubling the length of the named runs.

Queues hold suffix positions in blocks and move to a temporary file when they
grow, so memory holds the text and its types but not the suffix tuples.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from flowtally.llm.textbatch import span_hashes

BLOCK = 1 << 20


class Spool:
    """A queue of numbers that keeps at most about ``BLOCK`` of them in memory."""

    def __init__(self):
        self.waiting, self.held, self.sizes, self.file = [], 0, [], None

    def put(self, values: np.ndarray) -> None:
        self.waiting.append(values)
        self.held += len(values)
        if self.held >= BLOCK:
            self._write()

    def _write(self) -> None:
        if self.file is None:
            self.file = tempfile.TemporaryFile()
        values = np.concatenate(self.waiting)
        self.file.seek(0, 2)
        self.file.write(values.astype(np.int64).tobytes())
        self.sizes.append(len(values))
        self.waiting, self.held = [], 0

    def blocks(self, backward: bool = False) -> Iterator[np.ndarray]:
        """All numbers in blocks; those put in meanwhile follow when going forward."""
        if backward and self.waiting:
            yield np.concatenate(self.waiting)[::-1]
        order = len(self.sizes)
        place = 8 * sum(self.sizes)
        if backward:
            for size in reversed(self.sizes):
                place -= 8 * size
                self.file.seek(place)
                yield np.frombuffer(self.file.read(8 * size), np.int64)[::-1]
            return
        block, place, read = 0, 0, 0
        while True:
            if block < len(self.sizes):
                self.file.seek(place)
                values = np.frombuffer(self.file.read(8 * self.sizes[block]), np.int64)[read:]
                place, block, read = place + 8 * self.sizes[block], block + 1, 0
            elif self.held > read:
                values = np.concatenate(self.waiting)[read:]
                self.waiting, read = [np.concatenate(self.waiting)], self.held
            else:
                return
            if len(values):
                yield values


def _induce(text: np.ndarray, rising: np.ndarray, first: np.ndarray) -> Iterator[np.ndarray]:
    """Blocks of all suffixes in order, given the ordered ``first`` rising ones."""
    falling_of, rising_of = ([Spool() for _ in range(256)] for _ in range(2))

    def put_before(source: np.ndarray, kind: bool, queues: list[Spool]) -> None:
        before = source[source > 0] - 1
        before = before[rising[before] == kind]
        head = text[before]
        before = before[np.argsort(head, kind="stable")]
        counts = np.bincount(head, minlength=256)
        at = np.cumsum(counts) - counts
        for c in np.flatnonzero(counts):
            queues[c].put(before[at[c]:at[c] + counts[c]])

    cut = np.searchsorted(text[first], np.arange(257))
    falling_of[text[-1]].put(np.array([len(text) - 1]))
    for c in range(256):
        for block in falling_of[c].blocks():
            put_before(block, False, falling_of)
        put_before(first[cut[c]:cut[c + 1]], False, falling_of)
    for c in reversed(range(256)):
        for block in rising_of[c].blocks():
            put_before(block, True, rising_of)
        for block in falling_of[c].blocks(backward=True):
            put_before(block, True, rising_of)
    for c in range(256):
        yield from falling_of[c].blocks()
        yield from rising_of[c].blocks(backward=True)


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; equal bytes go with what follows them."""
    change = np.flatnonzero(text[1:] != text[:-1])
    up = text[change + 1] > text[change]
    return np.repeat(np.r_[up, False], np.diff(np.r_[-1, change, len(text) - 1]))


def sorted_suffixes(text: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Blocks of the positions of ``text``, ordered by at least ``depth`` bytes from there."""
    if not len(text):
        return
    rising = _rising(text)
    first = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(first) > 1:
        mark = np.full(len(text), -1, np.int64)
        mark[first] = np.arange(len(first))
        start = first[np.argsort(text[first], kind="stable")]
        order = np.concatenate([m[m >= 0] for m in (mark[b] for b in _induce(text, rising, start))])
        end = np.minimum(np.r_[first[1:], len(text) - 1] + 1, len(text))
        piece = span_hashes(text, first, end)
        rank = np.zeros(len(first), np.int64)
        rank[order] = np.cumsum(np.r_[True, piece[order[1:]] != piece[order[:-1]]])
        step = 1
        while rank.max() < len(rank) and step < depth:  # each piece is a byte long at least
            key = rank * (len(rank) + 1) + np.r_[rank[step:], np.zeros(min(step, len(rank)), np.int64)][:len(rank)]
            order = np.argsort(key, kind="stable")
            rank[order] = np.cumsum(np.r_[True, np.diff(key[order]) != 0])
            step *= 2
        first = first[order]
    yield from _induce(text, rising, first)
