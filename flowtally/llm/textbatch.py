"""Whole Arrow batches of texts as byte arrays.

Tokenising and hashing run over many texts at once with numpy, straight on the
batch's UTF-8 buffer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

SPACE, WORD, MARK = 0, 1, 2
# Class of every byte: ASCII whitespace, letters and digits (all non-ASCII too), other characters.
BYTE_CLASS = np.full(256, MARK, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = SPACE
BYTE_CLASS[[*b"0123456789_", *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = WORD
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of about ``limit`` bytes.

    A longer text makes a run of its own.  Null texts are empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def tokens(data: np.ndarray, offsets: np.ndarray, marks: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, row) of the tokens.

    Tokens are runs between whitespace; with ``marks``, runs of punctuation are
    tokens apart from words.  Tokens never cross texts.
    """
    kind = BYTE_CLASS[data]
    if not marks:
        kind = np.minimum(kind, WORD)
    fresh = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=fresh[1:len(data)])
    fresh[offsets] = True
    cuts = np.flatnonzero(fresh)
    starts, ends = cuts[:-1], cuts[1:]
    solid = kind[starts] != SPACE
    starts, ends = starts[solid], ends[solid]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span's bytes, from running sums of a polynomial."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_STEP_INVERSE, len(data) + 1)[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` hashes in a row, at the first one's place."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = out * _STEP + hashes[i:i + n]
    return mixed(out)
