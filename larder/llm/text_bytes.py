"""Texts of an Arrow batch as one run of bytes, for vectorised scans."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that separates words: space, and tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Bytes of text that one vectorised scan holds; its temporary arrays take
# some tens of times as much.  One longer text is a scan of its own.
SCAN_BYTES = 2 << 20


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """The named text column as large_string, with null as the empty text."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def _release_memory() -> None:
    """Give freed memory back to the system, as a worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # where the C library has it
    if trim:
        trim(0)


def scans(batch: pa.RecordBatch, column: str, most: int = SCAN_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each,
    and give each with its text column."""
    text = text_column(batch, column)
    ends = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(text):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, to - at), text.slice(at, to - at)
        at = to
    _release_memory()


def as_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, offsets): text i is ``data[offsets[i]:offsets[i + 1]]``."""
    _, offsets, data = text.buffers()
    if not len(text):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that are ``inside``, none across two texts.

    Returns their starts, their ends, and for each text the number of runs
    before it (with the total at the end)."""
    n = len(inside)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = inside[first]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


# Bytes with A to Z as a to z; those of other letters stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x100000001B3
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@functools.lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    each = (np.cumprod(np.full(length, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return tuple(np.concatenate([np.ones(1, np.uint64), p]) for p in each)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes, from one running sum over all bytes:
    no run is copied, and equal runs have equal hashes wherever they are."""
    powers, inverse = _powers(1 << max(16, int(len(data)).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers[: len(data)])])
    mixed = ((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)) * _FACTOR
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def shingle_hashes(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the number of runs before each text.

    ``words`` are the words' hashes, ``at`` the number of words before each text.
    A text with fewer words is one run, a text without words has none."""
    many = np.diff(at)
    counts = np.where(many >= n, many - n + 1, np.minimum(many, 1))
    before = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(at[:-1] - before[:-1], counts) + np.arange(before[-1])
    ends = np.repeat(at[1:], counts)
    mixed = np.zeros(len(first), np.uint64)
    for i in range(n):
        inside = first + i < ends
        word = words[np.minimum(first + i, max(0, len(words) - 1))] if len(words) else words
        step = (mixed ^ word) * _FACTOR
        mixed = np.where(inside, step ^ (step >> np.uint64(32)), mixed)
    return mixed, before
