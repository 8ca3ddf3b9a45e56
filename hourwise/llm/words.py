"""Words of whole Arrow text columns as numpy arrays, without a Python object per word.

A word is a longest run of bytes other than space and the controls 0x09 to 0x0D. Equal words, and
equal sequences of words, have equal 64-bit fingerprints in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64

# Fixed odd multipliers of the polynomial fingerprints over bytes and over words.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93

# Text bytes that are indexed together; bounds the working memory to about 40 times as much.
SLAB_BYTES = 500_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = values ^ (values >> U64(30))
    values *= U64(0xBF58476D1CE4E5B9)
    values ^= values >> U64(27)
    values *= U64(0x94D049BB133111EB)
    values ^= values >> U64(31)
    return values


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = U64(base), U64(pow(base, -1, 1 << 64))
        self.forget()

    def forget(self) -> None:
        self.up = self.down = np.ones(1, U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        return self.up, self.down


_bytes, _words = _Powers(BYTE_BASE), _Powers(WORD_BASE)
_PLAIN = mix(np.arange(1, 257, dtype=U64) * U64(BYTE_BASE))
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]
_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False


def _sums(values: np.ndarray, powers: _Powers) -> np.ndarray:
    up, _ = powers.upto(len(values) + 1)
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * up[: len(values)], out=out[1:])
    return out


@dataclass
class Words:
    """Words of several texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def __post_init__(self):
        self._running = _sums(self.hashes, _words)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def sequences(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the word sequences ``begin`` to ``end``, exclusive."""
        _, down = _words.upto(len(self.hashes) + 1)
        return mix((self._running[end] - self._running[begin]) * down[begin])

    def windows(self, length: int) -> np.ndarray:
        """First words of all windows of ``length`` words that lie within one text."""
        last = np.repeat(self.first[1:], self.counts()) - length
        at = np.arange(len(self.hashes))
        return at[at <= last]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(fingerprints, first shingle of each text and the total).

        A text with fewer words than ``length`` has its whole sequence as one shingle.
        """
        at, counts = self.windows(length), self.counts()
        short = np.flatnonzero((counts > 0) & (counts < length))
        begin = np.concatenate([at, self.first[short]])
        end = np.concatenate([at + length, self.first[short + 1]])
        order = np.argsort(begin, kind="stable") if len(short) else slice(None)
        sizes = np.where(counts >= length, counts - length + 1, counts > 0)
        return self.sequences(begin[order], end[order]), np.concatenate([[0], np.cumsum(sizes)])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offset of each text and the end) of a text column; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def index_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and fingerprint the words of every text; ``lower`` folds A-Z only."""
    data, offsets = text_buffer(texts)
    inside = _INSIDE[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    running = _sums((_LOWER if lower else _PLAIN)[data], _bytes)
    _, down = _bytes.upto(len(data) + 1)
    hashes = mix((running[end] - running[start]) * down[start])
    return Words(np.searchsorted(start, offsets), start, end, hashes)


def slabs(texts: pa.Array, limit: int = SLAB_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` text bytes each; a longer text stands alone."""
    _, offsets = text_buffer(texts)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(stop, len(texts))
        row = stop


def gathered(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.Table]:
    """Join small batches and cut large ones into tables of about ``limit`` text bytes."""
    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        for row, stop in slabs(texts, limit):
            part = batch.slice(row, stop - row)
            _, offsets = text_buffer(texts.slice(row, stop - row))
            if held and size + offsets[-1] > limit:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += int(offsets[-1])
    if held:
        yield pa.Table.from_batches(held)


# Only the GNU C library keeps freed memory and has this call to return it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Return freed memory to the system: Python workers live on between tasks and would hold it."""
    _bytes.forget()
    _words.forget()
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for mapInArrow, with ``give_back`` at the end of each task."""

    def run_and_tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_back()

    return run_and_tidy
