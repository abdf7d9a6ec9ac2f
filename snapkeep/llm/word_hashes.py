"""Hashes of words and word windows for whole Arrow batches of texts.

Words are runs of bytes other than ASCII white space.  A word's hash is a
polynomial over its bytes, a window's hash a polynomial over its word hashes
(Rabin-Karp), both modulo 2**64 and mixed at the end.  Work goes through
NumPy in pieces of bounded size, so a batch costs a few bytes per word
besides its text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
PART_BYTES = 1 << 23
BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
WORD_BASE = np.uint64(0xD1342543DE82EF95)
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def release_memory() -> None:
    """Give freed memory of Arrow, and of Python and NumPy where the C library can do so, back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_parts(batch: pa.RecordBatch, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most PART_BYTES of text each, or a single longer text.

    Memory that work on the slices has freed goes back to the machine at the
    end, as Python workers outlive their tasks and would hold on to it.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end
    release_memory()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@cache
def powers(base: int) -> np.ndarray:
    """The first PIECE_BYTES powers of ``base``."""
    row = np.full(PIECE_BYTES, base, np.uint64)
    row[0] = 1
    return np.multiply.accumulate(row)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each text's words begin (one more entry than texts).

    ``lower`` treats A-Z as a-z.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    # A word begins at a byte that is no white space and follows white space or the start of a text.
    inside = ~SPACES[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    words = inside[edges[:-1]]
    starts, ends = edges[:-1][words], edges[1:][words]
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        if ends[done] - first > PIECE_BYTES:
            hashes[done] = long_word_hash(data[first : ends[done]], lower)
        else:
            piece = data[first : ends[upto - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[LOWER[piece] if lower else piece] * powers(BASE)[: len(piece)], out=sums[1:])
            a, b = starts[done:upto] - first, ends[done:upto] - first
            hashes[done:upto] = (sums[b] - sums[a]) * powers(INVERSE)[a]
        done = upto
    return mixed(hashes), np.searchsorted(starts, offsets)


def long_word_hash(word: np.ndarray, lower: bool) -> np.uint64:
    """The same polynomial for a word that is longer than a piece."""
    total = 0
    for k in range(0, len(word), PIECE_BYTES):
        part = word[k : k + PIECE_BYTES]
        part_sum = int(np.sum(BYTE_VALUES[LOWER[part] if lower else part] * powers(BASE)[: len(part)]))
        total += part_sum * pow(BASE, k, 1 << 64)
    return np.uint64(total % (1 << 64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive entries; built from windows of 1, 2, 4, ... entries."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    count = len(words) - size + 1
    total, covered, block, width = np.zeros(count, np.uint64), 0, words, 1
    while True:
        factor = np.uint64(pow(int(WORD_BASE), width, 1 << 64))
        if size & width:
            total = total * factor + block[covered : covered + count]
            covered += width
        if covered == size:
            return mixed(total)
        block = block[:-width] * factor + block[width:]
        width *= 2


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of each ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values
