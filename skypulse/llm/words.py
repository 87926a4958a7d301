"""Words of whole Arrow text columns as NumPy arrays: positions and 64-bit hashes.

One pass over the bytes finds every word of every row and hashes it, without a Python object per
word. ASCII capitals are lowered; all other bytes of UTF-8 text stay as they are. Rows are taken
in slices of bounded size, so a batch of long documents does not multiply in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1 << 16
BLOCK_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words of SPACED text end at ASCII white space; those of PLAIN text hold only ASCII letters, ASCII
# digits and characters beyond ASCII.
SPACED = np.ones(256, dtype=bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False
PLAIN = np.zeros(256, dtype=bool)
PLAIN[48:58] = PLAIN[65:91] = PLAIN[97:123] = PLAIN[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[LOWER]
_UP = powers(_BASE, BLOCK_BYTES + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES + 1)


class Words(NamedTuple):
    """Words of some rows: those of row i are `first[i]` to `first[i + 1]`; starts and ends are byte
    positions in `data`."""

    data: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def text(self, i: int) -> bytes:
        return LOWER[self.data[self.starts[i]:self.ends[i]]].tobytes()

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of bytes, ASCII capitals lowered; spans are in order and don't overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
        if ends[i] - base > BLOCK_BYTES:  # one word longer than a block
            parts = [hash_spans(data[p:min(p + BLOCK_BYTES, ends[i])], np.array([0]),
                                np.array([min(BLOCK_BYTES, ends[i] - p)]))[0]
                     for p in range(int(base), int(ends[i]), BLOCK_BYTES)]
            out[i] = mix(np.sum(np.array(parts) * powers(_BASE, len(parts))))
        else:
            codes = _BYTE_CODES[data[base:ends[j - 1]]] * _UP[:ends[j - 1] - base]
            sums = np.zeros(len(codes) + 1, dtype=np.uint64)
            np.cumsum(codes, out=sums[1:])
            s, e = starts[i:j] - base, ends[i:j] - base
            out[i:j] = mix((sums[e] - sums[s]) * _DOWN[s] + (e - s).astype(np.uint64))
        i = j
    return out


def hash_word(word: bytes) -> int:
    """The hash that `words` gives this word."""
    data = np.frombuffer(word, dtype=np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each row's offset in them; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, values = column.buffers()
    if not len(column) or values is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(values, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, size: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, int]]:
    """Row ranges of at most `rows` rows and about `size` bytes of text; a longer row stands alone."""
    _, at = column_bytes(column)
    i = 0
    while i < len(at) - 1:
        j = min(i + rows, max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1))
        yield i, j
        i = j
    pa.default_memory_pool().release_unused()  # of earlier batches: workers live on and would keep it


def word_spans(column: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's bytes, each row's first word, and the start and end of every word (see `words`)."""
    data, at = column_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = letters[data]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = at[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[1:-1][edges]
    stops[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return data, np.searchsorted(starts, at), starts, ends


def words(column: pa.Array, letters: np.ndarray) -> Words:
    """Every word of a text column: maximal runs of the bytes that `letters` marks."""
    data, first, starts, ends = word_spans(column, letters)
    return Words(data, first, starts, ends, hash_spans(data, starts, ends))


def lookup(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The position of each hash in the sorted `table`, or -1.

    A bit map of the leading bits settles most absent hashes without a search.
    """
    found = np.full(len(hashes), -1, dtype=np.int64)
    if not len(table):
        return found
    shift = np.uint64(64 - max(12, min(24, int(len(table)).bit_length() + 4)))
    seen = np.zeros(1 << int(64 - shift), dtype=bool)
    seen[table >> shift] = True
    maybe = np.flatnonzero(seen[hashes >> shift])
    at = np.minimum(np.searchsorted(table, hashes[maybe]), len(table) - 1)
    hit = table[at] == hashes[maybe]
    found[maybe[hit]] = at[hit]
    return found
