"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow string column.

A batch of texts is one byte buffer with offsets. White space is single-byte in UTF-8, so words can be
found and hashed on the bytes of the whole batch without making one Python string per word. Work goes
in blocks of about a megabyte, cut at white space, so memory follows the block and not the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

_rng = np.random.default_rng(20240229)
_RADIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_RADIX), -1, 1 << 64))

#: One random 64-bit number per byte; A-Z have those of a-z.
FOLDED = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
FOLDED[ord("A"):ord("Z") + 1] = FOLDED[ord("a"):ord("z") + 1]

#: Space and the control characters tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: All of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[str, np.ndarray] = {}


def _power_table(radix: np.uint64, n: int) -> np.ndarray:
    """radix**0 .. radix**(n - 1) modulo 2**64, kept and grown when a longer one is asked for."""
    known = _powers.get(str(radix))
    if known is None or len(known) < n:
        size = max(n, BLOCK + 4096)
        known = np.full(size, radix, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[str(radix)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _blocks(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about BLOCK bytes that end between words or at the end of a text."""
    at, n = 0, len(data)
    while at < n:
        end = min(at + BLOCK, n)
        if end < n:
            limit = int(offsets[np.searchsorted(offsets, end)])
            while end < limit:
                gaps = np.flatnonzero(between[data[end:min(end + 4096, limit)]])
                if len(gaps):
                    end += int(gaps[0])
                    break
                end = min(end + 4096, limit)
        yield at, end
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z taken as a-z, and how many words lie before each text.

    ``between`` tells for each byte whether it separates words; only ASCII may. The second array has one entry more than there are texts: words of text i are
    ``hashes[first[i]:first[i + 1]]``.
    """
    hashes, starts = [], []
    for at, end in _blocks(data, offsets, between):
        block = data[at:end]
        inside = ~between[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        closes = inside.copy()
        closes[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        opens[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        closes[edges] = inside[edges]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(FOLDED[block] * _power_table(_RADIX, len(block)), out=total[1:])
        value = (total[last + 1] - total[first]) * _power_table(_INVERSE, len(block))[first]
        hashes.append(mix(value))
        starts.append(first + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)
