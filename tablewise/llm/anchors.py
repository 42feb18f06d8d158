"""Places in texts that equal passages agree on.

Every string of ``length`` bytes holds an anchor: the start of the ``GRAM`` bytes in it that have the smallest
hash, the first of them if several are equal. The choice depends on the string alone, so wherever the same
string occurs, the anchor lies at the same place in it. Two texts share the string only if they share what
surrounds an anchor, and there are few anchors: about two for every ``length - GRAM`` bytes.
"""

from __future__ import annotations

import numpy as np

from tablewise.llm.textbytes import mix

GRAM = 100
BLOCK = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
_BYTES = np.random.default_rng(77).integers(1, 1 << 63, 256, dtype=np.uint64)


class RangeHash:
    """Hashes of any ranges of one byte array, from a running sum of its bytes times powers of an odd number."""

    def __init__(self, data: np.ndarray, radix: int = 0xF1357AEA2E62A9C5):
        n = len(data)
        powers = np.full(n + 1, radix, np.uint64)
        powers[0] = 1
        self.inverse = np.full(n + 1, pow(radix, -1, 1 << 64), np.uint64)
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def _anchors_of(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions that are the first smallest in any ``window`` hashes in a row."""
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    low = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while 2 * span <= window:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < window:
        low = np.minimum(low[:len(low) - (window - span)], low[window - span:])
    place = (low & _PLACE).astype(np.int64)
    return place[np.flatnonzero(np.diff(place, prepend=-1))]


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Anchors of all texts: text (row), at (byte in the text), key (hash of the gram) and context.

    ``context`` is the hash of all bytes that strings with this anchor can reach, together with how far the
    text goes on each side, up to ``length``.
    """
    window, found = length - GRAM + 1, []
    for start in range(0, len(data), BLOCK):
        lead = min(start, window - 1)
        block = data[start - lead:start + BLOCK + length + window]
        hashed = RangeHash(block)
        grams = np.arange(max(len(block) - GRAM + 1, 0))
        grams = hashed.of(grams, grams + GRAM)
        places = _anchors_of(grams[lead:lead + BLOCK + window - 1], window) + lead
        if not len(places):
            continue
        at = places + start - lead
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + GRAM <= offsets[text + 1]
        places, at, text = places[inside], at[inside], text[inside]
        before = np.minimum(at - offsets[text], window - 1)
        before = np.minimum(before, places)
        after = np.minimum(offsets[text + 1] - at, length)
        context = mix(hashed.of(places - before, places + after) + (before * 4096 + after).astype(np.uint64))
        found.append((text, at - offsets[text], grams[places], context, before, after))
    names = ("text", "at", "key", "context", "before", "after")
    if not found:
        return {n: np.zeros(0, np.int64) for n in names}
    columns = [np.concatenate(c) for c in zip(*found)]
    _, once = np.unique(columns[0] * (1 << 40) + columns[1], return_index=True)
    return {n: c[once] for n, c in zip(names, columns)}
