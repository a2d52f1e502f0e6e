"""Hashes of words and byte strings for whole batches of texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are hashed in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 19

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        size = max(n, RUN_BYTES) + 1
        known = np.full(size, base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if size <= RUN_BYTES + 1:
            _powers[base] = known
    return known


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A string array as runs of (first row, UTF-8 bytes, offsets of its texts); null counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    octets = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + RUN_BYTES, side="right")) - 1)
        yield row, octets[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        row = end


class Substrings:
    """Hashes of any substrings of a run of bytes, from one running sum."""

    def __init__(self, octets: np.ndarray):
        self.sums = np.zeros(len(octets) + 1, np.uint64)
        np.cumsum((octets.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(octets))[: len(octets)], out=self.sums[1:])
        self.inverse = powers(INVERSE, len(octets))

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        lengths = (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + lengths)


def word_hashes(octets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word after lower-casing A-Z, and the bounds of each text's words."""
    octets = LOWER[octets]
    inside = np.zeros(len(octets) + 2, bool)
    inside[1:-1] = ~IS_SPACE[octets]
    first = np.zeros(len(octets) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (first | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (first | ~inside[1:]))
    return Substrings(octets).hash(starts, ends), np.searchsorted(starts, offsets)


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)
