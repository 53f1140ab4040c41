"""64-bit fingerprints of words, word sequences and byte windows, computed for
many texts at once and in small blocks, so that they need little memory."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 19
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_226_874_159, 1_873_504_811)  # any two numbers below the prime
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def factors(n: int, first: int = 0) -> np.ndarray:
    """A fixed odd number of 64 random-looking bits for each of ``n`` places."""
    return mix(np.arange(first + 1, first + n + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of data[start:end] for spans that follow each other without
    overlap. Every place in a span has a factor of its own, so no pattern of bytes
    cancels out."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, side="right")))
        a, b = starts[i], ends[j - 1]
        reach = np.diff(np.r_[starts[i:j], b])
        place = np.arange(b - a) - np.repeat(starts[i:j] - a, reach)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[a:b]] * factors(int(reach.max(initial=0)))[place], out=sums[1:])
        out[i:j] = sums[ends[i:j] - a] - sums[starts[i:j] - a]
        i = j
    return mix(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of texts that lie on end in ``data``, and the
    number of words before each text (one more than texts). Words are runs of
    bytes other than space, tab, line feed, vertical tab, form feed and return."""
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[1:-1][cuts]
    last[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(first)
    return segments(data, starts, np.flatnonzero(last) + 1), np.searchsorted(starts, offsets)


def sequences(items: np.ndarray, length: int, first: int = 0) -> np.ndarray:
    """Fingerprints of every run of ``length`` consecutive items; the last
    ``length - 1`` items begin none. Another ``first`` gives other fingerprints."""
    n = max(0, len(items) - length + 1)
    out = np.zeros(n, np.uint64)
    for k, factor in enumerate(factors(length, first)):
        out += items[k:k + n] * factor
    return mix(out)


def inside(bounds: np.ndarray, length: int) -> np.ndarray:
    """Positions at which a run of ``length`` items begins that stays within one
    text; ``bounds`` holds the number of items before each text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - (np.cumsum(counts) - counts), counts)


def remainder(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for x below 2^63."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return x - PRIME * (x >= PRIME)


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo the prime; kept for the next call."""
    table = _powers.get(base, np.ones(1, np.uint32))
    while len(table) < n:
        step = np.uint64(pow(base, len(table), int(PRIME)))
        table = np.r_[table, remainder(table * step).astype(np.uint32)]
    _powers[base] = table
    return table[:n]


class Windows:
    """Fingerprints of any spans of ``data``, from sums over its prefixes modulo a
    prime, to two bases."""

    def __init__(self, data: np.ndarray):
        self.sums = []
        for base in BASES:
            sums, carry = np.zeros(len(data) + 1, np.uint32), np.uint64(0)
            power = powers(base, len(data))
            for i in range(0, len(data), BLOCK):
                terms = power[i:i + BLOCK] * (data[i:i + BLOCK] + np.uint64(1))
                sums[i + 1:i + 1 + len(terms)] = remainder(np.cumsum(terms) + carry)
                carry = np.uint64(sums[i + len(terms)])
            self.sums.append(sums)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of data[start:end]; equal content gives equal values
        wherever it stands."""
        out = np.zeros(len(starts), np.uint64)
        for i in range(0, len(starts), BLOCK):
            a, b = starts[i:i + BLOCK], ends[i:i + BLOCK]
            for base, sums in zip(BASES, self.sums):
                back = powers(pow(base, -1, int(PRIME)), len(sums))[a]
                out[i:i + BLOCK] = (out[i:i + BLOCK] << np.uint64(31)) + remainder((sums[b] + PRIME - sums[a]) * back)
        return mix(out)
