"""Splitting texts into the pieces that byte-level BPE encodes one by one.

The split pattern of the vocabularies is
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Here it is applied to many texts at once, from the class of every character.
"""

from __future__ import annotations

import base64

import numpy as np

from inkshard.llm import hashing

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
OTHER, LETTER, NUMBER, SPACE = range(4)


def character_classes() -> np.ndarray:
    """The class of every Unicode character."""
    import regex

    classes = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for run in regex.finditer(pattern, every):
            classes[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return classes


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin, in bytes of ``data``."""
    if not len(data):
        return np.zeros(0, np.int64)
    place = np.flatnonzero((data & 0xC0) != 0x80)
    char = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = classes[char]
    fresh = np.zeros(len(char) + 1, bool)  # the first character of a text
    fresh[np.searchsorted(place, offsets)] = True
    fresh[-1] = True
    same = ~fresh[:-1]
    space, blank = kind == SPACE, char == 32
    start = fresh[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    joined = np.r_[False, blank[:-1]] & same & ~space
    start[joined] = False
    start |= space & ~fresh[1:] & np.r_[~space[1:], False]
    quote = np.flatnonzero(start & (char == 39))
    for ending in ENDINGS:
        at = quote[quote + len(ending) < len(char)]
        for k, c in enumerate(ending, 1):
            at = at[(char[at + k] == ord(c)) & same[at + k]]
        start[at + 1] = False
        after = at + len(ending) + 1
        after = after[after < len(char)]
        start[after[(kind[after] == LETTER)]] = True
    return place[start]


def distinct(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pieces, in the order of their fingerprints: fingerprints, the
    number of a piece with each, and for every piece the number of its fingerprint."""
    keys = hashing.segments(data, starts, np.r_[starts[1:], len(data)][:len(starts)])
    return np.unique(keys, return_index=True, return_inverse=True)


def gather(values: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lists number ``which`` of the lists on end in ``values``, on end again, and
    where each begins (one offset more than lists)."""
    sizes = np.diff(offsets)[which]
    ends = np.r_[0, np.cumsum(sizes)]
    return values[np.arange(ends[-1]) + np.repeat(offsets[which] - ends[:-1], sizes)], ends


def ranks_of(lines: bytes) -> dict[bytes, int]:
    """The vocabulary in a rank file: one base64 token and its id a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


def encoding(ranks: dict[bytes, int]):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
