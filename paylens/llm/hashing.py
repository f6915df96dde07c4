"""Words and hashes of many texts at once, in numpy.

Texts come as one array of UTF-8 bytes with the offset at which each begins
(see ``corpus.utf8``). Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 divided by the golden ratio
SPREAD = np.uint64(0xBF58476D1CE4E5B9)
WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit hash of two, dependent on their order."""
    x = left * ODD
    x ^= x >> np.uint64(32)
    x += right
    x *= SPREAD
    x ^= x >> np.uint64(29)
    return x


LETTER = mix(np.arange(256, dtype=np.uint64), np.uint64(77))


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, given the offset at which each begins."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[ends[1:]] - total[ends[:-1]]


@dataclass
class Words:
    """Words of a batch: begin and end in its bytes, number of the text, and hash."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def words_of(data: np.ndarray, ends: np.ndarray) -> Words:
    inside = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True  # words do not cross texts
    begin = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]]) | edge[:-1]))
    if not len(begin):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    end = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]]) | edge[1:])) + 1
    size = end - begin
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    letters = data[np.repeat(begin, size) + place]
    powers = mix(np.arange(int(size.max()), dtype=np.uint64), np.uint64(5)) | np.uint64(1)
    hashed = np.add.reduceat(LETTER[letters] * powers[place], np.cumsum(size) - size)
    text = np.searchsorted(ends, begin, "right") - 1
    return Words(begin, end, text, mix(hashed, size.astype(np.uint64)))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the number of its first word."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.text[:count] == words.text[size - 1:])
    hashed = words.hash[first]
    for n in range(1, size):
        hashed = mix(hashed, words.hash[first + n])
    return hashed, first
