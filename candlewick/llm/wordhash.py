"""Vectorised 64-bit hashes of the words and word shingles of many texts.

Words are the runs between the ASCII white-space characters (space, tab to
carriage return); ``A-Z`` are lower-cased unless asked otherwise, other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_IS_BREAK = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_STRETCH = 1 << 18
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (every input bit reaches all)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, size: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known


def slices(texts: list, most: int = 1 << 19) -> Iterator[slice]:
    """Consecutive slices of a batch with about ``most`` characters each, so that
    what is computed from a slice stays small; a longer text is one slice."""
    start = size = 0
    for k, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= most:
            yield slice(start, k + 1)
            start, size = k + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _hash_words(data: np.ndarray, spaces: np.ndarray, case: np.ndarray) -> np.ndarray:
    change = np.flatnonzero(spaces[1:] != spaces[:-1]) + 1
    starts, ends = change[::2], change[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((case[data].astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data))[: len(data)],
              out=total[1:])
    return mix((total[ends] - total[starts]) * _powers_of(_INVERSE, len(data))[starts])


def word_hashes(texts: Iterable[str | None], punctuation: bool = True,
                lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's end in them.

    The bytes are hashed in stretches cut at white space, which bounds memory
    for texts of any length (but for that of the longest word). Without
    ``punctuation``, ASCII characters other than letters and digits part words too.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    spaces = (_IS_SPACE if punctuation else _IS_BREAK)[data]
    hashes, start = [np.empty(0, np.uint64)], 0
    while start < len(data) - 1:
        end = start + _STRETCH
        while end < len(data) and not spaces[end]:
            end += 1
        hashes.append(_hash_words(data[start : end + 1], spaces[start : end + 1],
                                  _LOWER if lower else _SAME))
        start = end
    starts = np.flatnonzero(spaces[:-1] & ~spaces[1:]) + 1
    text_ends = np.cumsum([len(r) + 1 for r in raw], dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(starts, text_ends)


def shingle_hashes(hashes: np.ndarray, words: int) -> np.ndarray:
    """The hash of the ``words`` words from each word on, across text ends."""
    n = max(len(hashes) - words + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(words):
        runs = mix(runs + hashes[k : k + n] + np.uint64(k + 1))
    return runs


def shingle_sets(texts: Iterable[str | None], words: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles of ``words`` consecutive words; a
    shorter text is one shingle as a whole, a text without words has none."""
    hashes, ends = word_hashes(texts)
    runs = shingle_hashes(hashes, words)
    sets, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            found = np.sort(runs[start : end - words + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif end > start:
            whole = np.zeros(1, np.uint64)
            for k in range(start, end):
                whole = mix(whole + hashes[k] + np.uint64(k - start + 1))
            sets.append(mix(whole + np.uint64(end - start + (1 << 32))))
        else:
            sets.append(np.empty(0, np.uint64))
        start = end
    return sets
