"""Simple-8b: whole numbers packed into 64-bit words, each headed by a 4-bit selector."""

from __future__ import annotations

import numpy as np

#: Numbers per word and bits per number, by selector. Selector 0 is the escape: it holds no
#: number itself, and the whole next word is one number of up to 64 bits.
COUNTS = np.array([0, 240, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _fits(width: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Where the next ``count`` numbers (fewer at the end) all take at most ``bits`` bits."""
    wide = np.concatenate(([0], np.cumsum(width > bits)))
    return wide[np.minimum(np.arange(len(width)) + count, len(width))] == wide[:-1]


def encode(numbers: np.ndarray) -> np.ndarray:
    """Pack unsigned numbers into words, taking as many per word as fit. A reader needs their count."""
    numbers = np.asarray(numbers, np.uint64)
    n = len(numbers)
    if n == 0:
        return np.empty(0, np.uint64)
    width = np.zeros(n, np.int8)
    for bits in (0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30):
        width[numbers >= np.uint64(1 << bits)] = bits + 1
    width[numbers >= np.uint64(1 << 60)] = 61
    selector = np.zeros(n, np.int8)
    for s in range(15, 0, -1):
        fits = _fits(width, int(COUNTS[s]), int(BITS[s]))
        if not fits.any():
            break
        selector[fits] = s
    step = np.maximum(COUNTS, 1)[selector].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += step[at]
    starts = np.array(starts)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(chosen == 0)[:-1]))
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    for s in np.unique(chosen):
        at, to = starts[chosen == s], place[chosen == s]
        if s == 0:
            words[to + 1] = numbers[at]
            continue
        word = np.full(len(at), int(s) << 60, np.uint64)
        for k in range(int(COUNTS[s]) if BITS[s] else 0):
            inside = at + k < n
            word[inside] |= numbers[at[inside] + k] << np.uint64(k * int(BITS[s]))
        words[to] = word
    return words


def decode(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode`` packed."""
    words = np.asarray(words, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    escaped = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):
        if not escaped[at]:
            escaped[at + 1] = True
    counts = np.where(escaped, 1, COUNTS[selector])
    starts = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros(int(starts[-1]), np.uint64)
    out[starts[:-1][escaped]] = words[escaped]
    for s in np.unique(selector[~escaped]):
        if BITS[s]:
            at = np.flatnonzero((selector == s) & ~escaped)
            mask = np.uint64((1 << int(BITS[s])) - 1)
            for k in range(int(COUNTS[s])):
                out[starts[at] + k] = (words[at] >> np.uint64(k * int(BITS[s]))) & mask
    return out[:n]
