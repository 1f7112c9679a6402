"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as smaller (S) or larger (L) than the next one. The
leftmost S suffixes of each descent are sorted by their substrings, and all
others follow by induction, bucket by bucket. Inside a bucket, everything that
is known so far is induced in one array operation.
"""

from __future__ import annotations

import numpy as np


def classify(text: np.ndarray) -> np.ndarray:
    """True for suffixes that are smaller than the next one; the last suffix is."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    after = np.searchsorted(change, np.arange(n - 1))
    smaller = np.r_[text[change] < text[change + 1], True]
    return np.r_[smaller[after], True]


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """All suffixes in order, from the leftmost small ones in order."""

    def bucketed(places: np.ndarray) -> list[np.ndarray]:
        chars = text[places]
        order = np.argsort(chars, kind="stable")
        return np.split(places[order], np.searchsorted(chars[order], np.arange(1, letters)))

    def deal(places: np.ndarray, into: list[list[np.ndarray]]) -> None:
        if len(places):
            chars = text[places]
            order = np.argsort(chars, kind="stable")
            places, chars = places[order], chars[order]
            first = np.flatnonzero(np.r_[True, chars[1:] != chars[:-1]])
            for c, own in zip(chars[first], np.split(places, first[1:])):
                into[c].append(own)

    def sweep(chars: range, known: list[np.ndarray], kind: np.ndarray) -> list[np.ndarray]:
        """Bucket by bucket: what precedes the suffixes found so far, if it is of this kind."""
        found: list[list[np.ndarray]] = [[] for _ in range(letters)]
        for c in chars:
            done = 0
            while done < len(found[c]):
                wave = np.concatenate(found[c][done:])
                done = len(found[c])
                before = wave[wave > 0] - 1
                deal(before[kind[before]], found)
            before = known[c][known[c] > 0] - 1
            deal(before[kind[before]], found)
        return [np.concatenate(x) if x else seeds[:0] for x in found]

    large = sweep(range(letters), bucketed(seeds), ~small)
    # From the right: each bucket's small suffixes come after its large ones.
    small_ones = sweep(range(letters - 1, -1, -1), [x[::-1] for x in large], small)
    small_ones[0] = np.array([len(text) - 1])
    return np.concatenate([part for c in range(letters) for part in (large[c], small_ones[c][::-1])])


def named(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each seed's substring up to the next seed, equal substrings sharing one; by place."""
    length = np.diff(np.r_[seeds, len(text) - 1]) + 1
    rank = np.searchsorted(seeds, order)
    a, b = order[:-1], order[1:]
    n = length[rank]
    same = n[1:] == n[:-1]
    left = np.flatnonzero(same)
    step = 0
    while len(left):
        equal = text[a[left] + step] == text[b[left] + step]
        same[left[~equal]] = False
        step += 1
        left = left[equal]
        left = left[n[left] > step]
    names = np.empty(len(seeds), np.int64)
    names[rank] = np.cumsum(np.r_[0, ~same])
    return names


def ranked(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the names, exact for their first ``depth`` names at least."""
    n, step = len(names), 1
    order = np.argsort(names, kind="stable")
    while step < depth and names[order[-1]] < n - 1:
        pair = names * (n + 1)
        pair[: n - step] += names[step:] + 1
        order = np.argsort(pair, kind="stable")
        names = np.empty(n, np.int64)
        names[order] = np.cumsum(np.r_[0, pair[order[1:]] != pair[order[:-1]]])
        step *= 2
    return order


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of some bytes, in order of their first ``depth`` bytes at least."""
    if not len(data):
        return np.zeros(0, np.int64)
    alphabet = np.flatnonzero(np.bincount(data, minlength=256))
    code = np.zeros(256, np.int16)
    code[alphabet] = np.arange(1, len(alphabet) + 1)
    text = np.r_[code[data], np.int16(0)]  # ends in a letter below all others
    small = classify(text)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    letters = len(alphabet) + 1
    order = induce(text, small, seeds, letters)
    leftmost = np.zeros(len(text), bool)
    leftmost[seeds] = True
    names = named(text, seeds, order[leftmost[order]])
    return induce(text, small, seeds[ranked(names, depth)], letters)[1:]


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in order after the first: does it share ``depth`` bytes with the one before?

    All these suffixes have ``depth`` bytes at least.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    words = sum(padded[i : len(data) + i] << np.uint64(8 * i) for i in range(8))
    same = np.ones(max(0, len(order) - 1), bool)
    left = np.arange(len(same))
    for step in [*range(0, depth - 8, 8), depth - 8]:
        equal = words[order[left] + step] == words[order[left + 1] + step]
        same[left[~equal]] = False
        left = left[equal]
    return same
