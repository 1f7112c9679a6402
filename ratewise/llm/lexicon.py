"""A word list as a minimal acyclic transducer that many processes map into memory.

Words are paths of bytes through an automaton that shares common beginnings and
common ends. Each arc carries a number; the numbers on a word's path add up to the
word's place in sorted order, where its ids are found. The whole lexicon is one
array of 32-bit numbers, so workers on a machine share one copy of the file.
"""

from __future__ import annotations

import os

import numpy as np


def automaton(words: list[bytes]) -> tuple[list[tuple[int, int, int, int]], int]:
    """Arcs (state, byte, next state times two plus whether a word ends there, number) of the minimal automaton, and its start.

    ``words`` must be distinct, not empty and in ascending order.
    """
    known: dict[tuple, int] = {}  # states with equal futures are one state
    states: list[tuple] = []
    below: list[int] = []  # words that a state leads to
    path: list[list] = [[False, []]]  # open states along the last word: whether a word ends, arcs

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, arcs = path.pop()
            state = (ends, *arcs)
            if state not in known:
                known[state] = len(states)
                states.append(state)
                below.append(ends + sum([below[to] for _, to in arcs]))
            path[-1][1][-1] = (path[-1][1][-1], known[state])

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append(byte)
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    states.append((False, *path[0][1]))
    out = []
    for i, (ends, *arcs) in enumerate(states):
        number = int(ends)
        for byte, to in arcs:
            out.append((i, byte, 2 * to + states[to][0], number))
            number += below[to]
    return out, len(states) - 1


def compiled(ids: dict[bytes, list[int]]) -> bytes:
    """The lexicon of these words and their ids, as a file's content."""
    words = sorted(ids)
    arcs, start = automaton(words)
    state, byte, to, number = np.array(arcs, np.int64).reshape(-1, 4).T
    order = np.argsort(state * 256 + byte)
    ends = np.cumsum([0, *[len(ids[w]) for w in words]])
    values = [i for w in words for i in ids[w]]
    parts = [[start, len(arcs), len(words), len(values)], (state * 256 + byte)[order], to[order], number[order], ends, values]
    return np.concatenate([np.asarray(p, np.int64) for p in parts]).astype("<i4").tobytes()


class Lexicon:
    """A compiled lexicon, mapped from a file."""

    def __init__(self, path: str):
        size = os.path.getsize(path) // 4
        numbers = np.asarray(np.memmap(path, "<i4", mode="r", shape=(size,)))
        self.start, arcs, words, ids = (int(n) for n in numbers[:4])
        self.arcs, self.to, self.number, self.ends, self.ids = np.split(numbers[4 : 5 + 3 * arcs + words + ids], np.cumsum([arcs, arcs, arcs, words + 1]))

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the lexicon, -1 for those it lacks. All words take a step at once."""
        place = np.full(len(words), -1)
        if not len(self.arcs):
            return place
        length = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        live = np.flatnonzero(length > 0)
        at, left = (np.cumsum(length) - length)[live], length[live]
        state, number = np.full(len(live), self.start), np.zeros(len(live), np.int64)
        while len(live):
            key = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.arcs, key.astype(np.int32)), len(self.arcs) - 1)
            hit = self.arcs[arc] == key
            to, number = self.to[arc], number + self.number[arc]
            ended = hit & (left == 1) & (to & 1 == 1)
            place[live[ended]] = number[ended]
            on = hit & (left > 1)
            live, at, left, state, number = live[on], at[on] + 1, left[on] - 1, to[on].astype(np.int64) >> 1, number[on]
        return place

    def ids_at(self, place: int) -> np.ndarray:
        return self.ids[self.ends[place] : self.ends[place + 1]]

    def find_ids(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids as little-endian 32-bit numbers, None for words that it lacks."""
        place = self.find(words)
        starts, stops = (4 * self.ends[np.maximum(place, 0) + i].astype(np.int64) if len(self.arcs) else place for i in (0, 1))
        data = memoryview(self.ids).cast("B") if len(self.ids) else b""
        return [bytes(data[a:b]) if p >= 0 else None for p, a, b in zip(place.tolist(), starts.tolist(), stops.tolist())]
