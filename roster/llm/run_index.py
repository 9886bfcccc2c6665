"""A run-compressed text index and matching statistics against it.

The index is the Burrows-Wheeler transform of many short texts, stored as its runs,
with the text positions of the first and last row of each run.  Other texts are
streamed through it from right to left, all at once: for every position of theirs
it gives the longest match in the indexed texts and where that lies.
"""

from __future__ import annotations

import numpy as np

#: Symbols are below 2**21, so that three fit a sort key.
BITS = 21
_random = np.random.default_rng(11)
_MIX = _random.integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, each cut after its first 0, equal ones by position; a 0 ends the text."""
    size = len(text)
    stop = np.append(np.flatnonzero(text == 0), size)
    left = np.repeat(stop[:-1], np.diff(np.concatenate([[-1], stop[:-1]]))) - np.arange(size)

    def after(rank: np.ndarray, n: int) -> np.ndarray:
        return np.where(left >= n, np.append(rank[n:], np.zeros(min(n, size), rank.dtype)), 0)

    first = text.astype(np.int64)
    key, length, distinct = (first << BITS | after(first, 1)) << BITS | after(first, 2), 3, 0
    while True:
        order = np.argsort(key)
        new = np.diff(key[order], prepend=-1) != 0
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(new)
        if rank[order[-1]] == distinct or length > left.max():
            return np.sort(rank * size + np.arange(size)) % size
        distinct = rank[order[-1]]
        key = rank * (size + 1) + after(rank, length)
        length *= 2


class Extensions:
    """Lengths of common beginnings of any two places in a text, up to ``longest``, from hashes of doubling lengths."""

    def __init__(self, text: np.ndarray, longest: int):
        self.hashes = [(text.astype(np.uint64) + np.uint64(1)) * _MIX[0]]
        for level in range(1, int(longest).bit_length()):
            last, n = self.hashes[-1], 1 << (level - 1)
            wide = last * _MIX[level] + np.append(last[n:], np.zeros(min(n, len(text)), np.uint64))
            self.hashes.append(wide ^ wide >> np.uint64(31))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.hashes) - 1, -1, -1):
            hashes = self.hashes[level]
            same = hashes.take(a + length, mode="clip") == hashes.take(b + length, mode="clip")
            length += same.astype(np.int64) << level
        return length


class RunIndex:
    """``text`` holds symbols from 1 and a 0 after each of the indexed texts."""

    def __init__(self, text: np.ndarray):
        self.text = text
        order = suffix_order(text)
        before = text[order - 1]
        self.start = np.flatnonzero(np.diff(before, prepend=-1))
        end = np.append(self.start[1:], len(text)) - 1
        self.symbol = before[self.start].astype(np.int64)
        self.first, self.last = order[self.start], order[end]
        self.length = end - self.start + 1
        # runs by symbol, then by place: their rows follow each other in the order of the suffixes one symbol longer
        self.by_symbol = np.argsort(self.symbol, kind="stable")
        self.keys = self.symbol[self.by_symbol] * len(self.start) + self.by_symbol
        self.moved = np.empty(len(self.start), np.int64)
        sizes = self.length[self.by_symbol]
        self.moved[self.by_symbol] = np.cumsum(sizes) - sizes

    def matching_statistics(self, texts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per position of ``texts`` the length of its longest match and a place of it in the index.

        Text k takes ``lengths[k]`` symbols up to ``ends[k]``, exclusive, where a
        symbol that the index lacks must follow.
        """
        size = len(self.text)
        shared = Extensions(np.concatenate([self.text, texts]), int(lengths.max()))
        match, where = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        longest_first = np.argsort(-lengths, kind="stable")
        ends, lengths = ends[longest_first], lengths[longest_first]
        row, length = np.zeros((2, len(ends)), np.int64)
        place = np.full(len(ends), self.first[0])
        for step in range(1, int(lengths[0]) + 1):
            live = int(np.searchsorted(-lengths, -step, "right"))
            row, place, length, at = row[:live], place[:live], length[:live], ends[:live] - step
            symbol = texts[at].astype(np.int64)
            run = np.searchsorted(self.start, row, "right") - 1
            row = self.moved[run] + row - self.start[run]
            other = np.flatnonzero(self.symbol[run] != symbol)
            # rows before another symbol go on from the nearest run of theirs, above or below, whichever shares more
            wanted = symbol[other]
            below = np.searchsorted(self.keys, wanted * len(self.start) + run[other])
            best = np.full(len(other), -1)
            for near, edge, top in ((below - 1, self.last, False), (below, self.first, True)):
                known = self.by_symbol.take(near, mode="clip")
                usable = (near >= 0) & (near < len(self.keys)) & (self.symbol[known] == wanted)
                common = np.minimum(shared.common(edge[known], size + at[other] + 1), length[other])
                better = usable & (common > best)
                best = np.where(better, common, best)
                chosen, known = other[better], known[better]
                row[chosen] = self.moved[known] + (0 if top else self.length[known] - 1)
                place[chosen] = edge[known]
            lost = other[best < 0]
            row[lost], place[lost] = 0, self.first[0] + 1
            length[other] = best
            length += 1
            place = place - 1
            match[at], where[at] = length, place
        return match, where
