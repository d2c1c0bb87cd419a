"""Suffix arrays by induced sorting, and permuted common prefixes, on numpy arrays.

A suffix is smaller or larger than the one after it.  The leftmost of every run of smaller
suffixes are sorted first; all others then follow from them in two passes over the first
characters.  Each pass handles a whole character bucket at a time, so it costs a few vector
operations per character, not a step per suffix.
"""

from __future__ import annotations

import numpy as np

from courtline.llm.arrays import BYTE_VALUES, STEP, mix


def _smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next; the last one is not."""
    rises = np.zeros(len(text), np.int8)
    rises[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    rises[-1] = -1
    settled = np.where(rises != 0, np.arange(len(text)), len(text))
    return rises[np.minimum.accumulate(settled[::-1])[::-1]] > 0


def _spread(found: np.ndarray, text: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append suffixes to the buckets of their first characters, in the order given."""
    if not len(found):
        return
    first = text[found]
    found = found[np.argsort(first, kind="stable")]
    counts = np.bincount(first)
    characters = np.flatnonzero(counts)
    stop = 0
    for character, count in zip(characters.tolist(), counts[characters].tolist(), strict=True):
        start, stop = stop, stop + count
        buckets[character].append(found[start:stop])


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order all suffixes, given the leftmost smaller ones in their order."""
    larger_in: list[list[np.ndarray]] = [[] for _ in range(256)]
    smaller_in: list[list[np.ndarray]] = [[] for _ in range(256)]
    seeded: list[list[np.ndarray]] = [[] for _ in range(256)]
    _spread(seeds, text, seeded)
    larger_in[text[-1]].append(np.array([len(text) - 1], np.int32))

    def spread_before(suffixes: np.ndarray, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        previous = suffixes[suffixes > 0] - 1
        _spread(previous[smaller[previous] == kind], text, buckets)

    def settle(character: int, kind: bool, buckets: list[list[np.ndarray]]) -> None:
        """Follow a bucket's suffixes, then those that runs of its character add to it."""
        settled = [np.zeros(0, np.int32)]
        while buckets[character]:
            settled.append(np.concatenate(buckets[character]))
            buckets[character] = []
            spread_before(settled[-1], kind, buckets)
        buckets[character] = [np.concatenate(settled)]

    for character in range(256):
        settle(character, False, larger_in)
        for part in seeded[character]:
            spread_before(part, False, larger_in)
    for character in range(255, -1, -1):
        settle(character, True, smaller_in)
        spread_before(larger_in[character][0][::-1], True, smaller_in)
    return np.concatenate([part for c in range(256) for part in (larger_in[c][0], smaller_in[c][0][::-1])])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the suffixes in order of their first `depth` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int32)
    smaller = _smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(leftmost) > 1:
        rough = _induce(text, smaller, leftmost)
        is_leftmost = np.zeros(len(text), bool)
        is_leftmost[leftmost] = True
        rough = rough[is_leftmost[rough]]
        leftmost = leftmost[_rank_substrings(text, leftmost, rough, depth)]
    return _induce(text, smaller, leftmost)


def _rank_substrings(text: np.ndarray, leftmost: np.ndarray, rough: np.ndarray, depth: int) -> np.ndarray:
    """The order of the suffixes at `leftmost`, from the order of the substrings between them.

    Equal substrings get one name.  The string of names has too many symbols for buckets, so
    its suffixes are sorted by names, then pairs of names, fours, and so on.
    """
    # A substring includes the first character of the next one; the last reaches the end.
    stops = np.append(leftmost[1:] + 1, len(text))
    length = stops - leftmost
    powers = np.cumprod(np.full(int(length.max()), STEP, np.uint64))
    inner = np.arange(leftmost[0], len(text)) - np.repeat(leftmost, np.diff(np.append(leftmost, len(text))))
    values = mix(text.astype(np.uint64) + np.uint64(1))[leftmost[0] :] * powers[inner]
    content = np.add.reduceat(values, leftmost - leftmost[0])
    content[:-1] += mix(text[leftmost[1:]].astype(np.uint64) + np.uint64(1)) * powers[length[:-1] - 1]
    place = np.searchsorted(leftmost, rough)
    new = np.ones(len(place), np.int64)
    new[1:] = (content[place[1:]] != content[place[:-1]]) | (length[place[1:]] != length[place[:-1]])
    names = np.zeros(len(leftmost), np.int64)
    names[place] = np.cumsum(new)
    order, known = np.argsort(names, kind="stable"), 1
    while names.max() < len(names) and known < depth:
        pairs = names * (len(names) + 1)
        pairs[:-known] += names[known:]
        order = np.argsort(pairs, kind="stable")
        ranked = np.ones(len(names), np.int64)
        ranked[1:] = pairs[order[1:]] != pairs[order[:-1]]
        names = np.empty_like(names)
        names[order] = np.cumsum(ranked)
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """By text position: bytes (up to `limit`) shared with the suffix before it in the order.

    A suffix shares at most one byte less than the suffix one position to its left, so every
    position starts from what a neighbour found: first each 64th, then those halfway.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8))
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    stride, offset = 64, 0
    while True:
        at = np.arange(offset, n, stride if not offset else 2 * offset)
        if offset:
            shared[at] = np.maximum(shared[at - offset] - offset, 0)
        at = at[previous[at] >= 0]
        while len(at):
            a, b = at + shared[at], previous[at] + shared[at]
            same = (a < n) & (b < n) & (shared[at] < limit)
            same &= padded[np.minimum(a, n)] == padded[np.minimum(b, n)]
            at = at[same]
            shared[at] += 1
        if offset == 1:
            return shared
        offset = (offset or stride) // 2
