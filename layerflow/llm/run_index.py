"""Long matches between byte strings, from a run-compressed Burrows-Wheeler transform.

The strings' suffixes are sorted, and the bytes before them form the transform.
Only the ends of its runs are sampled: inside a run, a suffix matches its
neighbour one byte further than the suffix before it in the text does, so the
samples' match lengths, carried on in text order, give the statistics of all
positions. Repetitive strings have few runs and so few samples.
"""

from __future__ import annotations

import numpy as np

_GRAM = 7


def _sorted_suffixes(symbols: np.ndarray, string: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffix order, and the ranks by 7, 14, 28, ... symbols that led to it. Zeros end strings and all differ."""
    n = len(symbols)
    padded = np.concatenate([symbols, np.zeros(_GRAM, np.uint64)])
    gram, ends = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(_GRAM):
        gram = (gram << np.uint64(9)) | padded[k : n + k]
        ends |= padded[k : n + k] == 0
    own = np.where(ends, string + 1, 0)
    order = np.lexsort((own, gram, group))
    new = np.ones(n, bool)
    new[1:] = (np.diff(gram[order]) != 0) | (np.diff(own[order]) != 0) | (np.diff(group[order]) != 0)
    ranks, span = [], _GRAM
    while True:
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        ranks.append(rank)
        if new.all():
            return order, ranks
        following = np.zeros(n, np.int64)
        following[: max(n - span, 0)] = rank[span:]
        key = rank * (n + 1) + following
        order = np.argsort(key)
        new = np.ones(n, bool)
        new[1:] = np.diff(key[order]) != 0
        span *= 2


def _match(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], symbols: np.ndarray) -> np.ndarray:
    """Length of the common beginning of the suffixes at ``a`` and at ``b``, within their strings."""
    last, length = len(symbols) - 1, np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        same = (np.maximum(x, y) <= last) & (ranks[level][np.minimum(x, last)] == ranks[level][np.minimum(y, last)])
        length += same * (_GRAM << level)
    going = np.ones(len(a), bool)
    for _ in range(_GRAM - 1):
        x, y = symbols[np.minimum(a + length, last)], symbols[np.minimum(b + length, last)]
        going &= (x == y) & (x != 0)
        length += going
    return length


def long_matches(strings: list[bytes], groups: list[int], least: int) -> list[tuple[int, int, int]]:
    """The parts of each string that matches of ``least`` bytes cover, as (string, start, stop).

    A match starts at any other place of the same group of strings, overlaps
    included. Groups are numbered from 0.
    """
    if not strings:
        return []
    sizes = np.array([len(s) + 1 for s in strings])
    firsts = np.cumsum(sizes) - sizes
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint64) + np.uint64(1)
    symbols[firsts + sizes - 1] = 0
    string = np.repeat(np.arange(len(strings)), sizes)
    order, ranks = _sorted_suffixes(symbols, string, np.repeat(np.array(groups), sizes))
    before = symbols[order - 1]
    run_ends = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
    a, b = order[run_ends - 1], order[run_ends]
    lengths = _match(a, b, ranks, symbols)
    reach = np.zeros(len(symbols), np.int64)
    np.maximum.at(reach, a, a + lengths)
    np.maximum.at(reach, b, b + lengths)
    at = np.arange(len(symbols))
    reach = np.maximum.accumulate(reach)
    covered = np.maximum.accumulate(np.where(reach - at >= least, reach, 0)) > at
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    which = string[starts]
    return list(zip(which.tolist(), (starts - firsts[which]).tolist(), (stops - firsts[which]).tolist(), strict=True))
