"""Suffix arrays by induced sorting, with each step of the sort done for many suffixes at once.

A suffix is smaller-type (S) when it is less than the one that starts a place later, else larger-type
(L). The S suffixes that follow an L one (leftmost S, "LMS") are about a third of all. Their substrings,
up to the next one, are sorted and named; the string of names is a shorter text whose suffixes are
sorted in turn. From the order of the LMS suffixes all others follow in two scans: left to right over
the buckets of first symbols for the L suffixes, right to left for the S suffixes.
"""

from __future__ import annotations

import numpy as np

#: A string of names with more different symbols than this is sorted by doubling, not by another round.
MANY_NAMES = 600


def _types(text: np.ndarray) -> np.ndarray:
    """True for S suffixes. The last symbol must be the only smallest one."""
    n = len(text)
    step = np.zeros(n, dtype=np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int64) - text[:-1])
    step[-1] = 1
    at = np.where(step != 0, np.arange(n), n - 1)
    return step[np.minimum.accumulate(at[::-1])[::-1]] > 0


def _spread(found: np.ndarray, symbols: np.ndarray, edges: np.ndarray, order: np.ndarray, back: int) -> None:
    """Put suffixes into their buckets, in the order given, at the edges, which move on (back: -1, else 1)."""
    by = np.argsort(symbols, kind="stable")
    symbols = symbols[by]
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = symbols[1:] != symbols[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(symbols)))
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    order[edges[symbols] + back * place] = found[by]
    edges[symbols[starts]] += back * sizes


def _induce(text: np.ndarray, small: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from ``first``, the LMS suffixes in order."""
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends - 1
    order = np.full(len(text), -1, dtype=np.int64)
    lms_tails = tails.copy()
    _spread(first[::-1], text[first[::-1]], lms_tails, order, -1)
    symbols = np.flatnonzero(sizes).tolist()

    def before(found: np.ndarray, want_small: bool) -> np.ndarray:
        found = found[found > 0] - 1
        return found[small[found] == want_small]

    larger = heads.copy()
    for c in symbols:
        done = heads[c]
        while done < larger[c]:
            wave, done = order[done : larger[c]], larger[c]
            found = before(wave, False)
            if len(found):
                _spread(found, text[found], larger, order, 1)
        found = before(order[lms_tails[c] + 1 : tails[c] + 1], False)
        if len(found):
            _spread(found, text[found], larger, order, 1)
    smaller = tails.copy()
    for c in reversed(symbols):
        done = tails[c]
        while done > smaller[c]:
            wave, done = order[smaller[c] + 1 : done + 1][::-1], smaller[c]
            found = before(wave, True)
            if len(found):
                _spread(found, text[found], smaller, order, -1)
        found = before(order[heads[c] : larger[c]][::-1], True)
        if len(found):
            _spread(found, text[found], smaller, order, -1)
    return order


def _names(text: np.ndarray, lms: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """Names of the LMS substrings in text order: equal for equal ones, growing with the order."""
    length = np.zeros(len(text), dtype=np.int64)
    length[lms[:-1]] = np.diff(lms) + 1
    a, b = in_order[:-1], in_order[1:]
    same = length[a] == length[b]
    at, k = np.flatnonzero(same), 0
    while len(at):
        differ = text[a[at] + k] != text[b[at] + k]
        same[at[differ]] = False
        k += 1
        at = at[~differ & (length[a[at]] > k)]
    names = np.zeros(len(text), dtype=np.int64)
    names[in_order] = np.concatenate([[0], np.cumsum(~same)])
    return names[lms]


def _doubled(names: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes ordered by their first ``depth`` symbols at least, by repeatedly doubling the length compared."""
    rank, n, k = names, len(names), 1
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[:-k] = rank[k:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        k *= 2
        if new[-1] == n - 1 or k >= min(depth, n):
            return order


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Starts of all suffixes in order. The last symbol must be 0 and occur once.

    With ``depth``, suffixes that share their first ``depth`` symbols may be in any order among themselves.
    """
    if len(text) < 3:
        return np.arange(len(text))[::-1].copy()
    small = _types(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    sizes = np.bincount(text)
    order = _induce(text, small, lms, sizes)
    is_lms = np.zeros(len(text), dtype=bool)
    is_lms[lms] = True
    names = _names(text, lms, order[is_lms[order]])
    kinds = int(names.max()) + 1
    if kinds == len(lms):
        first = np.empty(len(lms), dtype=np.int64)
        first[names] = np.arange(len(lms))
    elif kinds > MANY_NAMES:
        first = _doubled(names, len(lms) if depth is None else depth // 2 + 2)
    else:
        first = suffix_array(names, None if depth is None else depth // 2 + 2)
    return _induce(text, small, lms[first], sizes)


def repeats_predecessor(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For suffix starts in order: whether each shares its first ``length`` bytes with the one before it."""
    words = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    same = np.zeros(len(starts), dtype=bool)
    same[1:] = True
    if length < 8:
        offsets, source = range(length), data
    else:
        offsets, source = [*range(0, length - 8, 8), length - 8], words
    for k in offsets:
        at = np.flatnonzero(same)
        same[at] = source[starts[at] + k] == source[starts[at - 1] + k]
    return same
