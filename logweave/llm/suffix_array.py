"""Suffix arrays by induced sorting, and the repeats that they show."""

from __future__ import annotations

import numpy as np


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it (the last is not)."""
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    following = np.append(text[ends[:-1] + 1].astype(np.int16), -1)
    return np.repeat(following > text[ends], np.diff(ends, prepend=-1))


def _append(order: np.ndarray, edge: np.ndarray, text: np.ndarray, found: np.ndarray, way: int) -> None:
    """Put suffixes, in their order, at the free edge of the bucket of their first symbol."""
    symbols = text[found]
    by_symbol = np.argsort(symbols, kind="stable")
    counts = np.bincount(symbols, minlength=len(edge))
    before = np.cumsum(counts) - counts
    ranked = symbols[by_symbol]
    place = np.arange(len(found)) - before[ranked]
    order[edge[ranked] + way * place] = found[by_symbol]
    edge += way * counts


def _induce(text: np.ndarray, rises: np.ndarray, seeds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Order all suffixes, given ``seeds``: the leftmost smaller ones, in order.

    A first sweep over the buckets places falling suffixes behind the suffix
    that follows them in the text, a second one, from the end, the rising ones.
    Each bucket is worked off in waves: what it gains from itself comes next.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    order = np.full(len(text), -1, np.int32)
    seed_counts = np.bincount(text[seeds], minlength=len(sizes))
    seed_ends = np.cumsum(seed_counts)
    head = starts.copy()
    last = len(text) - 1  # nothing follows the last suffix; it falls
    _append(order, head, text, np.array([last]), 1)
    for symbol in np.flatnonzero(sizes):
        done = starts[symbol]
        while done < head[symbol]:
            wave = order[done:head[symbol]] - 1
            done = head[symbol]
            wave = wave[wave >= 0]
            _append(order, head, text, wave[~rises[wave]], 1)
        own = seeds[seed_ends[symbol] - seed_counts[symbol]:seed_ends[symbol]]
        if len(own):
            _append(order, head, text, own - 1, 1)
    tail = ends - 1
    for symbol in np.flatnonzero(sizes)[::-1]:
        done = ends[symbol] - 1
        while done > tail[symbol]:
            wave = order[tail[symbol] + 1:done + 1][::-1] - 1
            done = tail[symbol]
            wave = wave[wave >= 0]
            _append(order, tail, text, wave[rises[wave]], -1)
        wave = order[starts[symbol]:head[symbol]][::-1] - 1
        wave = wave[wave >= 0]
        _append(order, tail, text, wave[rises[wave]], -1)
    return order


def _names(text: np.ndarray, sorted_seeds: np.ndarray, next_seed: np.ndarray) -> np.ndarray:
    """Number sorted seed substrings (each up to and with the next seed); equal ones alike."""
    a, b = sorted_seeds[:-1], sorted_seeds[1:]
    length = next_seed[a] - a + 1
    differ = length != next_seed[b] - b + 1
    open_pairs = np.flatnonzero(~differ)
    offset = 0
    while len(open_pairs):
        unequal = text[a[open_pairs] + offset] != text[b[open_pairs] + offset]
        differ[open_pairs[unequal]] = True
        offset += 1
        open_pairs = open_pairs[~unequal & (length[open_pairs] > offset)]
    return np.concatenate([[0], np.cumsum(differ)])


def _order_names(names: np.ndarray, reach: int) -> np.ndarray:
    """Order the suffixes of a string of names by their first ``reach`` names.

    Names of pairs follow from names of halves, so the reach doubles each time.
    """
    ranks, covered = names.astype(np.int64), 1
    while covered < reach and ranks.max() + 1 < len(ranks):
        after = np.zeros(len(ranks), np.int64)
        after[:-covered] = ranks[covered:] + 1
        pairs = ranks * (len(ranks) + 1) + after
        order = np.argsort(pairs, kind="stable")
        ranks[order] = np.concatenate([[0], np.cumsum(np.diff(pairs[order]) != 0)])
        covered *= 2
    return np.argsort(ranks, kind="stable")


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Order the suffixes of a byte string by at least their first ``depth`` bytes."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    rises = _rises(text)
    sizes = np.bincount(text, minlength=256)
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    if len(seeds) > 1:
        unsorted = seeds[np.argsort(text[seeds], kind="stable")]
        order = _induce(text, rises, unsorted, sizes)
        is_seed = np.zeros(len(text), bool)
        is_seed[seeds] = True
        by_substring = order[is_seed[order]]
        next_seed = np.zeros(len(text), np.intp)
        next_seed[seeds] = np.append(seeds[1:], len(text) - 1)
        names = np.zeros(len(text), np.int64)
        names[by_substring] = _names(text, by_substring, next_seed)
        # Seeds are at least two bytes apart.
        seeds = seeds[_order_names(names[seeds], depth // 2 + 1)]
    return _induce(text, rises, seeds, sizes)


def repeat_groups(text: np.ndarray, length: int) -> np.ndarray:
    """Number the substrings of ``length`` bytes at each position; equal ones alike.

    Positions too near the end have the number -1.  Common prefixes are taken
    in text order, each suffix against the one before it in the suffix array.
    """
    n = len(text) - length + 1
    if n <= 0:
        return np.full(len(text), -1, np.int64)
    order = suffix_array(text, length)
    order = order[order < n]
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    width = min(8, length)
    words = (np.ascontiguousarray(text) if width < 8 else
             np.ndarray((len(text) - 7,), "<u8", np.ascontiguousarray(text), strides=(1,)))
    at = np.flatnonzero(before >= 0)
    steps = range(length) if width < 8 else [*range(0, length - 7, 8), length - 8]
    for step in steps:
        at = at[words[at + step] == words[before[at] + step]]
    same = np.zeros(n, bool)
    same[at] = True
    result = np.full(len(text), -1, np.int64)
    result[order] = np.cumsum(~same[order])
    return result
