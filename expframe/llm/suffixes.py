"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by Larsson and Sadakane's refinement.

    ``data`` holds several strings; ``ends`` gives for each position where its
    string ends. A string's end comes before any byte, and equal suffixes of two
    strings stand in reverse order of position. Each round sorts only suffixes
    that are not told apart yet, by the rank of what follows the part compared.
    """
    n = len(data)
    depth = 7  # bytes that fit into the first sort key, each with a code for the string's end
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64)])
    position = np.arange(n)
    key = np.zeros(n, np.uint64)
    for i in range(depth):
        key = key << np.uint64(9) | np.where(position + i < ends, padded[i:i + n], np.uint64(0))
    order = np.argsort(key)
    slots, rank = np.arange(n), np.zeros(n, np.int64)
    suffixes, key = order.copy(), key[order]
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        order[slots] = suffixes
        rank[suffixes] = first
        alone = new & np.append(new[1:], True)
        slots, suffixes, first = slots[~alone], suffixes[~alone], first[~alone]
        follows = suffixes + depth
        over = follows >= ends[suffixes]
        after = np.where(over, n - 1 - suffixes, n + rank[np.minimum(follows, n - 1)])
        key = first.astype(np.uint64) << np.uint64(32) | after.astype(np.uint64)
        resorted = np.argsort(key)
        suffixes, key = suffixes[resorted], key[resorted]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix in ``order`` shares with the one before it.

    As Kasai and others found, going one byte on in the text shortens the common
    prefix by one at most. It shortens by just one where the bytes before both
    suffixes agree, so only the other suffixes are compared.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    starts = np.ones(n, bool)
    starts[1:] = ends[1:] != ends[:-1]
    at = np.maximum(before, 0)
    compared = starts | (before < 0) | starts[at]
    compared[1:] |= data[:-1] != data[at[1:] - 1]
    left = np.flatnonzero(compared & (before >= 0))
    right = before[left]
    most = np.minimum(ends[left] - left, ends[right] - right)
    length = np.zeros(n, np.int64)
    reached = 0
    while len(left):
        more = most > reached
        more[more] = data[left[more] + reached] == data[right[more] + reached]
        length[left[~more]] = reached
        left, right, most = left[more], right[more], most[more]
        reached += 1
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    return np.maximum(length[last] - (np.arange(n) - last), 0)[order]
