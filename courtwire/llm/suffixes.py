"""Suffix arrays of byte strings in numpy.

``suffix_array`` sorts by the first eight bytes and then refines: suffixes
that are still tied are sorted by the rank of what follows the part known to
be equal, which doubles with every pass (Larsson and Sadakane). Suffixes that
stand alone are not touched again. ``common_prefixes`` is Kasai's method, run
for many stretches of the text side by side.
"""

from __future__ import annotations

import numpy as np


def octets(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, with zeros after the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    found = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        found |= padded[k: k + len(text)].astype(np.uint64) << np.uint64(56 - 8 * k)
    return found


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the place of each suffix in it; ``words`` comes from ``octets``."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    rank = np.zeros(n + 1, dtype=np.int64)
    # What lies behind the end sorts before everything.
    rank[n] = -1
    # Zero bytes at the end tie with zeros behind it, so the last suffixes are told apart by their length.
    keys, places, known = words[order], np.arange(n), 8
    tail = np.minimum(n - order, 8)
    if n and (tail < 8).any():
        order = order[np.lexsort((tail, keys))]
        tail = np.minimum(n - order, 8)
    differs = (keys[1:] != keys[:-1]) | (tail[1:] != tail[:-1])
    while True:
        starts = np.concatenate([[True], differs])[: len(places)]
        rank[order[places]] = np.maximum.accumulate(np.where(starts, places, 0))
        alone = starts & np.append(starts[1:], True)[: len(places)]
        places = places[~alone]
        if not len(places):
            return order, rank[:n]
        tied = order[places]
        keys = (rank[tied].astype(np.uint64) << np.uint64(32)) | (rank[np.minimum(tied + known, n)] + 1).astype(np.uint64)
        by_next = np.argsort(keys)
        order[places], keys = tied[by_next], keys[by_next]
        differs, known = keys[1:] != keys[:-1], 2 * known


def _equal_bytes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many of eight leading bytes agree."""
    differing = a ^ b
    return sum((differing < np.uint64(1 << 8 * k)).astype(np.int64) for k in range(1, 8)) + (differing == 0)


def common_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray, starts: np.ndarray, most: int) -> np.ndarray:
    """For each place in ``order``, how many bytes it shares with the one before it, up to ``most``.

    From one byte of the text to the next the number falls by one at most.
    The text is cut at ``starts``, and all stretches advance together.
    """
    n = len(words)
    found = np.zeros(n, dtype=np.int64)
    lengths = np.diff(np.append(starts, n))
    shared = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(lengths.max(initial=0))):
        going = np.flatnonzero(lengths > step)
        at = starts[going] + step
        before = order[rank[at] - 1]
        h = np.where(rank[at] > 0, np.maximum(shared[going] - 1, 0), 0)
        open_ones = np.flatnonzero((rank[at] > 0) & (h < most))
        while len(open_ones):
            i, j = at[open_ones] + h[open_ones], before[open_ones] + h[open_ones]
            inside = (i < n) & (j < n)
            open_ones, i, j = open_ones[inside], i[inside], j[inside]
            more = np.minimum(_equal_bytes(words[i], words[j]), n - np.maximum(i, j))
            h[open_ones] += more
            open_ones = open_ones[(more == 8) & (h[open_ones] < most)]
        shared[going] = np.minimum(h, most)
        found[rank[at]] = shared[going]
    return found


def _compare(a: np.ndarray, at: np.ndarray, b: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """-1, 0 or 1 for the ``length`` bytes of ``a`` from ``at`` on against those of ``b``; length is a multiple of eight."""
    result = np.zeros(len(at), dtype=np.int8)
    equal = np.arange(len(at))
    for k in range(0, length, 8):
        i = at[equal] + k
        x = np.where(i < len(a), a[np.minimum(i, len(a) - 1)], np.uint64(0))
        y = b[other[equal] + k]
        result[equal] = np.where(x < y, -1, np.where(x > y, 1, 0))
        equal = equal[x == y]
        if not len(equal):
            break
    return result


def binary_search(words: np.ndarray, order: np.ndarray, others: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """Place in ``order`` of the first suffix that starts with each wanted string of another text, or -1."""
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order), dtype=np.int64)
    while (searching := np.flatnonzero(low < high)).size:
        middle = (low[searching] + high[searching]) // 2
        less = _compare(words, order[middle], others, wanted[searching], length) < 0
        low[searching] = np.where(less, middle + 1, low[searching])
        high[searching] = np.where(less, high[searching], middle)
    found = np.full(len(wanted), -1, dtype=np.int64)
    inside = np.flatnonzero(low < len(order))
    same = (_compare(words, order[low[inside]], others, wanted[inside], length) == 0) & (
        order[low[inside]] + length <= len(words))
    found[inside[same]] = low[inside[same]]
    return found
