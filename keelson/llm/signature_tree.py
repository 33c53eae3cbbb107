"""Links between similar sets, found by a dual traversal of a signature tree.

A leaf holds one set: a bitmap of its hashed tokens, its size and how many tokens share a bit with
another one. Inner nodes hold the OR of their children's bitmaps, the range of sizes and the largest
number of shared bits. From two nodes follows an upper bound of the overlap of any two sets below them;
pairs of nodes that can't reach the required overlap are left out with everything below. So are pairs
whose sets are already known to belong together.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
FANOUT = 8
PAIRS_AT_ONCE = 1 << 16


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


class SignatureTree:
    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        bits = np.zeros((len(sets), BITS), dtype=bool)
        bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) >> np.uint64(8)).astype(np.int64) % BITS] = True
        words = np.packbits(bits, axis=1).view(np.uint64)
        self.levels = [(words, sizes, sizes, sizes - np.bitwise_count(words).sum(axis=1).astype(np.int64))]
        while len(self.levels[-1][0]) > 1:
            words, low, high, shared = self.levels[-1]
            at = np.arange(0, len(words), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(words, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(shared, at)))

    def candidates(self, labels: np.ndarray, percent: int, level: int | None = None, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        """Yield arrays (i, j) of sets with different labels that may share ``percent`` of their union."""
        if pairs is None:
            level, root = len(self.levels) - 1, np.zeros(1, dtype=np.int64)
            pairs = root, root
        a, b = pairs
        words, low, high, shared = self.levels[level]
        at = np.arange(0, len(labels), FANOUT ** level)
        first, last = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        joined = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
        most = np.minimum(np.minimum(high[a], high[b]), np.bitwise_count(words[a] & words[b]).sum(axis=1) + np.minimum(shared[a], shared[b]))
        possible = ~joined & ((100 + percent) * most >= percent * (low[a] + low[b]))
        a, b = a[possible], b[possible]
        if level == 0:
            yield a[a < b], b[a < b]
            return
        n, step = len(self.levels[level - 1][0]), PAIRS_AT_ONCE // FANOUT ** 2
        left, right = (x.ravel() for x in np.meshgrid(np.arange(FANOUT), np.arange(FANOUT), indexing="ij"))
        for k in range(0, len(a), step):
            i, j = (a[k:k + step, None] * FANOUT + left).ravel(), (b[k:k + step, None] * FANOUT + right).ravel()
            real = (i <= j) & (j < n)
            yield from self.candidates(labels, percent, level - 1, (i[real], j[real]))


def link_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Labels after joining all sets (sorted, distinct, not empty) that share ``percent`` of their union.

    Equal labels on entry mean sets already known to be linked. Only as many pairs are compared as are
    needed to know which sets hang together.
    """
    labels = labels.copy()
    order = np.lexsort(([len(s) for s in sets], [s[0] for s in sets]))
    place, sets = np.argsort(order), [sets[i] for i in order]
    labels = labels[order]

    def compare(i: int, j: int) -> None:
        a, b = sets[i], sets[j]
        if labels[i] != labels[j]:
            common = overlap(a, b)
            if 100 * common >= percent * (len(a) + len(b) - common):
                keep, drop = min(labels[i], labels[j]), max(labels[i], labels[j])
                labels[labels == drop] = keep

    for i in range(1, len(sets)):  # neighbours share their smallest token: most links are here
        compare(i - 1, i)
    for left, right in SignatureTree(sets).candidates(labels, percent):
        open_ = labels[left] != labels[right]
        for i, j in zip(left[open_].tolist(), right[open_].tolist()):
            compare(i, j)
    return labels[place]
