"""Similar sets found by two trees of bitmaps walked together.

A leaf's signature is a bitmap of its set's members; a node above holds its children's bitmaps combined
by OR and the range of their sizes. From both, the largest overlap that any two sets below a pair of
nodes could have is known, and pairs of nodes that cannot reach the wanted similarity are left out whole.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
MIN_BITS, MAX_BITS = 256, 8192
# Node pairs looked at in one step.
STEP_PAIRS = 32_768


class Groups:
    """Disjoint groups of numbered items that can be merged."""

    def __init__(self, labels: np.ndarray):
        first = {}
        self.parent = [first.setdefault(label, i) for i, label in enumerate(labels.tolist())]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def merge(self, a: int, b: int) -> None:
        self.parent[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        return np.array([self.find(i) for i in range(len(self.parent))])


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, as sorted arrays, share at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= percent * (len(both) - shared)


class SignatureTree:
    """Levels of signatures over sorted sets, leaves first. Every node covers eight neighbours below it."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        bits = int(np.clip(2 ** np.ceil(np.log2(2 * np.median(sizes) + 1)), MIN_BITS, MAX_BITS))
        place = np.concatenate(sets).astype(np.uint64) % np.uint64(bits) + np.repeat(np.arange(len(sets), dtype=np.uint64) * np.uint64(bits), sizes)
        flags = np.zeros(len(sets) * bits, np.uint8)
        flags[place.astype(np.int64)] = 1
        marks = np.packbits(flags.reshape(len(sets), bits), axis=1).view(np.uint64)
        # Members beyond the first on a bit; they may be shared without showing in the bitmaps.
        hidden = sizes - np.bitwise_count(marks).sum(axis=1, dtype=np.int64)
        self.levels = [(marks, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            marks, least, most, hidden = self.levels[-1]
            starts = np.arange(0, len(marks), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(marks, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts), np.maximum.reduceat(hidden, starts)))

    def may_match(self, level: int, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of nodes may have similar sets below them."""
        marks, least, most, hidden = self.levels[level]
        fits = (100 * most[x] >= percent * least[y]) & (100 * most[y] >= percent * least[x])
        overlap = np.bitwise_count(marks[x] & marks[y]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[x], hidden[y])
        return fits & ((100 + percent) * overlap >= percent * (least[x] + least[y]))


def linking_pairs(sets: list[np.ndarray], percent: int, labels: np.ndarray, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar sets.

    ``sets`` are sorted arrays of 64-bit members, none empty. Sets with equal ``labels`` are connected
    already. With ``sides``, only sets of different sides are compared. Similar sets whose connection
    follows from pairs found before are not compared, so a large group of copies costs little more
    than one comparison each.
    """
    if len(sets) < 2:
        return []
    order = np.lexsort(([s[0] for s in sets], [int(np.log(len(s)) * 6) for s in sets]))
    sets, groups = [sets[i] for i in order], Groups(labels[order])
    sides = None if sides is None else sides[order]
    tree, found = SignatureTree(sets), []

    def compare(x: int, y: int) -> None:
        a, b = groups.find(x), groups.find(y)
        if a != b and similar(sets[x], sets[y], percent):
            groups.merge(a, b)
            found.append((int(order[x]), int(order[y])))

    for x in range(len(sets) - 1):
        if sides is None or sides[x] != sides[x + 1]:
            compare(x, x + 1)
    # Nodes whose sets are all in one group are marked with it; others with -1.
    marked = [groups.labels()]
    for level in tree.levels[1:]:
        starts = np.arange(0, len(marked[-1]), FANOUT)
        low, high = np.minimum.reduceat(marked[-1], starts), np.maximum.reduceat(marked[-1], starts)
        marked.append(np.where(low == high, low, -1))
    top = len(tree.levels) - 1
    waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    below = np.arange(FANOUT)
    while waiting:
        level, x, y = waiting.pop()
        if len(x) > STEP_PAIRS:
            waiting.append((level, x[STEP_PAIRS:], y[STEP_PAIRS:]))
            x, y = x[:STEP_PAIRS], y[:STEP_PAIRS]
        group = marked[level]
        open_pairs = (group[x] != group[y]) | (group[x] < 0)
        x, y = x[open_pairs], y[open_pairs]
        fits = tree.may_match(level, x, y, percent)
        x, y = x[fits], y[fits]
        if not level:
            for a, b in zip(x.tolist(), y.tolist()):
                compare(a, b)
            continue
        shape, size = (len(x), FANOUT, FANOUT), len(tree.levels[level - 1][0])
        left = np.broadcast_to((x[:, None] * FANOUT + below)[:, :, None], shape).ravel()
        right = np.broadcast_to((y[:, None] * FANOUT + below)[:, None, :], shape).ravel()
        keep = (right < size) & ((left < right) if level == 1 else (left <= right))
        if level == 1 and sides is not None:
            keep[keep] = sides[left[keep]] != sides[right[keep]]
        waiting.append((level - 1, left[keep], right[keep]))
    return found
