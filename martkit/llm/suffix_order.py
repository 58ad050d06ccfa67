"""Deep-shallow sorting of byte strings with long common prefixes."""

from __future__ import annotations

import numpy as np

WORD = 8
# Words compared by multikey quicksort before blind tries take over.
SHALLOW_WORDS = 2
SMALL_GROUP = 32


def sort_suffixes(strings: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of strings of at most ``width`` bytes, and how much neighbours in it share.

    The second array has, for each sorted place but the first, the bytes in common with the string
    before it. Strings are compared as if filled up with zero bytes.
    """
    width = -(-width // WORD) * WORD
    strings = [s.ljust(width, b"\0") for s in strings]
    table = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, width)
    words = table.view(">u8").astype(np.uint64)
    order = np.arange(len(strings))
    waiting = [(0, len(strings), 0)]
    while waiting:
        low, high, depth = waiting.pop()
        if high - low < 2:
            continue
        rows = order[low:high]
        if high - low < SMALL_GROUP:
            order[low:high] = sorted(rows.tolist(), key=strings.__getitem__)
        elif depth == SHALLOW_WORDS:
            order[low:high] = trie_order(rows.tolist(), strings, depth * WORD)
        else:
            keys = words[rows, depth]
            pivot = np.sort(keys[[0, len(keys) // 2, -1]])[1]
            less, more = rows[keys < pivot], rows[keys > pivot]
            order[low:high] = np.concatenate((less, rows[keys == pivot], more))
            waiting += [(low, low + len(less), depth), (low + len(less), high - len(more), depth + 1),
                        (high - len(more), high, depth)]
    different = table[order[1:]] != table[order[:-1]]
    shared = np.where(different.any(axis=1), different.argmax(axis=1), width)
    return order, shared


def trie_order(rows: list[int], strings: list[bytes], depth: int) -> list[int]:
    """Order strings that agree in their first ``depth`` bytes with a blind trie.

    An inner node holds only the place where its strings first differ and a child for each byte
    found there; a leaf holds the rows of one string. A new string walks down by those bytes alone,
    is compared once with a leaf it meets, and branches off where the two differ.
    """
    root = [rows[0]]
    for row in rows[1:]:
        text, node = strings[row], root
        while isinstance(node, tuple):
            place, children = node
            node = children.get(text[place]) or next(iter(children.values()))
        shared = common_prefix(text, strings[node[0]], depth)
        if shared == len(text):
            node.append(row)
            continue
        parent, node = None, root
        while isinstance(node, tuple) and node[0] < shared:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == shared:
            node[1][text[shared]] = [row]
            continue
        leaf = node
        while isinstance(leaf, tuple):
            leaf = next(iter(leaf[1].values()))
        branch = (shared, {strings[leaf[0]][shared]: node, text[shared]: [row]})
        if parent is None:
            root = branch
        else:
            parent[1][text[parent[0]]] = branch
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [child for _, child in sorted(node[1].items(), reverse=True)]
        else:
            out += node
    return out


def common_prefix(a: bytes, b: bytes, low: int) -> int:
    """Length of the common prefix of two strings of equal length that agree in ``low`` bytes."""
    if a == b:
        return len(a)
    high = len(a)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
