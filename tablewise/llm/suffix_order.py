"""Sorting byte strings that have long beginnings in common, by deep-shallow sorting.

Multikey quicksort orders strings by a few leading bytes. Strings that are still equal at the shallow depth
would cost it a step for every further byte, so those groups go into a blind trie: it stores only where
strings branch, and an insertion reads one stored string in full.
"""

from __future__ import annotations

SHALLOW = 24
STEP = 4


class Text:
    """A byte string with its value as a number, which gives common lengths by one XOR."""

    __slots__ = ("data", "size", "value")

    def __init__(self, data: bytes, width: int):
        self.data, self.size = data, len(data)
        self.value = int.from_bytes(data.ljust(width, b"\0"), "big")


def common(a: Text, b: Text, width: int) -> int:
    """Number of leading bytes that two texts share."""
    return min(a.size, b.size, width - (((a.value ^ b.value).bit_length() + 7) >> 3))


def _branch(text: Text, at: int) -> int:
    return text.data[at] if at < text.size else -1


def _blind_trie(texts: list[Text], group: list[int], width: int) -> list[int]:
    """Indices of a group in order. Nodes are [depth, {byte: child}], leaves lists of equal texts."""
    root: list | None = None
    for i in group:
        leaf = [None, [i]]
        if root is None:
            root = leaf
            continue
        node = root
        while node[0] is not None:  # go down without comparing; any leaf below will do at a missing branch
            node = node[1].get(_branch(texts[i], node[0])) or next(iter(node[1].values()))
        other = texts[node[1][0]]
        depth = common(texts[i], other, width)
        if depth == texts[i].size == other.size:
            node[1].append(i)
            continue
        above, node = None, root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][_branch(texts[i], node[0])]
        if node[0] == depth:
            node[1][_branch(texts[i], depth)] = leaf
            continue
        split = [depth, {_branch(texts[i], depth): leaf, _branch(other, depth): node}]
        if above is None:
            root = split
        else:
            above[1][_branch(texts[i], above[0])] = split
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        if node[0] is None:
            order += node[1]
        else:
            stack += [node[1][b] for b in sorted(node[1], reverse=True)]
    return order


def suffix_order(texts: list[Text], width: int, start: int = 0) -> list[int]:
    """Indices of ``texts`` in byte order; all share their first ``start`` bytes and are at most ``width`` long."""
    order: list[int] = []
    stack = [(list(range(len(texts))), start)]
    while stack:
        group, depth = stack.pop()
        if len(group) == 1:
            order += group
        elif depth >= start + SHALLOW:
            order += _blind_trie(texts, group, width)
        else:
            key = {i: texts[i].data[depth:depth + STEP] for i in group}
            pivot = key[group[len(group) // 2]]
            same = [i for i in group if key[i] == pivot]
            stack.append(([i for i in group if key[i] > pivot], depth))
            # Texts that end within this step sort by length alone, which is how their keys compare.
            stack.append((same, depth + STEP) if len(pivot) == STEP else (same, start + SHALLOW))
            stack.append(([i for i in group if key[i] < pivot], depth))
            stack = [s for s in stack if s[0]]
    return order
