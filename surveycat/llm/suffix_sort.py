"""Deep-shallow sorting of strings with long common prefixes.

Multikey quicksort orders the strings by their first ``SHALLOW`` bytes.  The
groups that still agree are then ordered by blind tries, which look at the
branching bytes only and compare two strings once per insertion.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 16


def sort_strings(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order, and for each place the length of the prefix shared with the one before.

    Shared prefixes shorter than ``SHALLOW`` are given as 0.
    """
    order, shared = [], []
    for group in _quicksort(strings):
        if len(group) == 1:
            order.append(group[0])
            shared.append(0)
        else:
            places, prefixes = _blind_trie(strings, group)
            order += places
            shared += prefixes
    return np.array(order, np.int64), np.array(shared, np.int64)


def _quicksort(strings: list[bytes]) -> list[list[int]]:
    """Groups of strings with equal first bytes, in order; a "character" is 8 bytes."""
    words = [[int.from_bytes(s[d:d + 8].ljust(8, b"\0"), "big") for s in strings] for d in range(0, SHALLOW, 8)]
    done, todo = [], [(list(range(len(strings))), 0)]
    while todo:
        group, depth = todo.pop()
        if len(group) < 2 or depth == len(words):
            if group:
                done.append(group)
            continue
        key = words[depth]
        pivot = key[group[len(group) // 2]]
        todo += [([i for i in group if key[i] > pivot], depth), ([i for i in group if key[i] == pivot], depth + 1),
                 ([i for i in group if key[i] < pivot], depth)]
    return done


def _blind_trie(strings: list[bytes], group: list[int]) -> tuple[list[int], list[int]]:
    """Order strings by inserting them into a trie of branching depths; equal strings share a leaf.

    A node is ``(depth, children by byte)`` and a leaf a list of places; a string
    that ends at a depth has the byte -1 there.
    """
    longest = max(len(strings[i]) for i in group)
    number = {i: int.from_bytes(strings[i].ljust(longest, b"\0"), "big") for i in group}
    root = [group[0]]
    for i in group[1:]:
        s = strings[i]
        size = len(s)
        node = root
        while type(node) is tuple:
            depth, children = node
            node = children.get(s[depth] if depth < size else -1) or next(iter(children.values()))
        other = strings[node[0]]
        same = min(longest - ((number[i] ^ number[node[0]]).bit_length() + 7) // 8, size, len(other))
        if same == size == len(other):
            node.append(i)
            continue
        above, node = None, root
        while type(node) is tuple and node[0] < same:
            above, node = node, node[1][s[node[0]]]
        byte = s[same] if same < size else -1
        if type(node) is tuple and node[0] == same:
            node[1][byte] = [i]
            continue
        branch = (same, {other[same] if same < len(other) else -1: node, byte: [i]})
        if above is None:
            root = branch
        else:
            above[1][s[above[0]]] = branch
    order, shared, todo = [], [], [(root, 0)]
    while todo:
        node, before = todo.pop()
        if type(node) is tuple:
            depth, children = node
            first, *rest = sorted(children)
            todo += [(children[b], depth) for b in reversed(rest)] + [(children[first], before)]
        else:
            order += node
            shared += [before] + [len(strings[node[0]])] * (len(node) - 1)
    return order, shared
