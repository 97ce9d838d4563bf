"""A balanced search tree of keys, for best-fit searches."""

from __future__ import annotations

import zlib


class Treap:
    """Ordered set of tuples.  Priorities are hashes of the keys, so the tree
    is balanced on average and the same keys always give the same tree."""

    def __init__(self, keys=()):
        self._root = None
        for key in keys:
            self.add(key)

    def add(self, key) -> None:
        less, more = _split(self._root, key)
        self._root = _merge(_merge(less, [key, zlib.crc32(repr(key).encode()), None, None]), more)

    def discard(self, key) -> None:
        less, more = _split(self._root, key)
        self._root = _merge(less, _without_first(more) if more and self._first(more) == key else more)

    def at_least(self, key):
        """The smallest key not below ``key``, or None."""
        node, found = self._root, None
        while node:
            if node[0] >= key:
                node, found = node[2], node[0]
            else:
                node = node[3]
        return found

    def largest(self):
        node = self._root
        while node and node[3]:
            node = node[3]
        return node and node[0]

    @staticmethod
    def _first(node):
        while node[2]:
            node = node[2]
        return node[0]


def _split(node, key):
    """Subtrees of the keys below ``key`` and of the others."""
    if node is None:
        return None, None
    if node[0] < key:
        node[3], more = _split(node[3], key)
        return node, more
    less, node[2] = _split(node[2], key)
    return less, node


def _merge(less, more):
    if less is None or more is None:
        return less or more
    if less[1] > more[1]:
        less[3] = _merge(less[3], more)
        return less
    more[2] = _merge(less, more[2])
    return more


def _without_first(node):
    if node[2] is None:
        return node[3]
    node[2] = _without_first(node[2])
    return node
