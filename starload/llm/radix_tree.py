"""An adaptive radix tree over byte strings.

Every node covers a run of bytes that all keys below it share (path compression) and
keeps its children in the smallest layout that holds them: a sorted list of up to 16, an
index of 256 bytes into up to 48, or one place for each byte value.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator


class Sorted:
    """Up to 16 children, found by binary search."""

    __slots__ = ("bytes", "nodes")

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = bisect_left(self.bytes, byte)
        return self.nodes[at] if at < len(self.bytes) and self.bytes[at] == byte else None

    def add(self, byte: int, node: Node) -> Sorted | Indexed:
        if len(self.nodes) == 16:
            return _refilled(Indexed(), self).add(byte, node)
        at = bisect_left(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.bytes, self.nodes, strict=True)


class Indexed:
    """Up to 48 children behind an index of all byte values."""

    __slots__ = ("index", "nodes")

    def __init__(self) -> None:
        self.index, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        return self.nodes[self.index[byte] - 1] if self.index[byte] else None

    def add(self, byte: int, node: Node) -> Indexed | Full:
        if len(self.nodes) == 48:
            return _refilled(Full(), self).add(byte, node)
        self.nodes.append(node)
        self.index[byte] = len(self.nodes)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, self.nodes[at - 1]) for byte, at in enumerate(self.index) if at)


class Full:
    """A place for each of the 256 byte values."""

    __slots__ = ("nodes",)

    def __init__(self) -> None:
        self.nodes: list[Node | None] = [None] * 256

    def get(self, byte: int) -> Node | None:
        return self.nodes[byte]

    def add(self, byte: int, node: Node) -> Full:
        self.nodes[byte] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((byte, node) for byte, node in enumerate(self.nodes) if node is not None)


Layout = Sorted | Indexed | Full


def _refilled(layout: Layout, old: Layout) -> Layout:
    for byte, node in old.items():
        layout.add(byte, node)
    return layout


class Node:
    """``path`` follows the byte that leads here; ``value`` belongs to the key that ends here."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: object = None, children: Layout | None = None) -> None:
        self.path, self.value, self.children = path, value, children


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` stand in ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    low, high = 0, min(len(path), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(path[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: object) -> None:
    """Put ``key`` with its value (not None) below ``root``; a known key takes the new value."""
    node, at = root, 0
    while True:
        same = _shared(node.path, key, at)
        if same < len(node.path):  # the key leaves the path: split it there
            lower = Node(node.path[same + 1:], node.value, node.children)
            node.children, node.value = Sorted().add(node.path[same], lower), None
            node.path = node.path[:same]
        at += same
        if at == len(key):
            node.value = value
            return
        child = node.children.get(key[at]) if node.children else None
        if child is None:
            node.children = (node.children or Sorted()).add(key[at], Node(key[at + 1:], value))
            return
        node, at = child, at + 1
