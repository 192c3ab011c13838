"""A radix trie (Morrison, 1968) over full texts that tracks the minimum document id for each distinct text."""

from collections.abc import Iterator
from dataclasses import dataclass, field


@dataclass(slots=True)
class Node:
    """A trie node labelled with its incoming edge's bytes. Terminal nodes also hold a text's ``rows`` and ``min_id``."""

    label: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    rows: list[int] = field(default_factory=list)
    min_id: int | None = None


class RadixTrie:
    """A path-compressed trie: non-branching chains collapse into one edge, and shared prefixes are stored once."""

    def __init__(self) -> None:
        self._root = Node(b"")

    def insert(self, text: bytes, doc_id: int | None, row: int) -> None:
        """Insert ``text`` and record ``row`` at its terminal node. A null ``doc_id`` does not affect ``min_id``."""
        node, offset = self._root, 0
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = Node(text[offset:])
            elif not text.startswith(child.label, offset):
                prefix_len = _common_prefix_length(child.label, text, offset)
                branch = node.children[text[offset]] = Node(
                    child.label[:prefix_len], {child.label[prefix_len]: child}
                )
                child.label, child = child.label[prefix_len:], branch
            node, offset = child, offset + len(child.label)
        node.rows.append(row)
        if doc_id is not None and (node.min_id is None or doc_id < node.min_id):
            node.min_id = doc_id

    def terminals(self) -> Iterator[Node]:
        """Yield the terminal node of each distinct text. Uses an explicit stack because the trie can be very deep."""
        stack = [self._root]
        while stack:
            node = stack.pop()
            stack += node.children.values()
            if node.rows:
                yield node


def _common_prefix_length(label: bytes, text: bytes, start: int) -> int:
    """Return the length of the common prefix of ``label`` and ``text[start:]``, using exponential search."""
    matched, step = 0, 1
    while matched + step <= len(label) and text.startswith(
        label[matched : matched + step], start + matched
    ):
        matched, step = matched + step, 2 * step
    while step := step // 2:
        if matched + step <= len(label) and text.startswith(
            label[matched : matched + step], start + matched
        ):
            matched += step
    return matched
