"""Segment tree of a document's token counts, with segments aligned to pre-token boundaries.

Tokens never cross a pre-token boundary, so a text's token count is the sum over its segments, and
an edit affects only the segments it touches.
"""

import numpy as np

_FIELDS = CHARS, BYTES, TOKENS = range(3)


class SegmentTree:
    """Code point, byte and token counts per segment, with sums for every subtree.

    Node 1 is the root, node ``n`` has children ``2n`` and ``2n + 1``, and the leaves occupy the
    second half of the node array. Leaves may be empty.
    """

    def __init__(self, packed: bytes):
        self._nodes = np.frombuffer(packed, "<i4").reshape(-1, len(_FIELDS)).copy()

    @staticmethod
    def build(leaves: np.ndarray) -> bytes:
        """Build a serialized tree from rows of (code points, bytes, tokens)."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * capacity, len(_FIELDS)), "<i4")
        nodes[capacity : capacity + len(leaves)] = leaves
        _update_ancestor_sums(nodes, capacity, 2 * capacity - 1)
        return nodes.tobytes()

    def pack(self) -> bytes:
        return self._nodes.tobytes()

    def total(self, field: int) -> int:
        return int(self._nodes[1, field])

    def find(self, position: int) -> tuple[int, int, int, int]:
        """Return the index, first code point and byte range of the leaf containing ``position``.

        ``position`` is a code point offset and is clamped to the bounds of the text.
        """
        position = min(max(position, 0), self.total(CHARS) - 1)
        sums = memoryview(self._nodes)
        capacity = len(self._nodes) // 2
        node, chars, offset = 1, 0, 0
        while node < capacity:
            node *= 2
            if position >= chars + sums[node, CHARS]:
                chars = chars + sums[node, CHARS]
                offset = offset + sums[node, BYTES]
                node = node + 1
        return node - capacity, chars, offset, offset + sums[node, BYTES]

    def replace(self, changes: list[tuple[int, int, np.ndarray]]) -> None:
        """Replace sorted, disjoint, inclusive leaf ranges ``(first, last)`` with new leaves.

        Only their ancestors' sums are updated. If the new leaves do not fit, the tree is rebuilt
        from its leaves, which still requires no re-encoding.
        """
        capacity = len(self._nodes) // 2
        leaves = self._nodes[capacity:]
        if all(
            len(new_leaves) <= last - first + 1 for first, last, new_leaves in changes
        ):
            for first, last, new_leaves in changes:
                leaves[first : last + 1] = 0
                leaves[first : first + len(new_leaves)] = new_leaves
                _update_ancestor_sums(self._nodes, capacity + first, capacity + last)
            return
        parts, cursor = [], 0
        for first, last, new_leaves in changes:
            parts += [leaves[cursor:first], new_leaves]
            cursor = last + 1
        leaves = np.concatenate([*parts, leaves[cursor:]])
        self._nodes = SegmentTree(self.build(leaves[leaves[:, BYTES] > 0]))._nodes


def _update_ancestor_sums(nodes: np.ndarray, low: int, high: int) -> None:
    while low > 1:
        low, high = low // 2, high // 2
        children = nodes[2 * low : 2 * high + 2]
        np.add(children[::2], children[1::2], out=nodes[low : high + 1])
