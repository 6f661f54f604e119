"""Segment tree that sums character and token counts over the chunks of a text."""

from collections.abc import Sequence

Leaf = tuple[int, int]
EMPTY_LEAF = (0, 0)


class SegmentTree:
    """Sums stored as two lists in heap order: root at 0, children of i at 2i + 1 and 2i + 2."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self._first_leaf = len(chars) // 2

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from (chars, tokens) leaves, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        padded = [*leaves, *[EMPTY_LEAF] * (width - len(leaves))]
        return cls(*(_build_sum_tree(list(values)) for values in zip(*padded)))

    def leaves(self) -> list[Leaf]:
        """Return all leaves in order, including empty ones."""
        return list(
            zip(self.chars[self._first_leaf :], self.tokens[self._first_leaf :])
        )

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing ``position``, clamped to the text."""
        position = min(max(position, 0), self.chars[0] - 1)
        node = 0
        start = 0
        while node < self._first_leaf:
            node = 2 * node + 1
            if position >= start + self.chars[node]:
                start, node = start + self.chars[node], node + 1
        return node - self._first_leaf, start, start + self.chars[node]

    def update(self, index: int, leaf: Leaf) -> None:
        """Replace the leaf at ``index`` and update the sums of its ancestors."""
        node = self._first_leaf + index
        char_delta = leaf[0] - self.chars[node]
        token_delta = leaf[1] - self.tokens[node]
        while node >= 0:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node = (node - 1) // 2


def _build_sum_tree(level: list[int]) -> list[int]:
    if len(level) == 1:
        return level
    return _build_sum_tree([a + b for a, b in zip(level[::2], level[1::2])]) + level
