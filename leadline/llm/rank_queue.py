"""Bucket priority queue for BPE merges: one bucket of positions per rank, indexed by a three-level bitmap."""

from collections.abc import Iterator
from heapq import heappop, heappush


class RankQueue:
    """Priority queue of (rank, position) entries, ordered by lowest rank and then by leftmost position.

    A leaf bit marks a non-empty bucket, a branch bit marks a non-zero leaf word, and a root bit marks a non-zero
    branch word. Finding the lowest rank therefore takes three find-first-set operations regardless of queue size.
    Deletion is lazy: the queue has no lookup or removal by value, so the caller must skip stale entries.
    """

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0
        self._lowest = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._root |= 1 << (rank >> 12)
            self._lowest = min(self._lowest, rank)
        heappush(bucket, position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield all entries in priority order, including any pushed during iteration."""
        while self._root:
            branch = _lowest_set_bit(self._root)
            leaf = branch << 6 | _lowest_set_bit(self._branches[branch])
            rank = self._lowest = leaf << 6 | _lowest_set_bit(self._leaves[leaf])
            bucket = self._buckets[rank]
            while bucket and self._lowest == rank:
                yield rank, heappop(bucket)
            if not bucket:
                self._leaves[leaf] &= ~(1 << (rank & 63))
                if not self._leaves[leaf]:
                    self._branches[branch] &= ~(1 << (leaf & 63))
                    if not self._branches[branch]:
                        self._root &= ~(1 << branch)


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1
