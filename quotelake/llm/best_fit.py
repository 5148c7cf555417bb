"""Best-fit-decreasing bin packing of a histogram of item sizes.

Items of equal size are placed in bulk: the best-fit bin for one of them remains the best fit
until no more fit in it. The running time therefore depends on the number of distinct sizes and
bins, not on the number of items.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

# (size, item count) pairs, sorted by descending size.
Histogram = Sequence[tuple[int, int]]


class Packing(NamedTuple):
    """Run-length encoded bin assignments for items indexed from 0 by descending size.

    The run of items beginning at ``starts[i]`` is assigned to ``bins[i]``.
    """

    starts: list[int]
    bins: list[int]

    @property
    def bin_count(self) -> int:
        """The number of non-empty bins."""
        return max(self.bins, default=-1) + 1


def pack_best_fit(histogram: Histogram, capacity: int) -> Packing:
    """Assign each item to the fullest bin that can fit it, opening a new bin if none can.

    An item larger than ``capacity`` gets its own bin.
    """
    open_bins = _BinTreap()
    packing = Packing([], [])
    num_bins = 0
    num_placed = 0
    for size, pending in histogram:
        while pending:
            free_space, bin_id = open_bins.pop_tightest(size) or (capacity, num_bins)
            count = min(pending, max(free_space // size, 1))
            open_bins.add(free_space - count * size, bin_id)
            if packing.bins[-1:] != [bin_id]:
                packing.starts.append(num_placed)
                packing.bins.append(bin_id)
            num_bins = max(num_bins, bin_id + 1)
            num_placed = num_placed + count
            pending = pending - count
    return packing


def pack_evenly(histogram: Histogram, max_bins: int) -> Packing:
    """Pack items into at most ``max_bins`` bins, binary searching for the minimum capacity."""
    remaining_size = sum(size * count for size, count in histogram)
    shared_bins = max_bins
    for size, count in histogram:
        if size * shared_bins > remaining_size:
            remaining_size = remaining_size - size * count
            shared_bins = shared_bins - count
    lower_bound = -(-remaining_size // shared_bins) - 1 if remaining_size else 0
    step = 1
    while (
        packing := pack_best_fit(histogram, lower_bound + step)
    ).bin_count > max_bins:
        lower_bound, step = lower_bound + step, 2 * step
    while step := step // 2:
        candidate = pack_best_fit(histogram, lower_bound + step)
        if candidate.bin_count > max_bins:
            lower_bound += step
        else:
            packing = candidate
    return packing


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


class _BinTreap:
    """A treap of bins keyed by (free space, bin ID)."""

    def __init__(self):
        self._root = None
        self._priorities = random.Random(0)

    def add(self, free_space: int, bin_id: int) -> None:
        """Insert a bin."""
        left, right = _split_treap(self._root, (free_space, bin_id))
        node = _Node((free_space, bin_id), self._priorities.random())
        self._root = _merge_treaps(_merge_treaps(left, node), right)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size`` as (free space, bin ID), or None if no bin fits."""
        best_key, node = None, self._root
        while node:
            best_key, node = (
                (node.key, node.left) if node.key[0] >= size else (best_key, node.right)
            )
        if best_key:
            left, right = _split_treap(self._root, best_key)
            self._root = _merge_treaps(
                left, _split_treap(right, (best_key[0], best_key[1] + 1))[1]
            )
        return best_key


def _split_treap(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys less than ``key`` and one with the remaining keys."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
