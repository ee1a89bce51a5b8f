"""Best-fit-decreasing bin packing over a histogram of sizes.

The best-fit bin for an item remains the best fit for further items of that size until it is full. Equal-sized items
are therefore assigned in bulk, and the cost scales with the number of distinct sizes and bins rather than items.
"""

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs, sorted by size in descending order.
Histogram = Sequence[tuple[int, int]]


class BinAssignment(NamedTuple):
    """Assignment of items ``first`` through ``last`` (inclusive) of a given size to ``bin``."""

    size: int
    first: int
    last: int
    bin: int


class _Node(NamedTuple):
    """A node in an AVL tree of bins, keyed by (free space, bin ID)."""

    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item to the bin with the least free space that fits it, or to a new bin if none does.

    Ties go to the lowest bin ID. An item larger than ``capacity`` gets its own bin.
    """
    tree, num_bins, assignments = None, 0, []
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            if best_fit := _ceiling(tree, (size, 0)):
                (free_space, bin_id), tree = best_fit, _delete(tree, best_fit)
            else:
                free_space = max(capacity, size)
                bin_id = num_bins
                num_bins = num_bins + 1
            num_to_assign = min(count - num_assigned, free_space // size)
            assignments.append(
                BinAssignment(
                    size, num_assigned, num_assigned + num_to_assign - 1, bin_id
                )
            )
            num_assigned += num_to_assign
            if free_space > num_to_assign * size:
                tree = _insert(tree, (free_space - num_to_assign * size, bin_id))
    return assignments


def find_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Find a capacity that fills ``num_bins`` bins evenly: the items fit at this capacity but not at one less."""
    total_size = sum(size * count for size, count in histogram)
    remaining_bins = num_bins
    for size, count in histogram:
        if size * remaining_bins <= total_size or count >= remaining_bins:
            break
        total_size = total_size - size * count
        remaining_bins = remaining_bins - count

    def fits(capacity: int) -> bool:
        return all(
            assignment.bin < num_bins
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    low = high = max(-(-total_size // remaining_bins), 1)
    step = 1
    while not fits(high):
        low, high, step = high + 1, high + step, step * 4
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return high


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Build a balanced tree from ``key`` and two subtrees whose heights differ by at most two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _make_node(left.key, left.left, _make_node(key, inner, right))
        return _make_node(
            inner.key,
            _make_node(left.key, left.left, inner.left),
            _make_node(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _make_node(right.key, _make_node(key, left, inner), right.right)
        return _make_node(
            inner.key,
            _make_node(key, left, inner.left),
            _make_node(right.key, inner.right, right.right),
        )
    return _make_node(key, left, right)


def _ceiling(tree: _Node | None, key: tuple[int, int]) -> tuple[int, int] | None:
    """Return the smallest key greater than or equal to ``key``, or None if there is none."""
    best = None
    while tree:
        best, tree = (tree.key, tree.left) if tree.key >= key else (best, tree.right)
    return best


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(key, None, None)
    if key < tree.key:
        return _rebalance(tree.key, _insert(tree.left, key), tree.right)
    return _rebalance(tree.key, tree.left, _insert(tree.right, key))


def _delete(tree: _Node, key: tuple[int, int]) -> _Node | None:
    if key < tree.key:
        return _rebalance(tree.key, _delete(tree.left, key), tree.right)
    if key > tree.key:
        return _rebalance(tree.key, tree.left, _delete(tree.right, key))
    successor = _ceiling(tree.right, key)
    return (
        _rebalance(successor, tree.left, _delete(tree.right, successor))
        if successor
        else tree.left
    )
