"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for further items of that size until it is full. Equal-sized items
are therefore placed in batches, one bin at a time, and runtime scales with the number of distinct sizes and bins
rather than the number of items. Bins are stored in an AVL tree keyed by remaining capacity.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assignment of items ``first`` to ``first + count - 1`` (1-based) of a given size to one bin."""

    size: int
    first: int
    count: int
    bin: int


def best_fit_decreasing(
    histogram: Histogram, capacity: int, max_bins: int | None = None
) -> Iterator[Placement]:
    """Pack items given as ``(size, count)`` pairs. Sizes must be positive and in descending order.

    Each item goes to the bin with the least remaining capacity that fits it, with ties broken by lowest bin ID. If none
    fits, a new bin is opened, so an oversized item gets its own bin. Once ``max_bins`` are open, the least-loaded bin
    is overfilled instead.
    """
    bin_tree, num_bins = None, 0
    for size, count in histogram:
        num_placed = 0
        while num_placed < count:
            best_bin = _find_ceiling(bin_tree, (size, 0))
            if best_bin is None and num_bins != max_bins:
                best_bin = (capacity, num_bins)
                num_bins = num_bins + 1
            else:
                best_bin = best_bin or _find_max(bin_tree)
                bin_tree = _remove(bin_tree, best_bin)
            remaining_capacity, bin_id = best_bin
            batch_count = min(max(remaining_capacity // size, 1), count - num_placed)
            bin_tree = _insert(
                bin_tree, (remaining_capacity - batch_count * size, bin_id)
            )
            yield Placement(size, num_placed + 1, batch_count, bin_id)
            num_placed += batch_count


def compute_balanced_capacity(histogram: Histogram, num_bins: int) -> int:
    """Return the average load per bin, after assigning each item larger than that average to its own bin."""
    total_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_bins <= total_size or count >= num_bins:
            break
        total_size = total_size - size * count
        num_bins = num_bins - count
    return total_size // num_bins


class _Node(NamedTuple):
    key: tuple[int, int]
    left: "_Node | None"
    right: "_Node | None"
    height: int


def _find_ceiling(
    node: _Node | None, min_key: tuple[int, int]
) -> tuple[int, int] | None:
    ceiling = None
    while node:
        ceiling, node = (
            (node.key, node.left) if node.key >= min_key else (ceiling, node.right)
        )
    return ceiling


def _find_max(node: _Node) -> tuple[int, int]:
    return _find_max(node.right) if node.right else node.key


def _insert(node: _Node | None, key: tuple[int, int]) -> _Node:
    if node is None:
        return _make_node(key, None, None)
    if key < node.key:
        return _rebalance(node.key, _insert(node.left, key), node.right)
    return _rebalance(node.key, node.left, _insert(node.right, key))


def _remove(node: _Node, key: tuple[int, int]) -> _Node | None:
    if key < node.key:
        return _rebalance(node.key, _remove(node.left, key), node.right)
    if key > node.key:
        return _rebalance(node.key, node.left, _remove(node.right, key))
    if node.left is None:
        return node.right
    predecessor = _find_max(node.left)
    return _rebalance(predecessor, _remove(node.left, predecessor), node.right)


def _rebalance(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    """Join two subtrees whose heights differ by at most two, rotating as needed to restore the AVL invariant."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(left.right):
            return _make_node(left.key, left.left, _make_node(key, left.right, right))
        inner = left.right
        return _make_node(
            inner.key,
            _make_node(left.key, left.left, inner.left),
            _make_node(key, inner.right, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(right.left):
            return _make_node(right.key, _make_node(key, left, right.left), right.right)
        inner = right.left
        return _make_node(
            inner.key,
            _make_node(key, left, inner.left),
            _make_node(right.key, inner.right, right.right),
        )
    return _make_node(key, left, right)


def _make_node(key: tuple[int, int], left: _Node | None, right: _Node | None) -> _Node:
    return _Node(key, left, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
