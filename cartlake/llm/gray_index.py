"""A hierarchical index over 64-bit fingerprints in Gray order (based on Tang et al., EDBT 2015).

Fingerprints that are close in Gray order agree in many bits. Each internal node stores the bits
shared by all fingerprints in its subtree, as a mask and a pattern. If the shared bits of two nodes
already exceed the maximum Hamming distance, no pair across their subtrees can match, so the node
pair is pruned.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PAIR_BATCH_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class _Level(NamedTuple):
    """One tree level as parallel arrays. Node `i` has children `2i` and `2i + 1` one level down."""

    mask: np.ndarray
    pattern: np.ndarray
    first_bucket: np.ndarray
    last_bucket: np.ndarray

    def parents(self) -> "_Level":
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        pattern = self.pattern[left] & mask
        return _Level(mask, pattern, self.first_bucket[left], self.last_bucket[right])


class _Pairs(NamedTuple):
    """Node pairs, with a mask of the bits compared so far and the Hamming distance over them."""

    left: np.ndarray
    right: np.ndarray
    compared: np.ndarray
    differences: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Pairs":
        return _Pairs(*(column[indexer] for column in self))

    def children(self, level: _Level) -> "_Pairs":
        left = (2 * self.left[:, None] + (0, 0, 1, 1)).ravel()
        right = (2 * self.right[:, None] + (0, 1, 0, 1)).ravel()
        pairs = _Pairs(left, right, self.compared.repeat(4), self.differences.repeat(4))
        pairs = pairs.take((left <= right) & (right < len(level.mask)))
        buckets_overlap = (
            level.last_bucket[pairs.left] >= level.first_bucket[pairs.right]
        )
        left, right, compared, differences = pairs.take(buckets_overlap)
        common_mask = level.mask[left] & level.mask[right]
        new_diff_bits = (
            (level.pattern[left] ^ level.pattern[right]) & common_mask & ~compared
        )
        return _Pairs(
            left, right, common_mask, differences + np.bitwise_count(new_diff_bits)
        )


class GrayIndex:
    """Index of bucketed unsigned fingerprints. Comparisons are made only within a bucket."""

    def __init__(self, fingerprints: np.ndarray, buckets: np.ndarray) -> None:
        order = np.lexsort((gray_rank(fingerprints), buckets))
        self.fingerprints = fingerprints[order]
        full_mask = ~np.zeros(len(order), np.uint64)
        self._levels = [
            _Level(full_mask, self.fingerprints, buckets[order], buckets[order])
        ]
        while len(self._levels[-1].mask) > 1:
            self._levels.append(self._levels[-1].parents())

    def spanning_links(self, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Return edges linking each non-root fingerprint to the root of its connected component.

        Components are formed by the pairs within Hamming distance `max_distance`.
        """
        roots = np.arange(len(self.fingerprints))
        for pairs in self._near_leaves(max_distance):
            _union_pairs(roots, pairs.left, pairs.right)
        is_non_root = roots != np.arange(len(roots))
        return self.fingerprints[is_non_root], self.fingerprints[roots[is_non_root]]

    def _near_leaves(self, max_distance: int) -> Iterator[_Pairs]:
        """Yield leaf pairs within `max_distance`, traversing depth first to bound memory use."""
        root = _Pairs(
            *(np.zeros(1, dtype) for dtype in (np.intp, np.intp, np.uint64, np.uint8))
        )
        stack = [(len(self._levels) - 1, root)]
        while stack:
            height, pairs = stack.pop()
            if height == 0:
                yield pairs
                continue
            children = pairs.children(self._levels[height - 1])
            children = children.take(children.differences <= max_distance)
            for start in range(0, len(children.left), PAIR_BATCH_SIZE):
                stack.append(
                    (height - 1, children.take(slice(start, start + PAIR_BATCH_SIZE)))
                )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, with full path compression (union-find)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
