"""Task-local union-find, so each task emits one edge per node instead of one per pair."""

import numpy as np


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. ``roots`` maps each node to the smallest node in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
